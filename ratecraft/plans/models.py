"""Fit, store and score the additive models on a fold set.

Stages written (see ``Workspace``): ``mu``; ``effect_movie``,
``effect_user``, ``effect_genre`` fitted on train; ``daily`` residual sums
and ``effect_date``, ``effect_month``, ``effect_year`` fitted on edx (train
plus test, as the analysis this package reproduces does; the leak-free
variant fits them on train under the ``train_`` prefix); ``test_scores`` and
``final_scores``; ``validation_predictions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratecraft.functions.numeric import clamp
from ratecraft.operators.effects import (
    ENTITY_TERMS,
    AdditiveModel,
    fit_entity_terms,
    fit_time_terms,
    for_lookup,
    global_mean,
)
from ratecraft.operators.evaluate import FINAL_SPEC, LOWER, MODEL_SPECS, UPPER, score_models
from ratecraft.operators.enrich import ENRICHED_COLUMNS
from ratecraft.plans.folds import FoldSet


@dataclass
class FittedModels:
    folds: FoldSet
    model: AdditiveModel

    @property
    def workspace(self):
        return self.folds.workspace


def train_mean(folds: FoldSet) -> float | None:
    """mu, the mean train rating (written)."""
    return folds.workspace.stage("mu", lambda: global_mean(folds.train)).first()["mu"]


def fit_models(folds: FoldSet, time_fold: str = "edx", prefix: str = "") -> FittedModels:
    """Fit mu and the entity terms on train and the time terms on ``time_fold``."""
    ws = folds.workspace
    mu = train_mean(folds)

    def keep(name, df):
        return for_lookup(ws.stage(f"effect_{name}", lambda: df))

    model = fit_entity_terms(folds.train, mu, ENTITY_TERMS, keep)
    time_data = folds.edx if time_fold == "edx" else folds.fold(time_fold)

    def keep_time(name, df):
        stage = "daily" if name == "daily" else f"effect_{name}"
        return for_lookup(ws.stage(f"{prefix}{stage}", lambda: df))

    model = fit_time_terms(time_data, model, ENTITY_TERMS, keep_time)
    return FittedModels(folds, model)


def test_scores(fitted: FittedModels) -> DataFrame:
    ws = fitted.workspace
    return ws.stage("test_scores", lambda: score_models(fitted.folds.test, fitted.model, MODEL_SPECS))


def final_scores(fitted: FittedModels) -> DataFrame:
    """The day model on validation; written predictions hold its effects, so they are read if there are any."""
    ws = fitted.workspace

    def build():
        written = ws.finished("validation_predictions")
        rows = validation_predictions(fitted) if written else fitted.folds.validation
        return score_models(rows, fitted.model, [FINAL_SPEC])

    return ws.stage("final_scores", build)


def validation_predictions(fitted: FittedModels) -> DataFrame:
    """Explained, clamped day-model predictions for every validation row (written)."""

    def build():
        terms = FINAL_SPEC.terms
        scored = fitted.model.attach(fitted.folds.validation.select(*ENRICHED_COLUMNS), terms)
        return scored.withColumn(
            "pred", clamp(fitted.model.prediction(terms), LOWER, UPPER)
        ).select(*ENRICHED_COLUMNS, "m_effect", "u_effect", "g_effect", "d_effect", "pred")

    return fitted.workspace.stage("validation_predictions", build)
