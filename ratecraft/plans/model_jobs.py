"""Jobs that fit, look up, score and compare the additive models on the typed folds.

Every job takes ``(spark, data_dir)``.  Effect tables, scores and
predictions are written stages, so the jobs agree with each other and a
rerun reads them instead of refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.numeric import clamp
from ratecraft.operators.breakdown import error_groups
from ratecraft.operators.effects import EFFECT_COLUMNS, TERMS
from ratecraft.operators.effects import residual_effect as fit_residual
from ratecraft.operators.evaluate import (
    FINAL_SPEC,
    LOWER,
    MODEL_SPECS,
    UPPER,
    rank_results,
    rmse as rmse_of,
    score_models,
    select_best,
)
from ratecraft.operators.evaluate import leaderboard as build_leaderboard
from ratecraft.operators.split import rating_row_key
from ratecraft.plans.context import typed_folds, typed_models
from ratecraft.plans.models import (
    FittedModels,
    final_scores,
    fit_models,
    test_scores,
    validation_predictions,
)

SCORE_COLUMNS = ("Model", "Method", "rmse_raw", "rmse_clamped", "pred_min", "pred_max")
MODEL_LABELS = {s.model: s for s in MODEL_SPECS}


def _effect(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return typed_models(spark, data_dir).model.tables[name]


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu, the mean train rating, and the number of train rows."""
    return typed_models(spark, data_dir).workspace.read("mu")


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of rating minus mu per movie, fitted on train."""
    return _effect(spark, data_dir, "movie")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual after mu and the movie effect per member, fitted on train."""
    return _effect(spark, data_dir, "user")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual after mu, movie and member effects per whole genre string."""
    return _effect(spark, data_dir, "genre")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual after the entity effects per UTC year, fitted on edx."""
    return _effect(spark, data_dir, "year")


def month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual after the entity effects per UTC year-month, fitted on edx."""
    return _effect(spark, data_dir, "month")


def date_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual after the entity effects per UTC day, fitted on edx."""
    return _effect(spark, data_dir, "date")


def residual_effect(spark: SparkSession, data_dir: str, key: str = "genres",
                    earlier: tuple[str, ...] = ("movie", "user"), folds: tuple[str, ...] = ("train",)) -> DataFrame:
    """Generic effect step on the rows of ``folds``: per key value, the mean residual and the row count."""
    fitted = typed_models(spark, data_dir)
    out = fit_residual(
        fitted.folds.fold(*folds), key, fitted.model.mu, fitted.model.pairs(earlier), "rating", "effect"
    )
    return out.select(F.col(key).cast("string").alias("key_value"), "effect", "n")


def fit_effect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six effect tables as one long (term, key_value, effect) table."""
    fitted = typed_models(spark, data_dir)
    out = None
    for name in ("movie", "user", "genre", "year", "month", "date"):
        t = TERMS[name]
        part = fitted.model.tables[name].select(
            F.lit(name).alias("term"),
            F.col(t.key).cast("string").alias("key_value"),
            F.col(t.column).alias("effect"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with all six effects looked up."""
    fitted = typed_models(spark, data_dir)
    test = fitted.folds.test.select(
        "userId", "movieId", "rating", "timestamp", "genres", "timestamp_year",
        "timestamp_month", "timestamp_date",
    )
    out = fitted.model.attach(test, list(TERMS))
    return out.select(
        "userId", "movieId", "rating", "timestamp", "genres", "timestamp_date", *EFFECT_COLUMNS
    )


def predict_additive(spark: SparkSession, data_dir: str,
                     terms: tuple[str, ...] = ("movie", "user", "genre", "date"),
                     fold: str = "test") -> DataFrame:
    """Explained predictions: mu plus the chosen effects, each effect beside the prediction."""
    fitted = typed_models(spark, data_dir)
    rows = fitted.folds.fold(fold).select(
        "userId", "movieId", "rating", "timestamp", "genres", "timestamp_year",
        "timestamp_month", "timestamp_date",
    )
    scored = fitted.model.predict(rows, terms)
    for name, t in TERMS.items():
        if name not in terms:
            scored = scored.withColumn(t.column, F.lit(None).cast("double"))
    return scored.select(*rows.columns, *EFFECT_COLUMNS, "pred")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_scores(typed_models(spark, data_dir))


def _final(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_scores(typed_models(spark, data_dir))


def _model_row(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return _scores(spark, data_dir).filter(F.col("Model") == label).select(*SCORE_COLUMNS)


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.1: the constant mu scored on test."""
    return _model_row(spark, data_dir, "Model.1")


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.2: movie and member effects scored on test."""
    return _model_row(spark, data_dir, "Model.2")


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.3: movie, member and genre effects scored on test."""
    return _model_row(spark, data_dir, "Model.3")


def model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.4_1: entity effects plus the year effect scored on test."""
    return _model_row(spark, data_dir, "Model.4_1")


def model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.4_2: entity effects plus the year-month effect scored on test."""
    return _model_row(spark, data_dir, "Model.4_2")


def model_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model.4_3: entity effects plus the day effect scored on test."""
    return _model_row(spark, data_dir, "Model.4_3")


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day model, fitted without validation data, scored on validation."""
    return _final(spark, data_dir).select(*SCORE_COLUMNS)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six test results and the final validation result, by their reported RMSE."""
    return build_leaderboard(_scores(spark, data_dir), _final(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test result with the lowest reported RMSE."""
    return select_best(_scores(spark, data_dir))


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard with the best test model marked; writes predictions and results."""
    fitted = typed_models(spark, data_dir)
    return ranked_results(fitted)


def ranked_results(fitted: FittedModels) -> DataFrame:
    validation_predictions(fitted)
    return fitted.workspace.stage(
        "results", lambda: rank_results(test_scores(fitted), final_scores(fitted))
    )


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clamped prediction extremes of every leaderboard model."""
    both = _scores(spark, data_dir).unionByName(_final(spark, data_dir))
    return both.select(
        "Model",
        F.col("pred_min").alias("raw_min"),
        F.col("pred_max").alias("raw_max"),
        "clamped_min",
        "clamped_max",
    )


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre model's test predictions before and after clamping to [LOWER, UPPER]."""
    fitted = typed_models(spark, data_dir)
    terms = MODEL_LABELS["Model.3"].terms
    test = fitted.folds.test.select("userId", "movieId", "rating", "timestamp", "genres")
    scored = fitted.model.attach(test, terms).withColumn("pred_raw", fitted.model.prediction(terms))
    return scored.select(
        "userId", "movieId", "rating", "timestamp", "pred_raw",
        clamp(F.col("pred_raw"), LOWER, UPPER).alias("pred"),
    )


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained, clamped day-model predictions for every validation row (written)."""
    return validation_predictions(typed_models(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error and bias of the day model by year, single genre, member activity and movie popularity."""
    fitted = typed_models(spark, data_dir)
    return error_groups(validation_predictions(fitted), fitted.folds.train)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six unclamped validation predictions with the smallest row keys."""
    from ratecraft.operators.explore import preview

    fitted = typed_models(spark, data_dir)
    terms = FINAL_SPEC.terms
    rows = fitted.folds.validation.select("userId", "movieId", "rating", "timestamp", "genres",
                                          "timestamp_date")
    scored = fitted.model.predict(rows, terms).select(
        "userId", "movieId", "rating", "timestamp", "m_effect", "u_effect", "g_effect",
        "d_effect", "pred",
    )
    return preview(scored, rating_row_key())


def leak_free_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three time models with time effects fitted on train only."""
    fitted = fit_models(typed_folds(spark, data_dir), time_fold="train", prefix="train_")
    specs = [MODEL_LABELS[m] for m in ("Model.4_1", "Model.4_2", "Model.4_3")]
    return score_models(fitted.folds.test, fitted.model, specs).select(
        "Model", "Method", "rmse_raw", "rmse_clamped"
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the constant mu against the test ratings."""
    fitted = typed_models(spark, data_dir)
    return rmse_of(fitted.folds.test, "rating", fitted.model.mu)
