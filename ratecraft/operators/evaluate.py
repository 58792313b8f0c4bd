"""Model evaluation: RMSE, prediction ranges and the leaderboard.

All models scored on one fold share a single pass: the fold is joined once
with every effect table any model needs, and one aggregate computes the raw
and clamped error sums and the prediction extremes of every model.  The
per-model rows are then unpacked from that one aggregate row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.numeric import clamp, nan_to_null
from ratecraft.operators.effects import TERMS, AdditiveModel


@dataclass(frozen=True)
class ModelSpec:
    model: str
    method: str
    terms: tuple[str, ...]
    clamped: bool = True


# Labels of the six compared models and of the final validation result.
MODEL_SPECS = (
    ModelSpec("Model.1", "Average rating model", (), clamped=False),
    ModelSpec("Model.2", "Movie & User Effect Model", ("movie", "user")),
    ModelSpec("Model.3", "Movie & User & Genre Effect Model", ("movie", "user", "genre")),
    ModelSpec("Model.4_1", "year Effect Model", ("movie", "user", "genre", "year")),
    ModelSpec("Model.4_2", "month Effect Model", ("movie", "user", "genre", "month")),
    ModelSpec("Model.4_3", "date Effect Model", ("movie", "user", "genre", "date")),
)
FINAL_SPEC = ModelSpec("*final RMSE", "Model.4_3 date Effect Model", ("movie", "user", "genre", "date"))

LOWER = 0.0
UPPER = 5.0

SCORE_SCHEMA_COLUMNS = (
    "Model", "Method", "rmse_raw", "rmse_clamped", "pred_min", "pred_max",
    "clamped_min", "clamped_max",
)


def rmse_column(label: Column, prediction: Column) -> Column:
    """Aggregate: sqrt(mean((label - prediction)^2)) over all rows, dividing by n.

    NULL when any label or prediction is NULL or NaN, or there are no rows.
    """
    diff = nan_to_null(label) - nan_to_null(prediction)
    n = F.count(F.lit(1))
    return F.when((F.count(diff) == n) & (n > 0), F.sqrt(F.sum(diff * diff) / n))


def rmse(df: DataFrame, label: str = "rating", prediction: str | float = "pred") -> DataFrame:
    """One row: ``rmse`` and ``n``.  ``prediction`` is a column name or a constant."""
    p = F.col(prediction) if isinstance(prediction, str) else F.lit(prediction).cast("double")
    return df.agg(rmse_column(F.col(label), p).alias("rmse"), F.count(F.lit(1)).alias("n"))


def score_models(
    df: DataFrame,
    model: AdditiveModel,
    specs: Sequence[ModelSpec],
    label: str = "rating",
    lo: float = LOWER,
    hi: float = UPPER,
) -> DataFrame:
    """One row per spec: raw and clamped RMSE and prediction extremes, in one pass.

    Effects that ``df`` holds already are not looked up again.
    """
    needed: list[str] = []
    for s in specs:
        for t in s.terms:
            if t not in needed and TERMS[t].column not in df.columns:
                needed.append(t)
    scored = model.attach(df, needed)
    aggs = []
    for i, s in enumerate(specs):
        raw = model.prediction(s.terms)
        cl = clamp(raw, lo, hi) if s.clamped else raw
        aggs += [
            rmse_column(F.col(label), raw).alias(f"r{i}"),
            rmse_column(F.col(label), cl).alias(f"c{i}"),
            F.min(raw).alias(f"mn{i}"),
            F.max(raw).alias(f"mx{i}"),
            F.min(cl).alias(f"cmn{i}"),
            F.max(cl).alias(f"cmx{i}"),
        ]
    one = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(s.model).alias("Model"),
            F.lit(s.method).alias("Method"),
            F.col(f"r{i}").alias("rmse_raw"),
            F.col(f"c{i}").alias("rmse_clamped"),
            F.col(f"mn{i}").alias("pred_min"),
            F.col(f"mx{i}").alias("pred_max"),
            F.col(f"cmn{i}").alias("clamped_min"),
            F.col(f"cmx{i}").alias("clamped_max"),
        )
        for i, s in enumerate(specs)
    ]
    return one.select(F.inline(F.array(*rows)))


def leaderboard(test_scores: DataFrame, final_scores: DataFrame) -> DataFrame:
    """Model, Method and the reported RMSE (clamped; raw for unclamped models)."""
    return test_scores.unionByName(final_scores).select(
        "Model", "Method", F.col("rmse_clamped").alias("RMSE")
    )


def select_best(test_scores: DataFrame) -> DataFrame:
    """The lowest reported RMSE; NULLs last, ties to the smallest Model text."""
    return (
        test_scores.select("Model", "Method", F.col("rmse_clamped").alias("RMSE"))
        .orderBy(F.asc_nulls_last("RMSE"), F.asc("Model"))
        .limit(1)
    )


def rank_results(test_scores: DataFrame, final_scores: DataFrame) -> DataFrame:
    """The leaderboard with ``best`` true on exactly one test row."""
    order = Window.orderBy(F.asc_nulls_last("RMSE"), F.asc("Model"))
    tests = test_scores.select("Model", "Method", F.col("rmse_clamped").alias("RMSE")).withColumn(
        "best", F.row_number().over(order) == 1
    )
    final = final_scores.select(
        "Model", "Method", F.col("rmse_clamped").alias("RMSE"), F.lit(False).alias("best")
    )
    return tests.unionByName(final)
