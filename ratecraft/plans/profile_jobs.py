"""Profiling and data-quality jobs over the typed rating log and its edx fold.

Every job takes ``(spark, data_dir)``.  edx is the train and test folds
together, read from the written folds table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import explore, quality
from ratecraft.operators.effects import TERMS
from ratecraft.operators.enrich import ENRICHED_COLUMNS
from ratecraft.operators.split import rating_row_key
from ratecraft.operators.validate import valid_ratings
from ratecraft.plans.context import typed_folds, typed_models
from ratecraft.sources.tables import read_table

NUMERIC = ("userId", "movieId", "rating", "timestamp")
KEY_COUNTS = {"n_movies": "movieId", "n_users": "userId", "n_genres": "genres"}


def _edx(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_folds(spark, data_dir).edx.select(*ENRICHED_COLUMNS)


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each edx column, with the edx row count."""
    return explore.table_structure(_edx(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six edx rows with the smallest row keys, at positions 1 to 6."""
    return explore.preview(_edx(spark, data_dir), rating_row_key())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct movies, members and genre strings of edx (NULL counts once)."""
    return explore.distinct_counts(_edx(spark, data_dir), KEY_COUNTS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the same distinct counts, exact when small."""
    return explore.approx_distinct_counts(_edx(spark, data_dir), KEY_COUNTS)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of edx per rating value."""
    return explore.value_counts(_edx(spark, data_dir), "rating")


def rating_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating value counts of edx ranked from the highest rating value down."""
    return explore.value_counts_sorted(_edx(spark, data_dir), "rating")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of edx."""
    return explore.summary_stats(_edx(spark, data_dir))


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric edx columns; extremes and NULL counts exact."""
    return explore.approx_summary_stats(_edx(spark, data_dir), NUMERIC)


def profile_edx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct keys, rating counts and numeric summaries as (stat, subject, value)."""
    return profile(_edx(spark, data_dir))


def profile(edx: DataFrame) -> DataFrame:
    """Long profile table of an enriched rating table."""
    rows = edx.agg(
        F.lit("rows").alias("stat"), F.lit("all").alias("subject"),
        F.count(F.lit(1)).cast("double").alias("value"),
    )
    distinct = explore.distinct_counts(edx, {c: c for c in ("movieId", "userId", "genres")})
    distinct = distinct.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("distinct").alias("stat"), F.lit(c).alias("subject"),
                             F.col(c).cast("double").alias("value"))
                    for c in ("movieId", "userId", "genres")
                ]
            )
        )
    )
    counts = explore.value_counts(edx, "rating").select(
        F.lit("count").alias("stat"),
        F.format_string("%.1f", F.col("rating")).alias("subject"),
        F.col("count").cast("double").alias("value"),
    )
    stats = explore.summary_stats(edx, NUMERIC)
    names = ("min", "q1", "median", "mean", "q3", "max", "nulls")
    numeric = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stat"), F.col("column_name").alias("subject"),
                             F.col(s).cast("double").alias("value"))
                    for s in names
                ]
            )
        )
    )
    return rows.unionByName(distinct).unionByName(counts).unionByName(numeric)


def effect_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Movie, member and genre effects in equal-width bins, one count per key."""
    return effect_histograms(typed_models(spark, data_dir), bins)


def effect_histograms(fitted, bins: int = 30) -> DataFrame:
    out = None
    for name in ("movie", "user", "genre"):
        h = explore.histogram(fitted.model.tables[name], TERMS[name].column, bins)
        part = h.select(F.lit(name).alias("term"), "bin", "center", "count")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows of the rating log with their number of copies."""
    return quality.duplicate_ratings(read_table(spark, data_dir, "ratings"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies with no catalogue row, with rating and member counts."""
    return quality.orphan_ratings(
        valid_ratings(read_table(spark, data_dir, "ratings")), read_table(spark, data_dir, "movies")
    )


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued movies that no valid rating refers to."""
    return quality.unrated_movies(
        valid_ratings(read_table(spark, data_dir, "ratings")), read_table(spark, data_dir, "movies")
    )
