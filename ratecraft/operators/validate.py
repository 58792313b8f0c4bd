"""Validation of typed rating rows and the quarantine of the rows that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.calendar import day_key
from ratecraft.functions.numeric import nan_to_null
from ratecraft.functions.rules import rating_reason

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def with_rating_reason(ratings: DataFrame, check_user: bool = False) -> DataFrame:
    """The four rating columns (NaN ratings as NULL) and the first failed rule."""
    reason = rating_reason(
        F.col("userId"), F.col("movieId"), F.col("rating"), F.col("timestamp"), check_user
    )
    return ratings.select(
        "userId", "movieId", nan_to_null(F.col("rating")).alias("rating"), "timestamp",
        reason.alias("reason"),
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that pass every rule, repeats kept."""
    return (
        with_rating_reason(ratings, check_user=True)
        .filter(F.col("reason").isNull())
        .select(*RATING_COLUMNS)
    )


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rows that fail a rule, with the first failed rule as ``reason``."""
    return with_rating_reason(ratings, check_user=True).filter(F.col("reason").isNotNull())


def checked_ratings(ratings: DataFrame) -> DataFrame:
    """Every row once with its first failed rule (NULL when valid) and, for valid
    rows, the UTC day key: valid facts and quarantine from one scan of the log."""
    return with_rating_reason(ratings, check_user=True).withColumn(
        "timestamp_date",
        F.when(F.col("reason").isNull(), day_key(F.col("timestamp"))),
    )
