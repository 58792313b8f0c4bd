"""Data-quality reports on a rating log and its catalogue.

Each report aggregates before it joins: the log is first reduced by a
partial aggregate (per movie, or per movie and member), so a movie holding a
third of the rows never reaches one task, and only the reduced rows meet the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice (NULL equals NULL, NaN equals NaN)."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def orphan_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies with no catalogue row, with rating and member counts."""
    pairs = valid.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("_c"))
    per_movie = pairs.groupBy("movieId").agg(
        F.sum("_c").cast("long").alias("n_ratings"), F.count(F.lit(1)).alias("n_users")
    )
    return per_movie.join(movies.select("movieId"), "movieId", "left_anti")


def unrated_movies(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue rows whose movieId occurs in no valid rating."""
    rated = valid.select("movieId").distinct()
    return movies.select("movieId", "title", "genres").join(rated, "movieId", "left_anti")
