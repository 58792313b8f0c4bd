"""Enrichment of rating facts with catalogue columns and UTC calendar keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.calendar import calendar_keys
from ratecraft.functions.numeric import nan_to_null

ENRICHED_COLUMNS = (
    "userId", "movieId", "rating", "timestamp", "title", "genres",
    "timestamp_year", "timestamp_month", "timestamp_date",
)


def time_buckets(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``<ts>_year`` (yyyy), ``<ts>_month`` (yyyyMM) and ``<ts>_date`` (yyyyMMdd) in UTC."""
    return df.withColumns(calendar_keys(F.col(ts), prefix=ts))


def enrich_ratings(
    ratings: DataFrame, movies: DataFrame, key: str = "movieId", keep: Sequence[str] = ()
) -> DataFrame:
    """Every rating with its catalogue title and genres and its calendar keys.

    A left join keeps ratings of uncatalogued movies (NULL title and genres)
    and drops movies nobody rated.  The catalogue is assumed to hold each id
    once.  Spark broadcasts it when its size is under the broadcast threshold
    and otherwise shuffles both sides; adaptive execution splits the
    partition of a very popular movie.  ``keep`` names extra columns of
    ``ratings`` carried to the output after the enriched ones.
    """
    facts = ratings.select(
        "userId", key, nan_to_null(F.col("rating")).alias("rating"), "timestamp", *keep
    )
    catalogue = movies.select(key, "title", "genres")
    joined = facts.join(catalogue, on=key, how="left")
    return time_buckets(joined).select(*ENRICHED_COLUMNS, *keep)
