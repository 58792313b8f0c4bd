"""Numeric helpers: NULL-strict means, clamping and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def strict_mean(c: Column) -> Column:
    """Mean that is NULL when any input is NULL (or there are no rows).

    Spark's ``avg`` skips NULLs, which would silently average only part of a
    group.  Both parts are ordinary partial aggregates, so map-side combine
    still applies.
    """
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def clamp(c: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Values above ``hi`` become ``hi``, below ``lo`` become ``lo``; NULL stays NULL."""
    return F.when(c > F.lit(hi), F.lit(hi)).when(c < F.lit(lo), F.lit(lo)).otherwise(c)
