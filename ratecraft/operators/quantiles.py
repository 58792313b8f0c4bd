"""Exact quantiles with linear interpolation, at any number of rows and distinct values.

The order statistics are found by narrowing.  Every one starts between the least and
the greatest value of its column.  A round cuts that range into bins, counts the rows
of each bin, and goes on with the bin that holds the wanted rank, until one value is
left.  A round is one aggregate that all columns and ranks share, and its result has
at most ``BINS`` + 2 rows for each range, however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024


def exact_quantiles(df: DataFrame, ranges: Mapping[str, tuple[int, float, float]],
                    probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of the non-NULL values of each column, interpolated between order statistics.

    ``ranges`` gives each column's number of non-NULL values, its least and its greatest value.
    NaN counts as the greatest value; a column without values has None.
    """
    places = {c: [(n - 1) * p for p in probs] for c, (n, _, _) in ranges.items() if n}
    stats = order_statistics(df, {
        c: (ranges[c][1], ranges[c][2], {r for h in at for r in (math.floor(h), math.ceil(h))})
        for c, at in places.items()})

    def between(c: str, h: float) -> float:
        lo, hi = stats[c, math.floor(h)], stats[c, math.ceil(h)]
        return lo if lo == hi else lo + (h - math.floor(h)) * (hi - lo)

    return {c: [between(c, h) for h in places[c]] if c in places else [None for _ in probs] for c in ranges}


def order_statistics(df: DataFrame, sought: Mapping[str, tuple[float, float, set[int]]]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank, from each column's least and greatest value and the ranks sought."""
    found = {}
    # column, least and greatest value, and for each rank its place among the rows in between
    brackets = [(c, float(lo), float(hi), {k: k for k in ranks}) for c, (lo, hi, ranks) in sought.items()]
    while True:
        still_open = []
        for c, lo, hi, places in brackets:
            if lo == hi or math.isnan(lo):
                found.update({(c, k): lo for k in places})
            else:
                still_open.append((c, lo, hi, places))
        if not still_open:
            return found
        cells = F.array(*[_cell(i, F.col(c).cast("double"), lo, hi) for i, (c, lo, hi, _) in enumerate(still_open)])
        counts = (df.select(F.explode(cells).alias("cell")).where("cell is not null").select("cell.*")
                  .groupBy("bracket", "bin")
                  .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect())
        brackets, below = [], [0] * len(still_open)
        for row in sorted(counts, key=lambda r: (r.bracket, r.bin)):
            c, _, _, places = still_open[row.bracket]
            start = below[row.bracket]
            below[row.bracket] += row.n
            if inside := {k: at - start for k, at in places.items() if start <= at < start + row.n}:
                brackets.append((c, row.lo, row.hi, inside))


def _cell(bracket: int, value: Column, lo: float, hi: float) -> Column:
    """Bracket, bin and value of a row, or NULL outside; both ends have their own bins, so every round narrows."""
    share = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * BINS).cast("long")
    place = (F.when(value == F.lit(lo), 0).when(value == F.lit(hi), BINS + 1)
             .otherwise(F.least(F.greatest(share, F.lit(0)), F.lit(BINS - 1)) + 1))
    return F.when((value >= F.lit(lo)) & (value <= F.lit(hi)),
                  F.struct(F.lit(bracket).alias("bracket"), place.alias("bin"), value.alias("value")))
