"""Profiles of a rating table: structure, distinct keys, value counts, summaries, histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratecraft.operators import quantiles

QUARTILES = (0.25, 0.5, 0.75)

# Size of a distinct-count sketch, as a power of two.
SKETCH_BITS = 14


def one_row(df: DataFrame) -> DataFrame:
    """A single-row frame derived from ``df`` (a global aggregate over at most one row)."""
    return df.limit(1).groupBy().agg(F.count(F.lit(1)).alias("_one"))


def table_structure(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the table's row count."""
    n = df.count()
    rows = [
        F.struct(
            F.lit(i).cast("long").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return (
        one_row(df)
        .select(F.inline(F.array(*rows)))
        .withColumn("n_rows", F.lit(n).cast("long"))
    )


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of exact distinct counts; NULL counts as one value (``struct`` keeps it)."""
    return df.agg(*[F.count_distinct(F.struct(c)).alias(out) for out, c in columns.items()])


def approx_distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct counts from theta sketches, in one pass; NULL counts as one value.

    A sketch of ``SKETCH_BITS`` bits is exact until it is full, and within a few percent beyond that.
    """
    aggs = []
    for out, c in columns.items():
        has_null = F.when(F.count(F.lit(1)) > F.count(c), 1).otherwise(0)
        # sketches pass over empty strings, so every value gets a sign in front
        value = F.concat(F.lit("="), F.col(c).cast("string"))
        distinct = F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_BITS))
        aggs.append((F.coalesce(distinct, F.lit(0)) + has_null).cast("long").alias(out))
    return df.agg(*aggs)


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per distinct value; partial counts are combined map-side."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def value_counts_sorted(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Value counts with ``position`` 1 for the highest value (not the highest count)."""
    counts = value_counts(df, column, name)
    w = Window.orderBy(F.desc_nulls_last(column))
    return counts.select(F.row_number().over(w).cast("long").alias("position"), column, name)


def _numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: kind, n, nulls, and min / quartiles / mean / max for numbers.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 4 gives
    1.75, 2.5, 3.25).  One aggregate gives counts, extremes and means; the
    quartiles of all columns are then searched together by
    :mod:`ratecraft.operators.quantiles`, which holds no column in memory.
    """
    columns = list(columns or df.columns)
    numeric = [c for c in columns if _numeric(df, c)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"nl{i}"))
        if c in numeric:
            v = x.cast("double")
            aggs += [
                F.min(v).alias(f"mn{i}"),
                F.avg(v).alias(f"av{i}"),
                F.max(v).alias(f"mx{i}"),
            ]
    head = df.agg(*aggs).first()
    ranges = {
        c: (head["_n"] - head[f"nl{i}"], head[f"mn{i}"], head[f"mx{i}"])
        for i, c in enumerate(columns) if c in numeric
    }
    quart = quantiles.exact_quantiles(df, ranges, QUARTILES)
    rows = []
    for i, c in enumerate(columns):
        num = c in numeric
        stats = (
            [head[f"mn{i}"], *quart[c][:1], quart[c][1], head[f"av{i}"], quart[c][2], head[f"mx{i}"]]
            if num
            else [None] * 6
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("numeric" if num else "character").alias("kind"),
                F.lit(head["_n"]).cast("long").alias("n"),
                F.lit(head[f"nl{i}"]).cast("long").alias("nulls"),
                *[
                    F.lit(val).cast("double").alias(name)
                    for name, val in zip(("min", "q1", "median", "mean", "q3", "max"), stats)
                ],
            )
        )
    return one_row(df).select(F.inline(F.array(*rows)))


def approx_summary_stats(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Quartiles from ``percentile_approx`` (rank error at most n / accuracy); min, max, nulls exact."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.min(v).alias(f"mn{i}"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}"),
            F.max(v).alias(f"mx{i}"),
            F.count_if(F.col(c).isNull()).alias(f"nl{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"mn{i}").alias("min"),
            F.get(F.col(f"q{i}"), 0).alias("q1"),
            F.get(F.col(f"q{i}"), 1).alias("median"),
            F.get(F.col(f"q{i}"), 2).alias("q3"),
            F.col(f"mx{i}").alias("max"),
            F.col(f"nl{i}").cast("long").alias("nulls"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def preview(df: DataFrame, order: Column, n: int = 6) -> DataFrame:
    """The ``n`` rows smallest by ``order`` with positions 1..n (a distributed top-k)."""
    top = df.withColumn("_o", order).orderBy("_o").limit(n)
    w = Window.orderBy("_o")
    return top.select(F.row_number().over(w).cast("long").alias("position"), *df.columns)


# Histogram bins are right-closed and centred on multiples of the width; this
# tolerance (in bin widths) keeps values on a boundary in the lower bin
# despite rounding in the division.
BIN_TOLERANCE = 1e-8


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins spanning the non-NULL values, empty bins kept.

    Width ``w = (max - min) / (bins - 1)``; bin ``j`` covers
    ``((j - 0.5) w, (j + 0.5) w]``.  Bins are numbered from 0 at the bin
    holding the minimum; ``center`` is ``j * w``.  One bin when max = min.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return vals.limit(0).select(
            F.lit(0).cast("long").alias("bin"), F.lit(0.0).alias("center"),
            F.lit(0).cast("long").alias("count"),
        )
    if hi == lo:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).cast("long").alias("bin"), F.lit(float(lo)).alias("center"), "count"
        )
    w = (hi - lo) / (bins - 1)
    first = math.ceil(lo / w - 0.5 - BIN_TOLERANCE)
    last = math.ceil(hi / w - 0.5 - BIN_TOLERANCE)
    absolute = F.ceil(F.col("_v") / F.lit(w) - F.lit(0.5 + BIN_TOLERANCE)).cast("long")
    counts = vals.groupBy((absolute - F.lit(first)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    frame = one_row(vals).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last - first).cast("long"))).alias("bin")
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            ((F.col("bin") + F.lit(first)) * F.lit(w)).alias("center"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )
