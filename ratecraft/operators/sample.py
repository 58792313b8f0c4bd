"""Repeatable stratified sampling without replacement.

The target is cut into bands at the distinct values among its 0, 25, 50, 75
and 100% quantiles (linear interpolation).  Bands are right-closed, the first
one also holds the minimum, and a constant target is one band.  From a band
of ``n`` rows the ``ceil(fraction * n)`` rows with the smallest
``md5("<seed>:<salt>:<row key>")`` (lowercase hex), then the smallest row key,
are flagged.  The choice depends only on row contents, never on partitioning
or file order, so reruns and retries flag the same rows.

How it runs at scale.  A window partitioned by band would put up to a third
of the data in each of at most four tasks, so the ranks are never computed
row by row:

1. Rows are counted per target value, and the quantiles come from these counts;
   the breaks are five numbers.  The target should be a scale with few distinct
   values (such as star ratings), as a stratification target is.
2. Rows are counted per (band, hash prefix).  Ordering by the prefix agrees
   with ordering by the full hash, so a running sum over this small table
   finds, per band, the one boundary prefix where the quota runs out.
   Every row in an earlier prefix is in, every row in a later one is out.
3. Only rows of the boundary prefixes are hashed in full, grouped by their content
   (partial aggregation folds repeated rows map-side) and ranked, which finds
   the boundary group of identical rows and how many of its copies are in.
4. One narrow pass flags every row, by its prefix or by comparison with the boundary
   group.  Where only some copies of that group are in, they are regenerated from
   its count with exactly that many flagged; copies are interchangeable, and generating
   them in chunks keeps even a group holding a third of the data spread
   over many tasks.

The prefixes come from the first digits of the hash.  Hashing takes most of the time, so
a table that is read often can keep these digits as a column (``hash_start``).

Only per-band summaries (at most four rows each) reach the driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)

# Hex digits of the hash that prefixes are taken from: 65,536 values, enough for about
# sqrt(n) rows a prefix up to four billion rows.
START_DIGITS = 4

# Copies of one boundary group generated per task.
COPY_CHUNK = 1 << 20


def hash_prefix_digits(n: int) -> int:
    """Hex digits of the bucket prefix: about sqrt(n) buckets, between 16 and 16**START_DIGITS.

    The count table then has about sqrt(n) rows per band and a boundary
    bucket holds about sqrt(n) rows, both small at any data size.
    """
    if n <= 1:
        return 1
    return max(1, min(START_DIGITS, math.ceil(math.log(n, 16) / 2)))


def row_hash(row_key: Column, seed: int, salt: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), row_key))


def hash_start(row_key: Column, seed: int, salt: str) -> Column:
    """The first ``START_DIGITS`` hex digits of a row's hash as an integer."""
    return F.conv(F.substring(row_hash(row_key, seed, salt), 1, START_DIGITS), 16, 10).cast("int")


def quantile_breaks(df: DataFrame, target: str) -> tuple[int, list[float]]:
    """(row count, sorted distinct quantile breaks).  Rejects a NULL or NaN target."""
    row = df.groupBy(target).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(~F.isnan(F.col(target)) & F.col(target).isNotNull(), F.col("_n"))), F.lit(0)).alias("valid"),
        F.percentile(F.col(target), list(QUANTILE_PROBS), F.col("_n")).alias("q"),
    ).first()
    n, valid = int(row["n"]), int(row["valid"])
    if valid != n:
        raise ValueError(f"stratified_sample: {n - valid} rows have a NULL or NaN {target}")
    if n == 0:
        return 0, []
    return n, sorted(set(float(x) for x in row["q"]))


def band_of(target: Column, breaks: list[float]) -> Column:
    """Band number from 1: right-closed intervals between breaks, the first closed below."""
    band = F.lit(1)
    for b in breaks[1:-1]:
        band = band + F.when(target > F.lit(b), 1).otherwise(0)
    return band


def _quota(n: Column, fraction: float) -> Column:
    # ceil(fraction * n) in exact decimal arithmetic, so 0.1 * 30 is 3, not 4.
    p = F.lit(Decimal(repr(float(fraction))))
    return F.ceil(n.cast("decimal(38,0)") * p).cast("long")


def _struct_literal(values: dict, schema) -> Column:
    fields = []
    for f in schema.fields:
        fields.append(F.lit(values[f.name]).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def stratified_sample(
    df: DataFrame,
    target: str,
    row_key: Column,
    fraction: float = 0.1,
    seed: int = 123,
    salt: str = "outer",
    flag: str = "is_holdout",
    start: str | None = None,
) -> DataFrame:
    """``df`` with a boolean ``flag`` column marking the sample.

    ``start`` names a column of ``df`` that holds ``hash_start`` for this seed and salt;
    it is not part of a row's content and is left out of the result.

    ``row_key`` is a text column identifying a row's content; rows with equal
    content are interchangeable.  ``df`` is scanned several times, so pass a
    materialised (written or checkpointed) DataFrame for large inputs.
    """
    cols = [c for c in df.columns if c != start]
    n, breaks = quantile_breaks(df, target)
    if n == 0:
        return df.select(*cols, F.lit(False).alias(flag))
    begin = F.col(start) if start else hash_start(row_key, seed, salt)
    keyed = df.select(
        *cols,
        band_of(F.col(target), breaks).alias("_band"),
        F.shiftright(begin, 4 * (START_DIGITS - hash_prefix_digits(n))).alias("_b"),
    )

    # 2. boundary prefix per band from prefix counts
    counts = keyed.groupBy("_band", "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_band = Window.partitionBy("_band")
    running = by_band.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns(
        {"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(by_band)}
    ).withColumn("_need", _quota(F.col("_n"), fraction))
    before = F.col("_cum") - F.col("_c")
    prefixes = {
        int(r["_band"]): (r["_b"], int(r["_r"]))
        for r in counts.filter((before < F.col("_need")) & (F.col("_cum") >= F.col("_need")))
        .select("_band", "_b", (F.col("_need") - before).alias("_r"))
        .collect()
    }
    if not prefixes:
        return df.select(*cols, F.lit(False).alias(flag))

    boundary_prefix = F.lit(None).cast("int")
    for band, (prefix, _) in prefixes.items():
        boundary_prefix = F.when(F.col("_band") == band, F.lit(prefix)).otherwise(boundary_prefix)
    in_boundary_prefix = F.col("_b") == boundary_prefix

    # 3. boundary group of identical rows inside each boundary prefix
    order = ["_h", "_rk", *cols]
    content = F.struct(row_hash(row_key, seed, salt).alias("_h"), row_key.alias("_rk"), *cols)
    groups = keyed.filter(in_boundary_prefix).select("_band", content.alias("_g")).groupBy("_band", "_g").agg(
        F.count(F.lit(1)).alias("_c")
    ).select("_band", "_g.*", "_c")
    remaining = F.lit(None).cast("long")
    for band, (_, r) in prefixes.items():
        remaining = F.when(F.col("_band") == band, F.lit(r)).otherwise(remaining)
    in_order = Window.partitionBy("_band").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    groups = groups.withColumns({"_cum": F.sum("_c").over(in_order), "_r": remaining})
    before = F.col("_cum") - F.col("_c")
    boundary_rows = (
        groups.filter((before < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
        .select("_band", F.struct(*order).alias("_g"), (F.col("_r") - before).alias("_k"),
                "_c")
        .collect()
    )
    group_schema = keyed.select(content.alias("_g")).schema["_g"].dataType

    # 4. flag every row; only rows of a boundary prefix are hashed in full
    is_group = F.lit(False)
    boundary = F.lit(None).cast(group_schema)
    takes = F.lit(None).cast("long")
    largest = 0
    for r in boundary_rows:
        here = F.col("_band") == int(r["_band"])
        boundary = F.when(here, _struct_literal(r["_g"].asDict(), group_schema)).otherwise(boundary)
        if r["_k"] == r["_c"]:
            continue
        same = here & in_boundary_prefix
        for c in cols:
            same = same & F.col(c).eqNullSafe(F.lit(r["_g"][c]).cast(group_schema[c].dataType))
        is_group = is_group | same
        takes = F.when(here, F.lit(int(r["_k"]))).otherwise(takes)
        largest = max(largest, int(r["_c"]))
    flagged = F.when(F.col("_b") < boundary_prefix, True).when(in_boundary_prefix, content <= boundary)
    flagged = F.coalesce(flagged, F.lit(False)).alias(flag)
    if not largest:
        return keyed.select(*cols, flagged)

    main = keyed.filter(~is_group).select(*cols, flagged)

    copies = (
        keyed.filter(is_group)
        .groupBy("_band", *cols)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_k", takes)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("long"),
                                 F.floor((F.col("_c") - 1) / F.lit(COPY_CHUNK)).cast("long"))),
        )
    )
    if largest > COPY_CHUNK:
        copies = copies.repartition(math.ceil(largest / COPY_CHUNK), "_band", "_chunk")
    lo = F.col("_chunk") * F.lit(COPY_CHUNK)
    hi = F.least(F.col("_c"), lo + F.lit(COPY_CHUNK)) - 1
    copies = copies.withColumn("_i", F.explode(F.sequence(lo, hi))).withColumn(
        flag, F.col("_i") < F.col("_k")
    )
    return main.unionByName(copies.select(*cols, flag))
