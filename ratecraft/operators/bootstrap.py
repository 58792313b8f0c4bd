"""How certain an error is: intervals from resampling the scored rows.

Drawing every row anew for every resample would take rows times resamples.  Rows are
therefore dealt into groups by a hash first, and a resample draws groups: as the hash
is random, the spread of the mean error is the same.  A group's weights follow from its
number, so reruns and other partitionings give the same resamples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 20_000
RESAMPLES = 1000


def resampled_errors(rows: DataFrame, squared: Sequence[Column], row_key: Column, resamples: int = RESAMPLES,
                     groups: int = GROUPS) -> DataFrame:
    """``resample, errors``: the root mean squared error of each column of squared errors in every resample."""
    number = F.pmod(F.xxhash64(row_key, F.lit("resample")), F.lit(groups)).alias("group")
    summed = rows.groupBy(number).agg(
        F.array(F.count(F.lit(1)).cast("double"), *[F.sum(c) for c in squared]).alias("sums"))

    width = len(squared) + 1

    def drawn(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((resamples, width))
        for batch in batches:
            for group, sums in zip(batch.group.tolist(), batch.sums, strict=True):
                total += np.random.default_rng(group).poisson(1.0, resamples)[:, None] * np.asarray(sums)
        yield pd.DataFrame({"resample": np.arange(resamples), "sums": list(total)})

    parts = summed.mapInPandas(drawn, "resample long, sums array<double>")
    total = parts.groupBy("resample").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
    return total.select("resample", F.array(*[F.sqrt(F.col(f"s{i + 1}") / F.col("s0")) for i in range(len(squared))]).alias("errors"))
