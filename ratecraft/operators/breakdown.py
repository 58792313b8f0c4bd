"""Where a model errs: its error and bias in groups of the scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.parsing import strip_ws
from ratecraft.operators.evaluate import rmse_column

NO_GENRES = "(no genres listed)"


def single_genres(genres: Column) -> Column:
    """The different genres between the bars, trimmed and in lower case."""
    pieces = F.transform(F.split(genres, r"\|"), lambda g: F.lower(strip_ws(g)))
    found = F.array_distinct(F.filter(pieces, lambda g: g != ""))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(NO_GENRES)))


def power_of_ten(n: Column) -> Column:
    """The largest power of ten not above ``n``, as text."""
    return F.rpad(F.lit("1"), F.length(n.cast("string")), "0")


def error_groups(scored: DataFrame, train: DataFrame) -> DataFrame:
    """``dimension, group_name, n, rmse, bias`` of the predictions ``pred``.

    Groups are all rows, years, single genres (a row counts in each of its own), and how
    many ``train`` rows the row's member and movie have.
    """
    for name, key in (("member", "userId"), ("movie", "movieId")):
        scored = scored.join(train.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left")
    one = lambda name, group: F.struct(F.lit(name).alias("dimension"), group.alias("group_name"))
    groups = F.concat(
        F.array(one("all", F.lit("all")), one("year", F.col("timestamp_year")),
                *[one(c, power_of_ten(F.coalesce(c, F.lit(0)))) for c in ("member", "movie")]),
        F.transform(single_genres(F.col("genres")), lambda g: one("genre", g)))
    return scored.select("rating", "pred", F.inline(groups)).groupBy("dimension", "group_name").agg(
        F.count(F.lit(1)).alias("n"), rmse_column(F.col("rating"), F.col("pred")).alias("rmse"),
        F.avg(F.col("pred") - F.col("rating")).alias("bias"))
