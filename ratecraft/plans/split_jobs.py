"""Jobs over the typed rating log: validation, enrichment and the fold split.

Every job takes ``(spark, data_dir)``, reads the ``ratings`` and ``movies``
tables of that folder and returns a DataFrame.  Split jobs read the written
split stages, so they agree with each other and with ``prepare_folds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.enrich import ENRICHED_COLUMNS, enrich_ratings, time_buckets as add_time_keys
from ratecraft.operators.validate import valid_ratings
from ratecraft.plans.context import typed_folds, typed_quarantine
from ratecraft.plans.folds import FOLD_COLUMNS, FoldSet
from ratecraft.sources.tables import read_table

COLD = ("cold_movie", "cold_user", "cold_day")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movieId", "title", "genres")


def _outer_enriched(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    outer = typed_folds(spark, data_dir).outer
    return enrich_ratings(outer, _movies(spark, data_dir), keep=list(keep))


def prepare_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, enriched rating rows, each in exactly one of train, test and validation."""
    return typed_folds(spark, data_dir).folds.select(*FOLD_COLUMNS)


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that fail validation, with the first failed rule."""
    return typed_quarantine(spark, data_dir)


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its UTC year, year-month and day keys."""
    return add_time_keys(read_table(spark, data_dir, "ratings"))


def enrich_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with catalogue title, genres and calendar keys."""
    return enrich_ratings(read_table(spark, data_dir, "ratings"), _movies(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched rows flagged as outer holdout candidates by the stratified sample."""
    df = _outer_enriched(spark, data_dir, "side")
    return df.select(*ENRICHED_COLUMNS, (F.col("side") == "holdout").alias("is_holdout"))


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched rows with side holdout (sampled candidates) or rest."""
    return _outer_enriched(spark, data_dir, "side").select(*ENRICHED_COLUMNS, "side")


def warm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose movie, member and day all occur on the rest side."""
    df = _outer_enriched(spark, data_dir, "fold")
    return df.filter(F.col("fold") == "validation").select(*ENRICHED_COLUMNS)


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates rejected by the warm test, with the keys that made them cold."""
    df = _outer_enriched(spark, data_dir, "side", "fold", *COLD)
    return df.filter((F.col("side") == "holdout") & (F.col("fold") == "edx")).select(
        *ENRICHED_COLUMNS, *COLD
    )


def return_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edx fold: rest rows plus returned cold candidates, with their origin."""
    df = _outer_enriched(spark, data_dir, "side", "fold")
    origin = F.when(F.col("side") == "rest", F.lit("rest")).otherwise(F.lit("returned"))
    return df.filter(F.col("fold") == "edx").select(*ENRICHED_COLUMNS, origin.alias("origin"))


def warm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched rows split into edx and validation."""
    return _outer_enriched(spark, data_dir, "fold").select(*ENRICHED_COLUMNS, "fold")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edx rows split again into train and test."""
    inner = typed_folds(spark, data_dir).inner
    return enrich_ratings(inner, _movies(spark, data_dir), keep=["fold"]).select(
        *ENRICHED_COLUMNS, "fold"
    )


def split_accounting(split: DataFrame, name: str, holdout_fold: str, rest_fold: str) -> DataFrame:
    """Candidates, returned, cold per key, kept and training rows of one split stage."""
    holdout = F.col("side") == "holdout"
    returned = holdout & (F.col("fold") == rest_fold)
    measures = {
        "candidates": holdout,
        "returned": returned,
        "cold_movie": returned & F.col("cold_movie"),
        "cold_user": returned & F.col("cold_user"),
        "cold_day": returned & F.col("cold_day"),
        "kept": holdout & (F.col("fold") == holdout_fold),
        "training": F.col("fold") == rest_fold,
    }
    one = split.agg(*[F.count_if(c).alias(m) for m, c in measures.items()])
    rows = [
        F.struct(F.lit(name).alias("split"), F.lit(m).alias("measure"),
                 F.col(m).cast("long").alias("value"))
        for m in measures
    ]
    return one.select(F.inline(F.array(*rows)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting of the outer and inner splits."""
    fs = typed_folds(spark, data_dir)
    return split_accounting(fs.outer, "outer", "validation", "edx").unionByName(
        split_accounting(fs.inner, "inner", "test", "train")
    )


def fold_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: rows and distinct movies, members and days (NULL counts as one value).

    A manifest of a split run, for comparing runs over time or across
    inputs.  One aggregate over the folds table: Spark expands each row once
    per distinct column and combines the (fold, key) pairs map-side, so a hot
    movie or member adds one pair per fold to the shuffle, not its rows.
    """
    fs = typed_folds(spark, data_dir)
    return fs.folds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("movieId")).alias("n_movies"),
        F.count_distinct(F.struct("userId")).alias("n_users"),
        F.count_distinct(F.struct("timestamp_date")).alias("n_days"),
    )


RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def _cold_counts(folds: DataFrame, key: str, name: str) -> DataFrame:
    """validation and test rows whose ``key`` is absent from edx and from train.

    One aggregate per key over the folds table: which folds hold the key and
    how many validation and test rows carry it (NULL keys form one group, as
    in the warm test).  Partial aggregation folds a hot key map-side.
    """
    fold = F.col("fold")
    per_key = folds.groupBy(key).agg(
        F.max((fold == "train").cast("int")).alias("_train"),
        F.max((fold == "test").cast("int")).alias("_test"),
        F.count_if(fold == "validation").alias("_n_validation"),
        F.count_if(fold == "test").alias("_n_test"),
    )
    totals = per_key.agg(
        F.sum(F.when(F.col("_train") + F.col("_test") == 0, F.col("_n_validation"))).alias("v"),
        F.sum(F.when(F.col("_train") == 0, F.col("_n_test"))).alias("t"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(f"validation_cold_{name}").alias("check"),
                         F.coalesce("v", F.lit(0)).cast("long").alias("value")),
                F.struct(F.lit(f"test_cold_{name}").alias("check"),
                         F.coalesce("t", F.lit(0)).cast("long").alias("value")),
            )
        )
    )


def fold_checks(folds: FoldSet, valid: DataFrame) -> DataFrame:
    """Offending-row counts for each fold law; all are 0 for correct folds.

    Warm laws take one aggregate per key over the folds table (validation
    rows need the key in edx, test rows in train); the multiset law sums
    +1 per input row and -1 per fold row for each distinct row in one
    aggregate, so a nonzero sum counts lost or extra copies.
    """
    parts = [
        _cold_counts(folds.folds, key, name)
        for key, name in (("movieId", "movie"), ("userId", "user"), ("timestamp_date", "day"))
    ]
    # +1 per input row, -1 per fold row: one grouped sum per distinct row
    # (combined map-side) gives how many copies were lost or added
    signed = valid.select(*RATING_COLUMNS, F.lit(1).alias("_d")).unionByName(
        folds.folds.select(*RATING_COLUMNS, F.lit(-1).alias("_d"))
    )
    both = signed.groupBy(*RATING_COLUMNS).agg(F.sum("_d").alias("_d"))
    diff = both.agg(
        F.sum(F.greatest(F.col("_d"), F.lit(0))).alias("rows_lost"),
        F.sum(F.greatest(-F.col("_d"), F.lit(0))).alias("rows_extra"),
    )
    parts.append(
        diff.select(
            F.inline(
                F.array(
                    F.struct(F.lit("rows_lost").alias("check"),
                             F.coalesce("rows_lost", F.lit(0)).cast("long").alias("value")),
                    F.struct(F.lit("rows_extra").alias("check"),
                             F.coalesce("rows_extra", F.lit(0)).cast("long").alias("value")),
                )
            )
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class FoldIntegrityError(RuntimeError):
    pass


def fold_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking each fold law; raises when any count is not 0."""
    fs = typed_folds(spark, data_dir)
    checks = fs.workspace.stage(
        "integrity",
        lambda: fold_checks(fs, valid_ratings(read_table(spark, data_dir, "ratings"))),
    )
    bad = [(r["check"], r["value"]) for r in checks.collect() if r["value"] != 0]
    if bad:
        raise FoldIntegrityError(f"fold laws broken: {bad}")
    return checks
