"""Train, test and validation folds from a rating log and its catalogue.

The plan, stage by stage (each stage is written once, see ``Workspace``):

``checked``     typed log only: every row once with its failed rule (NULL
                when valid) and the UTC day, so the facts and the
                quarantine come from one scan of the log.
``classified_lines``  export lines only: every line with its parse and
                validation result; valid facts and the quarantine are read
                from it directly.
                Both hold the start of each valid row's hash for either split, so
                that rows are hashed once.
``outer_flags`` valid rating facts (four columns and the UTC day) with the
                stratified sample, salt ``outer``, flagged.  Splitting runs on
                these narrow rows; the catalogue is not needed to decide a fold.
``outer_candidates``  the flagged rows after the warm test.  With the rows
                that are not flagged they are the split into edx and validation.
``inner_flags``, ``inner_candidates``  edx split again with salt ``inner``
                (bands recomputed on edx) into train and test.
``folds``       all rows with title, genres and calendar keys, partitioned
                by ``fold`` so later jobs read one fold by partition pruning.

The fold of a row depends only on its content, never on file names, line
numbers or input order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.calendar import day_key
from ratecraft.operators.enrich import ENRICHED_COLUMNS, enrich_ratings
from ratecraft.operators.sample import hash_start
from ratecraft.operators.split import WARM_KEYS, rating_row_key, warm_split
from ratecraft.plans.workspace import Workspace

SEED = 123
FRACTION = 0.1
OUTER_SALT = "outer"
INNER_SALT = "inner"

FACT_COLUMNS = ("userId", "movieId", "rating", "timestamp", "timestamp_date")
#: The starts of a row's hashes, by the salt of the split that they are for.
STARTS = {salt: f"{salt}_start" for salt in (OUTER_SALT, INNER_SALT)}
FOLD_COLUMNS = (*ENRICHED_COLUMNS, "fold")


@dataclass
class FoldSet:
    """The written folds of one run and the split stages behind them."""

    workspace: Workspace
    folds: DataFrame
    outer: DataFrame
    inner: DataFrame

    def fold(self, *names: str) -> DataFrame:
        return self.folds.filter(F.col("fold").isin(*names))

    @property
    def train(self) -> DataFrame:
        return self.fold("train")

    @property
    def test(self) -> DataFrame:
        return self.fold("test")

    @property
    def validation(self) -> DataFrame:
        return self.fold("validation")

    @property
    def edx(self) -> DataFrame:
        return self.fold("train", "test")


def narrow_facts(valid: DataFrame) -> DataFrame:
    """The columns the split needs: the four rating fields, the UTC day and the hash starts."""
    return valid.select(
        "userId", "movieId", "rating", "timestamp", day_key(F.col("timestamp")).alias("timestamp_date"),
        *STARTS.values(),
    )


def with_hash_starts(checked: DataFrame) -> DataFrame:
    """Rating rows with a ``reason``, and for valid ones the start of their hash for either split."""
    keyed = checked.withColumn("_key", F.when(F.col("reason").isNull(), rating_row_key()))
    return keyed.withColumns({
        column: hash_start(F.col("_key"), SEED, salt) for salt, column in STARTS.items()
    }).drop("_key")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    Large inputs come in many files and are left alone; a table stored as
    one small file would otherwise run every later pass in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def outer_split(facts: DataFrame, materialise=lambda name, build: build()) -> DataFrame:
    return warm_split(
        facts, rating_row_key(), "rating", WARM_KEYS, FRACTION, SEED, OUTER_SALT,
        holdout_fold="validation", rest_fold="edx", materialise=materialise, start=STARTS[OUTER_SALT],
    )


def inner_split(edx: DataFrame, materialise=lambda name, build: build()) -> DataFrame:
    return warm_split(
        edx, rating_row_key(), "rating", WARM_KEYS, FRACTION, SEED, INNER_SALT,
        holdout_fold="test", rest_fold="train", materialise=materialise, start=STARTS[INNER_SALT],
    )


def build_folds(
    ws: Workspace,
    catalogue: Callable[[], DataFrame],
    facts: DataFrame,
) -> FoldSet:
    """Run (or resume) the split stages and the enriched folds table.

    ``facts`` are the valid rating rows with their hash starts, read from a written stage.
    ``catalogue`` gives one row per movieId with title and genres.
    """
    facts = facts.select(*FACT_COLUMNS, *STARTS.values())

    def keep(prefix):
        return lambda name, build: ws.stage(f"{prefix}_{name}", build)

    outer = outer_split(facts, keep("outer"))
    inner = inner_split(outer.filter(F.col("fold") == "edx").select(*FACT_COLUMNS, STARTS[INNER_SALT]), keep("inner"))

    def enriched():
        cols = ["userId", "movieId", "rating", "timestamp", "fold"]
        rows = inner.select(*cols).unionByName(
            outer.filter(F.col("fold") == "validation").select(*cols)
        )
        return enrich_ratings(rows, catalogue(), keep=["fold"])

    folds = ws.stage("folds", enriched, partition_by=["fold"])
    return FoldSet(ws, folds.select(*FOLD_COLUMNS), outer, inner)


__all__ = [
    "FoldSet",
    "build_folds",
    "enrich_ratings",
    "inner_split",
    "narrow_facts",
    "outer_split",
    "with_hash_starts",
]
