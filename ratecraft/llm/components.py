"""What several operators need: bounded batches, written results and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.plans.workspace import checkpoint_root


#: Texts handed to Python at a time.
BATCH_ROWS = 1000


def short_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_ROWS`` rows to Python at a time; a smaller setting stays.

    Texts are long beside numbers: Spark's usual 10,000 of them fill hundreds of
    megabytes in the JVM and again in the Python worker, which both keep.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its least node.

    Alternates two rewritings until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its least neighbour.  Both are
    a minimum per node and a join, so a node with very many links is only a
    skewed join key, and chains shorten by half each time.
    """

    def linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select("b", "least").union(least).toDF("a", "b")
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    # links point from the larger node to the smaller
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = saved(linked_to_least(linked_to_least(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
