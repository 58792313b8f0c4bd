"""From raw documents to token ids: a pipeline of five stages.

Toxic documents go, passages of lines that repeat across documents are cut, one
document of each group of near-duplicates stays, benchmark passages are cut, and
what is left is encoded.  Each stage is written to the cluster's shared checkpoint
folder and read again, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import decontaminate, jobs, line_dedup, near_dedup, sentencepiece_codec, toxicity
from ratecraft.llm.labelled import id_bucket
from ratecraft.plans.workspace import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not score as toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"), id_bucket(F.col("doc_id"), 5) != 0)
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the three-line passages that an earlier one holds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = line_dedup.dedupe_lines(docs, carried=others)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate class; repeated rows count once."""
    copies = near_dedup.near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return (docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.md5("text"))
            .dropDuplicates(["doc_id", "_text"]).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages they share with the benchmark."""
    cut = decontaminate.remove_passages(docs, jobs.table(spark, sf_dir, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, exact``: the token ids, and whether they decode to the same text."""
    made = sentencepiece_codec.encode_decode(spark, F.col("text"), jobs.tokenizer_file())
    return docs.select("doc_id", "text", made.alias("made")).select(
        "doc_id", "made.n_tokens", "made.ids", (F.col("made.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result of the last one."""
    folder = f"{checkpoint_root(spark)}/ratecraft-llm/pipeline-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
