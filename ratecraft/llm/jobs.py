"""The training-data operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, covers every row of its table with the
operators' usual parameters and returns one row per document, page or result.
Texts are summed up by lengths and digests, so results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (
    decontaminate, exact_topk, fill_in_middle, html_wrappers, licences, line_dedup, near_dedup, quality, quality_rules,
    sentencepiece_codec, spelling, suffix_dedup, toxicity,
)
from ratecraft.llm.components import saved
from ratecraft.llm.labelled import id_bucket


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _total(starts: str, ends: str) -> Column:
    return F.aggregate(F.zip_with(starts, ends, lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    found = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", _total("starts", "ends").alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", exact_topk.quantised(F.col("embedding")).alias("vector"))
    return exact_topk.top_products(vectors, F.col("vec_id") % 50 == 0)


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    docs = table(spark, data_dir, "documents")
    made = sentencepiece_codec.encode_decode(spark, F.col("text"), model_file or tokenizer_file())
    return docs.select("doc_id", made.alias("made")).select(
        "doc_id", "made.n_tokens", F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.decoded", 256).alias("decoded_sha256"))


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels are kept out of the fit."""
    docs, held_out = table(spark, data_dir, "documents"), id_bucket(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"), ~held_out)
    return _scored(docs, model.score(F.col("text")), held_out)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels are kept out of the fit."""
    docs, held_out = table(spark, data_dir, "documents"), id_bucket(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"), ~held_out)
    return _scored(docs, model.score(F.col("text")), held_out)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and the items it comes from."""
    hits = decontaminate.find_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", _total("starts", "ends").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    return licences.scan_licences(table(spark, data_dir, "documents"), F.broadcast(licences.known_digests(spark)))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier one holds."""
    return line_dedup.dedupe_lines(table(spark, data_dir, "documents"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every document, and whether the quality rules keep it."""
    docs = saved(quality_rules.with_counts(table(spark, data_dir, "documents")))  # read three times
    rules = quality_rules.fit_rules(docs, table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def move_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end; digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, each with the frequent word that it is a variant of."""
    return spelling.group_variants(spelling.words_of(table(spark, data_dir, "documents")))
