"""Each stage of the corpus pipeline on its own.  All documents are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = "the river bends past an old mill and slow boats carry grain to market every autumn morning".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string"  # hash: a column of the user's


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), f"h{i}") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels (every fourth document is toxic) and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose("item", 15)), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(rows):
    assert rows.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return {r.doc_id: r.text for r in rows.collect()}


def test_toxic_documents_go(spark, folder):
    texts = [(i, prose(i) + (" you blorphead" if i % 4 == 0 else "")) for i in range(240)] + [(1001, None), (1002, "")]
    left = kept(pipeline.drop_toxic(spark, documents(spark, texts), folder))
    assert set(left) == {i for i, _ in texts if i > 1000 or i % 4}


def test_repeated_lines_are_cut_from_later_documents(spark, folder):
    shared = "\n".join(prose(f"line{i}", 8) for i in range(4))
    texts = [(1, f"{prose(1)}\n{shared}"), (2, f"{shared}\n{prose(2)}"), (3, None), (4, "")]
    rows = pipeline.drop_repeated_lines(spark, documents(spark, texts), folder)
    left = kept(rows)
    assert set(left) == {1, 2, 3, 4} and left[1] == texts[0][1] and left[2].strip() == prose(2)
    assert rows.where("doc_id = 2").first().n_chars == len(left[2])


def test_one_near_duplicate_stays(spark, folder):
    long = prose("copy", 200)
    texts = [(5, long), (6, long + " end"), (7, long), (8, prose(8, 200)), (9, None), (10, None)]
    left = kept(pipeline.keep_one_of_each_group(spark, documents(spark, texts), folder))
    assert {5, 8} <= set(left) and not {6, 7} & set(left)


def test_benchmark_passages_are_cut(spark, folder):
    item = prose("item", 15)
    texts = [(1, f"{prose(1)} {item} {prose(2)}"), (2, prose(3)), (3, None)]
    left = kept(pipeline.drop_benchmark_passages(spark, documents(spark, texts), folder))
    assert set(left) == {1, 2, 3} and left[2] == prose(3)
    assert item not in left[1] and prose(1) in left[1] and prose(2) in left[1]


def test_documents_are_encoded_whole(spark, folder):
    texts = [(1, prose(1)), (2, ""), (3, None)]
    rows = pipeline.encode(spark, documents(spark, texts), folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.exact, len(r.ids.split()) == r.n_tokens) for r in rows] == [(1, True, True), (2, True, True), (3, True, True)]


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[n for n, _ in pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, folder, stage):
    assert stage(spark, documents(spark, [(1, "x")]).where(F.lit(False)), folder).count() == 0
