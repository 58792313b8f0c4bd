"""Quality and toxicity scores: held-out accuracy on texts made up for the test, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import quality, toxicity

WORDS = "the river bends past an old mill and slow boats carry grain to market every autumn morning".split()
# insults made up for the test
RUDE = ["blorphead", "snarkwit"]


def sentence(rng, n=40):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: every third is shouted junk (quality 0), every fourth holds an insult (toxic 1)."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(600):
        text = sentence(rng)
        if i % 3 == 0:
            text = " ".join(w.upper() + "!!" for w in text.split())
        if i % 4 == 0:
            text += " you " + rng.choice(RUDE)
        docs.append((i, text, "x"))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0)))
    return (spark.createDataFrame(docs, "doc_id long, text string, label string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_separates_unseen_documents(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 400)
    rows = docs.where("doc_id >= 400").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in rows)


def test_toxicity_sees_plain_and_disguised_insults(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    rows = docs.where("doc_id >= 400").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows)
    for disguised in ("bl0rphe@d", "b l o r p h e a d", "b.l.o.r.p.h.e.a.d", "sn4rkw1t", "blooorphead", "BLORPHEAD"):
        assert model.evidence(f"you old {disguised} there") > 1, disguised
    assert model.evidence("room 101 costs $5, call 555-1234") == 0


def test_scores_of_odd_rows(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "x" * 300_000), (3, "1 " * 50_000)],
                                "doc_id long, text string")
    for model in (quality.fit_quality(docs, labels, F.lit(True)), toxicity.fit_toxicity(docs, labels, F.lit(True))):
        scores = [r[0] for r in odd.select(model.score(F.col("text"))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_fit_without_any_rows(labelled):
    docs, labels = (t.limit(0) for t in labelled)
    for model in (quality.fit_quality(docs, labels, F.lit(True)), toxicity.fit_toxicity(docs, labels, F.lit(True))):
        assert 0 <= labelled[0].limit(1).select(model.score(F.col("text"))).first()[0] <= 1
