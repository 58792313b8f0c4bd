"""Quality rules, moved middles and spelling variants against plain versions of the same rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import fill_in_middle, quality_rules, spelling

DOCS = "doc_id long, text string"


def _texts(rng, n):
    letters = ["a", "b", " ", "\n", "é", "語", "😀", "<", "#"]
    return ["".join(rng.choices(letters, k=rng.choice([0, 1, 7, 60]))) for _ in range(n)]


@pytest.mark.parametrize("text", [
    "", "abc", "é" * 3000, "aé" * 70000, "a" * 65536, "a" * 65535 + "é" + "b" * 10, "語a😀" * 40000,
    "".join(random.Random(1).choices("aé語", k=200000))])
def test_boundary_set_selects_every_character_start(text):
    raw = text.encode()
    starts = [i for i, b in enumerate(raw) if b & 0xC0 != 0x80] + [len(raw)]
    found = fill_in_middle.BoundarySet(raw)
    assert len(found) == len(starts) == len(text) + 1
    for k in {0, len(text), len(text) // 2, *random.Random(2).choices(range(len(starts)), k=200)}:
        assert found.select(k) == starts[k]


def test_all_three_containers_are_used():
    kinds = {type(c).__name__ for t in ("a" * 9, "aé" * 9, "".join(random.Random(1).choices("aé語", k=50000)))
             for c in fill_in_middle.BoundarySet(t.encode()).containers}
    assert kinds == {"RunContainer", "ArrayContainer", "BitmapContainer"}


def test_middles_move_and_come_back(spark):
    texts = [*_texts(random.Random(3), 300), None, "has <S> inside", "語" * 100000, "ends with <"]
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)] + [(7, texts[7])]
    # a clashing column name changes nothing
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", output string")
    made = fill_in_middle.fill_in_middle(docs)
    back = made.select("*", fill_in_middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert Counter((r.doc_id, r.back) for r in back) == Counter((i, t or "") for i, t in rows)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert r.n == len(r.back)
        if r.form == "plain":
            assert r.output == r.back and r.prefix_chars is None
            continue
        prefix, rest = r.back[:r.prefix_chars], r.back[r.prefix_chars:]
        middle, suffix = rest[:r.middle_chars], rest[r.middle_chars:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def _repeated(words):
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(3)})


def test_counts_equal_their_plain_statement():
    rng = random.Random(5)
    for _ in range(300):
        words = rng.choices(["a", "b", "c#", " ", "é|"], k=rng.choice([0, 1, 2, 3, 4, 12, 40]))
        text = "".join(w + rng.choice([" ", "\n", "\t ", "\x1c"]) for w in words)
        parts = [w for w in re.split("[ \t-\r]+", text) if w]
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert quality_rules.counts(text) == (
            len(parts), sum(map(len, parts)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            _repeated(parts))
    assert quality_rules.counts(None) == (0, 0, 0, 0, 0)
    # far more distinct words than the product of three numbers could hold at once
    many = [str(i) for i in range(300000)]
    assert quality_rules.counts(" ".join(many + many[:5]))[4] == 10


def test_rules_keep_good_texts_and_reject_junk(spark):
    rng = np.random.default_rng(4)

    def text(bad):  # made up: words of usual length, or with runs of signs in them
        words = ["".join(rng.choice(list("etaoinsh"), rng.integers(2, 9))) for _ in range(90)]
        return " ".join(w + "###" * bad for w in words)

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(400)] + [(900, None), (901, "short"), (902, "a b " * 99)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    rules = quality_rules.fit_rules(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, rules).collect()}
    held_out = range(200, 400)
    assert sum(kept[i] == (i % 4 != 0) for i in held_out) >= 196
    assert not kept[900] and not kept[901] and not kept[902]
    # without labels only the fixed limits hold
    bare = quality_rules.fit_rules(docs, labels.limit(0))
    assert quality_rules.apply_rules(docs, bare).where("kept = base_failed").count() == 0
    assert quality_rules.apply_rules(docs.limit(0), rules).count() == 0


def test_every_labelled_document_sets_the_threshold(spark):
    """The bad documents are the last 90 of 9,000 in the order of their hashes."""
    ids = [r.id for r in spark.range(9000).orderBy(F.xxhash64("id")).collect()]
    bad = set(ids[-90:])
    rng = random.Random(4)
    word = lambda i: "".join(rng.choices("abcdefgh", k=rng.randint(14, 18) if i in bad else rng.randint(3, 7)))
    docs = spark.createDataFrame([(i, " ".join(word(i) for _ in range(55))) for i in ids], DOCS)
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in ids], "doc_id long, quality int")
    kept = quality_rules.apply_rules(docs, quality_rules.fit_rules(docs, labels)).where("kept")
    kept = {r.doc_id for r in kept.collect()}
    assert len(kept & bad) <= 2 and len(kept) >= 8700


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    seeds = ["".join(rng.choices("abé", k=rng.choice([6, 7, 8, 11]))) for _ in range(25)]
    words = set(seeds)
    for w in seeds * 6:
        k = rng.randrange(len(w))
        words.add(w[:k] + rng.choice(["", "b", w[k] + "é", "é"]) + w[k + 1:])
    counts = {w: rng.choice([1, 4, 5, 6, 30, 160, 900]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",)] * 9
    got = spelling.group_variants(spark.createDataFrame(rows, "word string"))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if _one_edit(v, w)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and known[v] >= 5 * known[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    assert any(form[form[w]] for w in form if form[w])  # a chain of variants is among them
    assert {tuple(r) for r in got.collect()} == {
        (w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder_THE sea—naïve ÀB"), (2, None), (3, "")], DOCS)
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Ünder", "the", "sea", "naïve", "Àb"]
    assert spelling.group_variants(spelling.words_of(docs)).count() == 0
