"""Repeated passages, repeated lines and near-duplicates against brute force."""

import random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ratecraft.llm import near_dedup, suffix_dedup
from ratecraft.llm.line_dedup import dedupe_lines

NONE_LAST = 2 ** 62


def removed_by_definition(rows, length=suffix_dedup.LENGTH):
    """(id, kept bytes) with every byte gone that an earlier document's string of ``length`` bytes covers."""
    first = {}
    rows = [(i, NONE_LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for _, order, b in rows:
        for s in range(len(b) - length + 1):
            first[b[s:s + length]] = min(order, first.get(b[s:s + length], order))
    out = []
    for doc_id, order, b in rows:
        gone = set()
        for s in range(len(b) - length + 1):
            if first[b[s:s + length]] < order:
                gone.update(range(s, s + length))
        out.append((doc_id, bytes(c for i, c in enumerate(b) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("pack, stretch, share", [(8 << 20, 1 << 20, 24 << 20), (2000, 700, 5000), (300, 90, 9000)])
def test_repeated_passages_match_the_definition(spark, monkeypatch, pack, stretch, share):
    """In one pack, and in many whose bounds fall within documents with the same id and within long texts."""
    monkeypatch.setattr(suffix_dedup, "PACK_BYTES", pack)
    monkeypatch.setattr(suffix_dedup, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(suffix_dedup, "SHARE_BYTES", share)
    cloudpickle.register_pickle_by_value(suffix_dedup)  # so that workers see the sizes set here
    rng = random.Random(4)
    base = [" ".join(rng.choices(["alpha", "be", "gamma", "délta", "to"], k=50)) for _ in range(8)]
    rows = []
    for i in range(150):
        text = ""
        for _ in range(rng.randint(0, 4)):
            b = rng.choice(base)
            a = rng.randint(0, len(b))
            text += b[a:rng.randint(a, len(b))] + rng.choice(["", "x", str(i)])
        rows.append((rng.randint(0, 120) if i % 40 else None, text if i % 31 else None))
    rows += [(55, base[k % 8] + base[k % 3]) for k in range(20)]
    rows += [(900, "ab" * 200), (901, "ab" * 100), (902, "a" * 300), (903, "a" * 51), (904, "a" * 49)]
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, ids binary").repartition(5)
    found = suffix_dedup.remove_repeats(docs).collect()
    cloudpickle.unregister_pickle_by_value(suffix_dedup)
    assert sorted([(r.doc_id, bytes(r.kept)) for r in found], key=str) == removed_by_definition(rows)
    for r in found:
        assert r.n_bytes == len(r.kept) + sum(r.ends) - sum(r.starts)
        assert all(end < start for end, start in zip(r.ends, r.starts[1:]))


def test_repeated_passages_of_an_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("packs_")]


def test_a_very_long_text_is_cut_like_others(spark):
    rng = np.random.default_rng(6)
    passage = "".join(map(chr, rng.integers(97, 123, 3000)))
    long = "".join(map(chr, rng.integers(97, 123, 12_000_000)))
    docs = spark.createDataFrame([(1, passage), (2, long[:6_000_000] + passage + long[6_000_000:]), (3, long[-70:])],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    assert (found[2].starts, found[2].ends) == ([6_000_000], [6_003_000])
    assert bytes(found[2].kept) == long.encode() and bytes(found[3].kept) == b""


def test_levels_know_all_earlier_suffixes():
    family, rng, seen = suffix_dedup.SuffixFamily(), np.random.default_rng(2), set()
    for _ in range(20):
        names = np.unique(rng.integers(0, 500, 60).astype(np.uint64))
        batch = names, (names % 7).astype(np.uint32)
        assert family.known(batch).tolist() == [n in seen for n in names.tolist()]
        family.add(batch)
        seen |= set(names.tolist())
        assert len(family.levels) <= 6
    assert not family.known((names, batch[1] + np.uint32(1))).any()  # both hashes have to match


def lines_by_definition(rows, window=3):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - window + 1):
            key = tuple(lines[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeated_lines_match_the_definition(spark):
    rng = random.Random(9)
    rows = [(i, "\n".join(rng.choices("abcd", k=rng.randint(0, 12)))) for i in range(80)]
    docs = spark.createDataFrame([(t, i, "kept") for i, t in rows], "text string, doc_id long, hash string")
    found = dedupe_lines(docs, carried=["hash"]).collect()
    assert {r.doc_id: r.text for r in found} == lines_by_definition(rows)
    assert all(r.hash == "kept" for r in found)


def test_repeated_lines_of_odd_rows(spark):
    rows = [(None, None), (None, "a\nb\nc"), (1, "a\nb\nc"), (2, ""), (3, "a\nb"), (4, "q\nr\ns\n"), (4, "q\nr\ns\n")]
    found = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([tuple(r) for r in found], key=str) == sorted(
        [(None, 0, 0, None), (None, 3, 0, "a\nb\nc"), (1, 3, 3, ""), (2, 1, 0, ""), (3, 2, 0, "a\nb"),
         (4, 4, 0, "q\nr\ns\n"), (4, 4, 0, "q\nr\ns\n")], key=str)
    assert dedupe_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    names = rng.integers(1, 2 ** 63, 300, dtype=np.uint64)
    a, b = rng.uniform(0.1, 4, 200), rng.uniform(0.1, 4, 200)
    left = near_dedup.dart_signature(names[:200], a, 4000)
    right = near_dedup.dart_signature(names[100:], b, 4000)
    x, y = np.zeros(300), np.zeros(300)
    x[:200], y[100:] = a, b
    assert abs((left == right).mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum()) < 0.04


def test_near_duplicates_are_classed_and_others_left_alone(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, expected = [], {}
    for group in range(40):
        words = rng.choices(vocabulary, k=200)
        for copy in range(group % 4 + 1):
            changed = list(words)
            if copy:
                changed[rng.randrange(200)] = "changed"
            rows.append((len(rows), " ".join(changed)))
            expected[len(rows) - 1] = len(rows) - 1 - copy
    rows += [(1000, None), (1001, ""), (1002, "one two"), (1003, "One, two!"), (1003, "One, two!"), (1004, "one")]
    expected |= {1000: 1000, 1001: 1000, 1002: 1002, 1003: 1002, 1004: 1004}
    found = near_dedup.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("rep", F.lit(1))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == expected
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_in_a_family_of_similar_texts_are_found(spark, monkeypatch):
    """Texts made from one template, about 0.73 alike; 40 pairs of them are 0.81 alike."""
    monkeypatch.setattr(near_dedup, "BLOCK", 15, raising=False)
    template = [f"t{i}" for i in range(430)]
    texts = [template + [f"p{n // 2 if n < 80 else n}x{i}" for i in range(26)] + [f"d{n}x{i}" for i in range(52)]
             for n in range(200)]
    sets = [set(zip(*(t[i:] for i in range(near_dedup.SHINGLE)))) for t in texts]
    expected = {i: min(j for j, b in enumerate(sets) if len(a & b) >= near_dedup.SIMILARITY * len(a | b))
                for i, a in enumerate(sets)}
    assert len(set(expected.values())) == 160
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == expected
