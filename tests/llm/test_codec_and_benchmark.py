"""The token codec against the sentencepiece library; benchmark passages and licences against definitions."""

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ratecraft.llm import decontaminate, licences
from ratecraft.llm.sentencepiece_codec import PieceCodec, encode_decode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_codec_equals_the_library(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(list("ab, .\n▁-_()é🙂\"'<>/=0 1") + ["the ", "ing"], k=rng.randint(1, 40)))
             for _ in range(1500)]
    texts += ["", " ", "  a  b ", "\x00a", "<s>a</s>", "a　b", "x" * 30_000, "▁▁a", "\r\n"]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    rows = docs.select("text", encode_decode(spark, F.col("text"), MODEL).alias("m")).select("text", "m.*").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = library.encode(r.text or "", add_eos=True)
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids))


def hits_by_definition(text, items, width=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        n = min(width, len(p))
        windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
        for i in range(len(w) - n + 1) if p else ():
            if tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(w), hit, sorted(found)


def test_benchmark_hits_match_the_definition_either_way(spark):
    rng = random.Random(6)
    text = lambda k: " ".join(rng.choices(["a", "B", "c,", "ñ", "7"], k=k))
    items = [(i, text(rng.randint(0, 14))) for i in range(30)] + [(5, "a B"), (77, None)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(None, None), (3, ""), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash"))
    expected = sorted([(i, *hits_by_definition(t, items)) for i, t in docs], key=str)
    for limit in (decontaminate.BROADCAST_BYTES, 0):
        rows = decontaminate.find_hits(table, benchmark, broadcast_bytes=limit).collect()
        found = [(r.doc_id, r.n_words, {i for a, b in zip(r.starts, r.ends) for i in range(a, b)}, list(r["items"]))
                 for r in rows]
        assert sorted(found, key=str) == expected


def test_items_without_an_id_count_too(spark):
    benchmark = spark.createDataFrame([(None, "a b c")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a b c y")], "doc_id long, text string")
    for limit in (decontaminate.BROADCAST_BYTES, 0):
        row = decontaminate.find_hits(docs, benchmark, broadcast_bytes=limit).first()
        assert (row.starts, row.ends, row["items"]) == ([1], [4], [])


def test_passages_are_cut_and_clean_documents_kept(spark):
    passage = "One two three four five six seven eight nine ten eleven."
    rows = [(1, f"Before that. {passage} After it."), (2, passage), (3, "Clean, text."), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(9))
    benchmark = spark.createDataFrame([(0, passage)], "item_id long, text string")
    for limit in (decontaminate.BROADCAST_BYTES, 0):
        cut = decontaminate.remove_passages(docs, benchmark, broadcast_bytes=limit)
        assert cut.columns == docs.columns
        assert {(r.doc_id, r.text, r.row) for r in cut.collect()} == {
            (1, "Before that. \n. After it.", 9), (3, "Clean, text.", 9), (4, None, 9), (5, "", 9)}


def test_licences_are_found_despite_spelling(spark):
    mit = licences.KNOWN[0][1]
    rows = [(1, f"Copyright (c) 2020 A. Person\n{mit.upper()}"), (2, f"Code.\n\n{mit}\n\nMore."),
            (3, "Text.\nLICENCED under the Apache Licence,  Version 2.0"), (4, None), (5, ""), (5, ""), (6, mit + " x")]
    rows[2] = (3, rows[2][1].replace("LICENCED", "Licensed"))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                   licences.known_digests(spark)).collect()
    assert sorted((r.doc_id, r.licence, tuple(r.notices)) for r in found if r.doc_id != 1) == sorted(
        [(2, None, ("MIT",)), (3, None, ("Apache-2.0",)), (4, None, ()), (5, None, ()), (5, None, ()), (6, None, ())],
        key=lambda r: r[0])
    assert [r.licence for r in found if r.doc_id == 1] == ["MIT"]


def test_common_notices_and_long_licences_are_known(spark):
    rows = [("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
            ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
            (None, "MIT"), (None, "Licensed under terms of our own.")]
    for file, licence in [("BSD", "BSD-3-Clause"), ("Apache-2.0", "Apache-2.0"), ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"),
                          ("LGPL-2.1", "LGPL-2.1"), ("LGPL-3", "LGPL-3.0"), ("MPL-2.0", "MPL-2.0")]:
        if os.path.exists(path := f"/usr/share/common-licenses/{file}"):
            with open(path, encoding="utf-8") as text:
                rows.append((licence, text.read()))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = licences.scan_licences(docs, licences.known_digests(spark)).collect()
    assert {r.doc_id: r.licence for r in found} == {i: licence for i, (licence, _) in enumerate(rows)}


def test_long_text_without_spaces_equals_the_library():
    """An embedded file of a million random characters."""
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    codec, rng = PieceCodec(model), random.Random(2)
    for text in ("".join(rng.choices("abcdefghijABCDEF0123456789+/é語", k=1_000_000)), "a" * 3000 + "語" * 3000):
        expected = [*codec.library.encode(text), codec.library.eos_id()]
        assert codec.encode_batch([text]) == [(len(expected), " ".join(map(str, expected)), codec.library.decode(expected))]
