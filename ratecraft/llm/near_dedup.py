"""Classes of near-duplicate documents by dart-throwing MinHash.

A document is the set of its five-word shingles, each with a weight.  Darts are
thrown at the plane of weight and rank: every shingle owns a region as wide as its
weight, and hashing fixes where darts land in it, the same for every document that
holds the shingle.  Each dart belongs to one signature coordinate, which keeps its
earliest dart.  Only ranks low enough to fill all coordinates are looked at, so
the number of darts does not grow with the document.  Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Documents that agree in a whole band of coordinates are first compared with one
leader of that band's group, which settles groups of near copies in proportion to
their documents.  Pairs whose signatures are neither clearly similar nor clearly
different are decided by their shingles.  Where a group is still in several classes
after that, as with texts that share a template, its members are compared with each
other by their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import connected_components, saved, short_batches
from ratecraft.llm.decontaminate import words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
#: Signature agreement beyond which a pair needs no look at its shingles: four standard deviations.
MARGIN = 4 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5

#: Members of a band group that one task compares with as many others.
BLOCK = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(found: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    ends = np.flatnonzero(raw == 32)
    starts = np.append(0, ends[:-1] + 1)
    inside = np.arange(len(raw)) - np.repeat(starts, ends - starts + 1)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(inside.max() + 1, np.uint64(1099511628211)), dtype=np.uint64)
        return _mix(np.add.reduceat(raw.astype(np.uint64) * powers[inside], starts))


def shingles(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, sorted, and how often each occurs.

    Words are lower-case runs of letters and digits.  A text of fewer than
    ``size`` words is one shingle; one without words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = _word_hashes(found)
    n = min(size, len(h))
    total = np.zeros(len(h) - n + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(n):
            total = total * _ODD + h[i:len(h) - n + 1 + i]
        return np.unique(_mix(total), return_counts=True)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None,
                   coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, as 64-bit names; ``weights`` are 1 where not given."""
    total = float(len(elements) if weights is None else weights.sum())
    reach = (coordinates * np.log(coordinates) + 2 * coordinates) / total
    # a region wider than 1 is several cells of width 1, the last one partly owned
    if weights is None:
        cells, owned = elements, None
    else:
        count = np.ceil(weights).astype(np.int64)
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owned = np.minimum(np.repeat(weights, count) - number, 1.0)
        with np.errstate(over="ignore"):
            cells = np.repeat(elements, count) + number.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    while True:
        names, ranks = _darts(cells, owned, reach)
        place = (names >> np.uint64(33)).astype(np.int64) % coordinates
        latest_first = np.argsort(-ranks, kind="stable")
        signature = np.zeros(coordinates, np.uint64)
        signature[place[latest_first]] = names[latest_first]
        if signature.all():
            return signature
        reach *= 2  # a coordinate without a dart: look at later ranks too


def _darts(cells: np.ndarray, owned: np.ndarray | None, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Names and ranks of the darts below ``reach``; ranks in a cell are a Poisson process of rate 1."""
    names, ranks = [], []
    at, rank, thrown = np.arange(len(cells)), np.zeros(len(cells)), 0
    step = 1 if reach < 0.5 else int(reach + 4 * reach ** 0.5 + 4)
    while len(at):
        with np.errstate(over="ignore"):
            dart = _mix(cells[at][:, None] + np.arange(thrown + 1, thrown + step + 1, dtype=np.uint64) * _ODD)
            gap = -np.log(((_mix(dart ^ np.uint64(0xA5A5A5A5)) >> np.uint64(11)).astype(float) + 1) / 2.0 ** 53)
            when = rank[:, None] + np.cumsum(gap, 1)
            kept = when < reach
            if owned is not None:
                kept &= (_mix(dart ^ np.uint64(0x5C5C5C5C)) >> np.uint64(11)).astype(float) / 2.0 ** 53 < owned[at][:, None]
        names.append(dart[kept])
        ranks.append(when[kept])
        more = when[:, -1] < reach
        at, rank, thrown, step = at[more], when[more, -1], thrown + step, max(1, step // 4)
    return np.concatenate(names), np.concatenate(ranks)


def sketches(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """``doc_id, digest, bands, marks``: a digest of the shingles, a hash per band, a byte per coordinate."""

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                found, counts = shingles(text)
                if not len(found):  # equal only to other texts without words
                    rows.append((b"", [], b""))
                    continue
                names = dart_signature(found, counts.astype(float) if weighted else None)
                with np.errstate(over="ignore"):
                    bands = np.arange(BANDS, dtype=np.uint64)
                    for column in names.reshape(BANDS, ROWS).T:
                        bands = _mix(bands * _ODD + column)
                key = found.tobytes() + (counts.tobytes() if weighted else b"")
                rows.append((hashlib.md5(key).digest(), bands.view(np.int64), names.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["digest", "bands", "marks"]).assign(doc_id=batch.doc_id.to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        sketch, f"digest binary, bands array<long>, marks binary, doc_id {kind}")


def near_duplicate_classes(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` that has an id.

    ``class_id`` is the least id of the documents that are linked, directly or
    through others, by a similarity of ``SIMILARITY`` or more.  Texts without
    words (null and empty ones too) are one class.  Repeated rows each give a row.  ``weighted`` counts how often a shingle
    occurs instead of whether it does.
    """
    short_batches(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    drawn = saved(sketches(docs, weighted))
    # equal shingles: one representative goes on
    reps = saved(drawn.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
                                        F.first("marks").alias("marks")))
    banded = reps.select("rep", F.posexplode("bands").alias("band", "key"))
    # in each group of a band, the leader comes first in one fixed random order
    leaders = banded.groupBy("band", "key").agg(
        F.min(F.struct(F.xxhash64("rep").alias("order"), "rep")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = (banded.join(leaders, ["band", "key"]).select("rep", F.col("first.rep").alias("leader"))
             .where("rep != leader").distinct())
    marks = reps.select("rep", "marks")

    @pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
        right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
        return pd.Series((left == right).mean(1))

    # Spark would otherwise compute it once for the filter below and again for the column
    agreement = agreement.asNondeterministic()
    judged = saved(pairs.join(marks, "rep")
                   .join(marks.select(F.col("rep").alias("leader"), F.col("marks").alias("others")), "leader")
                   .select("rep", "leader", agreement("marks", "others").alias("agreement"))
                   .where(F.col("agreement") >= SIMILARITY - MARGIN))
    sure = judged.where(F.col("agreement") >= SIMILARITY + MARGIN).select(
        F.col("rep").alias("a"), F.col("leader").alias("b"))
    unsure = judged.where(F.col("agreement") < SIMILARITY + MARGIN).select("rep", "leader")
    links = sure.union(_confirmed(unsure, docs, weighted))
    found = saved(connected_components(links))
    classes = reps.select("rep", "digest").join(found, F.col("rep") == F.col("node"), "left").select(
        "rep", "digest", F.coalesce("component", "rep").alias("class"))
    merged = connected_components(_links_between(classes, banded, leaders, docs, weighted))
    return (drawn.select("doc_id", "digest").join(classes, "digest")
            .join(merged, F.col("class") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "class").alias("class_id")))


def _links_between(classes: DataFrame, banded: DataFrame, leaders: DataFrame, docs: DataFrame,
                   weighted: bool) -> DataFrame:
    """``a, b``: classes that hold similar documents of one band group, leaders aside.

    Every pair of a group's members from different classes is looked at.  Large
    groups are dealt out in blocks, each pair of blocks to a task of its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    members = (banded.join(leaders.where("n > 2"), ["band", "key"]).where("rep != first.rep")
               .select("band", "key", "rep").join(classes.select("rep", "class"), "rep"))
    # bands often hold the same group: one of them is enough
    open_groups = (members.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
        F.bit_xor(F.xxhash64("rep")).alias("same")).where("low != high")
        .groupBy("same", "n").agg(F.min(F.struct("band", "key")).alias("of"))
        .select("of.*", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    members = saved(members.join(open_groups, ["band", "key"])
                    .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")))

    @pandas_udf("binary")
    def elements(texts: pd.Series) -> pd.Series:
        return pd.Series([_elements(t, weighted).tobytes() for t in texts], dtype=object)

    texts = (docs.select(F.col("doc_id").alias("rep"), "text").join(members.select("rep").distinct(), "rep")
             .select("rep", elements("text").alias("elements")))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "key", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
        "block", "class", "rep")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable")
        found = similar_classes([np.frombuffer(e, np.uint64) for e in rows.elements], rows["class"].tolist(),
                                int((rows.block == rows.p).sum()) if rows.p.iloc[0] < rows.q.iloc[0] else 0)
        return pd.DataFrame(found, columns=["a", "b"])

    return saved(dealt.join(texts, "rep").groupBy("band", "key", "p", "q").applyInPandas(compare, f"a {kind}, b {kind}"))


def _elements(text: str | None, weighted: bool) -> np.ndarray:
    """The shingles as a set; weighted, the second and later occurrences of one are elements of their own."""
    found, counts = shingles(text)
    if not weighted:
        return found
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    with np.errstate(over="ignore"):
        return _mix(np.repeat(found, counts) + number.astype(np.uint64) * _ODD)


def similar_classes(sets: list[np.ndarray], classes: list, split: int = 0) -> list[tuple]:
    """Pairs of classes that link all those with similar ``sets``; no pair follows from the others.

    With a ``split``, only sets before it are compared with those from it on.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(names), np.int32)
    labels, found = np.unique(np.array(classes, dtype=object), return_inverse=True)[1], []
    for i in range(split or len(sets) - 1):
        after = max(i + 1, split)
        if (labels[after:] == labels[i]).all():
            continue
        mine = codes[ends[i] - sizes[i]:ends[i]]
        own[mine] = 1
        start = ends[after - 1]
        shared = np.add.reduceat(own[codes[start:]], ends[after - 1:-1] - start)
        own[mine] = 0
        near = shared >= SIMILARITY * (sizes[i] + sizes[after:] - shared) - 1e-9
        for j in after + np.flatnonzero(near):
            if labels[j] != labels[i]:
                found.append((classes[i], classes[j]))
                labels[labels == labels[j]] = labels[i]
    return found


def _confirmed(pairs: DataFrame, docs: DataFrame, weighted: bool) -> DataFrame:
    """The pairs whose shingles are similar enough."""

    @pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            (x, n), (y, m) = shingles(a), shingles(b)
            shared, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            if weighted:
                both, total = np.minimum(n[i], m[j]).sum(), n.sum() + m.sum()
            else:
                both, total = len(shared), len(x) + len(y)
            out.append(both >= SIMILARITY * (total - both) - 1e-9)
        return pd.Series(out)

    texts = docs.select("doc_id", "text")
    a = texts.select(F.col("doc_id").alias("rep"), F.col("text").alias("left"))
    b = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("right"))
    return (pairs.join(a, "rep").join(b, "leader").where(similar("left", "right"))
            .select(F.col("rep").alias("a"), F.col("leader").alias("b")))
