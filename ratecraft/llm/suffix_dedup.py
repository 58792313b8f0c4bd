"""Remove passages that an earlier document holds, to the byte, with a family of suffix arrays.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Comparing every such string (a window) would move many
times the text, so windows are first taken in runs: neighbouring windows share the
``SEED``-byte string with the least hash in them, and each run is one suffix, named
by its whole content.

Documents are sorted by id and packed.  Each pack is a batch that brings the sorted
array of its suffixes, dealt out by seed.  A task takes its share of the batches in
order: it scans a new batch against the levels of its family, which hold earlier
documents only, so that every match is final.  Then the batch joins the family, where
levels of equal size are merged, so that n suffixes lie in about log n levels.

That settles copied passages but for their ends, where runs have the same seed and
other content.  Their single windows go through such a family in a second round.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.components import saved, short_batches
from ratecraft.llm.near_dedup import _mix
from ratecraft.plans.workspace import checkpoint_root

LENGTH = 50
SEED = 24
#: Text in a pack; a longer document is a pack of its own.
PACK_BYTES = 8 * 1024 * 1024
#: Text hashed at a time.
STRETCH_BYTES = 1024 * 1024
#: Text whose suffixes go to one task.
SHARE_BYTES = 24 * 1024 * 1024
#: Text sorted by one task.
SORTED_BYTES = 64 * 1024 * 1024
#: Spark's limit on the buckets of a table.
MOST_BUCKETS = 100_000
NO_ID = np.iinfo(np.int64).max
RESULT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_BYTES = np.random.default_rng(11).integers(0, 2 ** 64, 256, dtype=np.uint64)

Suffixes = tuple[np.ndarray, np.ndarray]  # names, sorted and distinct, and a second hash of each


class SuffixFamily:
    """Sorted arrays of suffixes, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[Suffixes] = []

    def known(self, batch: Suffixes) -> np.ndarray:
        """Which suffixes of a batch some level holds."""
        found = np.zeros(len(batch[0]), bool)
        for names, marks in self.levels:
            at = np.minimum(names.searchsorted(batch[0]), len(names) - 1)
            found |= (names[at] == batch[0]) & (marks[at] == batch[1])
        return found

    def add(self, batch: Suffixes) -> None:
        """Add a batch; levels no larger than it are merged into it."""
        if not len(batch[0]):
            return
        while self.levels and len(self.levels[-1][0]) <= len(batch[0]):
            batch = self._merge(self.levels.pop(), batch)
        self.levels.append(batch)

    @staticmethod
    def _merge(a: Suffixes, b: Suffixes) -> Suffixes:
        names, marks = (np.concatenate(both) for both in zip(a, b, strict=True))
        order = np.argsort(names, kind="stable")  # two sorted runs are merged in one pass
        names = names[order]
        first = np.append(True, names[1:] != names[:-1])
        return names[first], marks[order[first]]

    def repeated_marks(self) -> np.ndarray:
        """The second hashes, sorted, that more than one suffix has."""
        marks = np.sort(np.concatenate([marks for _, marks in self.levels]))
        return np.unique(marks[1:][marks[1:] == marks[:-1]])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's step and of its inverse, for ``n`` places."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, step))) for step in (_STEP, _BACK))


class Stretch:
    """A piece of text with a hash for any part of it."""

    def __init__(self, text: np.ndarray):
        forward, self._back = _powers(STRETCH_BYTES + LENGTH)
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * forward[:len(text)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._back[start])

    def seeds(self) -> np.ndarray:
        """The hash of the ``SEED`` bytes from each place on."""
        sums = self._sums[SEED:] - self._sums[:-SEED]
        return _mix(sums * self._back[:len(sums)])


class Pack:
    """The texts of some documents in a row, sorted by id."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, text: bytes):
        self.ids, self.ends, self.text = ids, ends, np.frombuffer(text, np.uint8)

    def docs_at(self, places: np.ndarray) -> np.ndarray:
        """The document ids at places of the text."""
        return self.ids[self.ends.searchsorted(places, "right")]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last window, seed and name of each run of windows with the same least seed."""
        found = [self._runs(start) for start in range(0, max(1, len(self.text) - LENGTH + 1), STRETCH_BYTES)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _runs(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        text = self.text[start:start + STRETCH_BYTES + LENGTH - 1]
        # windows that end within their document: all but those that start just before an end
        inside = np.ones(max(0, len(text) - LENGTH + 1), bool)
        ends = self.ends[self.ends.searchsorted(start, "right"):self.ends.searchsorted(start + len(text)) + 1] - start
        across = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        inside[across[(across >= 0) & (across < len(inside))]] = False
        at = np.flatnonzero(inside)
        if not len(at):
            none = np.empty(0, np.int64)
            return none, none, none.astype(np.uint64), none.astype(np.uint64)
        stretch = Stretch(text)
        least, width = stretch.seeds(), LENGTH - SEED + 1
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        least = least[at]
        new = np.append(True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1))
        first, last = at[new], at[np.append(new[1:], True)]
        return first + start, last + start, _mix(least[new] + _STEP), stretch.hashes(first, last + LENGTH)

    def window_names(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names of windows, in order of place, and a hash of the first half of each."""
        names, halves = np.empty((2, len(at)), np.uint64)
        bounds = at.searchsorted(np.arange(0, len(self.text) + STRETCH_BYTES, STRETCH_BYTES))
        for k in np.flatnonzero(np.diff(bounds)):
            some, start = slice(bounds[k], bounds[k + 1]), k * STRETCH_BYTES
            stretch, own = Stretch(self.text[start:start + STRETCH_BYTES + LENGTH - 1]), at[bounds[k]:bounds[k + 1]] - start
            names[some] = stretch.hashes(own, own + LENGTH)
            halves[some] = stretch.hashes(own, own + LENGTH // 2)
        return names, halves


def _least(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, sorted, with the least document of each and a place where it has the name."""
    order = np.lexsort((docs, names))
    ranked = names[order]
    first = order[np.append(True, ranked[1:] != ranked[:-1])] if len(names) else order
    return names[first], docs[first], first


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among ``known`` (sorted)."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(known.searchsorted(values), len(known) - 1)] == values


def _copied(names: np.ndarray, docs: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which names an earlier document of the same pack has, or one of another pack (``earlier``)."""
    own, least, _ = _least(names, docs)
    return (least[own.searchsorted(names)] < docs) | _in(names, earlier)


def _planes(values: np.ndarray) -> bytes:
    """The bytes of numbers, all first bytes before all second ones: sorted numbers compress better so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packs(docs: DataFrame, size: int) -> DataFrame:
    """``pack, alone, ids, ends, text``: packs numbered in the order of document ids.

    Rows with the same id do not affect each other.  Where they fill more than a pack,
    and for rows without id, the packs hold no other id, and ``alone`` names it.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, size, alone = 0, [], [], 0, False

        def made(n: int) -> pd.DataFrame:
            nonlocal number, ids, texts, size
            row = ((TaskContext.get().partitionId() << 32) + number, str(ids[0]) if alone else None,
                   np.array(ids[:n], np.int64).tobytes(), np.cumsum([len(t) for t in texts[:n]], dtype=np.int64).tobytes(),
                   zstandard.ZstdCompressor(level=7).compress(b"".join(texts[:n])))
            number, ids, texts = number + 1, ids[n:], texts[n:]
            size = sum(map(len, texts))
            return pd.DataFrame([row], columns=["pack", "alone", "ids", "ends", "text"])

        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                own = NO_ID if pd.isna(doc_id) else int(doc_id)
                if ids and own != ids[-1] and (alone or size >= PACK_BYTES or own == NO_ID):
                    yield made(len(ids))
                    alone = False
                elif ids and own == ids[-1] and size >= PACK_BYTES:
                    if ids[0] != own:  # the id goes on: it gets packs of its own
                        yield made(ids.index(own))
                    alone = True
                    if size >= PACK_BYTES:
                        yield made(len(ids))
                alone |= own == NO_ID
                ids.append(own)
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
        if ids:
            yield made(len(ids))

    # ids go as text so that large ones beside nulls keep every digit
    order = F.col("doc_id").asc_nulls_last()
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    ordered = docs.select("doc_id", "text").repartitionByRange(int(size // SORTED_BYTES) + 8, order, spread)
    return ordered.sortWithinPartitions(order).select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        pack, "pack long, alone string, ids binary, ends binary, text binary")


def _opened(row) -> Pack:
    return Pack(np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64),
                zstandard.ZstdDecompressor().decompress(row.text))


def _scanned(packs: DataFrame, shares: int, suffixes: Callable[[Pack, object], tuple], by_seed: bool) -> DataFrame:
    """One round through the families: ``pack, found`` with what each pack learns about its suffixes.

    ``suffixes`` gives second hashes, names and document ids of a pack.  The second
    hash decides on the task, so suffixes meet only where both hashes agree.  A pack
    learns which names an earlier pack has.  With ``by_seed`` the second hashes are seeds,
    and the pack learns which of its other names share their seed with another name.
    """

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                seeds, names, docs = suffixes(_opened(row), row)
                names, _, first = _least(names, docs)
                seeds = seeds[first]
                share = (seeds % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                bounds = np.searchsorted(share[order], np.arange(shares + 1))
                rows = [(int(i), row.pack, row.alone, _planes(names[some]),
                         _planes((seeds[some] >> np.uint64(32)).astype(np.uint32)) if by_seed else b"")
                        for i in np.flatnonzero(np.diff(bounds)) for some in [order[bounds[i]:bounds[i + 1]]]]
                yield pd.DataFrame(rows, columns=["share", "pack", "alone", "names", "marks"])

    def opened(r) -> Suffixes:
        names = _numbers(r.names, np.uint64)
        return names, _numbers(r.marks, np.uint32) if by_seed else names.astype(np.uint32)

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        family, waiting, group, found = SuffixFamily(), [], None, []
        rows = rows.sort_values("pack")
        for r in rows.itertuples(index=False):
            batch = opened(r)
            own = r.alone if isinstance(r.alone, str) else None
            if own is None or own != group:  # packs of one id join the levels only after the last of them
                for held in waiting:
                    family.add(held)
                waiting = []
            found.append(family.known(batch))
            waiting.append(batch)
            group = own
        for held in waiting:
            family.add(held)
        repeated = family.repeated_marks() if by_seed else np.empty(0, np.uint32)
        del family
        out = []
        for r, known in zip(rows.itertuples(index=False), found, strict=True):
            names, marks = opened(r)
            open_ = ~known & _in(marks, repeated)
            if known.any() or open_.any():
                out.append((r.pack, names[known].tobytes(), names[open_].tobytes()))
        return pd.DataFrame(out, columns=["pack", "names", "open"])

    dealt = packs.mapInPandas(deal, "share int, pack long, alone string, names binary, marks binary")
    found = dealt.groupBy("share").applyInPandas(scan, "pack long, names binary, open binary")
    return found.groupBy("pack").agg(F.collect_list(F.struct("names", "open")).alias("found"))


def _told(found: Iterable | None, what: str) -> np.ndarray:
    """All names of one kind that a pack has learned, sorted."""
    return np.sort(np.frombuffer(b"".join(r[what] for r in (() if found is None else found)), np.uint64))


def _settled(pack: Pack, found: Iterable | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the runs known to be copies, and the windows left open."""
    first, last, _, names = pack.runs()
    copied = _copied(names, pack.docs_at(first), _told(found, "names"))
    left = ~copied & _in(names, _told(found, "open"))
    sizes = (last - first + 1)[left]
    windows = np.repeat(first[left] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return first[copied], last[copied] + LENGTH, windows


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, starts, ends, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``starts`` and ``ends`` are the removed stretches in bytes of the UTF-8 text
    (null counts as empty), ``kept`` is what remains.  Matches never cross
    documents and are judged on the texts as given.  Rows with the same id do not
    affect each other; a row without id comes after all others.  A very long text is
    hashed in stretches; other columns are ignored.
    """
    spark = docs.sparkSession
    short_batches(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = int(size // SHARE_BYTES) + 1
    # stored by pack, so that later rounds bring their findings to the texts, not the texts to them
    buckets = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // SORTED_BYTES) + 1))
    name = f"packs_{uuid.uuid4().hex}"
    (_packs(docs, size).write.bucketBy(buckets, "pack").format("parquet")
     .option("path", f"{checkpoint_root(spark)}/ratecraft-llm/{name}").saveAsTable(name))
    packs = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; only their name leaves the catalogue

    def runs(pack: Pack, _) -> tuple:
        first, _, seeds, names = pack.runs()
        return seeds, names, pack.docs_at(first)

    def windows(pack: Pack, row) -> tuple:
        _, _, at = _settled(pack, row.found)
        names, halves = pack.window_names(at)
        return halves, names, pack.docs_at(at)

    settled = packs.join(saved(_scanned(packs, shares, runs, True)), "pack", "left")
    single = saved(_scanned(settled, shares, windows, False)).withColumnRenamed("found", "single")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _cut(_opened(row), row.found, row.single)

    return settled.join(single, "pack", "left").mapInPandas(cut, RESULT)


def _cut(pack: Pack, found: Iterable | None, single: Iterable | None) -> pd.DataFrame:
    starts, ends, windows = _settled(pack, found)
    names, _ = pack.window_names(windows)
    windows = windows[_copied(names, pack.docs_at(windows), _told(single, "names"))]
    starts, ends = np.concatenate([starts, windows]), np.concatenate([ends, windows + LENGTH])
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    # stretches that touch are one, but for the bounds of documents
    new = np.append(True, (starts[1:] > ends[:-1]) | _in(starts[1:], pack.ends))[:len(starts)]
    starts, ends = starts[new], ends[np.append(new[1:], True)[:len(new)]]
    text, rows, start = pack.text.tobytes(), [], 0
    bounds = starts.searchsorted(pack.ends).tolist()
    for doc_id, end, a, b in zip(pack.ids.tolist(), pack.ends.tolist(), [0, *bounds], bounds):
        gone = starts[a:b].tolist(), ends[a:b].tolist()
        kept = b"".join(text[i:j] for i, j in zip([start, *gone[1]], [*gone[0], end], strict=True))
        rows.append((None if doc_id == NO_ID else doc_id, end - start, starts[a:b] - start, ends[a:b] - start, kept))
        start = end
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "starts", "ends", "kept"]).astype({"doc_id": "Int64"})
