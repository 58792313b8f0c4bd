"""Find and remove benchmark passages in training documents.

Words are compared in lower case without punctuation.  Every ``width``
consecutive words of a benchmark item make a window; a shorter item is one
window.  A document word inside any occurrence of a window is hit.

The windows go to the executors as a hash set when their total size is small
enough.  A larger benchmark is written as a table and joined with the windows of
the documents by hash instead; both ways give the same rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import short_batches

#: The windows are broadcast up to this total size, and joined beyond it.
BROADCAST_BYTES = 32 * 1024 * 1024
WIDTH = 10
HITS = "n_words long, starts array<int>, ends array<int>, items array<string>"

# Word bytes are digits, letters (in lower case) and everything beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSet:
    """A hash set of benchmark windows, each with the items that hold it."""

    def __init__(self, windows: Iterable[tuple[bytes, list[str]]]):
        self.items = {tuple(w.split(b" ")): items for w, items in windows}
        self.number = {w: i for i, w in enumerate(sorted({w for window in self.items for w in window}), 1)}
        rng = np.random.default_rng(7)
        self.word_hash = rng.integers(1, 2**63, len(self.number) + 1, dtype=np.uint64)
        by_length = defaultdict(list)
        for window in self.items:
            by_length[len(window)].append(self._hashes(self._numbers(window), len(window))[0])
        self.hashes = {n: np.unique(np.array(h, np.uint64)) for n, h in by_length.items()}

    def _numbers(self, found: Iterable[bytes]) -> np.ndarray:
        return np.array(list(map(self.number.get, found, _zeros())), np.int64)

    def _hashes(self, numbers: np.ndarray, n: int) -> np.ndarray:
        """A hash of every n consecutive words."""
        h, total = self.word_hash[numbers], np.zeros(max(0, len(numbers) - n + 1), np.uint64)
        for i in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - n + 1 + i]
        return total

    def hits(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words; first word and end of each hit stretch; the items found."""
        found = words(text)
        numbers = self._numbers(found)
        known = numbers > 0
        windows, items = [], set()
        for n, hashes in self.hashes.items():
            if len(found) < n:
                continue
            # only stretches of n benchmark words can hold a window
            run = np.concatenate([[0], np.cumsum(known)])
            at = np.flatnonzero(run[n:] - run[:-n] == n)
            if not len(at):
                continue
            at = at[np.isin(self._hashes(numbers, n)[at], hashes)]
            for start in at.tolist():
                if (of := self.items.get(tuple(found[start:start + n]))) is not None:
                    windows.append((start, start + n))
                    items.update(of)
        starts, ends = merged(windows)
        return len(found), starts, ends, sorted(items)


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def merged(windows: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the windows cover together."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(windows):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``window, items``: every distinct window with the ids (as text) of its items.

    Items without words have no windows; those without an id add windows but no item.
    """

    @pandas_udf("array<binary>")
    def windows(texts: pd.Series) -> pd.Series:
        found = map(words, texts)
        return pd.Series([[b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
                          for w in found])

    return (benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
              broadcast_bytes: int = BROADCAST_BYTES, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_words, starts, ends, items`` for every row of ``docs``.

    ``starts`` and ``ends`` give the hit stretches in words, ends excluded.
    Repeated rows of ``docs`` each give a row.  ``carried`` names further columns
    of ``docs`` to return.
    """
    short_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.struct(F.lit(0), *carried).alias("carried"))
    known = window_set(benchmark, width, broadcast_bytes)
    if known is None:
        hits = _joined_hits(texts, benchmark_windows(benchmark, width))
    else:
        hits = texts.select("doc_id", "carried", hits_column(known, F.col("text")).alias("h"))
    return hits.select("doc_id", "h.*", *[F.col("carried")[c].alias(c) for c in carried])


def window_set(benchmark: DataFrame, width: int = WIDTH,
               broadcast_bytes: int = BROADCAST_BYTES) -> WindowSet | None:
    """The windows as a hash set, or None where they are larger than ``broadcast_bytes``."""
    windows = benchmark_windows(benchmark, width)
    size = windows.agg(F.sum(F.length("window") + 16 * F.size("items"))).first()[0] or 0
    if size > broadcast_bytes:
        return None
    return WindowSet((bytes(r.window), list(r["items"])) for r in windows.toLocalIterator())


def hits_column(known: WindowSet, text: Column) -> Column:
    @pandas_udf(HITS)
    def hits(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.hits(t) for t in texts], columns=["n_words", "starts", "ends", "items"])

    return hits(text)


def _joined_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The same rows by a join of all windows of the documents with those of the benchmark."""
    lengths = [r.n for r in windows.select(F.size(F.split(F.decode("window", "UTF-8"), " ")).alias("n"))
               .distinct().collect()]  # 1 to width

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                w = words(row.text)
                rows = [(n, i, b" ".join(w[i:i + n])) for n in lengths for i in range(len(w) - n + 1)]
                for k in range(0, len(rows), 10_000):
                    part = pd.DataFrame(rows[k:k + 10_000], columns=["n", "start", "window"])
                    yield part.assign(key=row.key)

    keyed = texts.withColumn("key", F.sha2(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
                                                       F.coalesce("text", F.lit(""))), 256))
    found = (keyed.select("key", "text").mapInPandas(cut, "n int, start int, window binary, key string")
             .join(windows, "window")
             .groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("found"),
                                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))

    @pandas_udf(HITS)
    def stretches(rows: pd.Series, found: pd.Series, items: pd.Series) -> pd.DataFrame:
        out = []
        for text, places, names in zip(rows, found, items, strict=True):
            at = [] if places is None else [(p["start"], p["start"] + p["n"]) for p in places]
            out.append((len(words(text)), *merged(at), [] if names is None else list(names)))
        return pd.DataFrame(out, columns=["n_words", "starts", "ends", "items"])

    return (keyed.join(found, "key", "left")
            .select("doc_id", "carried", stretches("text", "found", "items").alias("h")))


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                    broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without the benchmark passages.

    A document of which no word is left is dropped; documents without a hit stay as they are.
    """
    short_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.struct("*").alias("carried"))
    known = window_set(benchmark, width, broadcast_bytes)

    # finding and cutting are one step, so a task needs one Python worker and reads each text once
    @pandas_udf("array<string>")
    def left(texts: pd.Series) -> pd.Series:
        return pd.Series([remaining(t, *known.hits(t)[:3]) for t in texts])

    @pandas_udf("array<string>")
    def left_of_joined(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        return pd.Series([remaining(*row) for row in zip(texts, hits.n_words, hits.starts, hits.ends, strict=True)])

    if known is None:
        rows = _joined_hits(rows, benchmark_windows(benchmark, width))
        kept = left_of_joined(F.col("carried.text"), F.col("h"))
    else:
        kept = left(F.col("text"))
    return rows.select("carried", F.explode(kept).alias("left")).select(
        *[(F.col("left") if c == "text" else F.col("carried")[c]).alias(c) for c in docs.columns])


def remaining(text: str | None, n_words: int, starts: Sequence[int], ends: Sequence[int]) -> list[str | None]:
    """The text without the hit words and what stands between them; an empty list if they are all its words."""
    if not len(starts):
        return [text]
    if sum(ends) - sum(starts) == n_words:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for a, b in zip(starts, ends, strict=True):
        kept.append(text[at:places[a][0]])
        at = places[b - 1][1]
    return ["\n".join([*kept, text[at:]])]
