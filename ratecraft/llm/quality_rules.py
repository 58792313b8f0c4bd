"""Quality rules: counts over each text, fixed limits, and an isolation forest over the counts.

Fixed limits find texts that are too short or repeat themselves.  Other junk has
unusual words.  The forest cuts the space of the words' statistics at random until
good documents stand alone.  Where it takes few cuts to leave all good
documents behind, a text is an outlier.  Labelled documents tell how few are too few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import saved, short_batches

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
TREES = 100
#: Documents in a tree: a forest of this kind tells outliers apart by growing each tree on few rows.
TREE_SAMPLE = 256
DEPTH = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUDGED = "base_failed boolean, depth double"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words covered by runs of ``window`` words that occur more than once, first occurrences included."""
    n = len(words)
    if n <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    runs = codes[:n - window + 1]
    for k in range(1, window):
        # numbered anew at each step, so that the numbers of long texts stay small
        _, runs = np.unique(runs * len(numbers) + codes[k:n - window + 1 + k], return_inverse=True)
    at = np.flatnonzero(np.bincount(runs)[runs] > 1)
    covered = np.zeros(n, bool)
    for k in range(window):
        covered[at + k] = True
    return int(covered.sum())


def counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a text; null counts as empty.

    Words lie between ASCII white space.  A line counts as repeated when it has a
    word and equals an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def base_failed(rows: np.ndarray) -> np.ndarray:
    return (rows[:, 0] < FEWEST_WORDS) | (100 * rows[:, 4] > MOST_REPEATED_PERCENT * rows[:, 0])


def shares(rows: np.ndarray) -> np.ndarray:
    """Characters and symbols per word: what words look like (the fixed limits judge how they repeat)."""
    return rows[:, 1:3] / np.maximum(rows[:, :1], 1)


class IsolationForest:
    """Random trees over a sample; each row's depth tells how long it stays among good rows."""

    def __init__(self, rows: np.ndarray, good: np.ndarray, seed: int = 7):
        self.column = np.full((TREES, 2 ** (DEPTH + 1) - 1), -1, np.int8)
        self.cut = np.zeros(self.column.shape, np.float32)
        self.depth = np.zeros(self.column.shape, np.float32)
        random = np.random.default_rng(seed)
        for tree in range(TREES):
            some = random.permutation(len(rows))[:TREE_SAMPLE]
            self._grow(tree, rows[some], good[some], random)

    def _grow(self, tree: int, rows: np.ndarray, good: np.ndarray, random: np.random.Generator) -> None:
        todo = [(0, 0, np.arange(len(rows)))]
        while todo:
            node, depth, some = todo.pop()
            low, high = (f(rows[some], axis=0) if len(some) else np.zeros(rows.shape[1]) for f in (np.min, np.max))
            open_ = np.flatnonzero(high > low)
            left = int(good[some].sum())
            if depth == DEPTH or left <= 1 or not len(open_):
                # rows that were not told apart would need so many more cuts
                self.depth[tree, node] = depth + (2 * (np.log(left) + 0.5772) - 2 * (left - 1) / left if left > 1 else 0)
                continue
            column = random.choice(open_)
            cut = random.uniform(low[column], high[column])
            self.column[tree, node], self.cut[tree, node] = column, cut
            above = rows[some, column] > np.float32(cut)
            todo += [(2 * node + 1, depth + 1, some[~above]), (2 * node + 2, depth + 1, some[above])]

    def depths(self, rows: np.ndarray) -> np.ndarray:
        """Mean depth of each row over all trees, to three decimals."""
        trees, node = np.arange(TREES)[None, :], np.zeros((len(rows), TREES), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            column = self.column[trees, node]
            below = 2 * node + 1 + (rows[at, column] > self.cut[trees, node])
            node = np.where(column < 0, node, below)
        return self.depth[trees, node].mean(1, dtype=np.float64).round(3)


def threshold(depths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The least depth of a document to keep, by the labels; 0 (keep all) without both kinds.

    ``good`` and ``bad`` count the documents at each of ``depths``, in rising order.  The
    threshold lies midway between two neighbouring depths, where the shares of good documents
    kept and of bad ones rejected have the greatest sum.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    gain = np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum()
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return 0.0
    return float(depths[best] + depths[min(best + 1, len(depths) - 1)]) / 2


class QualityRules:
    def __init__(self, forest: IsolationForest | None, least_depth: float):
        self.forest, self.least_depth = forest, least_depth

    def judge(self) -> Column:
        """A struct of ``base_failed`` and ``depth`` from ``COUNTS``; what is less deep than ``least_depth`` is an outlier."""
        forest = self.forest

        @pandas_udf(JUDGED)
        def judged(counted: pd.DataFrame) -> pd.DataFrame:
            rows = counted.to_numpy(np.int64)
            return pd.DataFrame({"base_failed": base_failed(rows),
                                 "depth": forest.depths(shares(rows)) if forest else np.zeros(len(rows))})

        return judged(F.struct(*COUNTS))


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` for every row of ``docs`` (``doc_id``, ``text``); as it is if it has them.

    Texts are counted whole, whatever their length.
    """
    if set(COUNTS) <= set(docs.columns):
        return docs.select("doc_id", *COUNTS)
    short_batches(docs.sparkSession)

    @pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.array([counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS)), columns=list(COUNTS))

    return docs.select("doc_id", counted("text").alias("made")).select("doc_id", "made.*")


def fit_rules(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityRules:
    """Fit the forest and its threshold on the labelled documents that pass the fixed limits.

    The trees' rows are drawn from all of these documents, and all of them set the
    threshold.  An id labelled twice has the higher label.  Without labels only the fixed
    limits hold.  ``usable`` is a condition on the label rows.
    """
    known = labels.where(F.col("quality").isNotNull() & (F.lit(True) if usable is None else usable)).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"))
    rows = saved(with_counts(docs).join(known, "doc_id").withColumn("made", QualityRules(None, 0).judge()).where(
        "NOT made.base_failed").drop("made"))
    drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(TREES * TREE_SAMPLE).toPandas()
    if drawn.empty:
        return QualityRules(None, 0.0)
    forest = IsolationForest(shares(drawn[list(COUNTS)].to_numpy(np.int64)), drawn.good.to_numpy(bool))
    # depths have three decimals, so that few rows come back however many documents there are
    at = rows.withColumn("made", QualityRules(forest, 0).judge()).groupBy("made.depth").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("depth")
    return QualityRules(forest, threshold(at.depth.to_numpy(), at.good.to_numpy(), at.bad.to_numpy()))


def apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``depth`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, or comes from ``with_counts``.  A null or empty text
    has no words and fails; repeated rows are judged alike and other columns are ignored.
    """
    judged = with_counts(docs).withColumn("made", rules.judge()).select("doc_id", *COUNTS, "made.*")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("depth") >= rules.least_depth))
