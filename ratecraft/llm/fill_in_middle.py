"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice, and its middle moves to the end behind markers.  Cuts are
counted in characters but made in bytes, so each text gets a set of the byte
offsets where a character starts.  The set is kept the way Roaring bitmaps are:
offsets are grouped by 65,536, each group in the smallest of three containers, with
the number of offsets before it.  The k-th boundary is then a search over these
numbers and a selection within one container, and a very long text costs two bytes
a character at most.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import short_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Offsets that share a container.
GROUP = 1 << 16
#: An array of more offsets is larger than a bitmap.
LONGEST_ARRAY = 4096
CUTS = "n long, first long, second long, first_byte long, second_byte long"


class ArrayContainer:
    """Offsets one by one."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class RunContainer:
    """First offset of each stretch without gaps, and the offsets before it."""

    def __init__(self, offsets: np.ndarray, new: np.ndarray):
        self.starts, self.before = offsets[new].astype(np.uint16), new.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(self.before.searchsorted(k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class BitmapContainer:
    """One bit an offset, in words of 64 with the number of offsets up to each."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(GROUP, bool)
        bits[offsets] = True
        self.words = np.packbits(bits).reshape(-1, 8)
        self.upto = np.cumsum(bits.reshape(-1, 64).sum(1))

    def select(self, k: int) -> int:
        word = int(self.upto.searchsorted(k, "right"))
        before = int(self.upto[word - 1]) if word else 0
        return word * 64 + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - before])


class BoundarySet:
    """The byte offsets where a character of a UTF-8 text starts, and the text's end."""

    def __init__(self, text: bytes):
        self.containers = []
        counts = []
        for base in range(0, len(text) + 1, GROUP):
            part = np.frombuffer(text[base:base + GROUP], np.uint8)
            offsets = np.flatnonzero((part & 0xC0) != 0x80)
            if base + GROUP > len(text):
                offsets = np.append(offsets, len(text) - base)
            self.containers.append(self._smallest(offsets))
            counts.append(len(offsets))
        self.upto = np.cumsum(counts)

    @staticmethod
    def _smallest(offsets: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
        new = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
        if 2 * len(new) <= min(len(offsets), LONGEST_ARRAY):
            return RunContainer(offsets, new)
        return ArrayContainer(offsets) if len(offsets) <= LONGEST_ARRAY else BitmapContainer(offsets)

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, k: int) -> int:
        """The k-th offset, counted from 0."""
        group = int(self.upto.searchsorted(k, "right"))
        before = int(self.upto[group - 1]) if group else 0
        return group * GROUP + self.containers[group].select(k - before)


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    rows = []
    for t, a, b in zip(text, one, other, strict=True):
        bounds = BoundarySet(t.encode("utf-8", "replace"))
        first, second = sorted((a % len(bounds), b % len(bounds)))
        rows.append((len(bounds) - 1, first, second, bounds.select(first), bounds.select(second)))
    return pd.DataFrame(rows, columns=["n", "first", "second", "first_byte", "second_byte"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id``, ``text``).

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text left as it is: ``plain_percent`` of the texts, empty ones and
    those that hold a marker themselves.  Cuts and forms follow from ``seed`` and the
    id, so a rerun repeats them, and rows with the same id are cut alike where their
    texts have the same length.  A null text counts as empty and a null id as empty
    text.  Texts of any length are cut anywhere; other columns are ignored.
    """
    short_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.withColumn("cut", pandas_udf(_cuts, CUTS)("text", number(0), number(1)))
    plain = (F.col("text") == "") | (number(2) % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(number(3) % 100 < spm_percent, "spm").otherwise("psm")
    raw, first, second = F.col("text").cast("binary"), F.col("cut.first_byte").cast("int"), F.col("cut.second_byte").cast("int")
    piece = lambda start, size: F.substring(raw, start + 1, size).cast("string")
    prefix = F.concat(F.lit(PREFIX), piece(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), piece(second, F.octet_length("text")))
    middle = F.concat(F.lit(MIDDLE), piece(first, second - first))
    return rows.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))
