"""Quality scores from how well good and bad example text helps to compress a document.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A document is compressed in blocks with each of them.  The
difference of the two compressed sizes, divided by the document's own size, says
which examples it resembles; together with the compressed size itself (text that
repeats itself shrinks under either dictionary) it goes through a logistic curve
fitted on labelled documents that were kept out of the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import short_batches
from ratecraft.llm.labelled import fit_logistic, labelled_sample, logistic

BLOCK = 2048
DICTIONARY_BYTES = 64 * 1024
BLOCKS_PER_DOC = 8


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "replace")
    return [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def sizes(self, text: str | None) -> tuple[float, float]:
        """(bad size - good size) / own size, and good size / own size; zeros for empty text."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        own = with_good = with_bad = 0
        for block in _blocks(text):
            own += len(block)
            with_good += len(good.compress(block))
            with_bad += len(bad.compress(block))
        return ((with_bad - with_good) / own, with_good / own) if own else (0.0, 0.0)

    def score(self, text: Column) -> Column:
        """A column with the probability that the text is good; null counts as empty text."""
        model = self

        @pandas_udf("double")
        def quality_score(texts: pd.Series) -> pd.Series:
            sizes = np.array([model.sizes(t) for t in texts]).reshape(-1, 2)
            return pd.Series(logistic(model.weights[0] + sizes @ np.array(model.weights[1:])))

        return quality_score(text)


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the plain examples where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column,
                sample: int = 9000) -> CompressionClassifier:
    """Fit on at most ``sample`` labelled documents (``labels.quality``: 1 good, 0 bad).

    Half of the sample gives the dictionaries, with at most ``BLOCKS_PER_DOC``
    evenly spread blocks of a document.  The other half fits the curve; its
    texts are compressed on the executors and only the sizes come back.
    """
    short_batches(docs.sparkSession)
    rows = labelled_sample(docs, labels, "quality", usable, sample)
    spread = F.expr(
        f"transform(sequence(0, {BLOCKS_PER_DOC - 1}), i -> substring(text,"
        f" cast(i * greatest(length(text), {BLOCKS_PER_DOC * BLOCK}) / {BLOCKS_PER_DOC} as int) + 1, {BLOCK}))")
    examples = (rows.where("part < 2")
                .select("label", F.explode(spread).alias("block"))
                .where("block != ''").toPandas())
    by_label = {k: [b.encode("utf-8", "replace") for b in examples.block[examples.label == k]]
                for k in (0, 1)}
    model = CompressionClassifier(_dictionary(by_label[1]), _dictionary(by_label[0]))

    @pandas_udf("difference double, size double")
    def sizes(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.sizes(t) for t in texts], columns=["difference", "size"])

    held = rows.where("part >= 2").select("label", sizes("text").alias("s")).select("label", "s.*").toPandas()
    weights = fit_logistic(held[["difference", "size"]].to_numpy(float), held.label.to_numpy(float))
    return CompressionClassifier(model.good, model.bad, tuple(map(float, weights)))
