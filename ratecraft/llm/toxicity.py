"""Toxicity scores that see through disguised spelling.

Abusive words are often written with look-alike digits and signs, spaced or
dotted letters, or letters repeated.  Every suspicious token becomes a lattice of
the letters it may stand for, and a Viterbi search under a character trigram
model picks the likeliest spelling.  The restored words and the plain ones are
then weighed by how much oftener their beginnings occur in texts labelled toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import short_batches
from ratecraft.llm.labelled import fit_logistic, labelled_sample, logistic

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
# Model symbols: 0 between words, 1-26 letters a-z, 27 any other letter.
SYMBOLS = 28
_SYMBOL_OF_BYTE = np.zeros(256, np.int64)
_SYMBOL_OF_BYTE[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL_OF_BYTE[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL_OF_BYTE[128:] = 27

WORD = re.compile(r"[^\W\d_]+")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*]{1,3}[^\W_@$!|+(€]|[ .\-_*]{1,3}[@$!|+(€]){3,}(?![^\W_])")
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+(€]+[^\W\d_]|^[0-9@$!|+(€]+[^\W\d_]|[^\W\d_][.\-_*]+[^\W\d_]")
CACHE = 200_000


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def trigram_counts(text: str) -> np.ndarray:
    """How often each three symbols follow each other, word ends included."""
    s = _SYMBOL_OF_BYTE[np.frombuffer(f"  {text}  ".encode("utf-8", "replace"), np.uint8)]
    return np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)


def features(word: str) -> list[str]:
    """The whole word and its beginnings of 4 to 8 letters."""
    return [word + "$", *(word[:n] for n in range(4, min(8, len(word)) + 1))]


@dataclass
class ToxicityModel:
    """``cost[a, b, c]``: -log P(c | a, b).  ``weights``: evidence of a word or beginning."""

    cost: np.ndarray
    weights: dict[str, float]
    curve: tuple[float, float] = (0.0, 1.0)
    _known: dict[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._starts = {f[:3] for f in self.weights}

    def restore(self, token: str) -> str:
        """The likeliest plain spelling of a disguised token (lower case)."""
        found = self._known.get(token)
        if found is None:
            found = self._viterbi(token)
            if len(self._known) >= CACHE:
                self._known.clear()
            self._known[token] = found
        return found

    def _viterbi(self, token: str) -> str:
        # a state is the last two symbols; its value the cost and the letters so far, linked backwards
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", token, re.S):
            sign, times = run[1], len(run[0])
            if sign.isalpha():
                letters = sign
            else:
                letters = LOOKALIKES.get(sign, "")
            if not letters:
                continue  # a separator inside the word stands for nothing
            options = [(c, 0.0 if times != 2 else 0.7) for c in letters]
            if times > 1:
                options += [(c + c, 0.0 if times == 2 else 0.7) for c in letters]
            if not sign.isalpha():
                options.append(("", 6.0 * times))
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in states.items():
                for letters_out, price in options:
                    x, y, total, way = a, b, cost + price, path
                    for c in letters_out:
                        z = _symbol(c)
                        total += self.cost[x, y, z]
                        x, y, way = y, z, (c, way)
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = (total, way)
            states = after
        way = min((cost + self.cost[a, b, 0], i, path)
                  for i, ((a, b), (cost, path)) in enumerate(states.items()))[2]
        out = []
        while way:
            out.append(way[0])
            way = way[1]
        return "".join(reversed(out))

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text, disguised ones also in their restored spelling."""
        low = (text or "").lower()
        tokens = set(low.split())
        words = {t for t in tokens if t.isalpha()}
        for token in tokens - words:
            words.update(WORD.findall(token))
            core = token.strip(".,;:?!*#%&\"'()[]{}<>")
            if DISGUISED.search(core):
                words.add(self.restore(core))
            elif (stripped := token.rstrip(".,;:?!")) != core and DISGUISED.search(stripped):
                words.add(self.restore(stripped))
        if STRETCHED.search(" ".join(words)):
            words.update([self.restore(w) for w in words if STRETCHED.search(w)])
        for spaced in SPACED.finditer(low):
            words.add(self.restore(re.sub(r"[ .\-_*]", "", spaced[0])))
        return words

    def evidence(self, text: str | None) -> float:
        """The strongest weight of any word; 0 where nothing speaks for toxicity."""
        best = 0.0
        for word in self.words(text):
            if word[:3] in self._starts:
                best = max(best, max(self.weights.get(f, 0.0) for f in features(word)))
        return best

    def score(self, text: Column) -> Column:
        """A column with the probability that the text is toxic; null counts as empty text."""
        model = self

        @pandas_udf("double")
        def toxicity_score(texts: pd.Series) -> pd.Series:
            found = np.array([model.evidence(t) for t in texts], float)
            return pd.Series(logistic(model.curve[0] + model.curve[1] * found))

        return toxicity_score(text)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}


def corpus_trigrams(docs: DataFrame) -> np.ndarray:
    """Trigram counts over every document; the result has ``SYMBOLS ** 3`` cells at any size."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.text:
                total += trigram_counts(text) if len(text) > 20_000 else 0
            short = [t for t in batch.text if len(t) <= 20_000]
            for i in range(0, len(short), 200):
                total += trigram_counts("  ".join(short[i:i + 200]))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "n": total[seen]})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS ** 3)
    counts[found.cell.to_numpy(int)] = found.n.to_numpy(float)
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def character_model(counts: np.ndarray, telling: Iterable[str] = ()) -> np.ndarray:
    """Costs from the counts, with the ``telling`` words given a twentieth of the mass.

    A disguised token is likelier than other text to hide one of those words.
    """
    extra = np.zeros(SYMBOLS ** 3)
    for word in telling:
        extra += trigram_counts(word)
    if extra.sum():
        counts = counts + extra.reshape(counts.shape) * max(counts.sum(), 1.0) / 20 / extra.sum()
    single = counts.sum((0, 1)) + 1.0
    single /= single.sum()
    pair = counts.sum(0) + 5.0 * single
    pair /= pair.sum(1, keepdims=True)
    triple = counts + 5.0 * pair
    return -np.log(triple / triple.sum(2, keepdims=True))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
                 sample: int = 10_000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents (``labels.toxic``), and the characters of all.

    Three quarters of the sample give the word weights, the rest the curve.
    """
    short_batches(docs.sparkSession)
    rows = labelled_sample(docs, labels, "toxic", usable, sample)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.text, batch.label, strict=True):
                seen[int(label)].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
                seen[int(label)][""] += 1
        names = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"feature": names, "clean": [seen[0][n] for n in names],
                            "toxic": [seen[1][n] for n in names]}).astype({"feature": "object"})

    counted = (rows.where("part < 3").select("text", F.least("label", F.lit(1)).alias("label"))
               .mapInPandas(count, "feature string, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where("feature = '' or toxic >= 4 and toxic > clean").toPandas())
    totals = counted[counted.feature == ""]
    n_clean, n_toxic = (float(totals[c].sum()) for c in ("clean", "toxic"))
    told = counted[counted.feature != ""]
    weight = (np.log((told.toxic + 0.5) / (n_toxic + 1.0))
              - np.log((told.clean + 0.5) / (n_clean + 1.0)))
    weights = {f: float(w) for f, w in zip(told.feature, weight, strict=True) if w > 1.0}
    strong = sorted((f for f in weights if f.endswith("$")), key=lambda f: (-weights[f], f))[:200]
    model = ToxicityModel(character_model(corpus_trigrams(docs), (f[:-1] for f in strong)), weights)

    @pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype=float)

    held = rows.where("part = 3").select("label", evidence("text").alias("e")).toPandas()
    curve = fit_logistic(held[["e"]].to_numpy(float), held.label.to_numpy(float))
    return ToxicityModel(model.cost, weights, (float(curve[0]), float(curve[1])))
