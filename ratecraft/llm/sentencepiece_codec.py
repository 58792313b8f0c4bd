"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into units that no vocabulary piece can straddle.  Within a unit an
agenda of adjacent symbol pairs, ordered by the score of the piece they would
make and then from left to right, merges one pair at a time until no pair is in
the vocabulary.  Characters without a piece become byte pieces.  The agendas of
all new units of an Arrow batch advance together, as arrays; a long unit has a heap
for its agenda, since it takes as many steps as it has characters.

Texts repeat most of their words, so the result of a unit is remembered.  Every
unit is also encoded and decoded by the sentencepiece library when it is first
seen, and any difference is an error.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import short_batches

SPACE = "▁"
#: Units remembered by a worker, about 30 MB at the usual length of a word.
REMEMBERED = 50_000
#: Longer units are encoded anew each time.
LONGEST_REMEMBERED = 64
#: Longer units get an agenda of their own.
LONGEST_TOGETHER = 256
#: Texts encoded at a time.
ENCODED_TOGETHER = 500
#: An agenda entry is its pair's rank times this, plus its place.
PLACES = 1 << 40
NO_PAIR = np.iinfo(np.int64).max
RESULT = "n_tokens long, ids string, decoded string"


class PieceCodec:
    """Encoder and decoder over the pieces and scores of one model file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        ids = {self.pieces[i]: i for i in plain}
        self.space_id = ids[SPACE]
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.end = str(lib.eos_id())
        # symbols: piece ids, then numbers for characters that only occur inside pieces
        symbols = dict(ids)
        for c in sorted({c for p in ids for c in p} - symbols.keys()):
            symbols[c] = size + len(symbols)
        self._size = size
        self._width = max(symbols.values()) + 1
        self._symbol_of_char = np.full(0x110000, -1, np.int64)
        for p, s in symbols.items():
            if len(p) == 1:
                self._symbol_of_char[ord(p)] = s
        # each way to make a piece of two symbols, with the piece and its rank by score
        ranks = {s: r for r, s in enumerate(sorted({-lib.get_score(i) for i in plain}))}
        made = sorted((symbols[p[:k]] * self._width + symbols[p[k:]], i, ranks[-lib.get_score(i)])
                      for p, i in ids.items() for k in range(1, len(p))
                      if p[:k] in symbols and p[k:] in symbols)
        self._pairs, self._piece_of_pair, self._rank_of_pair = np.array([*made, (NO_PAIR, -1, 0)], np.int64).T.copy()
        self._units = re.compile(self._unit_pattern(ids), re.S)
        self._seen: dict[str, str] = {}
        self._altered: dict[str, str] = {}  # units that do not come back as they were

    @staticmethod
    def _unit_pattern(pieces: Iterable[str]) -> str:
        """A unit goes on while its last two characters stand together in some piece.

        That is looked up for ASCII signs and the space; other characters always
        go on.  Signs that occur in no longer piece are units of their own.
        """
        before: dict[str, set[str]] = defaultdict(set)
        joined = set()
        for p in pieces:
            for a, b in zip(p, p[1:]):
                before[b].add(a)
                joined |= {a, b}
        signs = [SPACE, *(chr(c) for c in range(128) if not chr(c).isalnum() and c != 32)]
        text = lambda chars: re.escape("".join(sorted(chars)))
        alone = text(c for c in signs if c not in joined)
        goes_on = [f"(?<=[{text(before[c])}]){re.escape(c)}" for c in signs if before[c] and c != SPACE]
        after_sign = f"(?=[{text(c for c in signs if before[c] and c != SPACE)}])(?:{'|'.join(goes_on)})"
        spaces = f"(?<=[{text(before[SPACE])}]){SPACE}" if before[SPACE] else "(?!)"
        return f"[{alone}]|[^{alone}][^{text(signs)}]*(?:{after_sign}[^{text(signs)}]*|{spaces}[^{text(signs)}]*)*"

    def _agenda(self, symbol: np.ndarray, left: np.ndarray, right: np.ndarray,
                piece: np.ndarray) -> np.ndarray:
        """Agenda entries of the pairs at ``left`` and ``right``; ``NO_PAIR`` where they make no piece.

        ``piece`` takes the piece that each pair would make, at its left place.
        """
        a, b = symbol[left], symbol[right]
        key = a * self._width + b
        key[(a < 0) | (b < 0)] = -1
        at = self._pairs.searchsorted(key)
        piece[left] = self._piece_of_pair[at]
        return np.where(self._pairs[at] == key, self._rank_of_pair[at] * PLACES + left, NO_PAIR)

    def merge(self, units: list[str]) -> list[list[int]]:
        """The ids of each unit (none of them empty)."""
        chars = np.frombuffer("".join(units).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        counts = np.fromiter(map(len, units), np.int64, len(units))
        start = np.cumsum(counts) - counts
        symbol, piece = self._symbol_of_char[chars], np.empty(len(chars), np.int64)
        alive = np.ones(len(chars), bool)
        index = np.empty(len(chars), np.int64)
        # of the symbols still in play: their places in the text, and the entry of each with the next
        place = np.arange(len(chars))
        entry = np.full(len(chars), NO_PAIR)
        last = np.zeros(len(chars), bool)
        last[start + counts - 1] = True
        at = np.flatnonzero(~last)
        entry[at] = self._agenda(symbol, at, at + 1, piece)
        while len(place):
            best = np.minimum.reduceat(entry, np.cumsum(counts) - counts)
            open_ = best < NO_PAIR
            merged = best[open_] % PLACES
            index[place] = np.arange(len(place))
            left = index[merged]
            alive[place[left + 1]] = False
            symbol[merged] = piece[merged]
            last[left] = last[left + 1]
            keep = np.repeat(open_, counts)
            keep[left + 1] = False
            counts = counts[open_] - 1
            place, entry, last = place[keep], entry[keep], last[keep]
            index[place] = np.arange(len(place))
            left = index[merged]
            entry[left] = NO_PAIR
            before = left[left > 0] - 1
            at = np.concatenate([left, before])
            at = at[~last[at]]
            entry[at] = self._agenda(symbol, place[at], place[at + 1], piece)
        out = symbol[alive]
        bounds = np.cumsum(np.add.reduceat(alive.astype(np.int64), start)).tolist()
        if ((out < 0) | (out >= self._size)).any():
            return self._with_bytes(out.tolist(), chars[alive].tolist(), bounds)
        out = out.tolist()
        return [out[a:b] for a, b in zip([0, *bounds], bounds)]

    @cached_property
    def _made(self) -> dict[int, tuple[int, int]]:
        """Rank and piece of each pair of symbols that makes one."""
        return dict(zip(self._pairs.tolist(), zip(self._rank_of_pair.tolist(), self._piece_of_pair.tolist()), strict=True))

    def merge_long(self, unit: str) -> list[int]:
        """The ids of one unit of any length: a heap of pairs over a list of linked symbols."""
        chars = np.frombuffer(unit.encode("utf-32-le", "replace"), np.uint32)
        symbol = self._symbol_of_char[chars].tolist()
        n, made, width = len(symbol), self._made, self._width
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def pair(left: int, right: int) -> tuple[int, int] | None:
            return made.get(symbol[left] * width + symbol[right]) if symbol[left] >= 0 <= symbol[right] else None

        # an entry holds for as long as its place and the next still make its piece
        agenda = [(p[0], i, p[1], i + 1) for i in range(n - 1) if (p := pair(i, i + 1))]
        heapify(agenda)
        gone = bytearray(n)
        while agenda:
            _, left, piece, right = heappop(agenda)
            if gone[left] or after[left] != right or (p := pair(left, right)) is None or p[1] != piece:
                continue
            symbol[left], gone[right] = piece, 1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if p := pair(left, following):
                    heappush(agenda, (p[0], left, p[1], following))
            if (previous := before[left]) >= 0 and (p := pair(previous, left)):
                heappush(agenda, (p[0], previous, p[1], left))
        left = [i for i in range(n) if not gone[i]]
        return self._with_bytes([symbol[i] for i in left], chars[left].tolist(), [len(left)])[0]

    def _with_bytes(self, symbols: list[int], chars: list[int], bounds: list[int]) -> list[list[int]]:
        """Cut into units, with byte pieces for the characters that have no piece."""
        out = []
        for a, b in zip([0, *bounds], bounds):
            ids: list[int] = []
            for s, c in zip(symbols[a:b], chars[a:b]):
                ids += [s] if 0 <= s < self._size else [self.byte_ids[x] for x in chr(c).encode()]
            out.append(ids)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids: control pieces give nothing, the space added in front is taken off."""
        return self._joined(ids).replace(SPACE, " ").removeprefix(" ")

    def _joined(self, ids: Iterable[int]) -> str:
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if not self.library.is_control(i):
                out.append(self.pieces[i])
        out.append(raw.decode("utf-8", "replace"))
        return "".join(out)

    def _learn(self, units: list[str]) -> dict[str, str]:
        """Encode and decode new units with the agenda, and hold both against the library."""
        short = [u for u in units if len(u) <= LONGEST_TOGETHER]
        together = dict(zip(short, self.merge(short), strict=True)) if short else {}
        ids = [together[u] if u in together else self.merge_long(u) for u in units]
        # behind a line feed, a unit stands for the library as it does inside a text
        theirs = self.library.encode(["\n" + u.replace(SPACE, " ") for u in units], num_threads=1)
        skip = len(self.library.encode("\n"))
        for unit, own, expected in zip(units, ids, theirs, strict=True):
            if own != expected[skip:]:
                raise ValueError(f"encoding differs from the library for {unit!r}")
        if self.library.decode([self.space_id, *chain.from_iterable(ids)]) != "".join(units).replace(SPACE, " "):
            for unit, own in zip(units, ids, strict=True):
                text = self.library.decode([self.space_id, *own])
                if self.decode([self.space_id, *own]) != text:
                    raise ValueError(f"decoding differs from the library for {unit!r}")
                if text != unit.replace(SPACE, " "):
                    self._altered[unit] = text
        return {unit: " ".join(map(str, own)) for unit, own in zip(units, ids, strict=True)}

    def encode_batch(self, texts: Iterable[str | None]) -> list[tuple[int, str, str]]:
        """(number of ids, ids joined by a space, decoded text) of each text, an end id last."""
        cut = [self._units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._seen) > REMEMBERED:
            self._seen = {}
        self._altered = {}
        fresh = list(set(chain.from_iterable(cut)) - self._seen.keys())
        for i in range(0, len(fresh), 20_000):
            self._seen |= self._learn(fresh[i:i + 20_000])
        ids_of, out = self._seen.__getitem__, []
        for units in cut:
            ids = " ".join([*map(ids_of, units), self.end])
            text = "".join([self._altered.get(u, u) for u in units] if self._altered else units)
            out.append((ids.count(" ") + 1, ids, text.replace(SPACE, " ")[1:]))
        for unit in [u for u in fresh if len(u) > LONGEST_REMEMBERED or u in self._altered]:
            del self._seen[unit]
        return out


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCodec(f.read())


def encode_decode(spark: SparkSession, text: Column, model_file: str) -> Column:
    """A struct ``n_tokens, ids, decoded`` for each text.

    ``ids`` are decimal ids with one space between them, the end id last; null
    and empty texts have the end id only.  The model file is handed to the
    executors by Spark.
    """
    short_batches(spark)
    spark.sparkContext.addFile(model_file)
    name = model_file.rpartition("/")[2]

    @pandas_udf(RESULT)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(name)
        for texts in batches:
            # results leave in small parts, as they are several times larger than the texts
            for i in range(0, len(texts), ENCODED_TOGETHER):
                yield pd.DataFrame(codec.encode_batch(texts.iloc[i:i + ENCODED_TOGETHER]),
                                   columns=["n_tokens", "ids", "decoded"])

    return encoded(text)
