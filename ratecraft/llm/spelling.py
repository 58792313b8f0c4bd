"""Group spelling variants: rare words with the frequent word that is one letter away.

Two words are near when one letter inserted, deleted or replaced turns one into the
other.  Comparing all words is out of the question, so the shorter word of a pair
gives two disjoint chunks, its halves, and the other gives the grams that stand where
such a chunk can be.  One edit leaves one chunk whole, moved by one place at most, so
near words meet at an equal chunk and gram.  The edit also leaves the first or the
last letter of the harmed half, which keeps apart the many words that share a common
half.  Words that meet are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.components import saved

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6
FEWEST = 5
#: A word's form is at least this many times as frequent as the word.
TIMES = 5


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in ``docs`` (``doc_id``, ``text``), with A to Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]+)"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", capitals, capitals.lower()))


def _signs(chunks: list[tuple[Column, Column, Column, Column]]) -> Column:
    """Rows ``size, half, chunk, end, letter``: each chunk with the first and with the last letter beside it."""
    return F.array(*[
        F.struct(size.alias("size"), half.alias("half"), chunk.alias("chunk"), F.lit(end).alias("end"),
                 F.substring(rest, place, 1).alias("letter"))
        for size, half, chunk, rest in chunks for end, place in (("first", 1), ("last", -1))])


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every pair of near words among ``words`` (``word, n``; at least 4 letters each), once."""
    word, size = F.col("word"), F.length("word")

    def halves(length: Column, shift: int) -> list[tuple[Column, Column, Column, Column]]:
        """The two chunks of a word of ``length`` letters, read from a word that is ``shift`` letters longer."""
        cut = F.floor(length / 2).cast("int")
        part = lambda start, n: F.substring(word, start + 1, n)
        return [(length, F.lit(1), part(F.lit(0), cut), part(cut, length)),
                (length, F.lit(2), part(cut + shift, length), part(F.lit(0), cut + shift))]

    chunks = words.select(word.alias("a"), F.col("n").alias("a_n"), F.inline(_signs(halves(size, 0))))
    grams = words.select(word.alias("b"), F.col("n").alias("b_n"),
                         F.inline(_signs(halves(size, 0) + halves(size - 1, 1))))
    met = chunks.join(grams, ["size", "half", "chunk", "end", "letter"])
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return met.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: forms followed to the last, twice as far in each round."""
    links, open_ = saved(forms.select("word", F.col("form").alias("root"))), True
    while open_:
        further = links.select(F.col("word").alias("_word"), F.col("root").alias("further"))
        links = saved(links.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        open_ = not links.where("moved").isEmpty()
        links = links.select("word", "root")
    return links


def group_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``words`` (``word``, one row an occurrence).

    Words shorter than ``shortest`` (4 at least) or with fewer than ``fewest``
    occurrences are left out, as are nulls.  ``form`` is the most frequent near word
    (of several the first in code-point order) if it has ``times`` the occurrences,
    else null.  ``root`` is where the forms of a word end, the word itself if it has
    none.  Other columns are ignored; an empty table gives an empty result.
    """
    counted = saved(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= fewest))
    pairs = near_pairs(counted).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.struct((-F.col("b_n")).alias("n"), "b").alias("near")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("b")).alias("near")))))
    alone = counted.select("word", "n", F.lit(None).cast("struct<n:bigint,b:string>").alias("near"))
    best = pairs.union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("near"))
    form = F.when(-F.col("near.n") >= times * F.col("n"), F.struct(F.col("near.b").alias("form"), (-F.col("near.n")).alias("n")))
    found = saved(best.select("word", "n", "n_near", form.alias("to")).select(
        "word", "n", "n_near", F.col("to.form").alias("form"), F.col("to.n").alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
