"""Remove passages of lines that occur earlier in the corpus.

Every three consecutive lines of a document are a window.  The first occurrence
of a window, by document id and then place, stays; the lines covered by any later
occurrence are removed, overlaps counting once.  Everything runs in Spark's own
functions: windows are hashed, counted with a map-side combine and joined back,
so a passage shared by much of the corpus costs one row per document that has it,
and adaptive execution splits its share of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def dedupe_lines(docs: DataFrame, window: int = WINDOW, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` for every row of ``docs``.

    Lines end at a line feed and are compared exactly.  A document of fewer than
    ``window`` lines, an empty or a null text stays as it is (null has no lines).
    Rows that share both id and text count as one document and are treated alike;
    a null id comes before all others.  ``carried`` names further columns of ``docs``
    to return.
    """
    rows = docs.select("doc_id", F.split("text", "\n", -1).alias("lines"), F.xxhash64("text").alias("digest"),
                       F.struct(F.lit(0), *carried).alias("carried"))
    width = F.size("lines") - (window - 1)
    at = F.transform(F.sequence(F.lit(1), width), lambda i: F.struct(
        i.alias("place"),
        F.xxhash64(*[F.element_at("hashes", i + k) for k in range(window)]).alias("hash"),
        F.hash(*[F.element_at("hashes", i + k) for k in range(window)], F.lit(window)).alias("more")))
    hashes = F.explode(F.array(F.transform("lines", lambda line: F.xxhash64(line))))
    places = (rows.where(width > 0).select("doc_id", "digest", "lines", hashes.alias("hashes"))
              .select("doc_id", "digest", F.explode(at).alias("w")).select("doc_id", "digest", "w.*"))
    first = (places.groupBy("hash", "more")
             .agg(F.min(F.struct("doc_id", "digest", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "more", "first"))
    later = (places.join(first, ["hash", "more"])
             .where(~F.struct("doc_id", "digest", "place").eqNullSafe(F.col("first")))
             .groupBy("doc_id", "digest").agg(F.collect_set("place").alias("places"))
             .select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"),
                     F.array_distinct(F.flatten(F.transform(
                         "places", lambda p: F.sequence(p, p + (window - 1))))).alias("covered")))
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size("lines")), "covered"),
                       lambda i: F.element_at("lines", i))
    return (rows.join(later, rows.doc_id.eqNullSafe(F.col("_id")) & (rows.digest == F.col("_digest")), "left")
            .select("doc_id",
                    F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
                    F.greatest(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
                    F.array_join(F.when(F.col("covered").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
                    *[F.col("carried")[c].alias(c) for c in carried]))
