"""Exact search for the largest inner products, with vectors grouped by length.

Candidates are sorted by length into buckets.  The longest bucket gives every
query a first k-th best score.  In any other bucket a candidate must reach that
score, which asks for a cosine of at least ``score / (query length * longest
length in the bucket)``: above 1 for all queries of a block, the block never meets
the bucket, and no vector of either moves; otherwise the
products over a few strong coordinates bound the rest, and only candidates within
the bound are multiplied in full.  Products are of integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecraft.llm.components import saved

BUCKET_ROWS = 8192
QUERY_ROWS = 1024
#: Coordinates used for the bound.
STRONG = 16
#: Classes of length for each doubling.
CLASSES = 4
PACKED = "block long, n int, longest double, ids binary, matrix binary"


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null where one is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of up to ``block_rows`` vectors of similar length, the longest first in each partition."""

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block_rows:
                yield from blocks(pd.concat(held))
                held = []
        if held:
            yield from blocks(pd.concat(held))

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for i in range(0, len(rows), block_rows):
            part = rows.iloc[i:i + block_rows]
            width = max(map(len, part.vector))
            matrix = np.zeros((len(part), width), np.int64)
            for at, v in enumerate(part.vector):
                matrix[at, :len(v)] = v
            small = np.abs(matrix).max(initial=0) < 2 ** 15
            yield pd.DataFrame([(0, len(part), float(part.length.max()), part.vec_id.to_numpy(np.int64).tobytes(),
                                 (b"h" if small else b"q") + matrix.astype(np.int16 if small else np.int64).tobytes())],
                               columns=["block", "n", "longest", "ids", "matrix"])

    # the written blocks keep their numbers if a task runs again
    return saved(rows.mapInPandas(pack, PACKED)).withColumn("block", F.monotonically_increasing_id())


def _matrix(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, np.int16 if raw[:1] == b"h" else np.int64, offset=1).reshape(n, -1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
          floors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of each query's best k that reach its floor."""
    width = max(queries.shape[1], rows.shape[1])
    q, c = (np.pad(m.astype(float), ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    q_length, c_length = np.sqrt((q * q).sum(1)), np.sqrt((c * c).sum(1))
    exact = q_length.max(initial=0) * c_length.max(initial=0) < 2 ** 52
    open_ = np.flatnonzero(floors <= q_length * c_length.max(initial=0) * (1 + 1e-9) + 1e-6)
    if not len(open_):
        return  # too short for every query
    strong = np.argsort(-(q[open_] ** 2).sum(0), kind="stable")[:STRONG]
    rest = [np.sqrt(np.maximum(length ** 2 - (m[:, strong] ** 2).sum(1), 0)) for m, length in ((q, q_length), (c, c_length))]
    bound = q[open_][:, strong] @ c[:, strong].T + np.outer(rest[0][open_], rest[1])
    within = bound * (1 + np.sign(bound) * 1e-9) + 1e-6 >= floors[open_, None]
    for at, mask in zip(open_, within, strict=True):
        near = np.flatnonzero(mask & (ids != query_ids[at]))
        if not len(near):
            continue
        if exact:
            scores = (c[near] @ q[at]).astype(np.int64)
        else:
            scores = np.pad(rows, ((0, 0), (0, width - rows.shape[1]))).astype(np.int64)[near] @ np.pad(
                queries[at].astype(np.int64), (0, width - queries.shape[1]))
        names = ids[near]
        order = np.lexsort((names, -scores))
        found: set[tuple[int, int]] = set()  # a repeated row counts once
        for i in order:
            if scores[i] < floors[at] or len(found) == k:
                break
            found.add((int(names[i]), int(scores[i])))
        yield from ((int(query_ids[at]), name, score) for name, score in found)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long).  ``is_query`` picks
    the queries, which meet all rows in blocks.  Ties go to the smaller id.  Rows
    without id or vector, or with an empty one, take no part; shorter vectors end in
    zeros; rows that repeat an id and vector count once, and rows with a query's own
    id are no candidates of it.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector", length.alias("length"))
    buckets = max(1, -(-usable.count() // BUCKET_ROWS))
    # the id splits lengths that very many vectors share
    candidates = _packed(usable.repartitionByRange(buckets, F.col("length").desc(), "vec_id")
                         .sortWithinPartitions(F.col("length").desc(), "vec_id"), BUCKET_ROWS)
    queries = _packed(usable.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                      .select("vec_id", "vector", length.alias("length")), QUERY_ROWS)
    top = candidates.orderBy(F.col("longest").desc(), "block").limit(1).select("block")
    first = _searched(queries.withColumns({"floors": F.lit(None).cast("binary"), "needed": F.lit(0.0)}), candidates.join(top, "block"), k)
    first = saved(first)
    kth = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") >= k)
           .select("query_id", "floor"))
    others = _searched(saved(_with_floors(queries, kth)), candidates.join(top, "block", "left_anti"), k)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (first.union(others).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _with_floors(queries: DataFrame, kth: DataFrame) -> DataFrame:
    """Query blocks with the least score that still counts for each query, and the least length that can reach one."""

    def add(queries: pd.DataFrame, floors: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(floors.query_id, floors.floor, strict=True))
        found, needed = [], []
        for ids, matrix in zip(queries.ids, queries.matrix, strict=True):
            ids = np.frombuffer(ids, np.int64)
            least = np.array([known.get(i, -np.inf) for i in ids.tolist()])
            length = np.sqrt((_matrix(matrix, len(ids)).astype(float) ** 2).sum(1))
            found.append(least.tobytes())
            needed.append(float((np.maximum(least, 0) / np.maximum(length, 1)).min()))
        return queries.assign(floors=found, needed=needed)

    def numbered(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame({"block": row.block, "query_id": np.frombuffer(row.ids, np.int64)})

    places = queries.select("block", "ids").mapInPandas(numbered, "block long, query_id long")
    floors = places.join(kth, "query_id")
    return queries.groupBy("block").cogroup(floors.groupBy("block")).applyInPandas(add, PACKED + ", floors binary, needed double")


def meetings(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``query_block, block``: the candidate blocks with a vector long enough for some query of a block.

    Blocks meet by classes of length; only their numbers and lengths are joined.
    """
    kind = lambda length: F.floor(F.log2(F.greatest(length, F.lit(1.0))) * CLASSES).cast("int")
    longest = candidates.agg(F.max("longest")).first()[0] or 0.0
    lengths = candidates.select("block", "longest", kind(F.col("longest")).alias("kind"))
    least = F.col("needed") * (1 - 1e-9) - 1e-6
    wanted = queries.select(F.col("block").alias("query_block"), least.alias("least")).where(F.col("least") <= longest)
    first = kind(F.greatest("least", F.lit(0.0)))
    wanted = wanted.withColumn("kind", F.explode(F.sequence(first, F.greatest(first, kind(F.lit(longest))))))
    return wanted.join(lengths, "kind").where(F.col("longest") >= F.col("least")).select("query_block", "block")


def _searched(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every candidate block for every query that it can matter to."""

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.ids, np.int64)
                floors = np.full(len(query_ids), -np.inf) if r.floors is None else np.frombuffer(r.floors)
                found = _best(query_ids, _matrix(r.queries, len(query_ids)), ids, _matrix(r.matrix, len(ids)), floors, k)
                yield pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"], dtype=np.int64)

    blocks = queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                            F.col("matrix").alias("queries"), "floors")
    return (meetings(queries, candidates).join(blocks, "query_block").join(candidates.select("block", "ids", "matrix"), "block")
            .mapInPandas(search, "query_id long, vec_id long, score long"))
