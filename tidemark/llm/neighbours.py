"""Nearest neighbours by collision counting on single projections.

Vectors are dealt into blocks of bounded size. A block keeps one sorted array of positions for
each random projection. Around a query every array opens a window whose width grows by a fixed
factor (virtual rehashing: no hash is computed anew). A vector that falls into enough windows is
compared exactly, and a block is done with a query once its k-th best distance is within the
radius that the windows stand for.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.session import read_input

NEIGHBOURS = 10
PROJECTIONS = 64
# A vector at the radius lies in a window with probability 0.826; asking for 45 of 64 misses 1 in 150.
WIDTH, COLLISIONS = 2.719, 45
GROWTH = 1.25
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 65536
SEARCHED_AT_ONCE = 1024  # queries whose collision counts are held in memory together


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    ids = table["id"].to_numpy()
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """``(query id, id, distance)`` of the k nearest vectors found for each query, other than itself."""
    axes = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
    places, wanted = (vectors @ axes).T, (queries @ axes).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    radius = max(np.sqrt(2 * vectors.var(axis=0).sum()) / 8, 1e-9)
    low = np.array([np.searchsorted(p, w) for p, w in zip(places, wanted, strict=True)])
    high, active = low.copy(), np.arange(len(queries))
    counts = [np.zeros(len(ids), np.int16) for _ in queries]
    seen = [(np.empty(0, np.int64), np.empty(0)) for _ in queries]
    while len(active):
        reach, still = radius * WIDTH / 2, []
        left = np.array([np.searchsorted(p, w - reach) for p, w in zip(places, wanted[:, active], strict=True)])
        right = np.array([np.searchsorted(p, w + reach, "right") for p, w in zip(places, wanted[:, active], strict=True)])
        for at, q in enumerate(active):
            fresh = [part for j in range(PROJECTIONS)
                     for part in (order[j, left[j, at]:low[j, q]], order[j, high[j, q]:right[j, at]])]
            before = counts[q]
            counts[q] = before + np.bincount(np.concatenate(fresh), minlength=len(ids)).astype(np.int16)
            low[:, q], high[:, q] = left[:, at], right[:, at]
            found = np.flatnonzero((counts[q] >= COLLISIONS) & (before < COLLISIONS) & (ids != query_ids[q]))
            distance = np.sqrt(((vectors[found] - queries[q]) ** 2).sum(axis=1))
            found, distance = np.append(seen[q][0], found), np.append(seen[q][1], distance)
            best = np.lexsort((ids[found], distance))[:k]
            seen[q] = found[best], distance[best]
            if (len(best) < k or distance[best[-1]] > radius) and counts[q].min(initial=PROJECTIONS) < PROJECTIONS:
                still.append(q)
        active, radius = np.array(still, int), radius * GROWTH
    return [(query_ids[q], ids[i], d) for q, (found, distance) in enumerate(seen)
            for i, d in zip(found, distance, strict=True)]


def _search_block(vectors: pa.Table, queries: pa.Table, k: int, at_once: int) -> pa.Table:
    rows = []
    if len(vectors) and len(queries):
        held, (ids, wanted) = _matrix(vectors), _matrix(queries)
        for at in range(0, len(ids), at_once):
            rows += search(*held, ids[at:at + at_once], wanted[at:at + at_once], k)
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    ["query_id", "id", "score"])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` (Euclidean distance) of each query's k nearest vectors.

    A query never finds its own id; ties go to the smaller id; fewer than k vectors are all
    returned. Vectors that are null, all zero, or hold null or non-finite components take no part,
    and only vectors of equal length are compared. Rows without an id are left out; a repeated row
    counts once.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["id"])
                .withColumn("size", F.size("vector")))

    vectors, queries = clean(vectors), clean(queries)
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    parts = -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        """Each row in its own block, beside every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
                .groupBy("size", "block", "part"))

    found = (dealt(vectors, "block", blocks, "part", parts).cogroup(dealt(queries, "part", parts, "block", blocks))
             .applyInArrow(partial(_search_block, k=k, at_once=SEARCHED_AT_ONCE), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_input(spark, base_dir, "embeddings")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
