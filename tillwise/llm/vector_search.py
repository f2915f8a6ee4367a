"""Approximate nearest neighbours by collision counting.

Vectors are projected on random directions, and each direction keeps them in one sorted
array. A query opens a window around its own place in every array; a vector collides where
it lies inside. The windows widen together (virtual rehashing: the arrays stay as they
are) until enough vectors collide in most directions. Only these are compared with the
query exactly.

Largest inner products become smallest distances by one more component that gives all
vectors the same length. The vectors lie in shards of a bounded size, queries in blocks;
each pair of a shard and a block is one task, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import read_table, stored

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
DIRECTIONS = 64  # at most 255
COLLIDING = 0.8  # share of the directions in which a candidate collides
CANDIDATES = 0.1  # share of a shard's vectors that are compared exactly, at least
FIRST_WINDOW, WIDENING = 1.55, 1.06  # half a window, in lengths of a vector; its growth


def directions(size: int, count: int = DIRECTIONS, seed: int = 5) -> np.ndarray:
    """``count`` random unit directions, at right angles to each other as far as they can be."""
    rng = np.random.default_rng(seed)
    bases = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(bases, axis=1)[:, :count] * np.sqrt(size)


class SortedProjections:
    """The sorted arrays of one shard."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.axes = directions(vectors.shape[1] + 1)
        projected = (np.column_stack([vectors, rest]) @ self.axes).astype(np.float32).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.arrays = np.take_along_axis(projected, order, axis=1)
        kind = np.uint16 if len(vectors) < 1 << 16 else np.uint32
        self.places = np.empty(order.shape, kind)  # of each vector in each array
        np.put_along_axis(self.places, order, np.arange(order.shape[1], dtype=kind)[None], axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query its number and the vectors that collide often enough, ``least`` or more."""
        total = len(self.vectors)
        if least >= total:
            yield from ((i, np.arange(total)) for i in range(len(queries)))
            return
        # Queries are scaled to the common length, which doesn't change their neighbours' order.
        scaled = queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True)) * self.longest
        centres = (np.column_stack([scaled, np.zeros(len(queries))]) @ self.axes).astype(np.float32).T
        kind, half, open_ = self.places.dtype, np.float32(FIRST_WINDOW * self.longest), np.arange(len(queries))
        shifted, inside = np.empty_like(self.places), np.empty(self.places.shape, bool)
        while len(open_):
            low = np.array([a.searchsorted(c - half, "left") for a, c in zip(self.arrays, centres[:, open_])])
            high = np.array([a.searchsorted(c + half, "right") for a, c in zip(self.arrays, centres[:, open_])])
            wider = []
            for at, first, size in zip(open_.tolist(), low.astype(kind).T, (high - low).astype(kind).T):
                # Unsigned: places before the window wrap around and lie beyond it too.
                np.subtract(self.places, first[:, None], out=shifted)
                np.less(shifted, size[:, None], out=inside)
                found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= COLLIDING * DIRECTIONS)
                if len(found) >= least:
                    yield at, found
                else:
                    wider.append(at)
            open_, half = np.array(wider, np.int64), half * np.float32(WIDENING)


def search(vectors: DataFrame, is_query, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    ``is_query`` is a condition on rows of ``vectors``; a query's candidates are all other
    rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (exact, in
    double precision), ties by smaller id. Null or zero vectors and those with null or
    non-finite components take no part; the others have one common size.
    """
    e = F.col(embedding)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = e.isNotNull() & ~F.exists(e, bad) & F.exists(e, lambda x: x != 0)
    rows = stored(vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"), e.cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    shards, blocks = max(1, -(-count // SHARD_ROWS)), max(1, -(-asking // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    shard = rows.select("row", "id", "vector", spread(shards).alias("shard"), each(blocks).alias("block"))
    block = rows.filter("asks").select("row", "id", "vector", spread(blocks).alias("block"), each(shards).alias("shard"))

    def nearest(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(asked):
            own = own.sort_values(["id", "row"])
            index = SortedProjections(np.stack(own["vector"].to_numpy()), longest)
            ids, numbers = own["id"].to_numpy(), own["row"].to_numpy()
            least = max(10 * (k + 1), int(CANDIDATES * len(own)))
            queries, rows, query_ids = np.stack(asked["vector"].to_numpy()), asked["row"].to_numpy(), asked["id"].to_numpy()
            for at, found in index.candidates(queries, least):
                query, row, query_id = queries[at], rows[at], query_ids[at]
                found = found[numbers[found] != row]
                scores = (index.vectors[found] * query).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:k]  # rows lie in the order of their ids
                parts.append(pd.DataFrame({"row": row, "query_id": query_id, "vec_id": ids[found[best]], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})

    found = shard.groupBy("shard", "block").cogroup(block.groupBy("shard", "block")).applyInPandas(
        nearest, "row long, query_id long, vec_id long, score double")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one (ids divisible by 20), by inner product."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
