"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines and each line's values are sorted.  A
query collides with a vector on a line if both lie in one window centred on
the query; virtual rehashing widens all windows together, round by round, so
one sorted array serves every radius.  A vector that collides on enough lines
is verified with its exact cosine.  The search ends for a query once its
``k``-th best verified vector is nearer than the radius that the windows cover
dependably.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384


def usable(vector: Column) -> Column:
    """Not null, without null, NaN or infinite parts, and not all zero."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


class CollisionIndex:
    """Sorted projections of unit vectors, all in one block."""

    def __init__(self, unit: np.ndarray, lines: int, seed: int = 1):
        self.axes = np.random.default_rng(seed).standard_normal((unit.shape[1], lines))
        projected = (unit @ self.axes).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, axis=1)

    def collisions(self, centre: np.ndarray, half: float) -> np.ndarray:
        """On how many lines each vector lies within ``half`` of the query's value."""
        lines, n = self.values.shape
        ends = [(v.searchsorted(c - half), v.searchsorted(c + half, "right")) for v, c in zip(self.values, centre)]
        counts = np.zeros(n, dtype=np.uint8)
        # Count inside or outside the windows, whichever is less; an order holds each vector once.
        if 2 * sum(high - low for low, high in ends) <= lines * n:
            for order, (low, high) in zip(self.order, ends):
                counts[order[low:high]] += 1
            return counts
        for order, (low, high) in zip(self.order, ends):
            counts[order[:low]] += 1
            counts[order[high:]] += 1
        return lines - counts


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
            lines: int = 48, reach: float = 2.0, misses: int = 4, growth: float = 1.5) -> pd.DataFrame:
    """For each query the ``k`` nearest of a block's vectors by cosine, without the query's own row.

    Equal vectors are searched as one, which stands for its smallest ids.  A
    vector at the current radius falls outside a window of ``reach`` times the
    radius on one line in 22, so few neighbours miss more than ``misses`` of 48.
    """
    order = np.argsort(ids, kind="stable")
    distinct, of = np.unique(vectors[order], axis=0, return_inverse=True)
    grouped = np.argsort(of.ravel(), kind="stable")
    starts = np.searchsorted(of.ravel()[grouped], np.arange(len(distinct) + 1))
    norms = np.sqrt(np.add.reduce(distinct * distinct, axis=1))
    unit = distinct / norms[:, None]
    index = CollisionIndex(unit, lines)
    rows = []
    for query_id, query in zip(query_ids, queries):
        norm = math.sqrt(np.add.reduce(query * query))
        centre = query / norm @ index.axes
        open_, best, radius = np.ones(len(distinct), dtype=bool), [], 0.75
        while True:
            new = np.flatnonzero((index.collisions(centre, reach * radius) >= lines - misses) & open_)
            open_[new] = False
            if len(new) > k + 1:
                rough = unit[new] @ query
                new = new[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-9 * norm]
            # Summed in one order whatever the block, so that equal vectors get equal scores.
            cosine = np.add.reduce(distinct[new] * query, axis=1) / (norms[new] * norm)
            for at, score in zip(new.tolist(), cosine.tolist()):
                members = ids[order[grouped[starts[at]:starts[at + 1]][:k + 1]]].tolist()
                best += [(-score, i) for i in members if i != query_id]
            best = sorted(best)[:k]
            # Unit vectors at this distance have the cosine 1 - radius^2 / 2; 2 is the largest distance.
            if len(best) == k and -best[-1][0] >= 1 - radius * radius / 2 or not open_.any():
                break
            radius *= growth
        rows += [(query_id, i, -negative) for negative, i in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine) of each query's nearest vectors.

    Vectors that are null, zero or hold null or non-finite parts take no part;
    only vectors of equal length are compared.  Every block of vectors is
    indexed once for every block of queries, and the blocks' best are merged.
    """
    def blocked(df: DataFrame) -> tuple[DataFrame, int]:
        used = df.where(usable(F.col(vector_col))).select(
            F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        blocks = df.count() // block_rows + 1
        return used.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), blocks

    data, data_blocks = blocked(vectors)
    asked, query_blocks = blocked(queries)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    data = data.select(F.size("vector").alias("size"), "id", "vector", "block", every(query_blocks).alias("asked"))
    asked = asked.select(F.size("vector").alias("size"), "id", "vector", F.col("block").alias("asked"),
                         every(data_blocks).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(),
                       np.stack(right["vector"]), k)

    key = ["size", "block", "asked"]
    found = data.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
