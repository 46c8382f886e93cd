"""Nearest vectors by inner product, with vantage-point trees.

Every shard of rows has a tree. A node holds a vantage point and splits its rows at the median
distance from it; by the triangle inequality, a query's distance to the vantage point bounds its
distance to every row of either half. A leaf is searched only if its bound, times ``relax``, does not exceed
the distance of the query's k-th neighbour so far: a factor of one gives exact results, a higher one saves
time and may miss neighbours.

The largest inner product is the smallest distance once all rows have the same norm. One further
component gives them that; queries have zero there and are scaled to the same norm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.vector_blocks import best_per_group, finite, one_per_id, search_in_blocks

#: Rows of a leaf, and queries that are searched together.
LEAF_ROWS, QUERIES = 256, 1024


class VantageTree:
    """A balanced tree over the rows of ``points``; leaf ``i`` holds ``order[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.random.default_rng(0).permutation(len(points))
        self.bounds = np.array([0, len(points)])
        #: Per level: vantage points, and the smallest and largest distance of each child's rows.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(points) > leaf_rows * (len(self.bounds) - 1):
            sizes = np.diff(self.bounds)
            vantage = points[self.order[self.bounds[:-1]]]
            node = np.repeat(np.arange(len(sizes)), sizes)
            distance = np.linalg.norm(points[self.order] - vantage[node], axis=1)
            ranked = np.lexsort((distance, node))
            self.order, distance = self.order[ranked], distance[ranked]
            middle = self.bounds[:-1] + (sizes + 1) // 2
            self.bounds = np.r_[np.column_stack([self.bounds[:-1], middle]).ravel(), len(points)]
            self.levels.append((vantage, distance[self.bounds[:-1]], distance[self.bounds[1:] - 1]))

    def leaf_bounds(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that rows of each leaf can have from each query."""
        least = np.zeros((len(queries), 1))
        for vantage, nearest, farthest in self.levels:
            away = np.repeat(_distances(queries, vantage), 2, axis=1)
            least = np.maximum(np.repeat(least, 2, axis=1), np.maximum(nearest - away, away - farthest))
        return least


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows but those with ``most`` equal vectors before them; more can never be among the nearest."""
    if not len(vectors):
        return np.zeros(0, np.int64)
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    return np.sort(best_per_group(same.ravel(), np.zeros(len(vectors)), np.arange(len(vectors)), most))


def search_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, ...]:
    """Query number, row number and inner product of the ``k`` nearest rows of every query.

    ``row_ids`` rise. Of ``queries`` and ``rows`` none is zero.
    """
    keep = _first_copies(rows, k + 1)
    norms = np.linalg.norm(rows[keep], axis=1)
    most = norms.max(initial=0.0)
    tree = VantageTree(np.column_stack([rows[keep], np.sqrt(np.maximum(most**2 - norms**2, 0))]))
    found = []
    for first in range(0, len(queries), QUERIES):
        asked, asked_ids = queries[first : first + QUERIES], query_ids[first : first + QUERIES]
        length = np.linalg.norm(asked, axis=1)
        least = tree.leaf_bounds(np.column_stack([asked * (most / length)[:, None], np.zeros(len(asked))]))
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        worst = np.full(len(asked), -np.inf)  # the k-th best inner product so far

        def visit(leaf: int, of: np.ndarray) -> None:
            nonlocal best
            members = keep[tree.order[tree.bounds[leaf] : tree.bounds[leaf + 1]]]
            # Products of a matrix may differ in the last digit from those taken one by one, which decide.
            scores = asked[of] @ rows[members].T
            q, m = np.nonzero(scores >= (worst[of] - 1e-12 * most * length[of])[:, None])
            q, m = of[q], members[m]
            other = asked_ids[q] != row_ids[m]
            q, m = q[other], m[other]
            if not len(q):
                return
            merged = [np.concatenate(x) for x in zip(best, (q, m, (asked[q] * rows[m]).sum(axis=1)))]
            top = best_per_group(merged[0], merged[2], merged[1], k)
            best = tuple(x[top] for x in merged)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
            ends = np.searchsorted(best[0], full, "right") - 1
            worst[full] = best[2][ends]

        start = least.argmin(axis=1)
        for leaf in np.unique(start):
            visit(leaf, np.flatnonzero(start == leaf))
        for leaf in range(least.shape[1]):
            radius = np.sqrt(np.maximum(2 * most**2 - 2 * most * worst / length, 0))
            near = relax * least[:, leaf] <= radius + 1e-6 * most
            visit(leaf, np.flatnonzero(near & (start != leaf)))
        found.append((best[0] + first, *best[1:]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def nearest_vectors(queries: DataFrame, rows: DataFrame, k: int = 20, relax: float = 1.0, shard_rows: int | None = None) -> DataFrame:
    """The ``k`` rows of largest inner product for every query, without the row of the query's own id.

    Both tables have ``vec_id`` and ``vector``; other columns are ignored. Returned are ``query_id``,
    ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``; a query with fewer than ``k``
    others gets all of them. ``relax`` of 1 searches exactly (see the module). Rows without an id take no part, nor do vectors that
    are null, empty, zero, of another length than most, or with null or non-finite components. Rows of one id count as one, with
    the smallest of their vectors. Empty tables give an empty result.
    """
    if relax < 1:
        raise ValueError("relax must be 1 or more")

    def usable(table: DataFrame) -> DataFrame:
        nonzero = F.exists("vector", lambda x: x != 0)
        return table.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & finite("vector")).where(nonzero)

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not given.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        (asked, queries), (given, points) = one_per_id(asked), one_per_id(given)
        query_ids, row_ids = asked.column("vec_id").to_numpy(), given.column("vec_id").to_numpy()
        query, row, score = search_shard(queries, query_ids, points, row_ids, k, relax)
        return pa.table([query_ids[query], row_ids[row], score], names)

    found = search_in_blocks(usable(queries), usable(rows), search, "query_id long, vec_id long, score double", shard_rows)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
