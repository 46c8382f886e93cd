"""Searches of many query vectors through many rows, in blocks of bounded size.

Rows are dealt by their id to shards and queries to blocks; every task holds one shard and one
block. Equal or popular vectors have different ids, so no shard grows with them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a shard at most, and at least while there are fewer than ``MANY_SHARDS`` of them.
MOST_ROWS, LEAST_ROWS, MANY_SHARDS = 1 << 18, 1 << 13, 64
#: Queries of a block.
BLOCK_QUERIES = 1 << 16


def finite(vector: str) -> Column:
    """Whether a vector is there, not empty, and has only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_rows: int | None = None,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Call ``search(queries, rows)`` for every pair of a block of queries and a shard of rows.

    Both tables have ``vec_id`` and ``vector`` (see ``finite``). Only vectors of the length that
    most rows have take part. ``shard_rows`` sets the size of shards; by default it follows the number of rows.
    """
    counts = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, n = counts or (0, 0)
    shards = ceil(n / shard_rows) if shard_rows else max(ceil(n / MOST_ROWS), min(ceil(n / LEAST_ROWS), MANY_SHARDS))
    blocks = max(ceil(queries.count() / block_queries), 1)
    shards = max(shards, 1)

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        # A stated number of partitions keeps Spark from joining small blocks into one long task.
        return table.where(F.size("vector") == length).select("*", part, copy).repartition(2 * shards * blocks, "shard", "block").groupBy("shard", "block")

    return dealt(queries, "block", blocks, "shard", shards).cogroup(dealt(rows, "shard", shards, "block", blocks)).applyInArrow(search, schema)


def matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` as a matrix of doubles."""
    flat = table.column("vector").combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def one_per_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows by rising ``vec_id`` and their vectors; of rows with one id the smallest vector stays."""
    vectors, ids = matrix(table), table.column("vec_id").to_numpy()
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[np.r_[True, np.diff(ids[order]) != 0][: len(order)]]
    return table.take(pa.array(order)), vectors[order]


def best_per_group(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Index of the ``most`` best entries of each group, best first: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, group))
    new = np.r_[True, np.diff(group[order]) != 0][: len(order)]
    rank = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return order[rank < most]
