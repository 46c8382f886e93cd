"""Keep the latest version of each key: an idempotent, order-free merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys, version_cols) -> DataFrame:
    """One row per ``keys``: the row with the largest ``version_cols`` (compared in order).

    Written as ``max(struct(version..., rest...))`` in a grouped aggregation,
    so Spark keeps one candidate per key and partition before the shuffle: a
    key repeated in a third of all rows costs no more than any other. Ties on
    every version column are broken by the remaining columns, so the pick never
    depends on arrival order or partitioning.
    """
    keys, version_cols = list(keys), list(version_cols)
    rest = [c for c in df.columns if c not in keys and c not in version_cols]
    best = df.groupBy(*keys).agg(F.max(F.struct(*version_cols, *rest)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in version_cols + rest]).select(*df.columns)


def merge_latest(current: DataFrame, batch: DataFrame, keys, version_cols) -> DataFrame:
    """Merge a batch into the current table: per key, the newest row of both wins.

    The result does not depend on the order batches are applied in, and
    applying the same batch twice changes nothing, because it is the latest
    row per key over the union of everything applied.
    """
    return latest_by_key(current.unionByName(batch), keys, version_cols)
