"""Top-k with ties, per group or global."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, k: int, partition_by, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Rows whose rank in their group (1 + rows strictly ahead) is at most ``k``; ties all kept."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= k)


def top_k_with_ties(df: DataFrame, k: int, value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Global top ``k`` rows by one numeric column, every row tied at place ``k`` kept.

    The k-th best value is found with ``orderBy().limit(k)``, which keeps only
    ``k`` rows per partition before one small merge. Rows at least as good as
    that value are kept with a filter against the one-row threshold (broadcast);
    ranks are computed over their at most ``k`` distinct values.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    best = df.where(F.col(value).isNotNull()).orderBy(order).limit(k)
    threshold = best.agg((F.min(value) if descending else F.max(value)).alias("__threshold"))
    cond = (F.col(value) >= F.col("__threshold")) if descending else (F.col(value) <= F.col("__threshold"))
    kept = df.join(F.broadcast(threshold), cond, "inner").drop("__threshold")
    # The kept rows hold at most k distinct values: rank those, then join back.
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    ahead = F.coalesce(
        F.sum("__n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranks = per_value.select(value, (ahead + 1).cast("int").alias(name))
    return kept.join(F.broadcast(ranks), value)


def head(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (each partition keeps ``n`` before one merge)."""
    return df.orderBy(*order_by).limit(n)
