"""Contiguous 0-based row numbers without gathering the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(order_by) -> list[Column]:
    return [F.col(f"`{c}`") if isinstance(c, str) else c for c in order_by]


def with_row_index(df: DataFrame, order_by, name: str = "row_index", buckets: int | None = None) -> DataFrame:
    """Add ``name``: 0..n-1 in ``order_by`` order, no gaps or repeats.

    A global ``row_number()`` would pull every row through one task. Instead
    the rows are range-partitioned on the order keys and sorted, numbered where they lie, and
    shifted by the row count of all earlier ranges. The offsets
    table has one row per range (bounded by ``buckets``) and is broadcast.
    The numbered rows are checkpointed (``spark.checkpoint.dir``) so that the
    numbering and the range sizes come from one evaluation; they stay in order, so a writer
    needs no further sort.
    Rows equal in every order key are numbered in an arbitrary order among
    themselves, so pass keys that make the order total when that matters.
    """
    keys = _as_cols(order_by)
    n = buckets or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # The id counts a partition's rows in its lower 33 bits; the partition number stands above them.
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("__id", F.monotonically_increasing_id())
    # The range bounds come from a sample whose result can depend on the order rows arrive
    # in; numbering and sizes must see the same ranges, so the numbered rows are written
    # once to the checkpoint folder and both are read from there.
    local = ranged.select(
        *[F.col(f"`{c}`") for c in df.columns], F.shiftright("__id", 33).alias("__bucket"), F.col("__id").bitwiseAND((1 << 33) - 1).alias("__local")
    ).checkpoint(eager=True)
    sizes = local.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: a window without partition key is fine here.
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    out = local.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (F.col("__offset") + F.col("__local")).cast("bigint")
    )
    return out.drop("__bucket", "__local", "__offset")
