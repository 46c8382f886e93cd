"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, keys, date: str, aggs: dict[str, Column] | None = None) -> DataFrame:
    """Group each key's distinct dates into maximal runs of consecutive days.

    ``df`` holds the qualifying days (one row per key and date). Days in one
    run share ``date - row_number()``; a missing calendar day breaks the run.
    Returns the keys, ``start_date``, ``end_date``, ``days`` and the extra
    aggregates over each run's rows. The window is partitioned by the keys and
    sees one row per day, so a key holds at most a few thousand rows a decade.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    grouped = df.withColumn("__island", F.date_sub(F.col(date), F.row_number().over(w).cast("int")))
    extra = [expr.alias(name) for name, expr in (aggs or {}).items()]
    return grouped.groupBy(*keys, "__island").agg(
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    ).drop("__island")
