"""Hourly-to-daily roll-up with named aggregates and the trusted rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.functions.numeric import round_half_even


def daily_sum(c: Column | str) -> Column:
    """Total of a day; 0.0 when the day has no value at all."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values; NULL when there is none."""
    return F.avg(c)


def daily_max(c: Column | str) -> Column:
    return F.max(c)


def daily_min(c: Column | str) -> Column:
    return F.min(c)


def daily_rollup(df: DataFrame, date: str, aggs: dict[str, Column], keys=()) -> DataFrame:
    """Group by ``keys`` and ``date`` and compute the named aggregates.

    One partial aggregation per input partition, one shuffle on the group
    keys, one final aggregation: a hot key costs one row per partition in the
    shuffle, not its whole volume.
    """
    return df.groupBy(*keys, date).agg(*[expr.alias(name) for name, expr in aggs.items()])


def round_columns(df: DataFrame, columns, scale: int = 2) -> DataFrame:
    """Round the named double columns to ``scale`` decimals, ties to even."""
    cols = set(columns)
    return df.select(*[round_half_even(F.col(c), scale).alias(c) if c in cols else F.col(c) for c in df.columns])
