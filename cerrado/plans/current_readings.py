"""The current hourly readings table and gap filling on top of it.

Re-sent files and repeated lines give several versions of one instrument's
reading for a date and hour. The current table keeps, per station,
instrument, date and hour, the line with the latest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.numeric import SENTINEL
from cerrado.operators.columns import bad_measure_flag, with_measures
from cerrado.operators.upsert import latest_by_key, merge_latest
from cerrado.plans import weather
from cerrado.sources.sinks import write_parquet
from cerrado.sources.tables import STATION_MEASURES

KEYS = ("station_code", "instrument", "reading_date", "hour")
#: The version of a line: its arrival time; lines of one arrival time are copies, and the
#: file name and line number only make the pick among them fixed.
VERSION_COLUMNS = ("ingested_at", "source_file", "line_no")

UPSERT_COLUMNS = (
    "station_code", "instrument", "reading_date", "hour", "source_file", "line_no",
    "TEMP_AR_C", "UMIDADE_RELATIVA", "VENTO_VELOCIDADE_MS", "PRECIPITACAO_MM", "ingested_at",
)


def versions(lines: DataFrame) -> DataFrame:
    """Reading lines with a valid hour, keyed, typed measures plus the raw temperature text."""
    rows = with_measures(weather.hourly_readings(lines), STATION_MEASURES, prefix="__m_")
    rows = rows.where(~bad_measure_flag(STATION_MEASURES))
    return rows.select(
        "station_code", "instrument", "reading_date", "hour", "source_file", "line_no",
        *[F.col(f"__m_{m}").alias(m) for m in ("TEMP_AR_C", "UMIDADE_RELATIVA", "VENTO_VELOCIDADE_MS", "PRECIPITACAO_MM")],
        "ingested_at",
        F.when(F.col("__num_TEMP_AR_C") != F.lit(SENTINEL), F.col("__m_TEMP_AR_C")).alias("temp_value"),
    )


def current_table(lines: DataFrame) -> DataFrame:
    """The current readings (with ``temp_value``: the air temperature, sentinel as missing)."""
    return latest_by_key(versions(lines), KEYS, VERSION_COLUMNS)


def merge_batch(current: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Merge new raw lines into a current table produced by :func:`current_table`."""
    return merge_latest(current, versions(batch_lines), KEYS, VERSION_COLUMNS)


def upsert_batch(spark: SparkSession, current_path: str | None, batch_lines: DataFrame, new_path: str) -> DataFrame:
    """Write the merge of ``batch_lines`` into the table at ``current_path`` as a new version at ``new_path``.

    Each version is a complete table written atomically, so a stopped run
    leaves the previous version intact and re-running the batch gives the
    same table.
    """
    merged = current_table(batch_lines) if current_path is None else merge_batch(spark.read.parquet(current_path), batch_lines)
    write_parquet(merged, new_path)
    return spark.read.parquet(new_path)


def station_readings_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current hourly readings: one row per instrument, date and hour, latest version."""
    return current_table(weather.station_lines(spark, source_dir)).select(*UPSERT_COLUMNS)


def interpolate_gaps(current: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Missing hours strictly between two valued hours at most ``max_gap_hours`` apart, filled linearly.

    Each valued hour is paired with the next valued hour of its instrument by
    ``lead`` over a window partitioned by station and instrument. The current
    table holds one row per instrument and hour, so a window partition is
    bounded by the hours of the instrument's lifetime (about 8,800 a year),
    however many lines or copies were delivered. The hours in between are
    generated with ``sequence`` and interpolated in time.
    """
    hour_no = F.unix_date(F.col("reading_date")).cast("long") * 24 + F.col("hour")
    ts = F.timestamp_add("HOUR", F.col("hour"), F.col("reading_date").cast("timestamp_ntz"))
    valued = current.where(F.col("temp_value").isNotNull()).select(
        "station_code", "instrument", ts.alias("prev_ts"), hour_no.alias("__h0"), F.col("temp_value").alias("__v0")
    )
    w = Window.partitionBy("station_code", "instrument").orderBy("__h0")
    pairs = valued.select(
        "*",
        F.lead("prev_ts").over(w).alias("next_ts"),
        F.lead("__h0").over(w).alias("__h1"),
        F.lead("__v0").over(w).alias("__v1"),
    )
    gaps = pairs.withColumn("__gap", F.col("__h1") - F.col("__h0")).where(
        (F.col("__gap") >= 2) & (F.col("__gap") <= max_gap_hours)
    )
    filled = gaps.select("*", F.explode(F.sequence(F.lit(1), F.col("__gap").cast("int") - 1)).alias("__step"))
    return filled.select(
        "station_code",
        "instrument",
        F.timestamp_add("HOUR", F.col("__step"), F.col("prev_ts")).alias("ts"),
        "prev_ts",
        "next_ts",
        (F.col("__v0") + (F.col("__v1") - F.col("__v0")) * F.col("__step") / F.col("__gap")).alias("temp_filled_c"),
    )


def hourly_gap_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short gaps in each instrument's hourly air temperature, filled by straight lines."""
    return interpolate_gaps(current_table(weather.station_lines(spark, source_dir)))
