"""Rain: single events of each instrument, and the daily rain that a station has to reckon with."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.plans.current_readings import current_table
from cerrado.sources.tables import read_table

#: Hours from one rainy hour to the next within one event, at most.
MAX_PAUSE_HOURS = 6
#: Years between two days of at least the reported rain, on average.
RETURN_YEARS = (2, 10, 50)
#: Euler's constant: the mean of a standard Gumbel distribution.
EULER = 0.5772156649


def events(current: DataFrame, max_pause_hours: int = MAX_PAUSE_HOURS) -> DataFrame:
    """Rain events per station and instrument, from the current hourly readings.

    Rainy hours at most ``max_pause_hours`` apart belong together, also across midnight. They are
    merged as session windows, so the tasks join neighbouring hours before the shuffle.
    """
    time = F.timestamp_add("HOUR", F.col("hour"), F.col("reading_date").cast("timestamp_ntz"))
    rainy = current.where("PRECIPITACAO_MM > 0").select("station_code", "instrument", time.alias("ts"), F.col("PRECIPITACAO_MM").alias("rain"))
    # A session ends before the next hour starts; a minute more lets the longest pause count as well.
    session = F.session_window("ts", f"{60 * max_pause_hours + 1} minutes")
    return rainy.groupBy("station_code", "instrument", session).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("rainy_hours"),
        F.sum("rain").alias("rain_mm"),
        F.max("rain").alias("peak_mm"),
    ).drop("session_window")


def rain_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue of rain events: when each began and ended, how much fell and how hard."""
    return events(current_table(read_table(spark, source_dir, "station_hourly")))


def return_levels(current: DataFrame) -> DataFrame:
    """Daily rain to expect once in ``RETURN_YEARS`` years at each station.

    A Gumbel distribution is fitted by L-moments to the highest daily rain of each month. A station's daily
    rain is the mean over its instruments. With a single month there is no spread, and the levels are NULL.
    """
    daily = current.groupBy("station_code", "instrument", "reading_date").agg(F.coalesce(F.sum("PRECIPITACAO_MM"), F.lit(0.0)).alias("rain"))
    daily = daily.groupBy("station_code", "reading_date").agg(F.avg("rain").alias("rain"))
    monthly = daily.groupBy("station_code", F.trunc("reading_date", "month").alias("month")).agg(F.max("rain").alias("x"))
    # One row per month: the window of a station stays small.
    ranked = monthly.withColumn("i", F.row_number().over(Window.partitionBy("station_code").orderBy("x")))
    fit = ranked.groupBy("station_code").agg(F.count("*").alias("months"), F.avg("x").alias("m"), F.sum(F.col("x") * (F.col("i") - 1)).alias("weighted"))
    b = F.col("weighted") / F.nullif(F.col("months") - 1, F.lit(0)) / F.col("months")
    fit = fit.withColumn("scale", (2 * b - F.col("m")) / log(2))
    level = lambda years: F.col("m") - (EULER + log(-log(1 - 1 / (12 * years)))) * F.col("scale")
    return fit.select("station_code", "months", *[level(y).alias(f"rain_{y}y_mm") for y in RETURN_YEARS])


def rain_return_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Design rainfall per station, for drains and flood planning."""
    return return_levels(current_table(read_table(spark, source_dir, "station_hourly")))
