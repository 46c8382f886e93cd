"""Clinic and salon visits of each day beside the day's weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.classify import season
from cerrado.functions.dates import parse_month_first, weekday_name
from cerrado.plans import medical, weather
from cerrado.sources.tables import read_table


def _per_day(rows: DataFrame, date: str, name: str) -> DataFrame:
    return rows.groupBy(parse_month_first(date).alias("day")).agg(F.count("*").alias(name)).where("day is not null")


def visits_and_weather(appointments: DataFrame, cancellations: DataFrame, no_shows: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per day with an appointment, a cancelled visit or a missed one, with the pooled weather.

    Cancellations count on the day of the lost visit. Each source is summed per day before the
    joins, so they only meet rows per calendar day.
    """
    counts = ["appointments", "no_shows", "salon_cancellations", "salon_no_shows"]
    days = medical.per_day(appointments).select("day", "appointments", "no_shows")
    days = days.join(_per_day(cancellations, "Booking_Date", "salon_cancellations"), "day", "full")
    days = days.join(_per_day(no_shows, "Date", "salon_no_shows"), "day", "full").fillna(0, counts)
    measures = ["PRECIPITACAO_TOTAL_MM", "TEMP_MEDIA_C", "CLASSIFICACAO_TEMP_MEDIA"]
    sky = weather.daily_weather(weather.readings(lines), keys=()).select(F.col("DATA").alias("day"), *measures)
    return days.join(sky, "day", "left").select(
        "day", *counts, *measures, season(F.col("day")).alias("CLASSIFICACAO_ESTACAO"), weekday_name("day").alias("DIA_SEMANA")
    )


def daily_visits_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joint daily table of clinic, salon and weather."""
    tables = (read_table(spark, source_dir, name) for name in ("appointments", "cancellations", "no_shows", "station_hourly"))
    return visits_and_weather(*tables)
