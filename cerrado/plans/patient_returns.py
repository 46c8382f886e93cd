"""What keeps patients away, and how long they stay away."""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.dates import iso_wall_date
from cerrado.operators.columns import with_measures
from cerrado.operators.logistic import fit_logistic
from cerrado.operators.rollup import daily_rollup
from cerrado.plans import medical, weather
from cerrado.sources.tables import read_table

#: Terms of the model beside the intercept, in natural units.
TERMS = ["rain_mm", "temp_c", "wait_days", "age", "sms"]


def labelled_with_weather(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """``missed`` (0 or 1) and ``TERMS`` of every labelled appointment for which all of them are known.

    The weather of a day is pooled over all stations as in the trusted daily table, but not rounded.
    """
    typed = with_measures(weather.readings(lines).select("reading_date", *weather.DAILY_INPUTS), weather.DAILY_INPUTS, prefix="__m_")
    days = daily_rollup(typed, "reading_date", weather.daily_aggregates()).select(
        F.col("reading_date").alias("day"), F.col("PRECIPITACAO_TOTAL_MM").alias("rain_mm"), F.col("TEMP_MEDIA_C").alias("temp_c")
    )
    rows = medical.dedup(appointments).where(medical.is_labelled()).select(
        iso_wall_date("AppointmentDay").alias("day"),
        medical.is_no_show().cast("int").alias("missed"),
        medical.wait_days().alias("wait_days"),
        F.col("Age").alias("age"),
        F.col("SMS_received").alias("sms"),
    )
    return rows.join(days, "day").select("missed", *TERMS).dropna()


def weather_effects(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per term of a logistic regression of missed appointments, with its odds ratio.

    Without a unique finite maximum of the likelihood, the estimates are NULL.
    """
    # Written once: every step of the fit reads these rows again.
    fit = fit_logistic(labelled_with_weather(appointments, lines).checkpoint(), "missed", TERMS)
    names, unknown = ["intercept", *TERMS], [None] * (1 + len(TERMS))
    estimates = zip(names, fit.coefficients or unknown, fit.std_errors or unknown)
    rows = [(name, c, e, None if c is None else exp(c), fit.n) for name, c, e in estimates]
    return appointments.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, odds_ratio double, n bigint")


def no_show_weather_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of a day's rain and temperature on no-shows, with waiting time, age and reminders held equal."""
    return weather_effects(read_table(spark, source_dir, "appointments"), read_table(spark, source_dir, "station_hourly"))


def return_curve(appointments: DataFrame) -> DataFrame:
    """Survival curve (Kaplan-Meier) of staying away after a missed day.

    A case is a patient and a day with a missed appointment. It ends on the patient's next attended
    day, or stays open until the last day of the table. Returned is one row per number of days after
    which some case ends: cases at least that long, cases that end then, and the share still away after it.
    """
    rows = medical.dedup(appointments).select("PatientId", iso_wall_date("AppointmentDay").alias("day"), "No_show").where("day is not null")
    # One row per patient and day, so that a window holds no more rows than there are days.
    said = lambda value: F.max(F.coalesce(F.col("No_show") == value, F.lit(False)))
    days = rows.groupBy("PatientId", "day").agg(said("Yes").alias("missed"), said("No").alias("attended"))
    later = Window.partitionBy("PatientId").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    cases = days.withColumn("back", F.min(F.when(F.col("attended"), F.col("day"))).over(later)).where("missed")
    last = rows.agg(F.max("day").alias("last"))
    lengths = cases.join(F.broadcast(last)).groupBy(F.datediff(F.coalesce("back", "last"), "day").alias("days")).agg(
        F.count("*").alias("cases"), F.count("back").alias("returned")
    )
    # From here on there is one row per length, no more than the table spans days.
    longer = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("cases").over(longer)).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", share.alias("share_away"))


def return_after_no_show(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long patients stay away after a missed appointment."""
    return return_curve(read_table(spark, source_dir, "appointments"))
