"""Clinic appointments: trusted cleaning, validation and no-show reports.

The export repeats some rows exactly; rows sharing an ``AppointmentID`` are
copies, so reports that count appointments first collapse them with one
shuffle on the id. Reports count a *labelled* row when ``No_show`` is
exactly ``Yes`` (a no-show) or exactly ``No``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.classify import band
from cerrado.functions.dates import iso_wall_date, standardize_timestamp, weekday_name
from cerrado.functions.text import collapse_spaces, normalize_name, standardize_sex, strip_then_upper, to_binary
from cerrado.operators.columns import map_columns, upper_headers
from cerrado.operators.ranking import head, top_k_with_ties
from cerrado.operators.row_index import with_row_index
from cerrado.sources.tables import read_table

#: The two timestamp columns of the export, ISO-8601 text.
TIMESTAMP_COLUMNS = ("ScheduledDay", "AppointmentDay")

#: Age bands of the reports, inclusive bounds.
AGE_BANDS = (
    ("0-11", 0, 11),
    ("12-17", 12, 17),
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-59", 45, 59),
    ("60+", 60, None),
)

#: Waiting-time bands in days between booking and appointment, inclusive bounds.
WAIT_BANDS = (
    ("NEGATIVE", None, -1),
    ("SAME_DAY", 0, 0),
    ("1-2", 1, 2),
    ("3-7", 3, 7),
    ("8-15", 8, 15),
    ("16-30", 16, 30),
    ("31+", 31, None),
)

#: Plausible ages; outside this range a row is quarantined.
AGE_MIN, AGE_MAX = 0, 110


def appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "appointments")


def is_no_show() -> Column:
    return F.col("No_show") == F.lit("Yes")


def is_labelled() -> Column:
    return F.col("No_show").isin("Yes", "No")


def dedup(raw: DataFrame) -> DataFrame:
    """One row per ``AppointmentID`` (copies are identical, any one is kept)."""
    return raw.dropDuplicates(["AppointmentID"])


def appointments_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated rows so each appointment appears once."""
    return dedup(appointments(spark, source_dir))


# --- trusted table --------------------------------------------------------------------------


def valid_timestamps() -> Column:
    return iso_wall_date("ScheduledDay").isNotNull() & iso_wall_date("AppointmentDay").isNotNull()


def clean(raw: DataFrame) -> DataFrame:
    """Trusted cleaning of rows whose timestamps parse (the others are quarantined).

    Timestamps become wall-clock ``dd/MM/yyyy HH:mm:ss``, headers are upper
    case, ``NO_SHOW`` is 1/0/NULL and every other text column has its accents
    stripped and is then upper-cased. The flag is recoded before the text
    rule runs, so ``Yes`` still matches.
    """
    rows = raw.where(valid_timestamps())
    rows = rows.select(
        *[standardize_timestamp(c).alias(c) if c in TIMESTAMP_COLUMNS else F.col(f"`{c}`") for c in rows.columns]
    )
    rows = upper_headers(rows)
    rows = rows.withColumn("NO_SHOW", to_binary(F.col("NO_SHOW")))
    return map_columns(rows, strip_then_upper, exclude=("SCHEDULEDDAY", "APPOINTMENTDAY"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose timestamps are not ISO-8601, unchanged, with the failing column names."""
    reason = F.concat_ws(
        ",",
        *[F.when(iso_wall_date(c).isNull(), F.lit(c)) for c in TIMESTAMP_COLUMNS],
    )
    return raw.where(~valid_timestamps()).withColumn("quarantine_reason", reason)


def medical_appointments_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted appointment table (copies kept, unparseable timestamps quarantined)."""
    return clean(appointments(spark, source_dir))


def medical_appointments_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment rows kept out of the trusted table: a timestamp is not ISO-8601."""
    return quarantine(appointments(spark, source_dir))


def violations(raw: DataFrame) -> DataFrame:
    """One row per appointment and broken trusted-zone rule, with the rows breaking it."""
    sched, appt = iso_wall_date("ScheduledDay"), iso_wall_date("AppointmentDay")
    rules = {
        "bad_scheduled": sched.isNull(),
        "bad_appointment_day": appt.isNull(),
        "unknown_no_show": ~F.coalesce(is_labelled(), F.lit(False)),
        "age_out_of_range": F.col("Age").isNull() | (F.col("Age") < AGE_MIN) | (F.col("Age") > AGE_MAX),
        "day_before_booking": F.coalesce(appt < sched, F.lit(False)),
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull())
    per_rule = (
        raw.select("AppointmentID", F.explode(broken).alias("reason"))
        .groupBy("AppointmentID", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dup = (
        raw.groupBy("AppointmentID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("AppointmentID", F.lit("duplicate_id").alias("reason"), "rows")
    )
    return per_rule.unionByName(dup)


def appointments_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation report: appointments breaking trusted-zone rules, one row per id and rule."""
    return violations(appointments(spark, source_dir))


# --- reports --------------------------------------------------------------------------------


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(is_no_show(), 1)).alias("no_shows"),
    ]


def per_day(raw: DataFrame) -> DataFrame:
    rows = dedup(raw).withColumn("day", iso_wall_date("AppointmentDay")).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(is_no_show(), 1)).alias("no_shows"),
        F.count(F.when(F.col("No_show") == "No", 1)).alias("shows"),
        F.count(F.when(F.col("SMS_received") == 1, 1)).alias("sms_sent"),
    )


def appointments_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily clinic load with the Portuguese weekday."""
    daily = per_day(appointments(spark, source_dir))
    return daily.select("day", weekday_name("day").alias("DIA_SEMANA"), "appointments", "no_shows", "shows", "sms_sent")


def rate_by_neighbourhood(raw: DataFrame) -> DataFrame:
    rows = dedup(raw).where(is_labelled())
    agg = rows.groupBy(normalize_name("Neighbourhood").alias("neighbourhood")).agg(*_counts())
    return agg.withColumn("rate", F.col("no_shows") / F.col("appointments"))


def no_show_rate_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rate per neighbourhood, spelling variants of a name counted together."""
    return rate_by_neighbourhood(appointments(spark, source_dir))


def wait_days() -> Column:
    return F.datediff(iso_wall_date("AppointmentDay"), iso_wall_date("ScheduledDay"))


def rate_by_wait_band(raw: DataFrame) -> DataFrame:
    rows = dedup(raw).where(is_labelled()).withColumn("__wait", wait_days()).where(F.col("__wait").isNotNull())
    agg = rows.groupBy(band("__wait", WAIT_BANDS).alias("wait_band")).agg(
        *_counts(), F.avg(F.when(F.col("SMS_received") == 1, 1.0).otherwise(0.0)).alias("sms_share")
    )
    return agg.select("wait_band", "appointments", "no_shows", (F.col("no_shows") / F.col("appointments")).alias("rate"), "sms_share")


def no_show_rate_by_wait_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rate by days between booking and appointment."""
    return rate_by_wait_band(appointments(spark, source_dir))


def by_age_band_sms(raw: DataFrame) -> DataFrame:
    rows = dedup(raw).where(is_labelled())
    rows = rows.where(F.col("Age").between(AGE_MIN, AGE_MAX)).withColumn("age_band", band("Age", AGE_BANDS))
    agg = rows.cube("age_band", "SMS_received").agg(*_counts(), F.grouping("SMS_received").alias("__all_sms"))
    # A row without an SMS flag counts in its band's total and the grand total; its own pair
    # would read like the band total (NULL means "all"), so that pair is not reported.
    agg = agg.where(~((F.col("__all_sms") == 0) & F.col("SMS_received").isNull())).drop("__all_sms")
    return agg.withColumn("rate", F.col("no_shows") / F.col("appointments"))


def no_show_by_age_band_sms(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show counts by age band and SMS reminder with subtotals and a grand total (a cube)."""
    return by_age_band_sms(appointments(spark, source_dir))


def prior_history(raw: DataFrame) -> DataFrame:
    """Per appointment, the same patient's appointments and no-shows on strictly earlier dates.

    Appointments are first counted per patient and date (partial aggregation
    absorbs a patient who books very often), the running totals are taken
    over each patient's distinct dates, and joined back on patient and date.
    """
    rows = dedup(raw).withColumn("appointment_date", iso_wall_date("AppointmentDay")).where(
        F.col("appointment_date").isNotNull()
    )
    per_date = rows.groupBy("PatientId", "appointment_date").agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(is_no_show(), 1)).alias("__ns")
    )
    w = Window.partitionBy("PatientId").orderBy("appointment_date").rowsBetween(Window.unboundedPreceding, -1)
    running = per_date.select(
        "PatientId",
        "appointment_date",
        F.coalesce(F.sum("__n").over(w), F.lit(0)).cast("bigint").alias("prior_appointments"),
        F.coalesce(F.sum("__ns").over(w), F.lit(0)).cast("bigint").alias("prior_no_shows"),
    )
    return rows.select("AppointmentID", "PatientId", "appointment_date").join(
        running, ["PatientId", "appointment_date"]
    ).select("AppointmentID", "PatientId", "appointment_date", "prior_appointments", "prior_no_shows")


def patient_prior_no_shows(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every appointment, the patient's earlier appointments and no-shows."""
    return prior_history(appointments(spark, source_dir))


def history_summary(raw: DataFrame) -> DataFrame:
    rows = dedup(raw)
    day = iso_wall_date("AppointmentDay")
    return rows.groupBy("PatientId").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(is_no_show(), 1)).alias("no_shows"),
        F.count(F.when(~F.coalesce(is_labelled(), F.lit(False)), 1)).alias("unlabelled"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.countDistinct(normalize_name("Neighbourhood")).alias("neighbourhoods"),
    )


def patient_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per patient: bookings, misses and the period covered."""
    return history_summary(appointments(spark, source_dir))


def frequent_patients(raw: DataFrame, k: int = 20) -> DataFrame:
    per_patient = dedup(raw).groupBy("PatientId").agg(*_counts())
    return top_k_with_ties(per_patient, k, "appointments").select("PatientId", "appointments", "no_shows", "rank")


def frequent_patients_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty patients with the most appointments, ties at twentieth place kept."""
    return frequent_patients(appointments(spark, source_dir))


def patients_per_neighbourhood(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    return raw.groupBy(normalize_name("Neighbourhood").alias("neighbourhood")).agg(
        F.approx_count_distinct("PatientId", rsd).alias("patients_est"),
        F.count(F.lit(1)).alias("appointments"),
    )


def patients_per_neighbourhood_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients per neighbourhood (HyperLogLog++), exact row counts."""
    return patients_per_neighbourhood(appointments(spark, source_dir))


def sex_codes(raw: DataFrame) -> DataFrame:
    return raw.groupBy("Gender").agg(F.count(F.lit(1)).alias("rows")).select(
        "Gender", standardize_sex("Gender").alias("SEX"), "rows"
    )


def standardize_sex_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw gender spelling with its trusted M/F code and row count."""
    return sex_codes(appointments(spark, source_dir))


def neighbourhood_spacing(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("Neighbourhood").isNotNull())
    return rows.groupBy("Neighbourhood").agg(F.count(F.lit(1)).alias("rows")).select(
        "Neighbourhood", collapse_spaces("Neighbourhood").alias("cleaned"), "rows"
    )


def collapse_spaces_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw neighbourhood spelling with its one-space-between-words form."""
    return neighbourhood_spacing(appointments(spark, source_dir))


def top_rows_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` appointments by id (each copy takes a place), as a head view."""
    return head(appointments(spark, source_dir), n, ["AppointmentID"])


def row_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """A contiguous 0-based row number per distinct appointment, in id order."""
    ids = appointments(spark, source_dir).select("AppointmentID").distinct()
    return with_row_index(ids, ["AppointmentID"]).select("row_index", "AppointmentID")
