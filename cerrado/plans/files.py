"""File-to-file trusted jobs over raw CSV exports, with declared schemas.

Raw exports are read as text with a declared schema (timestamps stay text;
inference would turn ISO text into zoned timestamps and cost an extra pass),
cleaned by the same rules as the table jobs, and written to the trusted zone
with a leading 0-based row index. Rows that cannot be cleaned go to a
quarantine folder beside the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cerrado.plans import medical, salon
from cerrado.sources.csv import read_csv
from cerrado.sources.sinks import write_indexed_csv, write_parquet

#: The clinic's appointment export, as exported.
APPOINTMENTS_SCHEMA = (
    "AppointmentID bigint, PatientId bigint, Gender string, ScheduledDay string, AppointmentDay string, "
    "Age int, Neighbourhood string, Scholarship int, Hipertension int, Diabetes int, Alcoholism int, "
    "Handcap int, SMS_received int, No_show string"
)
#: The salon's cancellation export.
CANCELLATIONS_SCHEMA = (
    "Cancel_Date string, Code string, Service string, Staff string, Booking_Date string, Canceled_By string, Days int"
)
#: The salon's no-show report.
NO_SHOWS_SCHEMA = "Date string, Code string, Service string, Staff string"


def _run(raw: DataFrame, clean, quarantine, output_dir: str, order_by) -> DataFrame:
    trusted = clean(raw)
    write_indexed_csv(trusted, output_dir, order_by=order_by)
    write_parquet(quarantine(raw), f"{output_dir.rstrip('/')}_quarantine")
    return trusted


def medical_appointments_files(spark: SparkSession, raw_path: str, output_dir: str) -> DataFrame:
    """Raw appointment CSV to the trusted appointment CSV (index by appointment id, then all columns)."""
    raw = read_csv(spark, raw_path, APPOINTMENTS_SCHEMA)
    order = ["APPOINTMENTID", "PATIENTID", "SCHEDULEDDAY", "APPOINTMENTDAY", "GENDER", "NEIGHBOURHOOD", "AGE", "NO_SHOW"]
    return _run(raw, medical.clean, medical.quarantine, output_dir, order)


def salon_cancellations_files(spark: SparkSession, raw_path: str, output_dir: str) -> DataFrame:
    """Raw salon cancellation CSV to the trusted cancellation CSV (the salon table itself)."""
    raw = read_csv(spark, raw_path, CANCELLATIONS_SCHEMA)
    return _run(
        raw,
        lambda df: salon.clean_dated(df, salon.CANCELLATION_DATES),
        lambda df: salon.quarantine_dated(df, salon.CANCELLATION_DATES),
        output_dir,
        None,
    )


def salon_no_shows_files(spark: SparkSession, raw_path: str, output_dir: str) -> DataFrame:
    """Raw salon no-show CSV to the trusted no-show CSV."""
    raw = read_csv(spark, raw_path, NO_SHOWS_SCHEMA)
    return _run(
        raw,
        lambda df: salon.clean_dated(df, salon.NO_SHOW_DATES),
        lambda df: salon.quarantine_dated(df, salon.NO_SHOW_DATES),
        output_dir,
        None,
    )
