"""Strict release of the trusted appointments: publish only if every raw value can be recoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.text import standardize_sex, to_binary
from cerrado.plans import medical
from cerrado.session import new_work_dir
from cerrado.sources.sinks import next_release, write_indexed_csv


def recode_exceptions(appointments: DataFrame) -> DataFrame:
    """Each raw value of ``No_show`` and ``Gender`` that its recode does not know, with rows and first id.

    NULL, empty and blank texts are missing values, not exceptions.
    """
    recoded = {"No_show": to_binary("No_show"), "Gender": standardize_sex("Gender")}
    unknown = [
        F.when(code.isNull() & F.col(name).rlike(r"\S"), F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))
        for name, code in recoded.items()
    ]
    found = appointments.select("AppointmentID", F.explode(F.array_compact(F.array(*unknown))).alias("e"))
    return found.groupBy("e.field", "e.value").agg(F.count("*").alias("rows"), F.min("AppointmentID").alias("first_id"))


def release_appointments(appointments: DataFrame, published_dir: str) -> DataFrame:
    """Publish the trusted appointments if nothing stands in the way; returns the exceptions.

    Each release is a folder of its own under ``published_dir``, and the newest one
    (:func:`cerrado.sources.sinks.current_release`) is the published table. With exceptions, or if a
    run breaks off, it stays as it was.
    """
    exceptions = recode_exceptions(appointments)
    if exceptions.isEmpty():
        write_indexed_csv(medical.clean(appointments), next_release(appointments.sparkSession, published_dir))
    return exceptions


def appointment_recode_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release the appointments to a new folder, or list what has to be mended first."""
    return release_appointments(medical.appointments(spark, source_dir), new_work_dir(spark, "appointments_release"))
