"""Streaming jobs over the appointment export as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cerrado.functions.dates import iso_wall_date
from cerrado.plans import medical
from cerrado.streaming.epochs import latest_per_key, read_epochs, write_epoch

DAILY_SCHEMA = "day date, appointments bigint, no_shows bigint, shows bigint, sms_sent bigint"


def start_daily_counts(stream: DataFrame, checkpoint_dir: str, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Maintain appointments per day from a record stream, ignoring repeated ids.

    ``dropDuplicates`` keeps every seen ``AppointmentID`` in the checkpointed
    state store, so a copy arriving in a later micro-batch is dropped too. The
    per-day counts are a streaming aggregation in update mode: each epoch
    writes the new totals of the days it changed; the current table is the
    latest epoch's row per day (:func:`read_daily_counts`).
    """
    rows = stream.dropDuplicates(["AppointmentID"]).withColumn("day", iso_wall_date("AppointmentDay"))
    counts = rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(F.col("No_show") == "Yes", 1)).alias("no_shows"),
        F.count(F.when(F.col("No_show") == "No", 1)).alias("shows"),
        F.count(F.when(F.col("SMS_received") == 1, 1)).alias("sms_sent"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: write_epoch(df, output_dir, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current per-day counts written by :func:`start_daily_counts`."""
    return latest_per_key(read_epochs(spark, output_dir, DAILY_SCHEMA), ["day"])


def start_trusted_stream(
    stream: DataFrame, checkpoint_dir: str, trusted_dir: str, quarantine_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Clean appointment records continuously into the trusted table, quarantining bad rows.

    The cleaning is row by row (no state). Each micro-batch appends its clean
    rows to ``trusted_dir`` and its rows with unparseable timestamps to
    ``quarantine_dir``, both committed under the batch's epoch, so a restart
    neither loses nor repeats rows.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(medical.clean(batch), trusted_dir, epoch)
        write_epoch(medical.quarantine(batch), quarantine_dir, epoch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


TRUSTED_SCHEMA = (
    "APPOINTMENTID bigint, PATIENTID bigint, GENDER string, SCHEDULEDDAY string, APPOINTMENTDAY string, "
    "AGE int, NEIGHBOURHOOD string, SCHOLARSHIP int, HIPERTENSION int, DIABETES int, ALCOHOLISM int, "
    "HANDCAP int, SMS_RECEIVED int, NO_SHOW int"
)


def read_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """The trusted appointment rows appended so far."""
    return read_epochs(spark, trusted_dir, TRUSTED_SCHEMA).drop("epoch")
