"""Raw-to-trusted refresh: run the trusted jobs, write the zone's files, report counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.dates import reading_date
from cerrado.plans import medical, salon, weather
from cerrado.session import new_work_dir
from cerrado.sources.sinks import commit_dataframe, hadoop_fs, write_indexed_csv, write_parquet, write_trusted_csv
from cerrado.sources.tables import read_table

REPORT_SCHEMA = "job string, rows_in bigint, rows_out bigint, rows_rejected bigint"
EXPORT_SCHEMA = "table string, path string, style string, rows bigint"


def _read_csv_count(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()


def _is_finished(spark: SparkSession, path: str) -> bool:
    fs, target, _ = hadoop_fs(spark, path)
    return fs.exists(target)


def _weather(spark, source_dir, out):
    lines = weather.station_lines(spark, source_dir)
    if not _is_finished(spark, f"{out}/weather_daily"):
        daily = weather.pooled_daily_file(weather.readings(lines))
        write_trusted_csv(daily, f"{out}/weather_daily", bom=True, single_file=True)
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count(F.when(reading_date("DATA").isNull(), 1)).alias("rejected")
    ).first()
    rows_in, rejected = counts["rows_in"], counts["rejected"]
    return ("weather_daily", rows_in, _read_csv_count(spark, f"{out}/weather_daily"), rejected)


def _row_preserving(spark, name, raw, clean, quarantine, out):
    def write(staging: str) -> None:
        write_indexed_csv(clean(raw), staging)
        write_parquet(quarantine(raw), f"{staging}/_quarantine")

    if not _is_finished(spark, f"{out}/{name}"):
        commit_dataframe(raw, f"{out}/{name}", write)
    rows_in = raw.count()
    rows_out = _read_csv_count(spark, f"{out}/{name}")
    return (name, rows_in, rows_out, rows_in - rows_out)


def run_refresh(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Run the weather, medical and salon trusted jobs from ``source_dir`` into ``output_dir``.

    A job's rows and its rejected rows (in the subfolder ``_quarantine``, which readers of the
    table pass over) are written to one staging folder and moved into place together, so a
    failed job leaves nothing behind. A rerun into the same folder skips finished jobs. Returns one
    row per job: rows read, rows written, rows rejected (quarantined rows, or
    for weather the lines that are not readings).
    """
    out = output_dir.rstrip("/")
    appts = read_table(spark, source_dir, "appointments")
    cancels = read_table(spark, source_dir, "cancellations")
    noshows = read_table(spark, source_dir, "no_shows")
    report = [
        _weather(spark, source_dir, out),
        _row_preserving(spark, "medical_appointments_trusted", appts, medical.clean, medical.quarantine, out),
        _row_preserving(
            spark, "salon_cancellations_trusted", cancels,
            lambda df: salon.clean_dated(df, salon.CANCELLATION_DATES),
            lambda df: salon.quarantine_dated(df, salon.CANCELLATION_DATES), out,
        ),
        _row_preserving(
            spark, "salon_no_shows_trusted", noshows,
            lambda df: salon.clean_dated(df, salon.NO_SHOW_DATES),
            lambda df: salon.quarantine_dated(df, salon.NO_SHOW_DATES), out,
        ),
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def trusted_zone_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the trusted zone; outputs go to ``output_dir`` or a new folder under the checkpoint root."""
    return run_refresh(spark, source_dir, output_dir or new_work_dir(spark, "trusted_zone_refresh"))


def export_trusted_csv(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Write the trusted tables in the zone's CSV form and list what was written.

    The daily weather file is UTF-8 with BOM; the appointment and salon
    tables carry a leading unnamed 0-based row index. NULL is an empty field.
    """
    out = output_dir.rstrip("/")
    tables = {
        "weather_daily": (weather.weather_daily(spark, source_dir), "bom"),
        "medical_appointments_trusted": (medical.medical_appointments_trusted(spark, source_dir), "index"),
        "salon_cancellations_trusted": (salon.salon_cancellations_trusted(spark, source_dir), "index"),
        "salon_no_shows_trusted": (salon.salon_no_shows_trusted(spark, source_dir), "index"),
    }
    rows = []
    for name, (df, style) in tables.items():
        path = f"{out}/{name}"
        if style == "bom":
            write_trusted_csv(df, path, bom=True, single_file=True)
        else:
            write_indexed_csv(df, path)
        rows.append((name, path, style, _read_csv_count(spark, path)))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def trusted_csv_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the trusted tables as CSV into ``output_dir`` or a new folder under the checkpoint root."""
    return export_trusted_csv(spark, source_dir, output_dir or new_work_dir(spark, "trusted_csv_export"))
