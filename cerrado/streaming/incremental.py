"""Incremental per-station daily table: recompute only the station-days new lines touch.

New raw line files land in a folder. Each run processes the files not yet
done -- the file stream's checkpoint is the record of finished files -- in
one or more micro-batches. For each micro-batch the job

1. appends the new lines to the accumulated lines table (partitioned by
   reading month), committed as the batch's epoch;
2. finds the station-days the new lines touch and recomputes those days from
   *all* their lines (the touched months are few, so they become a filter on
   the month folders and other months are not read), committing the recomputed
   rows as the same epoch of the daily versions table.

The current daily table is the latest version of each station-day. A run
stopped anywhere restarts from the checkpoint: committed epochs are skipped,
unfinished ones redone, so every line counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cerrado.plans import weather
from cerrado.sources.sinks import hadoop_fs
from cerrado.streaming.epochs import epoch_path, latest_per_key, read_epochs, write_epoch

DAILY_SCHEMA = (
    "station_code string, DATA date, PRECIPITACAO_TOTAL_MM double, TEMP_MEDIA_C double, TEMP_MAXIMA_C double, "
    "TEMP_MINIMA_C double, UMIDADE_MEDIA double, VENTO_VELOCIDADE_MEDIA_MS double, CLASSIFICACAO_ESTACAO string, "
    "CLASSIFICACAO_TEMP_MEDIA string, DIA_SEMANA string"
)


def process_batch(spark: SparkSession, batch: DataFrame, epoch: int, lines_dir: str, daily_dir: str) -> None:
    """Commit one micro-batch of raw lines and the recomputed station-days it touches."""
    new_readings = weather.readings(batch).withColumn("reading_month", F.trunc("reading_date", "month"))
    write_epoch(new_readings, lines_dir, epoch, partition_by=("reading_month",))
    fs, target, _ = hadoop_fs(spark, epoch_path(daily_dir, epoch))
    if fs.exists(target):
        return
    touched = spark.read.parquet(epoch_path(lines_dir, epoch)).select("station_code", "reading_date").distinct()
    all_lines = spark.read.option("basePath", lines_dir).parquet(f"{lines_dir.rstrip('/')}/epoch=*").where(
        F.col("epoch") <= epoch
    )
    months = [r[0] for r in touched.select(F.trunc("reading_date", "month")).distinct().collect()]
    affected = all_lines.where(F.col("reading_month").isin(months)).join(touched, ["station_code", "reading_date"], "left_semi")
    write_epoch(weather.daily_weather(affected, keys=("station_code",)), daily_dir, epoch)


def start_incremental(
    spark: SparkSession, stream: DataFrame, checkpoint_dir: str, lines_dir: str, daily_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Process the landed line files not yet done (``availableNow`` runs then stops)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, e: process_batch(spark, df, e, lines_dir, daily_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The current per-station daily table: the latest version of every station-day."""
    return latest_per_key(read_epochs(spark, daily_dir, DAILY_SCHEMA), ["station_code", "DATA"])


def compact(spark: SparkSession, daily_dir: str, compacted_dir: str) -> DataFrame:
    """Write the current daily table once, as a single base version, to ``compacted_dir``.

    The versions table grows by the touched station-days of every micro-batch;
    readers pick the latest version per key. Compaction writes that current
    table to a new folder (atomically), which readers can use as the new base
    while old version folders are retired by the operator's retention policy.
    """
    from cerrado.sources.sinks import write_parquet

    write_parquet(read_current(spark, daily_dir), compacted_dir)
    return spark.read.parquet(compacted_dir)
