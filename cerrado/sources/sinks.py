"""Writers for the trusted zone.

The trusted CSV convention: comma, header, NULL (and the empty string) written
as an empty field, standard double-quote quoting, values not trimmed. Weather files start with a
UTF-8 byte-order mark; the medical and salon files carry a leading unnamed
0-based row-index column instead. Every writer first writes to a staging
folder beside the target and renames it into place only when the write
succeeded, so a failed job never leaves a partial output behind.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.operators.row_index import with_row_index

BOM = "﻿"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def commit_dataframe(df: DataFrame, path: str, write) -> str:
    """Run ``write(staging_path)``, then move the finished folder to ``path``.

    ``path`` must not exist yet: outputs are never overwritten or deleted, so a
    new run writes to a new folder. The staging folder is made by this call;
    when the write fails it is removed again and nothing appears at ``path``.
    Returns ``path``.
    """
    spark = df.sparkSession
    fs, target, jvm = hadoop_fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"output already exists: {path}")
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    try:
        write(staging)
    except Exception:
        if fs.exists(staged):
            fs.delete(staged, True)
        raise
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(staged, target):
        raise OSError(f"could not move {staging} to {path}")
    return path


def _csv_writer(df: DataFrame, single_file: bool):
    out = df.coalesce(1) if single_file else df
    return (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def write_trusted_csv(df: DataFrame, path: str, bom: bool = True, single_file: bool = False) -> str:
    """Write ``df`` as trusted CSV files under ``path``; with ``bom`` each file starts with a BOM.

    The BOM is written by prefixing U+FEFF to the first column name, so each
    part file's header line begins with it. ``single_file`` gathers the rows
    into one part file, for small daily outputs; row order is kept as given.
    """
    if bom and df.columns:
        first = df.columns[0]
        df = df.withColumnRenamed(first, BOM + first)
    return commit_dataframe(df, path, lambda p: _csv_writer(df, single_file).csv(p))


def write_indexed_csv(df: DataFrame, path: str, order_by=None, single_file: bool = False) -> str:
    """Write ``df`` with a leading unnamed 0-based row-index column, no BOM.

    The index follows ``order_by`` (default: all columns), contiguous 0..n-1.
    The header starts with an empty name, as ``,A,B``.
    """
    indexed = with_row_index(df, order_by or df.columns, name="__row_index__")
    # The index leaves the rows in its order, so they are written as they lie.
    ordered = indexed.select(
        F.col("__row_index__").alias(""), *[F.col(f"`{c}`") for c in df.columns]
    )
    return commit_dataframe(ordered, path, lambda p: _csv_writer(ordered, single_file).csv(p))


def write_parquet(df: DataFrame, path: str, partition_by=()) -> str:
    """Write a parquet table under ``path``, replacing it only once complete."""

    def write(p):
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(p)

    return commit_dataframe(df, path, write)


def _releases(spark: SparkSession, root: str) -> list[str]:
    fs, folder, _ = hadoop_fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if re.fullmatch(r"release-\d{8}", n))


def next_release(spark: SparkSession, root: str) -> str:
    """Path for the next release of the table published under ``root``; once written, it is the current one."""
    done = _releases(spark, root)
    return f"{root.rstrip('/')}/release-{int(done[-1][8:]) + 1 if done else 1:08d}"


def current_release(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished release under ``root``, or None. Earlier ones stay readable for jobs that began with them."""
    done = _releases(spark, root)
    return f"{root.rstrip('/')}/{done[-1]}" if done else None
