"""Small steps that several corpus operators share: key checks, written intermediates, row lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.session import new_work_dir

#: Words are runs of characters other than space and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder in ``spark.checkpoint.dir`` and go on from the files.

    It cuts the lineage: what follows reads the files, also after an executor is lost, and a
    result that depends on one evaluation (samples, rounds of a loop) stays the same.
    """
    return df.checkpoint(eager=True)


def small_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table that may be small as files in the shared folder and read it again.

    Unlike a checkpoint, the files tell Spark their size before it plans a join: it broadcasts
    the table below its own threshold and shuffles both sides above it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
