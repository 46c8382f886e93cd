"""The corpus pipeline: from raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that it keeps, with the
columns of ``documents``; the last one returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.llm.decontaminate import with_benchmark_matches
from cerrado.llm.mixing import mixed_documents
from cerrado.llm.quality_classifier import fit, quality_scores
from cerrado.llm.queries import benchmark_items, held_out
from cerrado.llm.simhash import near_duplicates
from cerrado.llm.suffix_dedup import remove_repeats
from cerrado.session import new_work_dir
from cerrado.sources.tables import read_table

#: Documents scored below this go.
MIN_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, source_dir, "labels")
    model = fit(docs.where(~held_out()), labels.where(~held_out()))
    return quality_scores(docs, model).where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that of smallest id, those without an id last.

    Rows are told apart by id and text, so different texts under one id, or without one, are
    documents of their own.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), shingle_words=3, radius=2)
    members = groups.select(F.col("doc_id").alias("__key"), "component_id").distinct().join(keyed.select("__key", "doc_id").distinct(), "__key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.__key")
    same_row = Window.partitionBy("__key", "doc_id", "text").orderBy(F.xxhash64(*docs.columns))
    return keyed.join(kept, "__key", "left_semi").withColumn("__rank", F.row_number().over(same_row)).where("__rank = 1").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove strings of 100 bytes or more that stand in an earlier document."""
    kept = remove_repeats(docs, length=100, whole_characters=True)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = with_benchmark_matches(docs, benchmark_items(spark, source_dir))
    return found.where(F.size("matches") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", drop_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
