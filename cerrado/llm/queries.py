"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark`` of one folder.

Each takes ``(spark, source_dir)``, applies one operator of this package to the whole table and
returns a small row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.llm.decontaminate import with_benchmark_matches
from cerrado.llm.html_extract import main_text
from cerrado.llm.line_dedup import remove_repeated_units
from cerrado.llm.mixing import mixture_plan, with_taken
from cerrado.llm.nearest_vectors import nearest_vectors
from cerrado.llm.periodic_runs import collapse_runs
from cerrado.llm.quality_classifier import fit, quality_scores
from cerrado.llm.quality_rules import quality_rules
from cerrado.llm.simhash import near_duplicates
from cerrado.llm.suffix_dedup import remove_repeats
from cerrado.llm.tables import word_count, written
from cerrado.llm.url_filter import judge_urls, least_wrong_limit, url_host, url_path
from cerrado.sources.tables import read_table


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of every document."""
    return quality_rules(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, radius=2)
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes from an earlier place, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length("kept") + F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs, length=100).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model that has seen four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels")
    model = fit(docs.where(~held_out()), labels.where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    docs = read_table(spark, source_dir, "documents")
    sized = written(docs.select("doc_id", "source", word_count("text").alias("size")))
    return with_taken(sized, mixture_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")


def document_repeated_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentences and lines of every document that stand earlier in the corpus, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    # About twenty words: shorter phrases recur in texts that nobody copied.
    return remove_repeated_units(docs, min_chars=120).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
        "removed",
    )


#: Documents and pages scored below this count as bad.
MIN_SCORE = 0.3
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """``host``, ``good`` and ``held_out`` of every page.

    The quality model of the labelled documents judges the page's main text and the words of its url.
    """
    pages = main_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    url_words = F.regexp_replace(F.concat_ws("", url_host("url"), url_path("url")), r"[^\p{L}\p{N}]+", " ")
    judged = pages.select(
        F.struct(url_host("url").alias("host"), held_out("page_id").alias("held_out")).alias("page"),
        F.concat_ws("\n", "main_text", url_words).alias("text"),
    )
    model = fit(read_table(spark, source_dir, "documents").select("doc_id", "text"), read_table(spark, source_dir, "labels"))
    return quality_scores(judged, model).select("page.host", (F.col("score") >= MIN_SCORE).alias("good"), "page.held_out")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every page, by rules and then by the reputation of its host.

    The share of good pages that a host needs is the one that errs least on held-out pages.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    outcomes = written(page_outcomes(spark, source_dir))
    verdicts = judge_urls(pages, outcomes, URL_RULES, min_share=least_wrong_limit(outcomes))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark as question and answer: the last third of an item's words counts as the answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * 2 / 3).cast("int")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    items = read_table(spark, source_dir, "benchmark")
    return items.select("item_id", part(F.lit(1), cut).alias("question"), part(cut + 1, F.size(words)).alias("answer"))


def documents_with_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, benchmark_items(spark, source_dir))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def repeated_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs`` (``doc_id``, ``text``): the strongest one, and digests of all and of the rest.

    The strongest run repeats its period most often; of equal ones the first counts, then that of
    the shorter period. Without a run its columns are null.
    """
    # Lengths lie far below 2**26, so equal quotients are equal fractions.
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", F.array_max(F.transform("runs", rank)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for one row in twenty, by inner product and without loss."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    found = nearest_vectors(rows.where("vec_id % 20 = 0"), rows, k=20)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
