"""Mixing of sources to target weights, counted in words.

Every document gets a hash-random key. A source's documents are taken in key order until its
budget is met exactly; a budget over the source's size takes the whole source once or more and
goes on from the start. The cut is found from sums over key ranges, so no text is shuffled and
a source that holds most of the corpus is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.tables import SPACE_PATTERN, small_table, word_count, written
from cerrado.operators.row_index import with_row_index

#: Key ranges per source are 2 to this power.
RANGE_BITS = 12


def source_targets(sized: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``: how the total size is shared among the sources.

    Sources in code-point order (null last) weigh ``weights``, repeated as needed. No target is
    above ``max_repeats`` times the source; what is cut off goes to the others by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_row_index(sizes, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = written(ranked.select("source", "source_size", weight.alias("weight"), (max_repeats * F.col("source_size")).alias("most")))
    total, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share = (total or 0) / (all_weights or 1)
    while True:
        # Sources at their limit leave the rest of the total to the others, whose share can only rise.
        free = F.col("weight") * share < F.col("most")
        full, left = sources.agg(F.sum(F.when(~free, F.col("most"))), F.sum(F.when(free, F.col("weight")))).first()
        higher = ((total or 0) - (full or 0)) / left if left else share
        if higher <= share:
            break
        share = higher
    target = F.least(F.col("weight") * share, F.col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def mixture_plan(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row per source of ``sized`` (``doc_id``, ``source``, ``size``) that says what to take.

    ``epochs`` whole passes, then all documents whose key is below ``cut``, and ``part`` of the
    ``cut_size`` words of those with just this key.
    """
    targets = source_targets(sized, weights, max_repeats)
    budget, size = F.round("target").cast("bigint"), F.col("source_size")
    epochs = F.when(size > 0, F.floor(budget / size)).otherwise(0)
    budgets = written(targets.select("*", epochs.alias("epochs"), (budget - epochs * size).alias("rest")))

    keyed = sized.select("source", "size", _key(seed).alias("key")).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    by_range = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("range")
    sums = by_range.select("source", "range", (F.sum("words").over(in_order) - F.col("words")).alias("before"), "words")
    same_source = F.col("s.source").eqNullSafe(F.col("b.source"))
    crossed = sums.alias("s").join(budgets.alias("b"), same_source).where("before <= rest and rest < before + words")
    crossed = crossed.select("s.source", "range", (F.col("rest") - F.col("before")).alias("left"))

    # Only the one range per source that the budget ends in is looked at by document.
    same_range = F.col("k.source").eqNullSafe(F.col("c.source")) & (F.col("k.range") == F.col("c.range"))
    ends = keyed.alias("k").join(crossed.alias("c"), same_range).groupBy("k.source", "key", "left").agg(F.sum("size").alias("cut_size"))
    upto = F.sum("cut_size").over(Window.partitionBy("source").orderBy("key")) - F.col("cut_size")
    cuts = ends.select("source", F.col("key").alias("cut"), "cut_size", (F.col("left") - upto).alias("part"))
    cuts = cuts.where("part >= 0 and part < cut_size")
    plan = budgets.alias("b").join(cuts.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")), "left")
    return small_table(plan.select("b.source", "source_size", "target", "epochs", "cut", "cut_size", "part"), "mixture")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def with_taken(sized: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) to every row.

    ``sized`` needs ``doc_id``, ``source`` and ``size``. Rows of one source with the same key,
    such as repeated rows, share what is left at the cut in proportion to their sizes.
    """
    size, key = F.col("d.size"), _key(seed)
    at_cut = F.floor(F.col("part") * size / F.col("cut_size"))
    last = F.when(key < F.col("cut"), size).when(key == F.col("cut"), at_cut).otherwise(0)
    names = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    joined = sized.select(names).alias("d").join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
    taken = (F.col("epochs") * size + last).cast("bigint")
    return joined.select(*(F.col(f"d.`{c}`") for c in names), "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: each taken document once per epoch, with ``epoch`` from 0.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns pass through, but an earlier
    ``epoch`` is replaced. Where a budget
    ends within a document, its last copy has only the words that fit, joined by spaces. Documents without words
    and those past the budget are not in the mix. Documents without an id are told apart by text.
    """
    row_id = F.coalesce("doc_id", F.xxhash64("text"))
    sized = written(docs.select(row_id.alias("doc_id"), "source", word_count("text").alias("size")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row_id.alias("doc_id"), "source", word_count("text").alias("size"), row)
    taken = with_taken(keyed, mixture_plan(sized, weights, max_repeats, seed), seed).where("taken > 0")
    copies = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    words = F.least("size", F.col("taken") - F.col("epoch") * F.col("size")).cast("int")
    first_words = F.array_join(F.slice(F.filter(F.split("row.text", SPACE_PATTERN), lambda w: w != ""), F.lit(1), words), " ")
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(first_words)
    kept = [(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "epoch"]
    return copies.select(*kept, "epoch")
