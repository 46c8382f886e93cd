"""Documents that contain benchmark items, found with a BM25 index of the items.

Every document is cut into overlapping passages of words, and each passage is a query against
the index. An item's score is its share of its own highest BM25 score, from 0 to 1. Posting lists
are cut into blocks of items with the highest share of each block. As in block-max WAND, passages
and blocks whose upper bound stays under the threshold are passed over, without losing any match;
what remains is scored in full and verified by the word trigrams of question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cerrado.llm import words as W
from cerrado.llm.tables import written

#: Postings sent to the executors at once (about 100 MB); a larger benchmark is searched in parts.
MAX_POSTINGS = 4_000_000
BLOCK_ITEMS = 16
#: Entries that a search expands at once.
STEP = 1 << 20
K1, B = 1.2, 0.75
_TABLE = W.byte_map(separators=W.PUNCTUATION)

MATCH = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("question_overlap", T.DoubleType()),
        T.StructField("answer_overlap", T.DoubleType()),
    ]
)


class ItemIndex(NamedTuple):
    """Posting lists by term, cut into blocks of ``BLOCK_ITEMS`` items.

    Term ``t`` has the blocks ``first_block[t]`` to ``first_block[t + 1]``, and block ``b`` the postings
    ``first_posting[b]`` to ``first_posting[b + 1]``. ``block_key`` is ascending, made of term and block number.
    """

    ids: list[int | None]
    terms: np.ndarray
    highest: np.ndarray
    first_block: np.ndarray
    block_key: np.ndarray
    block_max: np.ndarray
    first_posting: np.ndarray
    item: np.ndarray
    share: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]
    length: int

    @property
    def blocks(self) -> int:
        return -(-len(self.ids) // BLOCK_ITEMS)


def _words(text: str | None) -> W.Words:
    return W.words_of(next(W.pieces(pa.array([text or ""], pa.string()))), _TABLE)


def _grams(words: W.Words) -> np.ndarray:
    """Distinct word trigrams; the words themselves if there are fewer than three."""
    return np.unique(W.ngram_hashes(words, 3)[0] if len(words.hash) > 2 else words.hash)


_PROFILE = "key long, item_id long, length long, terms array<long>, times array<long>, question array<long>, answer array<long>"


def item_profiles(items: DataFrame) -> DataFrame:
    """Word counts and trigrams of every different item that has words."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "item_id", "length", "terms", "times", "question", "answer"]
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 4
        for batch in batches:
            rows = []
            for item in batch.to_pylist():
                question, answer = _words(item["question"]), _words(item["answer"])
                terms, times = np.unique(np.r_[question.hash, answer.hash].view(np.int64), return_counts=True)
                if len(terms):
                    grams = (_grams(part).view(np.int64) for part in (question, answer))
                    rows.append((item["key"], item["item_id"], times.sum(), terms, times, *grams))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    columns = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    return columns.withColumn("key", F.xxhash64(*columns.columns)).mapInArrow(profile, _PROFILE)


def item_postings(profiles: DataFrame, count: int, mean_length: float) -> DataFrame:
    """``key``, ``term`` and ``share``: what each term adds to the item's score, of 1 in all."""
    terms = profiles.select("key", "length", F.explode(F.arrays_zip("terms", "times")).alias("t")).select("key", "length", "t.*")
    in_items = terms.groupBy("terms").agg(F.count("*").alias("n"))
    weight = F.log1p((count - F.col("n") + 0.5) / (F.col("n") + 0.5))
    score = weight * F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("length") / mean_length))
    # Decimals add up to the same sum in any order.
    scored = terms.join(in_items, "terms").select("key", F.col("terms").alias("term"), score.cast("decimal(24,15)").alias("score"))
    whole = F.sum("score").over(Window.partitionBy("key"))
    return scored.select("key", "term", (F.col("score").cast("double") / whole.cast("double")).alias("share"))


def build_index(profiles: pa.Table, postings: pa.Table, length: int) -> ItemIndex:
    """Index of some items; ``length`` is that of the longest item of all."""
    profiles = profiles.sort_by("key")
    item = np.searchsorted(profiles["key"].to_numpy(), postings["key"].to_numpy())
    terms, term = np.unique(postings["term"].to_numpy(), return_inverse=True)
    order = np.lexsort((item, term))
    item, term, share = item[order], term[order], postings["share"].to_numpy()[order]
    key = term * -(-len(profiles) // BLOCK_ITEMS) + item // BLOCK_ITEMS
    block = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    block_max = np.maximum.reduceat(share, block)
    first_block = np.searchsorted(term[block], np.arange(len(terms) + 1))
    highest = np.maximum.reduceat(block_max, first_block[:-1])
    grams = ([np.array(g, np.int64).view(np.uint64) for g in profiles[c].to_pylist()] for c in ("question", "answer"))
    return ItemIndex(
        profiles["item_id"].to_pylist(), terms, highest, first_block, key[block], block_max, np.r_[block, len(item)], item.astype(np.int32), share, *grams, length
    )


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges ``first`` to ``first + count``, and the range that each is from."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count)


def _slices(cost: np.ndarray) -> Iterator[slice]:
    """Slices of about ``STEP`` in cost, or of one entry that costs more."""
    total = np.cumsum(cost)
    at = 0
    while at < len(cost):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + STEP, "right")))
        yield slice(at, end)
        at = end


def scored_items(start: np.ndarray, term: np.ndarray, index: ItemIndex, min_score: float) -> Iterator[tuple[int, int, float]]:
    """Passage, item and score wherever the score is ``min_score`` or more.

    Passage ``p`` has the different terms ``term[start[p]:start[p + 1]]``.
    """
    # Rounding must not push a bound below the score that it bounds.
    least = min_score - 1e-9
    size = np.diff(start)
    passage = np.repeat(np.arange(len(size)), size)
    highest = index.highest[term]
    # An item with only the weakest terms of a passage stays below the threshold, so blocks are looked up for the others.
    order = np.lexsort((highest, passage))
    total = np.r_[0, np.cumsum(highest[order])]
    so_far = total[1:] - total[start[passage]]
    strong = order[so_far >= least]
    weak = np.bincount(passage[order], np.where(so_far < least, highest[order], 0), len(size))
    lists = index.first_block[term[strong] + 1] - index.first_block[term[strong]]
    of_passage = np.searchsorted(passage[strong], np.arange(len(size) + 1))
    costs = np.r_[0, np.cumsum(lists)]
    for part in _slices(costs[of_passage[1:]] - costs[of_passage[:-1]]):
        chosen = slice(of_passage[part.start], of_passage[part.stop])
        owner, block = _spread(index.first_block[term[strong[chosen]]], lists[chosen])
        pair, at = np.unique(passage[strong[chosen]][owner] * index.blocks + index.block_key[block] % index.blocks, return_inverse=True)
        pair = pair[np.bincount(at, index.block_max[block], len(pair)) + weak[pair // index.blocks] >= least]
        for some in _slices(size[pair // index.blocks]):
            yield from _score_blocks(pair[some] // index.blocks, pair[some] % index.blocks, start, term, index, min_score)


def _score_blocks(passage: np.ndarray, block: np.ndarray, start: np.ndarray, term: np.ndarray, index: ItemIndex, min_score: float) -> Iterator[tuple[int, int, float]]:
    """Score the items of one block for each passage, if the highest shares of all its terms allow a match."""
    owner, at = _spread(start[passage], start[passage + 1] - start[passage])
    key = term[at] * index.blocks + block[owner]
    found = np.minimum(np.searchsorted(index.block_key, key), len(index.block_key) - 1)
    hit = index.block_key[found] == key
    owner, found = owner[hit], found[hit]
    open_ = np.bincount(owner, index.block_max[found], len(passage)) >= min_score - 1e-9
    owner, found = owner[open_[owner]], found[open_[owner]]
    of, posting = _spread(index.first_posting[found], index.first_posting[found + 1] - index.first_posting[found])
    cell = owner[of] * BLOCK_ITEMS + index.item[posting] % BLOCK_ITEMS
    scores = np.bincount(cell, index.share[posting], len(passage) * BLOCK_ITEMS)
    for i in np.flatnonzero(scores >= min_score):
        yield int(passage[i // BLOCK_ITEMS]), int(block[i // BLOCK_ITEMS] * BLOCK_ITEMS + i % BLOCK_ITEMS), float(scores[i])


def find_items(piece: W.Piece, index: ItemIndex, min_score: float, min_overlap: float) -> dict[int, dict[int, dict]]:
    """Matches by text number and item number."""
    words, step = W.words_of(piece, _TABLE), index.length
    hashes = words.hash.view(np.int64)
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    hit = np.flatnonzero(index.terms[at] == hashes)
    # Passages of 2 * step words begin every step words, so each item lies within one of them.
    row_start = np.cumsum(words.per_row) - words.per_row
    per_row = words.per_row // step + 1
    base = np.cumsum(per_row) - per_row
    own = base[words.row[hit]] + (hit - row_start[words.row[hit]]) // step
    earlier = own > base[words.row[hit]]
    passage, term = np.r_[own, own[earlier] - 1], np.r_[at[hit], at[hit][earlier]]
    both = np.unique(passage * len(index.terms) + term)
    passage, term = both // len(index.terms), both % len(index.terms)

    bound = np.bincount(passage, index.highest[term], minlength=int(per_row.sum()))
    open_ = bound[passage] >= min_score - 1e-9
    passage, term = passage[open_], term[open_]
    if not len(passage):
        return {}
    start = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1], True])
    found: dict[int, dict[int, dict]] = {}
    for p, item, score in scored_items(start, term, index, min_score):
        row = int(np.searchsorted(base, passage[start[p]], "right")) - 1
        low = row_start[row] + (passage[start[p]] - base[row]) * step
        high = min(low + 2 * step, row_start[row] + words.per_row[row])
        part = W.Words(*(x[low:high] for x in words[:4]), words.per_row)
        grams = np.r_[W.ngram_hashes(part, 3)[0], part.hash]
        question, answer = (np.isin(g, grams).mean() if len(g) else 1.0 for g in (index.question[item], index.answer[item]))
        if min(question, answer) >= min_overlap:
            match = {"item_id": index.ids[item], "score": score, "question_overlap": float(question), "answer_overlap": float(answer)}
            best = found.setdefault(row, {})
            if best.get(item, match)["score"] <= score:
                best[item] = match
    return found


def with_benchmark_matches(docs: DataFrame, items: DataFrame, min_score: float = 0.6, min_overlap: float = 0.6) -> DataFrame:
    """Add ``matches``, the benchmark items that each row's text contains, to ``docs``.

    ``items`` has ``item_id``, ``question`` and ``answer``. A match has at least ``min_score`` of the
    item's BM25 score in one passage, and at least ``min_overlap`` of the trigrams of the question
    and of the answer. Case, punctuation and white space do not count. Null and empty texts match
    nothing, and neither do items without words; an item given twice counts once. Other columns
    pass through; an earlier ``matches`` is replaced. Matches are in order of ``item_id``.

    Term weights and lengths are taken over all items. The index sent to the executors holds about
    ``MAX_POSTINGS`` at most; a benchmark with more is searched in parts, with the same result.
    """
    profiles = written(item_profiles(items))
    count, words, length, postings = profiles.agg(F.count("*"), F.sum("length"), F.max("length"), F.sum(F.size("terms"))).first()
    found = docs.drop("matches").withColumn("matches", F.array().cast(T.ArrayType(MATCH)))
    if not count:
        return found
    scored = written(item_postings(profiles, count, words / count))
    parts = -(-postings // MAX_POSTINGS)
    for part in range(parts):
        chosen = F.pmod("key", F.lit(parts)) == part
        some = profiles.where(chosen).select("key", "item_id", "question", "answer").toArrow()
        if len(some):
            found = _search(found, build_index(some, scored.where(chosen).toArrow(), length), min_score, min_overlap)
    return found.withColumn("matches", F.array_sort("matches"))


def _search(docs: DataFrame, index: ItemIndex, min_score: float, min_overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch.column("matches").to_pylist()
            for piece in W.pieces(batch.column("text")):
                for row, found in find_items(piece, shared.value, min_score, min_overlap).items():
                    matches[piece.first + row] = matches[piece.first + row] + list(found.values())
            kind = batch.schema.field("matches").type
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(matches, kind)], batch.schema.names)

    return docs.mapInArrow(search, docs.schema)
