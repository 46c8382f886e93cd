"""Document quality rules: fixed counts per text, then an n-gram likelihood ratio.

A document stays if it passes the fixed rules and its words look more like a trusted set of
documents than a stated distance below the raw corpus. Unigrams and bigrams are hashed into
buckets; the trusted set and the whole corpus each give one multinomial over the buckets, and
a document's score is the mean log ratio of the two over its n-grams. Longer documents
therefore get no higher or lower scores, and the same threshold decides on every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm import words as W

BUCKET_BITS = 16
#: Reducers that sum the bucket counts of all tasks; each sums a slice of the buckets.
SLICES = 64
#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

SCORED = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, llr double, kept boolean"
)


def ngram_buckets(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every unigram and bigram."""
    pairs, first = W.ngram_hashes(words, 2)
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.concatenate([words.hash >> shift, pairs >> shift]).astype(np.int64)
    return buckets, np.concatenate([words.row, words.row[first]])


def repeated(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over entries ``(row, key)``: found at least twice, and all but one of each such group."""
    both = W.mix(key + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def rule_counts(piece: W.Piece, words: W.Words) -> dict[str, np.ndarray]:
    """The counts behind the fixed rules, one value per text."""
    data, offsets = piece.data, piece.offsets
    character = (data & 0xC0) != 0x80
    inside = W.byte_map(lower=False)[data] != W.GAP
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    # Lines are the ranges between line breaks and text bounds; only lines with a word count.
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.concatenate([starts[1:] - 1, [len(data)]])
    # A text's last line ends with the text, not one byte before the next text.
    ends = np.maximum(np.where(np.isin(ends + 1, offsets) & ~_at(data, ends, 10), ends + 1, ends), starts)
    has_word = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends, line_row = starts[has_word], ends[has_word], line_row[has_word]
    _, later = repeated(line_row, W.range_hashes(W.prefix_hashes(data), starts, ends))

    grams, first = W.ngram_hashes(words, REPEAT_WORDS)
    twice, _ = repeated(words.row[first], grams)
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WORDS, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return {
        "n_words": words.per_row,
        "word_chars": W.per_row_sum(character & inside, offsets),
        "n_symbols": W.per_row_sum(symbol[data], offsets),
        "n_dup_lines": np.bincount(line_row[later], minlength=piece.size),
        "n_repeat_words": np.bincount(words.row[covered], minlength=piece.size),
    }


def _at(data: np.ndarray, index: np.ndarray, value: int) -> np.ndarray:
    found = np.zeros(len(index), bool)
    within = index < len(data)
    found[within] = data[index[within]] == value
    return found


def text_buckets(batch: pa.RecordBatch) -> Iterator[tuple[W.Piece, np.ndarray, np.ndarray]]:
    """Buckets and text numbers of the n-grams of a batch, piece by piece."""
    table = W.byte_map(lower=False)
    for piece in W.pieces(batch.column("text")):
        yield piece, *ngram_buckets(W.words_of(piece, table))


def document_buckets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the buckets of its n-grams, two bytes each: less than the text to move to a join."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, buckets, row in text_buckets(batch):
                order = np.argsort(row, kind="stable")
                data = pa.py_buffer(buckets[order].astype(np.uint16))
                offsets = 2 * np.searchsorted(row[order], np.arange(piece.size + 1)).astype(np.int32)
                listed = pa.BinaryArray.from_buffers(pa.binary(), piece.size, [None, pa.py_buffer(offsets), data])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, piece.size).cast(pa.int64()), listed], ["doc_id", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, buckets binary")


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """N-gram counts per bucket over all of ``docs``, given with their ``text`` or their ``buckets``.

    Each task sums its own documents; ``SLICES`` reducers add up the tasks. What reaches the
    driver has a fixed size (one number per bucket), whatever the corpus holds.
    """
    column = "buckets" if "buckets" in docs.columns else "text"
    width = (1 << BUCKET_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            if column == "text":
                given = (buckets for _, buckets, _ in text_buckets(batch))
            else:
                given = (np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column(column))
            for buckets in given:
                np.add.at(total, buckets, 1) if len(buckets) < 4096 else np.add(total, np.bincount(buckets, minlength=len(total)), out=total)
        parts = [total[i * width : (i + 1) * width].tobytes() for i in range(SLICES)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                values = np.frombuffer(counts.as_buffer(), np.int64)
                total[part] = total[part] + values if part in total else values
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(total, pa.int32()), "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    summed = docs.select(column).mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for part, values in summed.collect():
        counts[part * width : (part + 1) * width] = np.frombuffer(values, np.int64)
    return counts


def mean_log_ratio(buckets: np.ndarray, row: np.ndarray, n_rows: int, raw: np.ndarray, trusted: np.ndarray, smoothing: float) -> np.ndarray:
    """Mean over each text's n-grams of the log of trusted over raw probability.

    The trusted counts are smoothed with ``smoothing`` n-grams drawn from the raw corpus, so an n-gram
    that the trusted documents never use gets a low but finite ratio. A text says nothing about
    how common its own n-grams are elsewhere, so they are taken out of the raw counts (but for those that trusted
    documents account for); an n-gram that no other text uses counts as 0.
    """
    entry, place, own = np.unique(row << BUCKET_BITS | buckets, return_inverse=True, return_counts=True)
    bucket, text = entry & ((1 << BUCKET_BITS) - 1), entry >> BUCKET_BITS
    out = np.minimum(own, raw[bucket] - trusted[bucket])
    left = raw[bucket] - out
    share = left / np.maximum(raw.sum() - np.bincount(text, out, minlength=n_rows), 1)[text]
    target = (trusted[bucket] + smoothing * share) / (trusted.sum() + smoothing)
    ratio = np.where(left > 0, np.log(np.where(left > 0, target, 1) / np.where(left > 0, share, 1)), 0.0)
    return np.bincount(row, ratio[place], minlength=n_rows) / np.maximum(np.bincount(row, minlength=n_rows), 1)


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 20,
    max_repeat_share: float = 0.3,
    min_llr: float = -0.12,
    smoothing: float = 100_000.0,
) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``; further columns are ignored).

    ``labels`` (``doc_id``, ``quality``) names trusted documents; all of them with quality 1
    make up the trusted multinomial, and the counts of the raw corpus cover every document. Returned
    per input row: the counts, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of the words in repeated runs of eight), ``llr`` and ``kept`` (not
    ``base_failed`` and ``llr >= min_llr``). A null or empty text has no words, an ``llr`` of 0 and
    fails the fixed rules; repeated rows are judged each. Without trusted documents every ratio is 0 and the
    fixed rules alone decide. A task needs about 40 bytes of memory for each byte of its longest text.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    # One way to join at every size: what is moved must not change as the labels grow.
    trusted = document_buckets(docs).join(good.hint("merge"), "doc_id", "left_semi")
    counts = docs.sparkSession.sparkContext.broadcast((bucket_counts(docs), bucket_counts(trusted)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = W.byte_map(lower=False)
        for batch in batches:
            for piece in W.pieces(batch.column("text")):
                words = W.words_of(piece, table)
                out = rule_counts(piece, words)
                llr = mean_log_ratio(*ngram_buckets(words), piece.size, *counts.value, smoothing)
                n, repeat = out["n_words"], out["n_repeat_words"]
                failed = (n < min_words) | (100 * repeat > round(100 * max_repeat_share) * n)
                ids = batch.column("doc_id").slice(piece.first, piece.size)
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), *map(pa.array, out.values()), pa.array(failed), pa.array(llr), pa.array(~failed & (llr >= min_llr))],
                    ["doc_id", *out, "base_failed", "llr", "kept"],
                )

    return docs.select("doc_id", "text").mapInArrow(judge, SCORED)
