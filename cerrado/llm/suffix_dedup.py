"""Removal of byte strings that already occur earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document
of smaller id, or earlier in the same document. The work is cut up so that no text is compared
with another as a whole, and equal strings are reduced to the first before they meet:

1. Every window of ``length`` bytes is assigned to the first smallest hash among its
   ``ANCHOR``-byte strings. Windows with their anchor in one place form a segment; equal windows
   have equal anchors wherever they stand, and no two windows of one segment are equal.
2. Of equal segments only the first counts from here on (reduced in each task, then per anchor).
3. Where an anchor still has several different segments, these may share windows. Their bytes
   are gathered by anchor, and a Burrows-Wheeler transform of each shard finds the repeated
   windows by interval expansion; windows whose hash is unique in the shard need no search.
   Common anchors have many segments that share nothing else, so these are halved and gathered
   by twice as long a string. Only the few most common anchors are split into single windows.
4. What remains per document is the list of windows that are first in the corpus. All other
   windows are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cerrado.llm import words as W
from cerrado.llm.repeat_index import MAX_POSITIONS, repeat_classes

#: Bytes of an anchor string.
ANCHOR = 32
#: A run of windows is one number: its start, then its size in this many bits.
SIZE_BITS = 16
SIZE = (1 << SIZE_BITS) - 1
#: Different segments of one anchor beyond which they are halved, each half with a longer anchor.
CROWDED = 512
#: Different segments of one anchor beyond which its windows are dealt out by their own hash.
PACKED = 1 << 17
#: Set in a run whose anchor has other segments, many of them, and very many; a start takes fewer bits.
SHARED_BIT, CROWD_BIT, PACK_BIT = 1 << 60, 1 << 61, 1 << 62
#: Bytes of segments that are indexed together.
SHARD_BYTES = 1 << 20

_KEY = ["__doc", "__text"]
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_ADDED = (T.StructField("removed", T.ArrayType(_SPAN)), T.StructField("kept", T.BinaryType()))


def _runs(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a piece: first window, number of windows, and place of the anchor."""
    n_windows = len(sums) - length
    if n_windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    # The lower half of a hash gives way to its position: the minimum is the first smallest.
    place = np.arange(len(sums) - ANCHOR, dtype=np.uint64)
    grams = W.all_range_hashes(sums, ANCHOR) >> np.uint64(32) << np.uint64(32) | place
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        grams, width = np.minimum(grams[: len(grams) - width], grams[width:]), 2 * width
    lowest = np.minimum(grams[:n_windows], grams[span - width : span - width + n_windows])

    # A window may not reach over the end of its text.
    inside = np.zeros(n_windows + 1, np.int64)
    first, last = offsets[:-1], offsets[1:] - length + 1
    full = last > first
    np.add.at(inside, first[full], 1)
    np.add.at(inside, last[full], -1)
    valid = np.cumsum(inside)[:-1] > 0
    new = valid.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~valid[:-1]
    end = np.r_[valid[:-1] & ((lowest[1:] != lowest[:-1]) | ~valid[1:]), valid[-1:]]
    start, anchor = np.flatnonzero(new), (lowest[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return start, np.flatnonzero(end) + 1 - start, anchor


def _segments(length: int):
    """Map documents to their segments, equal ones of a batch reduced to the first."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("__doc").to_numpy(zero_copy_only=False)
            text = batch.column("__text").to_numpy(zero_copy_only=False)
            found = []
            for piece in W.pieces(batch.column("text")):
                sums = W.prefix_hashes(piece.data)
                start, n, place = _runs(sums, piece.offsets, length)
                # Anchors only bring segments together, so a rare clash costs time and nothing else: 48 bits do.
                anchor = W.range_hashes(sums, place, place + ANCHOR) >> np.uint64(16)
                row = np.searchsorted(piece.offsets, start, "right") - 1
                segment = W.range_hashes(sums, start, start + n + length - 1)
                run = (start - piece.offsets[row]) << SIZE_BITS | n
                found.append((anchor.view(np.int64), segment.view(np.int64), doc[piece.first + row], run, text[piece.first + row]))
            if found:
                anchor, segment, docs, run, texts = map(np.concatenate, zip(*found))
                order = np.lexsort((run, docs, segment, anchor))
                fresh = np.r_[True, (segment[order][1:] != segment[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])][: len(order)]
                keep = order[fresh]
                columns = [anchor[keep], segment[keep], docs[keep], run[keep], texts[keep]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "segment", *_KEY[:1], "run", *_KEY[1:]])

    return cut


def _halves(segments: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """Halves of segments: number of the segment, first window in it, number of windows, and key.

    The windows of one half have a string of about ``(length + ANCHOR) / 2`` bytes in common, which
    holds the anchor at one end. Equal windows lie in halves with equal keys.
    """
    half = (length - ANCHOR) // 2
    for piece in W.pieces(pa.array(segments, pa.binary())):
        sums = W.prefix_hashes(piece.data)
        start, n, anchor = _runs(sums, piece.offsets, length)
        number = piece.first + np.arange(len(start))
        cut = np.clip(anchor - half + 1 - start, 0, n)
        left, right = cut > 0, cut < n
        keys = W.range_hashes(sums, anchor[left] - half, anchor[left] + ANCHOR)
        yield from zip(number[left].tolist(), (0 * cut[left]).tolist(), cut[left].tolist(), keys.view(np.int64).tolist())
        keys = W.range_hashes(sums, anchor[right], anchor[right] - half + 1 + length)
        yield from zip(number[right].tolist(), cut[right].tolist(), (n - cut)[right].tolist(), keys.view(np.int64).tolist())


def _bytes_of_runs(length: int):
    """Map documents with shared anchors to the bytes of those segments, keyed by shard."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, crowded, windows = [], [], {}
            columns = (batch.column(c).to_pylist() for c in ("__doc", "__text", "runs", "anchors"))
            for i, (doc, text, runs, anchors) in enumerate(zip(*columns, strict=True)):
                if not anchors:
                    continue
                data = memoryview(batch.column("text")[i].as_buffer())
                for marked, anchor in zip((x for x in runs if x & SHARED_BIT), anchors, strict=True):
                    run = marked & (SHARED_BIT - 1)
                    start, n = run >> SIZE_BITS, run & SIZE
                    if not marked & PACK_BIT:
                        row = (anchor, bytes(data[start : start + n + length - 1]), doc, text, run)
                        (crowded if marked & CROWD_BIT else rows).append(row)
                        continue
                    for s in range(start, start + n):
                        window = bytes(data[s : s + length])
                        # Within a batch, only the first of equal windows is passed on.
                        key, entry = xxhash.xxh64_intdigest(window) - 2**63, (doc, text, s << SIZE_BITS | 1)
                        if key not in windows or entry < windows[key][1:]:
                            windows[key] = (window, *entry)
            for i, first, n, key in _halves([row[1] for row in crowded], length):
                _, data, doc, text, run = crowded[i]
                rows.append((key, data[first : first + n + length - 1], doc, text, ((run >> SIZE_BITS) + first) << SIZE_BITS | n))
            rows += [(key, *entry) for key, entry in windows.items()]
            if rows:
                yield pa.RecordBatch.from_pydict(
                    {name: pa.array(values, kind) for (name, kind), values in zip(_SHARD_TYPES.items(), zip(*rows), strict=True)}
                )

    return cut


_SHARD_TYPES = {"anchor": pa.int64(), "bytes": pa.binary(), "__doc": pa.int64(), "__text": pa.int64(), "run": pa.int64()}


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``count`` of them, one range after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _classes(data: np.ndarray, at: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Number of the class of equal windows for each window of some runs, which begin at ``at``."""
    sizes = count + length - 1
    # Runs are separated by code 1 and the whole ends with code 0; bytes begin at 2.
    begin = np.cumsum(sizes + 1) - sizes - 1
    codes = np.ones(int(sizes.sum()) + len(sizes) + 1, np.uint16)
    codes[_ranges(begin, sizes)] = data[_ranges(at, sizes)].astype(np.uint16) + 2
    codes[-1] = 0
    order, shared = repeat_classes(codes, length)
    group = np.empty(len(codes), np.int64)
    group[order] = np.cumsum(~shared)
    return group[_ranges(begin, count)]


def _portions(again: np.ndarray, hashes: np.ndarray, rank: np.ndarray, n_codes: int, length: int) -> Iterator[np.ndarray]:
    """The windows ``again`` in portions that can be indexed; usually one.

    Otherwise windows are taken by hash, and a portion that begins amid equal ones also gets their first.
    """
    if n_codes <= MAX_POSITIONS:
        yield again
        return
    again = again[np.lexsort((rank[again], hashes[again]))]
    new = np.r_[True, np.diff(hashes[again]) != 0]
    head = np.maximum.accumulate(np.where(new, np.arange(len(again)), 0))
    most = max(MAX_POSITIONS // (length + 1) - 2, 1)
    for i in range(0, len(again), most):
        yield np.unique(np.r_[again[head[i]], again[i : i + most]])


def _first_runs(table: pa.Table, length: int) -> pa.RecordBatch:
    """The runs of windows of a shard that have no equal window in an earlier place."""
    doc, text, run = (table.column(c).to_numpy() for c in ("__doc", "__text", "run"))
    begin, count = run >> SIZE_BITS, run & SIZE
    sizes = count + length - 1
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    at = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(count)), count)
    window = _ranges(at, count)
    place = begin[owner] + window - at[owner]

    # A window whose hash stands alone has no equal; the index finds the repeats among the others.
    hashes = []
    for piece in W.pieces(table.column("bytes")):
        own = count[piece.first : piece.first + piece.size]
        start = _ranges(piece.offsets[:-1], own)
        hashes.append(W.range_hashes(W.prefix_hashes(piece.data), start, start + length))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    same = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
    again = np.sort(order[same[1:] | same[:-1]])
    rank = np.empty(len(window), np.int64)
    rank[again[np.lexsort((text[owner[again]], place[again], doc[owner[again]]))]] = np.arange(len(again))

    def runs_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.r_[True, (np.diff(chosen) != 1) | (np.diff(owner[chosen]) != 0)][: len(chosen)]
        starts = np.flatnonzero(new)
        return chosen[starts], np.diff(np.r_[starts, len(chosen)])

    starts, n = runs_of(again)
    later = np.zeros(len(window), bool)
    for portion in _portions(again, hashes, rank, int(n.sum()) + len(n) * length + 1, length):
        if len(portion):
            starts, n = runs_of(portion)
            group = _classes(data, window[starts], n, length)
            ranked = np.lexsort((rank[portion], group))
            later[portion[ranked[1:][np.diff(group[ranked]) == 0]]] = True

    # Neighbouring first windows of one segment become one run again.
    starts, n = runs_of(np.flatnonzero(~later))
    columns = [doc[owner[starts]], text[owner[starts]], place[starts] << SIZE_BITS | n]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [*_KEY, "run"])


def _index_shards(length: int):
    """Gather whole anchors, which come sorted, into shards and index each."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            weight = np.cumsum(batch.column("run").to_numpy() % (SIZE + 1) + length)
            done, passed = 0, 0
            for end in np.flatnonzero(np.diff(anchor, prepend=held[-1].column("anchor")[-1].as_py() if held else anchor[:1])):
                if size + weight[end - 1] * (end > 0) - passed >= SHARD_BYTES:
                    held.append(batch.slice(done, end - done))
                    yield _first_runs(pa.Table.from_batches(held), length)
                    held, size, done, passed = [], 0, end, weight[end - 1] * (end > 0)
            held.append(batch.slice(done))
            size += weight[-1] - passed if len(weight) else 0
            held = [b for b in held if len(b)]
        if held:
            yield _first_runs(pa.Table.from_batches(held), length)

    return index


def _cut_texts(length: int, whole_characters: bool, schema: T.StructType):
    """Remove from each text all windows that are not listed as first."""

    def cover(size: int, runs: np.ndarray) -> np.ndarray:
        windows = np.zeros(max(size - length + 1, 0) + 1, np.int64)
        np.add.at(windows, runs >> SIZE_BITS, -1)
        np.add.at(windows, (runs >> SIZE_BITS) + (runs & SIZE), 1)
        again = np.flatnonzero(np.cumsum(windows)[:-1] == 0)
        if not len(again):
            return np.zeros((0, 2), np.int64)
        gap = np.flatnonzero(np.diff(again) > length)
        return np.column_stack([again[np.r_[0, gap + 1]], again[np.r_[gap, len(again) - 1]] + length])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, own, shared in zip(*(batch.column(c) for c in ("text", "runs", "first_shared")), strict=True):
                data = text.as_buffer() if text.is_valid else b""
                runs = np.concatenate([np.zeros(0, np.int64), *[x.values.to_numpy(zero_copy_only=False) for x in (own, shared) if x.is_valid]])
                found = cover(len(data), runs[runs < SHARED_BIT]).tolist()
                view = memoryview(data)
                if whole_characters:
                    found = [s for s in (_whole(view, *s) for s in found) if s[0] < s[1]]
                edges = [0, *(x for s in found for x in s), len(data)]
                spans.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join(view[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = {c: batch.column(c) for c in schema.names[:-2]}
            columns["removed"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_pydict({**columns, "kept": pa.array(kept, pa.binary())})

    return cut


def _whole(data: memoryview, start: int, end: int) -> tuple[int, int]:
    """The span without the parts of characters at its ends."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Add ``removed`` (byte spans, in order) and ``kept`` (the remaining bytes) to every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, earlier columns named
    ``removed`` or ``kept`` are replaced. Offsets count UTF-8 bytes of the original text. With
    ``whole_characters`` a span never splits a character. Null and short texts keep all they
    have (``kept`` is empty for null). Rows of one ``doc_id`` with the same text count as one
    document; documents without an id come after all ids below 2**62. ``length`` lies over 32 and under 65,536.
    """
    if not ANCHOR < length <= SIZE:
        raise ValueError(f"length must be over {ANCHOR} and at most {SIZE}")
    docs = docs.drop("removed", "kept")
    # Rows are told apart by their id and 40 bits of their text; without an id, the text gives all 102 bits.
    text_hash = F.xxhash64("text")
    no_id = F.shiftrightunsigned(F.xxhash64(F.lit(1), "text"), 2) + F.lit(2**62)
    keyed = docs.select(F.coalesce("doc_id", no_id).alias("__doc"), F.shiftrightunsigned(text_hash, 24).alias("__text"), "*")
    segments = keyed.select(*_KEY, "text").mapInArrow(
        _segments(length), "anchor long, segment long, __doc long, run long, __text long"
    )
    # The first of equal segments stays; crowd is the number of different segments of an anchor.
    same_anchor = Window.partitionBy("anchor")
    before = F.lag("segment").over(same_anchor.orderBy("segment", "__doc", "run", "__text"))
    firsts = segments.select("*", F.coalesce(before != F.col("segment"), F.lit(True)).alias("first"))
    firsts = firsts.select("*", F.sum(F.col("first").cast("int")).over(same_anchor).alias("crowd")).where("first")
    mark = (
        F.when(F.col("crowd") > PACKED, SHARED_BIT | PACK_BIT)
        .when(F.col("crowd") > CROWDED, SHARED_BIT | CROWD_BIT)
        .when(F.col("crowd") > 1, SHARED_BIT)
        .otherwise(0)
    )
    # Lists of plain numbers take less than half the room of a list of structs.
    per_doc = firsts.groupBy(*_KEY).agg(
        F.collect_list(F.col("run").bitwiseOR(mark)).alias("runs"),
        F.collect_list(F.when(F.col("crowd") > 1, F.col("anchor"))).alias("anchors"),
    )
    texts = keyed.join(per_doc, _KEY, "left")
    # Both uses of texts read all of its columns, so that Spark shuffles the texts once.
    shards = texts.mapInArrow(
        _bytes_of_runs(length), "anchor long, bytes binary, __doc long, __text long, run long"
    )
    first_shared = shards.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _index_shards(length), "__doc long, __text long, run long"
    )
    confirmed = first_shared.groupBy(*_KEY).agg(F.collect_list("run").alias("first_shared"))
    schema = T.StructType([*docs.schema, *_ADDED])
    return texts.join(confirmed, _KEY, "left").mapInArrow(_cut_texts(length, whole_characters, schema), schema)
