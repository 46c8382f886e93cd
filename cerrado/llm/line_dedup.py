"""Removal of repeated sentences and lines across the corpus.

A unit is a line, cut further after each sentence end. Units are compared by a digest of their
normalised text; the earliest occurrence stays, by ``doc_id`` and place, and later ones go. A
short unit says little by itself, so it is compared together with the units that follow it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A unit runs over a line break, or over a sentence end and the blanks that follow it.
UNIT = re.compile(r"[^\n]*?(?:(?:[.!?]+[ \t]+|[。！？]+[ \t]*)\n?|\n|\Z)")
#: Characters that are compared at once at least, about five words of English.
MIN_CHARS = 20
_KEY = ["__doc", "__text"]
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_ADDED = (T.StructField("removed", T.ArrayType(_SPAN)), T.StructField("kept", T.StringType()))


def units(text: str | None, min_chars: int = MIN_CHARS) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of what is compared: from every unit on, as many as have ``min_chars`` characters.

    The last ones reach back instead, and a shorter text is compared as a whole, so every unit is
    compared. Normalised are case and white space; blank lines belong to the unit before them.
    """
    text = text or ""
    found = [(m.start(), said) for m in UNIT.finditer(text) if (said := " ".join(m[0].lower().split()))]
    starts, said = [*(s for s, _ in found), len(text)], [s for _, s in found]

    def compared(first: int, last: int) -> tuple[int, int, bytes]:
        return starts[first], starts[last], xxhash.xxh3_128_digest(" ".join(said[first:last]).encode("utf-8", "surrogatepass"))

    last = chars = done = 0
    for first in range(len(said)):
        while chars < min_chars and last < len(said):
            chars += len(said[last])
            last += 1
        if chars < min_chars:
            if done == last:
                return
            while first and chars < min_chars:
                first -= 1
                chars += len(said[first])
            yield compared(first, last)
            return
        yield compared(first, last)
        done = last
        chars -= len(said[first])


def remove_repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Add ``removed`` (spans of code points in the original text) and ``kept`` (the rest) to every row.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, earlier columns named
    ``removed`` or ``kept`` are replaced. A unit of fewer than ``min_chars`` characters goes only
    together with repeated neighbours, or as a whole text. Null and empty texts keep an empty text. Rows of one ``doc_id`` with the same text count as
    one document; documents without an id come last.
    """
    docs = docs.drop("removed", "kept")
    keyed = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("__doc"), F.xxhash64("text").alias("__text"), "*")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple[int, int, int]] = {}
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "text")), strict=True):
                for number, (_, _, digest) in enumerate(units(text, min_chars)):
                    place = (doc, number, key)
                    if place < first.get(digest, (2**63, 0, 0)):
                        first[digest] = place
            if first:
                columns = [pa.array(first, pa.binary()), *(pa.array(c, t) for c, t in zip(zip(*first.values()), (pa.int64(), pa.int32(), pa.int64())))]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "__doc", "number", "__text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, firsts in zip(batch.column("text").to_pylist(), batch.column("firsts").to_pylist(), strict=True):
                own, found, rest, at = set(firsts or ()), [], [], 0
                for number, (start, end, _) in enumerate(units(text, min_chars)):
                    if number in own:
                        continue
                    if found and found[-1]["end"] >= start:
                        found[-1]["end"] = end
                    else:
                        found.append({"start": start, "end": end})
                for span in found:
                    rest.append(text[at : span["start"]])
                    at = span["end"]
                spans.append(found)
                kept.append("".join([*rest, (text or "")[at:]]))
            columns = {c: batch.column(c) for c in schema.names[:-2]}
            columns["removed"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_pydict({**columns, "kept": pa.array(kept, pa.string())})

    schema = T.StructType([*docs.schema, *_ADDED])
    found = keyed.select(*_KEY, "text").mapInArrow(digests, "digest binary, __doc long, number int, __text long")
    earliest = found.groupBy("digest").agg(F.min(F.struct("__doc", "number", "__text")).alias("at")).select("at.*")
    firsts = earliest.groupBy(*_KEY).agg(F.collect_list("number").alias("firsts"))
    return keyed.join(firsts, _KEY, "left").mapInArrow(cut, schema)
