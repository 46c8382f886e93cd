"""Runs of repeated words: stretches of a text in which the same words come again and again.

Every stretch of words whose length is a power of two gets a name, built from the names of its two
halves (the dictionary of basic factors). Inside a run of period ``q``, the stretches of length
``L``, with ``L / 2 < q <= L``, come again exactly ``q`` words later and not before. Neighbouring
stretches with the same distance to their successor therefore form an arithmetic progression that
spans one whole run, and each period is looked for at one length only, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cerrado.llm import words as W

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ADDED = (T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType()))


class Runs(NamedTuple):
    """Runs by first word, then period; words are numbered through the whole piece."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: W.Words, min_words: int, min_periods: int) -> Runs:
    """All maximal runs of at least ``min_words`` words and ``min_periods`` repetitions of their smallest period."""
    # Names differ from text to text, so no stretch comes again in another text or across a border.
    name = W.mix(words.hash + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place = np.arange(len(name))
    longest, size = int(words.per_row.max(initial=0)), 1
    found = [Runs(*(np.zeros(0, np.int64),) * 3)]
    while len(place) and min_periods * (size // 2 + 1) <= longest:
        order = np.argsort(name, kind="stable")
        same = name[order][1:] == name[order][:-1]
        earlier, later = order[:-1][same], order[1:][same]
        distance = np.zeros(len(place), np.int64)
        distance[earlier] = place[later] - place[earlier]
        near = (distance > size // 2) & (distance <= size)
        found.append(_progressions(place[near], distance[near], size))

        # A longer stretch comes again only where both of its halves do.
        again = np.zeros(len(place), bool)
        again[earlier] = again[later] = True
        place, name = place[again], name[again]
        half = np.minimum(np.searchsorted(place, place + size), len(place) - 1)
        whole = place[half] == place + size
        name = W.mix(name[whole] * np.uint64(0x9FB21C651E98DF25) + name[half[whole]])
        place, size = place[whole], 2 * size
    start, length, period = map(np.concatenate, zip(*found))
    keep = np.flatnonzero((length >= min_words) & (length >= min_periods * period))
    keep = keep[np.lexsort((period[keep], start[keep]))]
    return Runs(start[keep], length[keep], period[keep])


def _progressions(place: np.ndarray, distance: np.ndarray, size: int) -> Runs:
    """Join neighbouring places of equal distance; each group spans a maximal run with that period."""
    if not len(place):
        return Runs(place, place, place)
    new = np.r_[True, (np.diff(place) != 1) | (np.diff(distance) != 0)]
    first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(place)] - 1
    return Runs(place[first], place[last] - place[first] + size + distance[first], distance[first])


def kept_words(words: W.Words, runs: Runs) -> np.ndarray:
    """Mask of the words that remain when each run keeps only its first period."""
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, runs.start + runs.period, 1)
    np.add.at(cover, runs.start + runs.length, -1)
    return np.cumsum(cover)[:-1] == 0


def _joined(piece: W.Piece, words: W.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    start, end, row = words.start[keep], words.end[keep], words.row[keep]
    # The separator after a kept word becomes the space, but for the last word of a text.
    follows = np.r_[row[1:] == row[:-1], False][: len(row)]
    data = np.r_[piece.data, np.uint8(0)]
    data[end[follows]] = ord(" ")
    cover = np.zeros(len(data) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, end + follows, -1)
    inside = np.cumsum(cover)[:-1] > 0
    offsets = np.r_[0, np.cumsum(inside)][piece.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(piece.size, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``, which has a column ``text``.

    A run is a maximal stretch of words whose smallest period repeats ``min_periods`` times or more
    and that has ``min_words`` words at least; ``runs`` lists start (a word number from 0), length and
    period, by start and then period. ``collapsed`` joins by one space the words that no run
    holds after its first period. Words are runs of characters other than ASCII white space.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows are treated
    each, an empty table stays empty, and other columns pass through (earlier columns named ``runs``
    or ``collapsed`` are replaced). A task needs about 200 bytes of memory for each word of its longest text.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema, *_ADDED])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = W.byte_map(lower=False)
        for batch in batches:
            for piece in W.pieces(batch.column("text")):
                words = W.words_of(piece, table)
                runs = find_runs(words, min_words, min_periods)
                first_word = np.r_[0, np.cumsum(words.per_row)]
                bounds = np.searchsorted(runs.start, first_word)
                start = runs.start - np.repeat(first_word[:-1], np.diff(bounds))
                listed = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs.length, runs.period)], _RUN.names)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(piece.first, piece.size).columns,
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
                        _joined(piece, words, kept_words(words, runs)),
                    ],
                    schema.names,
                )

    return docs.mapInArrow(collapse, schema)
