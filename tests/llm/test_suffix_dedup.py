"""Repeated byte strings against a brute-force version."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cerrado.llm import suffix_dedup
from cerrado.llm.repeat_index import repeat_classes
from cerrado.llm.suffix_dedup import remove_repeats


def plain(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(data[s : s + length])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def some_rows(seed):
    rng = random.Random(seed)
    phrase = lambda n: "".join(rng.choice(["the ", "é", "of ", "a", "ñb ", "xy", "\n", "€"]) for _ in range(n))
    shared = [phrase(rng.randrange(5, 90)) for _ in range(12)]
    rows = [(i * 3, "".join(rng.choice([phrase(rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(9)))) for i in range(120)]
    odd = [(1, None), (2, ""), (4, "a" * 900), (5, "a" * 700 + "b" + "a" * 150), (7, "abcdefg" * 30 + "xyz " * 40), (None, shared[0] * 3), (500, rows[7][1]), (501, rows[7][1])]
    return rows + odd


def test_intervals_against_comparison_of_prefixes():
    rng = random.Random(2)
    for _ in range(200):
        codes = [rng.randrange(1, rng.choice([2, 3, 5])) for _ in range(rng.randrange(1, 150))]
        codes = np.array([*codes, *rng.choice([codes, []]), 0])
        length = rng.randrange(1, 30)
        order, shared = repeat_classes(codes, length)
        prefixes = [tuple(codes[i : i + length]) for i in order]
        assert prefixes == sorted(prefixes)
        assert shared.tolist()[1:] == [a == b and len(a) == length for a, b in zip(prefixes, prefixes[1:])]


@pytest.mark.parametrize("crowded, packed, shard", [(512, 1 << 17, 1 << 20), (3, 3, 2000), (1, 1 << 17, 2000), (2, 6, 1 << 20)])
def test_documents(spark, monkeypatch, crowded, packed, shard):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "PACKED", packed)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    rows = some_rows(crowded)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    out = remove_repeats(docs, 40).collect()
    assert {r.doc_id: bytes(r.kept) for r in out} == plain(rows, 40)
    for r in out:
        data = (r.text or "").encode()
        gone = b"".join(data[s.start : s.end] for s in r.removed)
        assert len(gone) + len(r.kept) == len(data)


def test_whole_characters_stay_readable(spark):
    rows = some_rows(9)
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40, whole_characters=True).collect()
    exact = plain(rows, 40)
    for r in out:
        assert len(exact[r.doc_id]) <= len(bytes(r.kept).decode().encode())


def test_texts_of_equal_checksum_under_one_id(spark):
    rng, seen = random.Random(3), {}
    while True:
        text = f"{rng.getrandbits(200):060x}"
        other = seen.setdefault(zlib.crc32(text.encode()) % 2**31, text)
        if other != text:
            break
    shared = "the same words stand in both of these texts, one after the other"
    rows = [(i, said) for i in (None, 5) for said in (text + shared, other, shared + other)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    # The rows with an id come first, so nothing is left of the others.
    assert len(out) == 6 and all(not r.kept for r in out if r.doc_id is None)
    assert sum(len(r.kept) for r in out) == len(text + shared + other)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (1, text), (2, text)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in out) == [(1, text), (1, text), (2, "")]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_common_phrase_moves_few_bytes():
    # Made-up texts that share one phrase and nothing else, as if it had very many other neighbours.
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefghij ", k=150))
    texts = [noise() + "a phrase that stands in a great many texts" + noise() for _ in range(50)]
    marks = suffix_dedup.SHARED_BIT | suffix_dedup.CROWD_BIT
    segments = pa.Table.from_batches(
        suffix_dedup._segments(100)([pa.RecordBatch.from_pydict({"__doc": range(50), "__text": [0] * 50, "text": texts})])
    ).to_pylist()
    own = [[s for s in segments if s["__doc"] == i] for i in range(50)]
    docs = {
        "__doc": range(50), "__text": [0] * 50, "text": texts,
        "runs": [[s["run"] | marks for s in rows] for rows in own], "anchors": [[s["anchor"] for s in rows] for rows in own],
    }
    moved = pa.Table.from_batches(suffix_dedup._bytes_of_runs(100)([pa.RecordBatch.from_pydict(docs)]))
    windows = sum(len(t) - 99 for t in texts)
    assert sum(r & suffix_dedup.SIZE for r in moved["run"].to_pylist()) == windows
    assert sum(map(len, moved["bytes"].to_pylist())) < 15 * windows


def test_index_in_portions(monkeypatch):
    rng = random.Random(5)
    shared = "".join(rng.choices("abcd", k=60))
    texts = [("".join(rng.choices("abcd", k=20)) + shared[rng.randrange(20) :])[:70].encode() for _ in range(60)]
    table = pa.table({"bytes": texts, "__doc": range(60), "__text": [0] * 60, "run": [len(t) - 39 for t in texts]})
    whole = suffix_dedup._first_runs(table, 40).to_pydict()
    monkeypatch.setattr(suffix_dedup, "MAX_POSITIONS", 300)
    assert suffix_dedup._first_runs(table, 40).to_pydict() == whole
    seen = set()
    for text in texts:
        seen.update(text[s : s + 40] for s in range(len(text) - 39))
    assert sum(r & suffix_dedup.SIZE for r in whole["run"]) == len(seen)
