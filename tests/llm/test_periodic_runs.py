"""Runs of repeated words against a search that tries every period, and the text that remains."""

import hashlib
import random
import re

import pytest

from cerrado.llm.periodic_runs import collapse_runs
from cerrado.llm.queries import repeated_run_report


def plain_runs(words, min_words, min_periods):
    """Every maximal stretch of every period, without those that have a smaller one."""
    n, found = len(words), {}
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_words, min_periods * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain(text, min_words, min_periods):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words, min_words, min_periods)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts():
    rng = random.Random(12)
    texts = [None, "", " \n", "a", "a " * 100, "a b " * 40 + "a", "\0 " * 30, "é ß " * 25, "x " * 23, "x " * 24]
    for _ in range(250):
        alphabet = ["a", "b", "c", "dd", "é"][: rng.randrange(1, 6)]
        parts = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice(alphabet) for _ in range(rng.randrange(1, 15))]
            parts += (unit * rng.randrange(1, 9))[: rng.randrange(1, 90)]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n\t"]).join(parts) + rng.choice(["", " ", "\r\n"]))
    return texts


@pytest.mark.parametrize("limits", [(24, 3), (1, 3), (6, 4)])
def test_runs_and_text_equal_a_plain_search(spark, limits):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(2)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, *limits).collect()}
    assert got == {i: plain(t, *limits) for i, t in enumerate(texts)}


def test_a_long_text_of_one_run(spark):
    text = " ".join(["one two three"] * 60_000)
    docs = spark.createDataFrame([(text, 1), (text, 1)], "text string, n int")
    for row in collapse_runs(docs).collect():
        assert row.n == 1 and row.collapsed == "one two three" and [tuple(r) for r in row.runs] == [(0, 180_000, 3)]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []


def test_report_names_the_strongest_run(spark):
    text = "a " * 30 + "- " + "b c " * 30 + "= " + "d " * 30
    docs = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    first, *others = repeated_run_report(docs).orderBy("doc_id").collect()
    digest = lambda said: hashlib.sha256(said.encode()).hexdigest()
    assert tuple(first) == (1, 3, 0, 30, 1, 30_000, digest("0,30,1\n31,60,2\n92,30,1\n"), digest("a - b c = d"))
    assert [tuple(r) for r in others] == [(i, 0, None, None, None, None, digest(""), digest(t)) for i, t in ((2, "no run"), (3, ""))]
