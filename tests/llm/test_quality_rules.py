"""Fixed rules against a plain version in Python, and the likelihood ratio on a small corpus."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cerrado.llm.quality_rules import mean_log_ratio, quality_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered), failed,
    )


def some_texts():
    rng = random.Random(5)
    bits = ["a", "b", "cd ", "é", " ", "\n", "\n\n", "x y z\n", "\t", "#", "|", "\r\n", "ß€ ", "\0", "one two three four five six seven eight "]
    made = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", "\n", " ", "a\na", "a\na\n", "\na", "a \na", *made, "word " * 600, "x" * 5000]


def test_counts_equal_a_plain_version(spark):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules(docs, labels).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_unlike_documents_go_and_alike_ones_stay(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["river", "stone", "bird", "tree", "cloud"]) + str(rng.randrange(9)) for _ in range(80)) for _ in range(200)]
    # Made-up junk: the same kind of words with symbols.
    bad = [" ".join(rng.choice(["buy", "now", "win"]) + "$$$" + str(rng.randrange(9)) for _ in range(80)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(239, 0)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules(docs, labels, smoothing=100).where("kept").collect()}
    assert kept == set(range(200))


@pytest.mark.parametrize("rows", [[], [(None, None), (1, None), (1, "a")]])
def test_empty_tables_and_nulls(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(out) == len(rows) and not any(r.kept for r in out)


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('word', id, ' and') AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    # Where all documents are trusted, the two multinomials are the same.
    assert quality_rules(docs, labels).where("abs(llr) > 1e-6").count() == 0


def test_ratio_equals_a_plain_version():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(30)]
    texts[3] = np.array([50, 50, 51])  # n-grams that no other text has
    trusted = range(0, 30, 4)
    raw, good = Counter(np.concatenate(texts).tolist()), Counter(np.concatenate([texts[i] for i in trusted]).tolist())
    want = []
    for text in texts:
        own = {b: min(n, raw[b] - good[b]) for b, n in Counter(text.tolist()).items()}
        rest = raw.total() - sum(own.values())
        ratios = []
        for b in text.tolist():
            share = (raw[b] - own[b]) / rest
            ratios.append(math.log((good[b] + 100 * share) / (good.total() + 100) / share) if share else 0)
        want.append(sum(ratios) / len(ratios))
    counts = [np.array([c[b] for b in range(1 << 16)]) for c in (raw, good)]
    got = mean_log_ratio(np.concatenate(texts), np.repeat(np.arange(30), list(map(len, texts))), 30, *counts, 100)
    assert np.allclose(got, want) and got[3] == 0
