"""The classifier on a made-up corpus: it separates what it has not seen, and always alike."""

import random

import pytest

from cerrado.llm.quality_classifier import fit, quality_scores

TOPICS = ["river stone bird tree cloud rain", "bread flour oven salt yeast", "train station ticket rails coach"]


def some_rows(n=1200):
    rng = random.Random(11)
    clean = lambda: " ".join(rng.choice(rng.choice(TOPICS).split()) for _ in range(60))
    # Made-up junk.
    junk = lambda: " ".join(rng.choice(["buy", "$$$", "win", "click", "now!!!", "free", "river"]) for _ in range(60))
    return [(i, junk() if i % 4 == 0 else clean()) for i in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, other double").repartition(3).checkpoint()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows if i % 3 == 0], "doc_id long, quality int")
    return docs, labels


def scores(docs, model):
    return {r.doc_id: r.score for r in quality_scores(docs, model).collect()}


def test_unseen_documents_are_separated_and_reruns_agree(corpus):
    docs, labels = corpus
    seen = docs.where("doc_id % 5 != 0"), labels.where("doc_id % 5 != 0")
    found = scores(docs, fit(*seen))
    held_out = [(s, i % 4 > 0) for i, s in found.items() if i % 5 == 0]
    good, bad = ([s for s, g in held_out if g is kind] for kind in (True, False))
    assert sum(g > b for g in good for b in bad) >= 0.97 * len(good) * len(bad)
    assert all(0 <= s <= 1 for s in found.values())
    assert scores(docs, fit(*seen)) == found


def test_odd_texts_and_different_texts_under_one_id(spark, corpus):
    docs, labels = corpus
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (3, " \n"), (None, "river " * 50_000)], "doc_id long, text string")
    # Every id has a second text; whichever comes first, the same one counts.
    doubled = docs.select("doc_id", "text").union(docs.selectExpr("doc_id", "concat(text, ' and', repeat(' more', 9))"))
    one, other = (quality_scores(odd, fit(doubled.repartition(n), labels)).collect() for n in (1, 4))
    assert sorted(r.score for r in one) == sorted(r.score for r in other)
    assert len(one) == 5 and all(0 <= r.score <= 1 for r in one)
    assert quality_scores(odd.limit(0), fit(docs, labels.limit(0))).collect() == []
