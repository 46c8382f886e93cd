"""Items planted in made-up documents, and the search against scoring every item."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cerrado.llm import decontaminate
from cerrado.llm.decontaminate import build_index, scored_items, with_benchmark_matches


def say(rng, n):
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n))


def test_planted_items_are_found_and_others_not(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_POSTINGS", 400)
    rng = random.Random(2)
    items = [(i, say(rng, rng.randrange(8, 40)), say(rng, rng.randrange(1, 12))) for i in range(50)] + [(99, None, " ")]
    planted = {i: f"{say(rng, i * 7)} {items[i][1].upper()},\n {items[i][2]}! {say(rng, 60)}" for i in range(50)}
    only_question = {100 + i: f"{say(rng, 50)} {items[i][1]} {say(rng, 90)}" for i in range(0, 50, 5) if len(items[i][2].split()) > 4}
    clean = {200 + i: say(rng, rng.randrange(300)) for i in range(100)}
    rows = [*planted.items(), *only_question.items(), *clean.items(), (400, None), (401, ""), (402, "w1 " * 9000), (0, planted[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, matches string")
    out = with_benchmark_matches(docs, spark.createDataFrame(items, "item_id long, question string, answer string")).collect()
    assert len(out) == len(rows)
    assert all([m.item_id for m in r.matches] == ([r.doc_id] if r.doc_id < 100 else []) for r in out)


def plain_shares(items):
    """Each word's share of its item's BM25 score, item by item."""
    bags = {i: Counter(f"{q} {a}".split()) for i, q, a in items}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    shares = {}
    for i, bag in bags.items():
        size = sum(bag.values())
        score = {}
        for word, times in bag.items():
            n = sum(word in b for b in bags.values())
            score[word] = math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * size / mean))
        shares[i] = {word: s / sum(score.values()) for word, s in score.items()}
    return shares


@pytest.mark.parametrize("max_postings", [10**6, 150])
def test_scores_equal_plain_bm25_for_any_part_size(spark, monkeypatch, max_postings):
    monkeypatch.setattr(decontaminate, "MAX_POSTINGS", max_postings)
    rng = random.Random(3)
    items = [(i, say(rng, 15), say(rng, 5)) for i in range(70)]
    # Texts no longer than an item are one passage.
    texts = [" ".join(w for w in " ".join(items[i][1:]).split() if rng.random() < 0.8) for i in range(70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*items, items[0]], "item_id long, question string, answer string")
    found = {(r.doc_id, m.item_id): m.score for r in with_benchmark_matches(docs, table, 0.05, 0.0).collect() for m in r.matches}
    scores = {(d, i): sum(s for w, s in share.items() if w in text.split()) for d, text in enumerate(texts) for i, share in plain_shares(items).items()}
    expected = {pair: score for pair, score in scores.items() if score >= 0.05}
    assert len(expected) > 70
    assert found == pytest.approx(expected)


def test_search_in_small_steps_is_the_same(monkeypatch):
    rng = np.random.default_rng(5)
    share = rng.random((40, 100)) * (rng.random((40, 100)) < rng.random(40)[:, None])
    term, item = np.nonzero(share)
    keys = pa.array(range(100), pa.int64())
    profiles = pa.table({"key": keys, "item_id": keys, "question": [[]] * 100, "answer": [[]] * 100})
    index = build_index(profiles, pa.table({"key": item, "term": term, "share": share[term, item]}), 9)
    passages = [np.flatnonzero(rng.random(40) < 0.3) for _ in range(30)]
    passages = [np.searchsorted(index.terms, np.intersect1d(p, index.terms)) for p in passages if len(p)]
    start = np.r_[0, np.cumsum([len(p) for p in passages])]
    expected = {(p, i) for p, terms in enumerate(passages) for i in np.flatnonzero(share[index.terms[terms]].sum(0) >= 5)}
    assert len(expected) > 20
    for step in (1, 50, 1 << 20):
        monkeypatch.setattr(decontaminate, "STEP", step)
        found = [(p, i) for p, i, _ in scored_items(start, np.concatenate(passages), index, 5)]
        assert len(found) == len(expected) and set(found) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert with_benchmark_matches(docs, items).first().matches == []
    assert with_benchmark_matches(docs.limit(0), items).collect() == []
