"""Targets against a plain share-out, and the words that a mix takes."""

import random
from collections import Counter

from cerrado.llm.mixing import mixed_documents, mixture_plan, with_taken
from cerrado.llm.tables import word_count


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        over = {s for s in sizes if s not in full and left * weight[s] / rest > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        full |= over


def some_docs(spark):
    rng = random.Random(8)
    sources = ["a", "b", "B", "é", None, "z", "", "hot"]
    rows = [(i, "w " * rng.randrange(40), rng.choice([*sources, *["hot"] * 8]), 1) for i in range(900)]
    rows += [(1000, None, "nothing", 1), (1001, "one", "small", 1), *rows[:5], *rows[:5]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


def test_taken_words_meet_the_targets(spark):
    sized = some_docs(spark).withColumn("size", word_count("text"))
    rows = with_taken(sized, mixture_plan(sized)).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    expected = plain_targets(sizes)
    assert len(rows) == sized.count()
    for r in rows:
        assert abs(r.target - expected[r.source]) < 1e-6 and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r["size"]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 3, source


def test_mixed_texts_hold_the_taken_words(spark):
    docs = some_docs(spark).dropDuplicates(["doc_id"])
    sized = docs.withColumn("size", word_count("text"))
    taken = {r.doc_id: r.taken for r in with_taken(sized, mixture_plan(sized)).where("taken > 0").collect()}
    found = Counter()
    for r in mixed_documents(docs).collect():
        found[r.doc_id] += len(r.text.split())
    assert found == taken


def test_documents_without_an_id_are_not_all_cut(spark):
    texts = {f"t{i} " + "w " * 20 for i in range(60)}
    docs = spark.createDataFrame([(None, t, s) for s in "ab" for t in texts], "doc_id long, text string, source string")
    out = mixed_documents(docs).collect()
    assert sum(r.text not in texts for r in out) <= 2 and all(r.doc_id is None for r in out)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8, 9, 10)], "doc_id long, text string, source string, size int, taken int, source_size int, epoch int")
    (row,) = mixed_documents(docs).collect()
    assert row.asDict() == {"doc_id": 1, "text": "a b", "source": "s", "size": 7, "taken": 8, "source_size": 9, "epoch": 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(docs).collect() == []
