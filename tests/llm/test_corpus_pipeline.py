"""Stages of the corpus pipeline on small tables."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_group


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(7)]
    kept = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, None), (6, texts[4]), (7, texts[5])]
    gone = [(None, texts[0]), (None, texts[2]), (8, texts[4]), (7, texts[5])]
    docs = spark.createDataFrame([(*r, "x") for r in kept + gone], "doc_id long, text string, source string")
    out = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted(kept, key=str)


@pytest.fixture()
def small_tables(spark, scratch):
    rng = random.Random(5)
    clean = lambda: " ".join(f"{rng.choice(['river', 'stone', 'bird', 'tree'])}{rng.randrange(400)}" for _ in range(80))
    item = " ".join(f"asked{i}" for i in range(40))
    # Made up: clean texts, junk, copies, a shared passage and a text with a benchmark item.
    texts = [clean() for _ in range(60)]
    junk = [" ".join(rng.choice(["buy", "$$$", "win", "now!!!"]) for _ in range(80)) for _ in range(20)]
    passage = " ".join(f"said{i}" for i in range(60))
    special = [texts[0], f"{clean()} {passage}", f"{clean()} {passage}", f"{clean()} {item} {clean()}", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t)) for i, t in enumerate(texts + junk + special)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, int(i < 60)) for i in range(0, 80, 2)], "doc_id long, quality int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (given, schema) in tables.items():
        spark.createDataFrame(given, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch, {"junk": range(60, 80), "copy": 80, "passage": (81, 82), "leak": 83, "item": item}


def test_stages_remove_what_they_should_and_keep_the_rest(spark, small_tables):
    folder, made = small_tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.collect()}
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, folder)
    assert not ids(good) & set(made["junk"]) and set(range(60)) <= ids(good) and good.columns == docs.columns
    alone = stages["near duplicates"](spark, docs, folder)
    assert made["copy"] not in ids(alone) and set(range(60)) <= ids(alone)
    cut = {r.doc_id: r for r in stages["repeated strings"](spark, docs, folder).collect()}
    first, second = made["passage"]
    assert "said30" in cut[first].text and "said30" not in cut[second].text and cut[second].n_chars == len(cut[second].text)
    unseen = stages["benchmark decontamination"](spark, docs, folder)
    assert ids(docs) - ids(unseen) == {made["leak"]}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []


def test_the_whole_run(spark, small_tables):
    folder, made = small_tables
    out = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in out}
    assert not kept & {*made["junk"], made["copy"], made["leak"]} and len(kept & set(range(60))) >= 50
    assert not any(made["item"] in (r.text or "") for r in out)
