"""Repeated units against a plain version."""

import random

from cerrado.llm.line_dedup import remove_repeated_units, units


def plain(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        kept, at = [], 0
        for start, end, digest in units(text):
            if digest in seen:
                kept.append(text[at:start])
                at = end
            seen.add(digest)
        out[doc_id] = "".join(kept) + (text or "")[at:]
    return out


def test_later_units_go(spark):
    rng = random.Random(6)
    said = [" ".join(rng.choice(["A", "bé", "c", "dd"]) for _ in range(rng.randrange(3, 9))) + rng.choice([". ", "\n", "! ", ""]) for _ in range(60)]
    rows = [(i, "".join(rng.choice(said) for _ in range(rng.randrange(12)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "One two three four five.\none  TWO three four five. \nsix")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string").repartition(4)
    out = remove_repeated_units(docs).collect()
    assert {r.doc_id: r.kept for r in out} == plain(rows)
    for r in out:
        assert sum(s.end - s.start for s in r.removed) + len(r.kept) == len(r.text or "")
    assert next(r.kept for r in out if r.doc_id == 302) == "One two three four five.\nsix"


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "one two three four five"), (1, "one two three four five"), (2, "one two three four five")]
    out = remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept) for r in out) == [(1, rows[0][1]), (1, rows[0][1]), (2, "")]
    assert remove_repeated_units(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_short_units_of_a_copy_go(spark):
    texts = ["Yes. No.\nWho is it? Me.\n\nOh. Do come in. Sit.\n", "春天来了，小鸟在树上唱歌，孩子们去河边玩。大家都很高兴。\n好。", "Hi."]
    rows = [(10 * copy + i, text) for copy in range(2) for i, text in enumerate(texts)] + [(30, "Well. " + texts[0] + "Yes. Bye.")]
    out = {r.doc_id: r.kept for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {**dict(enumerate(texts)), 10: "", 11: "", 12: "", 30: "Well. Yes. Bye."}
