"""Hard negatives against a search through all rows, with ties, copies and broken rows."""

import numpy as np
import pytest

from cerrado.llm.hard_negatives import MultiIndex, hard_negatives


def plain_negatives(rows, anchor_ids, positives=5, negatives=5):
    whole = {i: (np.floor(256 * v).astype(int), label) for i, (v, label) in rows.items()}
    out = []
    for a in anchor_ids:
        vector, own = whole[a]
        scored = sorted((-int(v @ vector), i, label) for i, (v, label) in whole.items() if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [s for s in scored if s[2] != own and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score]
            out += [(a, p, rank, n, -p_score, -score) for rank, (score, n, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def some_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 7)) / 3
    rows = {i: (centres[rng.integers(12)] + rng.normal(size=7) / 9, int(rng.integers(4))) for i in range(900)}
    rows |= {i: (centres[0], i % 3) for i in range(900, 1300)}  # a third of all rows are copies
    return rows | {i: (rng.integers(-1, 2, 7) / 256, i % 2) for i in range(1300, 1500)}  # many ties


@pytest.mark.parametrize("shard_rows", [None, 200])
def test_results_equal_a_plain_search(spark, shard_rows):
    rows = some_rows()
    odd = [(5000, None, 1), (5010, [1.0] * 7, None), (None, [1.0] * 7, 1), (5020, [float("nan")] * 7, 1), (5030, [None] * 7, 1), (5040, [1.0], 1), (5050, [], 1)]
    given = [*((i, v.tolist(), label) for i, (v, label) in rows.items()), *odd]
    table = spark.createDataFrame([(*r, 0) for r in given + given[:40]], "vec_id long, vector array<double>, label int, rank int")
    got = sorted(map(tuple, hard_negatives(table, table.where("vec_id % 10 = 0"), shard_rows=shard_rows).collect()))
    assert got == plain_negatives(rows, [i for i in rows if i % 10 == 0])


def test_the_walk_gives_every_row_once_by_falling_bound():
    vectors = np.stack([v for v, _ in some_rows().values()])
    index = MultiIndex(vectors)
    anchor = vectors[3]
    upper = [h[0] for h in index.half_bounds(anchor[None])]
    seen, before = [], np.inf
    for rows, scores, bound in index.walk(anchor, upper):
        assert np.allclose(scores, vectors[rows] @ anchor) and scores.max(initial=-np.inf) <= before + 1e-9
        seen, before = [*seen, *rows], bound
    assert sorted(seen) == list(range(len(vectors)))


def test_empty_tables_and_a_lone_anchor(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0)], "vec_id long, vector array<double>, label int")
    assert hard_negatives(table, table).collect() == hard_negatives(table.limit(0), table).collect() == hard_negatives(table, table.limit(0)).collect() == []
