"""Nearest vectors against all inner products, on rows with copies, ties and broken vectors."""

import numpy as np
import pytest

from cerrado.llm.nearest_vectors import VantageTree, nearest_vectors


def plain_nearest(rows, query_ids, k):
    found = []
    for q in query_ids:
        scores = sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


def as_table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 7) for i, v in rows], "vec_id long, vector array<double>, score int")


@pytest.mark.parametrize("shard_rows", [None, 100])
def test_results_equal_all_products(spark, shard_rows):
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(size=6) * rng.choice([0.1, 1, 9]) for i in range(700)}
    rows |= {i: np.ones(6) for i in range(700, 900)}  # copies
    rows |= {i: rng.integers(-1, 2, 6).astype(float) + [0, 0, 0, 0, 0, 3] for i in range(900, 1100)}  # ties
    odd = [(2000, None), (2001, []), (2002, [0] * 6), (2003, [1, None, 1, 1, 1, 1]), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6), (2006, [1, 2]), (None, [9] * 6)]
    table = as_table(spark, [*rows.items(), *odd, *list(rows.items())[:50]])
    asked = table.where("vec_id % 20 = 0")
    got = sorted(map(tuple, nearest_vectors(asked, table, k=12, shard_rows=shard_rows).collect()))
    want = plain_nearest(rows, [i for i in rows if i % 20 == 0], 12)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_few_rows_and_empty_tables(spark):
    table = as_table(spark, [(1, [1, 0]), (2, [0, 1]), (3, [1, 1])])
    assert [tuple(r) for r in nearest_vectors(table.where("vec_id = 1"), table).orderBy("rank").collect()] == [(1, 1, 3, 1.0), (1, 2, 2, 0.0)]
    assert nearest_vectors(table.limit(0), table).collect() == nearest_vectors(table, table.limit(0)).collect() == []


def test_bounds_hold_and_relaxing_loses_little(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8)) * 4
    points = centres[rng.integers(30, size=4000)] + rng.normal(size=(4000, 8)) / 4
    tree = VantageTree(points, leaf_rows=50)
    least = tree.leaf_bounds(points[:40])
    for leaf, (a, b) in enumerate(zip(tree.bounds[:-1], tree.bounds[1:])):
        away = np.linalg.norm(points[tree.order[a:b]][None] - points[:40, None], axis=2)
        assert (away.min(axis=1) >= least[:, leaf] - 1e-9).all()
    table = as_table(spark, enumerate(points))
    exact, relaxed = ({(r.query_id, r.vec_id) for r in nearest_vectors(table.where("vec_id < 200"), table, 10, relax).collect()} for relax in (1.0, 1.5))
    assert len(exact & relaxed) >= 0.9 * len(exact)
