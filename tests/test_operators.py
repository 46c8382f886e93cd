"""Operators against brute-force versions on small rows the tests build."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from cerrado.operators.geo import haversine_km, k_nearest
from cerrado.operators.joins import prior_year_join
from cerrado.operators.ranking import top_k_per_group, top_k_with_ties
from cerrado.operators.row_index import with_row_index
from cerrado.operators.runs import consecutive_runs
from cerrado.operators.upsert import merge_latest


def test_row_index_contiguous(spark):
    rng = random.Random(7)
    keys = [rng.randint(0, 500) for _ in range(2000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(5)
    got = with_row_index(df, ["k", "i"], buckets=6).collect()
    idx = sorted(r["row_index"] for r in got)
    assert idx == list(range(2000))
    by_index = [(r["k"], r["i"]) for r in sorted(got, key=lambda r: r["row_index"])]
    assert by_index == sorted((k, i) for i, k in enumerate(keys))


def test_row_index_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert with_row_index(df, ["k"]).count() == 0


def test_top_k_with_ties_global(spark):
    values = [5, 9, 9, 3, 9, 7, 7, 1, None, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {(r["id"], r["rank"]) for r in top_k_with_ties(df, 4, "v").collect()}
    present = [v for v in values if v is not None]
    expected = set()
    for i, v in enumerate(values):
        if v is None:
            continue
        rank = 1 + sum(1 for w in present if w > v)
        if rank <= 4:
            expected.add((i, rank))
    assert got == expected


def test_top_k_per_group_keeps_ties(spark):
    rows = [("a", 1, 10.0), ("a", 2, 12.0), ("a", 3, 12.0), ("a", 4, 8.0), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, d int, v double")
    got = sorted((r["g"], r["d"], r["rank"]) for r in top_k_per_group(df, 2, ["g"], [F.col("v").desc()]).collect())
    assert got == [("a", 2, 1), ("a", 3, 1), ("b", 1, 1)]


def test_consecutive_runs(spark):
    days = [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 3)]
    df = spark.createDataFrame([("s", d) for d in days] + [("t", dt.date(2024, 1, 1))], "k string, d date")
    got = sorted(tuple(r) for r in consecutive_runs(df, ["k"], "d").collect())
    assert got == [
        ("s", dt.date(2024, 2, 27), dt.date(2024, 3, 1), 4),
        ("s", dt.date(2024, 3, 3), dt.date(2024, 3, 3), 1),
        ("t", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1),
    ]


def test_prior_year_join_leap_days(spark):
    rows = [("s", dt.date(2023, 2, 28), 1.0), ("s", dt.date(2024, 2, 28), 2.0), ("s", dt.date(2024, 2, 29), 3.0),
            ("s", dt.date(2025, 2, 28), 4.0), ("t", dt.date(2024, 2, 28), 5.0)]
    df = spark.createDataFrame(rows, "k string, d date, m double")
    got = sorted(tuple(r) for r in prior_year_join(df, "d", ["m"], keys=["k"]).collect())
    assert got == [
        ("s", dt.date(2023, 2, 28), 1.0, dt.date(2022, 2, 28), None),
        ("s", dt.date(2024, 2, 28), 2.0, dt.date(2023, 2, 28), 1.0),
        ("s", dt.date(2024, 2, 29), 3.0, dt.date(2023, 2, 28), 1.0),
        ("s", dt.date(2025, 2, 28), 4.0, dt.date(2024, 2, 28), 2.0),
        ("t", dt.date(2024, 2, 28), 5.0, dt.date(2023, 2, 28), None),
    ]


def _haversine(a, b, r=6371.0):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_k_nearest_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(f"P{i:03d}", rng.uniform(-35, 5), rng.uniform(-75, -30)) for i in range(60)]
    pts += [("Q000", 10.0, 10.0), ("Q001", -60.0, 170.0)]  # far-away odd points
    pts += [("R000", None, -40.0)]  # no coordinate: takes no part
    df = spark.createDataFrame(pts, "code string, lat double, lon double")
    got = {(r["code"], r["rank"]): (r["neighbour_code"], r["distance_km"]) for r in k_nearest(df, "code", "lat", "lon", 3).collect()}
    valid = [p for p in pts if p[1] is not None]
    for code, lat, lon in valid:
        others = sorted((_haversine((lat, lon), (q[1], q[2])), q[0]) for q in valid if q[0] != code)[:3]
        for rank, (dist, ncode) in enumerate(others, 1):
            assert got[(code, rank)][0] == ncode
            assert abs(got[(code, rank)][1] - dist) < 1e-6
    assert len(got) == 3 * len(valid)


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 111.19492664455873) < 1e-6


def test_merge_latest_order_free_and_idempotent(spark):
    rows = [("k1", 1, "a"), ("k1", 3, "b"), ("k2", 2, "c"), ("k1", 2, "d"), ("k3", 1, "e"), ("k2", 2, "c")]
    schema = "k string, t int, v string"
    batches = [rows[:2], rows[2:4], rows[4:]]
    order = ["t"]
    expected = sorted(tuple(r) for r in [("k1", 3, "b"), ("k2", 2, "c"), ("k3", 1, "e")])
    for perm in itertools.permutations(batches):
        current = spark.createDataFrame([], schema)
        for b in perm:
            current = merge_latest(current, spark.createDataFrame(b, schema), ["k"], order)
        assert sorted(tuple(r) for r in current.collect()) == expected
    again = merge_latest(current, spark.createDataFrame(batches[1], schema), ["k"], order)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_row_index_with_hot_key_and_copies(spark):
    # A third of the rows share one key, and some rows are exact copies.
    rows = [(7, "x")] * 300 + [(k, "y") for k in range(600)] + [(3, "z")] * 5
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    got = with_row_index(df, ["k", "v"], buckets=5).collect()
    assert sorted(r["row_index"] for r in got) == list(range(len(rows)))
    ordered = [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["row_index"])]
    assert ordered == sorted(rows)


def test_top_k_with_ties_hot_value(spark):
    rows = [(i, 5) for i in range(100)] + [(1000, 9), (1001, 8)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(3)
    got = top_k_with_ties(df, 3, "v").collect()
    assert len(got) == 102
    assert {r["rank"] for r in got if r["v"] == 5} == {3}
