"""Rain events and return levels against plain Python."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest

from cerrado.plans.rain import events, return_levels

SCHEMA = "station_code string, instrument string, reading_date date, hour int, PRECIPITACAO_MM double"


def some_hours():
    rng, begin = random.Random(4), datetime(2023, 12, 20)
    hours = [(s, i, begin + timedelta(hours=h)) for s, i in (("A", "D1"), ("A", "D2"), ("B", "D1")) for h in range(0, 24 * 60) if rng.random() < 0.6]
    rain = lambda: rng.choice([None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 1.25, 8.0])
    return [(s, i, t.date(), t.hour, rain()) for s, i, t in hours]


def test_events_equal_plain_merging(spark):
    rows = some_hours()
    want = []
    wet = sorted((s, i, datetime.combine(d, datetime.min.time()) + timedelta(hours=h), mm) for s, i, d, h, mm in rows if mm)
    for key, hours in groupby(wet, key=lambda r: r[:2]):
        parts = []
        for *_, ts, mm in hours:
            if parts and ts - parts[-1][-1][0] <= timedelta(hours=6):
                parts[-1].append((ts, mm))
            else:
                parts.append([(ts, mm)])
        want += [(*key, p[0][0], p[-1][0], len(p), sum(mm for _, mm in p), max(mm for _, mm in p)) for p in parts]
    got = events(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == want
    assert any(r[2].year < r[3].year for r in want) or len(want) > 20


def test_return_levels_equal_a_plain_fit(spark):
    rows = some_hours() + [("C", "D9", date(2024, 1, 5), 3, None)]
    days = defaultdict(lambda: defaultdict(float))
    for s, i, d, _, mm in rows:
        days[s, d][i] += mm or 0
    months = defaultdict(lambda: defaultdict(float))
    for (s, d), per in days.items():
        months[s][d.year, d.month] = max(months[s][d.year, d.month], sum(per.values()) / len(per))
    got = {r.station_code: tuple(r)[1:] for r in return_levels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop("C") == (1, None, None, None)
    for s, levels in got.items():
        x = sorted(months[s].values())
        n, m = len(x), sum(x) / len(x)
        scale = (2 * sum(v * i / (n - 1) for i, v in enumerate(x)) / n - m) / math.log(2)
        want = [m - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / (12 * t))) for t in (2, 10, 50)]
        assert levels == (n, *map(pytest.approx, want))
    assert set(got) == {"A", "B"}
