"""Estimates for outages and yearly curves of stations."""

from datetime import date, timedelta

import numpy as np
import pytest

from cerrado.plans.station_temperature import climate_curve, estimate_missing, station_climate_curve, station_outage_estimates

SCHEMA = "station_code string, reading_date date, temp_known double"


def some_days(seed=0):
    rng, start = np.random.default_rng(seed), date(2023, 1, 1)
    weather, rows = rng.normal(20, 4, 60), []
    for station in range(4):
        rows += [(f"S{station}", start + timedelta(d), None if rng.random() < 0.2 else float(weather[d] + station + rng.normal())) for d in range(60)]
    return rows


def estimates(spark, rows):
    return {(r.station_code, r.reading_date): r.temp_est for r in estimate_missing(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_a_days_own_reading_has_no_say(spark):
    rows = some_days()
    before = estimates(spark, rows)
    for i in (7, 75):
        station, day, _ = rows[i]
        changed = [*rows[:i], (station, day, 900.0), *rows[i + 1 :]]
        after = estimates(spark, changed)
        assert after[station, day] == pytest.approx(before[station, day], abs=1e-6)
        assert any(abs(after[k] - before[k]) > 1 for k in before)


def test_stations_without_other_days(spark):
    day = date(2023, 5, 1)
    assert estimates(spark, [("A", day, 10.0)]) == {("A", day): None}
    rows = [("A", day, 10.0), ("B", day, 20.0), ("C", day + timedelta(3), 60.0), ("D", day, None)]
    # A and B see each other, C the mean of the rest, D the others of its day.
    assert estimates(spark, rows) == {("A", day): 20.0, ("B", day): 10.0, ("C", day + timedelta(3)): 15.0, ("D", day): 15.0}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_estimates_beat_the_mean_of_the_other_days(spark, data_dir, dataset):
    rows = station_outage_estimates(spark, str(data_dir / dataset)).toPandas()
    assert not rows.duplicated(["station_code", "reading_date"]).any() and rows.temp_est.notna().all()
    spans = rows.groupby("station_code").reading_date.agg(["min", "max", "count"])
    assert ((spans["max"] - spans["min"]).map(lambda d: d.days + 1) == spans["count"]).all()
    rows = rows[rows.temp_known.notna()]
    by_station = rows.groupby("station_code").temp_known
    others = (by_station.transform("sum") - rows.temp_known) / (by_station.transform("count") - 1)
    usable = np.isfinite(others)
    assert (rows.temp_est - rows.temp_known)[usable].abs().mean() <= 0.9 * (others - rows.temp_known)[usable].abs().mean()


def test_curve_equals_a_least_squares_fit(spark):
    rng, start = np.random.default_rng(1), date(2023, 1, 1)
    days = [start + timedelta(int(d)) for d in rng.choice(700, 200, replace=False)]
    rows = [("A", d, float(rng.normal(20, 5))) for d in days] + [("B", date(2023, m, 1), 5.0) for m in range(1, 6)] + [("A", date(2025, 1, 1), None)]
    got = {r.station_code: r for r in climate_curve(spark.createDataFrame(rows, SCHEMA)).collect()}
    w = np.array([2 * np.pi * (d.timetuple().tm_yday - 1) / 365.25 for d in days])
    y, terms = np.array([r[2] for r in rows[:200]]), np.column_stack([np.ones(200), np.cos(w), np.sin(w)])
    fit = np.linalg.lstsq(terms, y, rcond=None)[0]
    want = [*fit, np.hypot(*fit[1:]), np.sqrt(np.square(y - terms @ fit).mean())]
    assert got["A"].days == 200 and np.allclose(got["A"][2:], want, rtol=1e-9)
    assert tuple(got["B"]) == ("B", 5, None, None, None, None, None)


def test_every_station_with_a_value_has_a_curve_row(spark, sf001):
    known = station_outage_estimates(spark, sf001).where("temp_known is not null").groupBy("station_code").count()
    assert {tuple(r) for r in known.collect()} == {(r.station_code, r.days) for r in station_climate_curve(spark, sf001).collect()}
