"""Logistic regression against a plain Newton search, and the curve of patients still away against plain counting."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from cerrado.operators.logistic import fit_logistic
from cerrado.plans.patient_returns import TERMS, labelled_with_weather, no_show_weather_effects, return_curve
from cerrado.sources.tables import read_table


def plain_fit(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_effects_equal_a_plain_fit(spark, sf001):
    rows = labelled_with_weather(read_table(spark, sf001, "appointments"), read_table(spark, sf001, "station_hourly")).toPandas()
    beta, error = plain_fit(rows[TERMS].to_numpy(float), rows.missed.to_numpy(float))
    got = no_show_weather_effects(spark, sf001).toPandas()
    assert list(got.term) == ["intercept", *TERMS] and (got.n == len(rows)).all()
    assert (np.abs(got.coefficient - beta) < 1e-5 * error).all()
    assert np.allclose(got.std_error, error, rtol=1e-6) and np.allclose(got.odds_ratio, np.exp(beta))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, 1.0, 2.0)] * 5,  # constant terms
        [(int(i > 20), float(i), float(i % 3)) for i in range(40)],  # one term separates the labels
        [(i % 2, float(i), 3.0 - 2 * i) for i in range(40)],  # one term follows from the other
        [(1, float(i), float(i % 3)) for i in range(40)],  # one label only
        [(int(i % 5 == 0 and i % 2), float(i % 2), float(i % 7)) for i in range(70)],  # separated in part
    ],
)
def test_no_estimate_without_a_finite_maximum(spark, rows):
    fit = fit_logistic(spark.createDataFrame(rows, "y int, a double, b double"), "y", ["a", "b"])
    assert fit == (len(rows), None, None)


def plain_curve(rows):
    last = max(day for *_, day, _ in rows)
    cases = []
    for patient, missed in {(p, d) for _, p, d, said in rows if said == "Yes"}:
        back = [d for _, p, d, said in rows if p == patient and said == "No" and d > missed]
        cases.append(((min(back, default=last) - missed).days, bool(back)))
    share, out = 1.0, []
    for length in sorted({n for n, back in cases if back}):
        at_risk, returned = sum(n >= length for n, _ in cases), sum(n == length and back for n, back in cases)
        share *= 1 - returned / at_risk
        out.append((length, at_risk, returned, pytest.approx(share)))
    return out


def test_curve_equals_plain_counting(spark):
    rng = random.Random(9)
    start = date(2024, 2, 20)
    rows = [(i, rng.choice([1, 1, 1, *range(40)]), start + timedelta(rng.randrange(60)), rng.choice(["Yes", "No", "No", "no", None])) for i in range(400)]
    table = [(i, p, f"{d}T00:00:00Z", said) for i, p, d, said in rows]
    odd = [*table[:20], (1000, 1, "01/02/2024 10:00", "Yes"), (1001, 2, None, "No")]
    raw = spark.createDataFrame(table + odd, "AppointmentID long, PatientId long, AppointmentDay string, No_show string")
    assert [tuple(r) for r in return_curve(raw).orderBy("days").collect()] == plain_curve(rows)
    assert return_curve(raw.limit(0)).collect() == []
