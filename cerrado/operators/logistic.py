"""Logistic regression by maximum likelihood over a distributed table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Newton steps; a fit that has a maximum needs about eight.
MAX_STEPS = 40


class Fit(NamedTuple):
    """Rows used, and per term (the intercept first) the coefficient and its standard error; None without a unique maximum."""

    n: int
    coefficients: list[float] | None
    std_errors: list[float] | None


def fit_logistic(rows: DataFrame, label: str, terms: list[str]) -> Fit:
    """Fit ``label`` (0 or 1) on ``terms`` and an intercept, without penalty or weights.

    Each Newton step is one aggregation: the tasks sum the gradient and the information matrix, so the
    driver sees a few numbers per step, whatever the table holds. Pass rows that are cheap to read again. No column may hold
    NULL. The likelihood has no unique finite maximum if a term is constant or a combination of others, or if
    some combination separates the labels; then steps stay long or the information matrix becomes singular.
    """
    moments = rows.agg(F.count("*"), *[f(F.col(t).cast("double")) for t in terms for f in (F.avg, F.stddev_pop)]).first()
    n, means, spreads = moments[0], moments[1::2], moments[2::2]
    if not n or not all(spreads):
        return Fit(n, None, None)

    # Standard units keep the matrix well conditioned; the result is turned back below.
    scaled = [F.lit(1.0), *[(F.col(t) - F.lit(m)) / F.lit(s) for t, m, s in zip(terms, means, spreads)]]
    z = [f"z{i}" for i in range(len(scaled))]
    table = rows.select(F.col(label).cast("double").alias("y"), *[c.alias(name) for c, name in zip(scaled, z)])
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    beta = np.zeros(len(z))
    for _ in range(MAX_STEPS):
        p = 1 / (1 + F.exp(-sum(F.col(name) * F.lit(float(b)) for name, b in zip(z, beta))))
        sums = table.withColumn("p", p).agg(
            *[F.sum((F.col("y") - F.col("p")) * F.col(name)) for name in z],
            *[F.sum(F.col("p") * (1 - F.col("p")) * F.col(z[i]) * F.col(z[j])) for i, j in pairs],
        ).first()
        gradient, information = np.array(sums[: len(z)]), np.zeros((len(z), len(z)))
        for (i, j), value in zip(pairs, sums[len(z) :]):
            information[i, j] = information[j, i] = value
        if np.linalg.eigvalsh(information)[0] < 1e-9 * n:
            return Fit(n, None, None)
        step = np.linalg.solve(information, gradient)
        beta = beta + step
        if np.abs(step).max() < 1e-9:
            # beta and its covariance in natural units: each term is divided by its spread, and the means move the intercept.
            back = np.diag([1.0, *(1 / s for s in spreads)])
            back[0, 1:] = [-m / s for m, s in zip(means, spreads)]
            covariance = back @ np.linalg.inv(information) @ back.T
            return Fit(n, (back @ beta).tolist(), np.sqrt(np.diag(covariance)).tolist())
    return Fit(n, None, None)
