"""Event rates compared between the levels of several factors at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def poisson_coefficients(design: np.ndarray, events: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Coefficients of a log-linear event rate, the first being the intercept.

    They minimise the sum of ``exposure * rate - events * log(rate)`` plus half the sum of
    the squared coefficients without the intercept, where ``log(rate)`` is ``design`` times
    the coefficients. Newton's method, with steps halved until they lower the sum; there is
    one minimum if any event and any exposure exist.
    """
    penalty = np.ones(design.shape[1])
    penalty[0] = 0.0

    def loss(b: np.ndarray) -> float:
        log_rate = design @ b
        with np.errstate(over="ignore"):
            return float(exposure @ np.exp(log_rate) - events @ log_rate + 0.5 * (penalty * b) @ b)

    b = np.zeros(design.shape[1])
    b[0] = np.log(events.sum() / exposure.sum())
    for _ in range(100):
        expected = exposure * np.exp(design @ b)
        slope = design.T @ (expected - events) + penalty * b
        step = np.linalg.solve(design.T @ (expected[:, None] * design) + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(b - size * step) > loss(b):
            size /= 2
        b = b - size * step
        if np.abs(size * step).max() < 1e-13:
            break
    return b


def rate_factors(observations: DataFrame, factors: Sequence[str], event: str, exposure: str) -> DataFrame:
    """Per level of each factor: how much it multiplies the event rate, the others held equal.

    ``observations`` has a row per case with text columns ``factors``, an ``event`` of 0 or 1
    and a positive ``exposure``. NULL is a level of its own. Returns factor, level, cases,
    events and rate_factor; the factors of one column's levels multiply to 1. Without any
    event no rate can be told, and there are no rows.

    Cases are added up per combination of levels in the cluster. Only these sums, whose
    number does not grow with the cases, reach the driver for the fit.
    """
    spark = observations.sparkSession
    schema = "factor string, level string, cases long, events long, rate_factor double"
    sums = observations.groupBy(*factors).agg(F.count(F.lit(1)).alias("cases"), F.sum(event).alias("events"), F.sum(exposure).alias("exposure"))
    rows = sorted(sums.collect(), key=lambda r: [(r[f] is not None, r[f]) for f in factors])
    cases, events, exposures = (np.array([float(r[c]) for r in rows]) for c in ("cases", "events", "exposure"))
    if not events.sum():
        return spark.createDataFrame([], schema)
    levels = list(dict.fromkeys((f, r[f]) for f in factors for r in rows))
    held = np.array([[r[f] == level for f, level in levels] for r in rows], float)
    b = poisson_coefficients(np.hstack([np.ones((len(rows), 1)), held]), events, exposures)
    found = [
        (f, level, int(cases @ column), int(events @ column), float(np.exp(c))) for (f, level), column, c in zip(levels, held.T, b[1:], strict=True)
    ]
    return spark.createDataFrame(found, schema)
