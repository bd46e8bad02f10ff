"""Ridge regressions for a small number of features, scaling from one row to billions.

A single aggregation computes the normal equations; only those are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-3
_MAX_ITERATIONS = 50


def fit_ridge(
    df: DataFrame,
    terms: Sequence[Column],
    target: Column,
    penalties: Sequence[float],
    weight: Column | float = 1.0,
) -> np.ndarray:
    """Fit weighted least squares with a positive L2 penalty per coefficient."""
    sums = [
        F.sum(weight * term * other) for term in terms for other in (*terms, target)
    ]
    totals = np.array([total or 0.0 for total in df.agg(*sums).first()]).reshape(
        len(terms), -1
    )
    return np.linalg.solve(totals[:, :-1] + np.diag(penalties), totals[:, -1])


def fit_poisson(
    df: DataFrame,
    terms: Sequence[Column],
    target: Column,
    penalties: Sequence[float],
    weight: Column | float = 1.0,
) -> np.ndarray:
    """Fit a log-link Poisson regression by iteratively reweighted ``fit_ridge`` (IRLS)."""
    coefficients = np.full(len(terms), np.inf)
    log_mean = F.log(target + 0.5)
    for _ in range(_MAX_ITERATIONS):
        mean, previous = F.exp(log_mean), coefficients
        coefficients = fit_ridge(
            df, terms, log_mean + target / mean - 1, penalties, weight * mean
        )
        log_mean = linear_predictor(terms, coefficients)
        if np.abs(coefficients - previous).max() < _TOLERANCE:
            break
    return coefficients


def linear_predictor(terms: Sequence[Column], coefficients: np.ndarray) -> Column:
    effects = (
        term * coef for term, coef in zip(terms, coefficients.tolist(), strict=True)
    )
    return sum(effects, F.lit(0.0))
