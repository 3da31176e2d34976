"""Estimate long-term consumption by linear regression on each meter's energy balance.

All fits use bucket means. With 30-minute buckets that is 17,520 points per meter per year, regardless of sampling rate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs
from wattfleet.functions.times import epoch_seconds
from wattfleet.operators.energy import BALANCE_COUNTER
from wattfleet.operators.resample import compute_bucket_means

HOURS_PER_YEAR = 24 * 365
MIN_ROBUST_POINTS = 3


def fit_linear_trend(
    readings: DataFrame, counter: str = BALANCE_COUNTER, rule: str = "30min"
) -> DataFrame:
    """Fit a least-squares line per meter and return its slope (in W and kWh per year) and fitted start value."""
    return _fit_least_squares(
        _build_regression_points(readings, counter, rule)
    ).selectExpr(
        "meter_id",
        "n_buckets",
        "3600 * _slope AS mean_watts",
        f"3600 * _slope * {HOURS_PER_YEAR} / 1000 AS kwh_per_year",
        f"{_fitted_value_sql('_first_second')} AS start_wh",
    )


def detrended(
    readings: DataFrame, counter: str = BALANCE_COUNTER, rule: str = "30min"
) -> DataFrame:
    """Return each bucket mean with its fitted trend value and residual.

    The residual rises while consumption is above average and falls while it is below.
    """
    points = _build_regression_points(readings, counter, rule)
    return points.join(_fit_least_squares(points), "meter_id").selectExpr(
        "meter_id",
        "bucket",
        "mean AS mean_wh",
        f"{_fitted_value_sql('_second')} AS trend_wh",
        f"(mean - {_fitted_value_sql('_second')}) / 1000 AS residual_kwh",
    )


def fit_robust_trend(
    readings: DataFrame, counter: str = BALANCE_COUNTER, num_refits: int = 10
) -> DataFrame:
    """Return each meter's least-squares slope and Huber slope in watts. The latter is robust to counter dropouts."""

    def fit_meter(key: tuple, points: pa.Table) -> pa.Table:
        slopes = [np.nan]
        if points.num_rows >= MIN_ROBUST_POINTS:
            slopes = _fit_huber_slopes(
                points["_second"].to_numpy() / 3600,
                points["mean"].to_numpy(),
                num_refits,
            )
        return pa.table(
            {
                "meter_id": key,
                "n_buckets": [points.num_rows],
                "plain_watts": slopes[:1],
                "robust_watts": slopes[-1:],
            }
        )

    return (
        _build_regression_points(readings, counter, "30min")
        .select("meter_id", "_second", "mean")
        .groupBy("meter_id")
        .applyInArrow(
            fit_meter,
            "meter_id STRING, n_buckets BIGINT, plain_watts DOUBLE, robust_watts DOUBLE",
        )
        .filter(f"n_buckets >= {MIN_ROBUST_POINTS}")
    )


def _fit_huber_slopes(
    hours: np.ndarray, energy_wh: np.ndarray, num_refits: int
) -> list[float]:
    """Run iteratively reweighted least squares with Huber weights and return the slope from each iteration.

    Points are down-weighted when their absolute residual exceeds both twice the median absolute residual and 1 Wh.
    """
    slopes, weights = [], np.ones(len(energy_wh))
    for _ in range(num_refits + 1):
        x = hours - np.average(hours, weights=weights)
        y = energy_wh - np.average(energy_wh, weights=weights)
        slopes.append(np.sum(weights * x * y) / np.sum(weights * x * x))
        residuals = np.abs(y - slopes[-1] * x)
        threshold = max(2 * np.median(residuals), 1.0)
        weights = threshold / np.maximum(residuals, threshold)
    return slopes


def _build_regression_points(readings: DataFrame, counter: str, rule: str) -> DataFrame:
    return compute_bucket_means(readings, rule, counter).selectExpr(
        "*", f"{epoch_seconds('bucket')} AS _second"
    )


def _fit_least_squares(points: DataFrame) -> DataFrame:
    """Fit a line per meter, expressed as a slope and centroid. An intercept at the epoch would lose precision."""
    return points.groupBy("meter_id").agg(
        *exprs(
            "count(*) AS n_buckets",
            "regr_slope(mean, _second) AS _slope",
            "avg(mean) AS _centre_wh",
            "avg(_second) AS _centre_second",
            "min(_second) AS _first_second",
        )
    )


def _fitted_value_sql(seconds_col: str) -> str:
    return f"(_centre_wh + _slope * ({seconds_col} - _centre_second))"
