"""Fleet-wide aggregations. Each one pre-aggregates before the shuffle to avoid skew from a high-volume day or meter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattfleet.functions.sql import array, exprs, literal
from wattfleet.functions.times import DAY_EXPR
from wattfleet.operators.resample import compute_bucket_means
from wattfleet.readings import project

SUPPLY_MEASURES = ("v1n", "v2n", "v3n", "f", "psys")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_load_curve(readings: DataFrame, rule: str = "5min") -> DataFrame:
    """Sum the meters' mean power per bucket, so that each meter counts once, and flag each day's peak."""
    rank_in_day = "row_number() OVER (PARTITION BY CAST(bucket AS DATE) ORDER BY total_w DESC, bucket)"
    return (
        compute_bucket_means(readings, rule, "psys")
        .groupBy("bucket")
        .agg(
            *exprs(
                "count(*) AS n_meters", "sum(mean) AS total_w", "max(mean) AS largest_w"
            )
        )
        .selectExpr("*", f"{rank_in_day} = 1 AS day_peak")
    )


def compute_daily_quantiles(
    readings: DataFrame,
    measures: Sequence[str] = SUPPLY_MEASURES,
    percents: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles, per measure and day across all meters."""
    fractions = array(f"{percent / 100}D" for percent in percents)
    summaries_expr = array(
        f"""struct({literal(name)} AS measure, count({name}) AS n, min({name}) AS min_value, max({name}) AS max_value,
            percentile_approx({name}, {fractions}, {round(1 / rank_error)}) AS _quantiles)"""
        for name in measures
    )
    return (
        project(readings, measures, keep=[f"{DAY_EXPR} AS day"])
        .groupBy("day")
        .agg(*exprs(f"{summaries_expr} AS _summaries"))
        .selectExpr("day", "inline(_summaries)")
        .filter("n > 0")
        .selectExpr(
            "*",
            *(
                f"_quantiles[{index}] AS q{percent:02d}"
                for index, percent in enumerate(percents)
            ),
        )
        .drop("_quantiles")
    )


def estimate_daily_coverage(readings: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Estimate distinct meters and readings per day, and distinct meters over a trailing window.

    The window covers the current day and the preceding ``lookback_days``. It is computed by merging the daily
    HyperLogLog sketches, so the readings are scanned only once.
    """
    return (
        readings.groupBy(*exprs(f"{DAY_EXPR} AS day"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"hll_sketch_agg(xxhash64(meter_id), {_SKETCH_BITS}) AS _meters",
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(meter_id, ts), {_SKETCH_BITS})) AS n_points",
            )
        )
        .selectExpr(
            "*",
            "hll_sketch_estimate(_meters) AS n_meters",
            f"explode(sequence(0, {lookback_days})) AS _ago",
        )
        .groupBy(*exprs("day + _ago AS day"))
        .agg(
            *exprs(
                *(
                    f"max({name}) FILTER (WHERE _ago = 0) AS {name}"
                    for name in ("n_rows", "n_meters", "n_points")
                ),
                "hll_sketch_estimate(hll_union_agg(_meters)) AS n_meters_week",
            )
        )
        .filter("n_rows IS NOT NULL")
    )
