"""Differences between readings. Lags are row-based rather than time-based, and include rows with missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattfleet.functions.sql import comma_join
from wattfleet.functions.times import DAY_EXPR
from wattfleet.operators.resample import resample
from wattfleet.readings import (
    READING_KEY_COLUMNS,
    as_measure_list,
    apply_per_measure,
    project,
)
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.series import PartitionedSeries

LAGS = (1, 2, 3, 4)


def step_column(measure: str, lag: int = 1) -> str:
    return f"{measure}_step{lag}"


def with_steps(
    readings: DataFrame,
    measures: Sequence[str],
    lags: Sequence[int] = (1,),
    daily: bool = False,
    census: TableStats = TableStats(),
) -> DataFrame:
    """Add a ``step_column`` per measure and lag, holding the current value minus the value ``lag`` rows earlier.

    If ``daily`` is set, add a ``day`` column and partition by it, so that no step crosses midnight.
    """
    if min(lags) < 1:
        raise ValueError("Lags must be positive")
    values = project(readings, measures)
    partition_keys = ["meter_id"]
    if daily:
        values = values.selectExpr("*", f"{DAY_EXPR} AS day")
        partition_keys = ["meter_id", "day"]
    return PartitionedSeries.split(values, partition_keys, census).look_back(
        max(lags),
        lambda window: [
            f"{measure} - lag({measure}, {lag}) OVER ({window}) AS {step_column(measure, lag)}"
            for measure in measures
            for lag in lags
        ],
    )


def compute_lagged_differences(
    readings: DataFrame, measure: str = "p1", lags: Sequence[int] = LAGS
) -> DataFrame:
    """Return one row per reading and lag, with the signed and absolute difference."""
    stack_args = comma_join(f"{lag}, {step_column(measure, lag)}" for lag in lags)
    return (
        with_steps(readings, [measure], lags)
        .selectExpr(
            *READING_KEY_COLUMNS,
            f"stack({len(lags)}, {stack_args}) AS (lag_rows, diff_w)",
        )
        .selectExpr("*", "abs(diff_w) AS abs_diff_w")
    )


def step_noise(
    readings: DataFrame,
    measure: str | Sequence[str] = "p1",
    threshold_w: float = 50,
    rule: str = "5min",
    census: TableStats = TableStats(),
) -> DataFrame:
    """Estimate load noise between switching events as the per-bucket standard deviation of small steps.

    Only steps with an absolute value below ``threshold_w`` are included. If ``measure`` is a list, the measures share
    one sort of the readings and the result has a ``measure`` column.
    """

    def aggregate_noise(steps: DataFrame) -> DataFrame:
        return resample(
            steps.filter(f"abs(value) < {threshold_w}"),
            rule,
            {"value": ["count", "std"]},
        ).selectExpr(
            "meter_id", "bucket", "value_count AS n_steps", "value_std AS noise_w"
        )

    readings_with_steps = with_steps(readings, as_measure_list(measure), census=census)
    if isinstance(measure, str):
        return aggregate_noise(
            readings_with_steps.selectExpr(
                *READING_KEY_COLUMNS, f"{step_column(measure)} AS value"
            )
        )
    return apply_per_measure(
        readings_with_steps,
        {name: step_column(name) for name in measure},
        aggregate_noise,
    )
