"""Histograms of power values and step changes. A fixed-power appliance appears as a peak in the step histogram."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattfleet.functions.sql import array, exprs
from wattfleet.operators.buckets import join_onto_grid, spans
from wattfleet.operators.steps import LAGS, step_column, with_steps
from wattfleet.readings import PHASE_POWER_COLUMNS, POWER_COLUMNS
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.skew import repartition_for_explode


@dataclass(frozen=True)
class Bins:
    """Equal-width bins, indexed from 0. Each includes its lower edge, and the last also includes its upper edge."""

    low: float
    high: float
    count: int

    def __post_init__(self) -> None:
        if self.count < 1 or not self.low < self.high:
            raise ValueError("A histogram needs at least one bin and a rising range")

    def number(self, value: str) -> str:
        """Return SQL for the bin index of a value, which is null if the value is out of range."""
        index_expr = f"CAST(({value} - {self.low}D) / {(self.high - self.low) / self.count}D AS INT)"
        return f"IF({value} >= {self.low}D AND {value} <= {self.high}D, least({index_expr}, {self.count - 1}), NULL)"


WATT_BINS = Bins(1, 1000, 999)
TEN_WATT_BINS = Bins(0, 4000, 400)


def count_values(
    readings: DataFrame,
    measures: Sequence[str] = PHASE_POWER_COLUMNS,
    bins: Bins = WATT_BINS,
    stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute a histogram of each measure's values per meter."""
    return _build_histogram(
        readings,
        _get_distinct_meters(readings, stats),
        {f"{measure}_n": [measure] for measure in measures},
        bins,
    )


def count_steps_by_lag(
    readings: DataFrame,
    measure: str = "p1",
    lags: Sequence[int] = (1, 2),
    bins: Bins = WATT_BINS,
) -> DataFrame:
    """Compute a histogram of one measure's absolute step sizes per meter, with a separate count for each lag."""
    exprs_by_column = {
        f"lag{lag}_n": [f"abs({step_column(measure, lag)})"] for lag in lags
    }
    return _build_histogram(
        with_steps(readings, [measure], lags),
        _get_distinct_meters(readings),
        exprs_by_column,
        bins,
    )


def count_pooled_steps(
    readings: DataFrame,
    measures: Sequence[str] = PHASE_POWER_COLUMNS,
    lags: Sequence[int] = LAGS,
    bins: Bins = WATT_BINS,
    stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute a histogram of absolute step sizes per meter, pooling lags to also capture loads that switch slowly."""
    steps_df = with_steps(readings, measures, lags, census=stats)
    return _build_histogram(
        steps_df,
        _get_distinct_meters(readings, stats),
        _pooled_step_exprs(measures, lags),
        bins,
    )


def daily_step_counts(
    readings: DataFrame,
    measures: Sequence[str] = POWER_COLUMNS,
    lags: Sequence[int] = LAGS,
    bins: Bins = TEN_WATT_BINS,
) -> DataFrame:
    """Compute a pooled step histogram for every day in each meter's date range, with log10 counts for heat maps."""
    days_df = spans(readings, "ts").selectExpr(
        "meter_id", "explode(sequence(CAST(first AS DATE), CAST(last AS DATE))) AS day"
    )
    counts_df = _build_histogram(
        with_steps(readings, measures, lags, daily=True),
        days_df,
        _pooled_step_exprs(measures, lags),
        bins,
    )
    return counts_df.selectExpr(
        "*", *(f"log10({measure}_n) AS {measure}_log" for measure in measures)
    )


def _get_distinct_meters(
    readings: DataFrame, stats: TableStats = TableStats()
) -> DataFrame:
    return (
        (readings if stats.days is None else stats.days).select("meter_id").distinct()
    )


def _pooled_step_exprs(
    measures: Sequence[str], lags: Sequence[int]
) -> dict[str, list[str]]:
    return {
        f"{measure}_n": [f"abs({step_column(measure, lag)})" for lag in lags]
        for measure in measures
    }


def _build_histogram(
    df: DataFrame,
    groups_df: DataFrame,
    exprs_by_column: Mapping[str, Sequence[str]],
    bins: Bins,
) -> DataFrame:
    """Return one row per group and bin, with a count column for each list of value expressions in ``exprs_by_column``."""
    keys = groups_df.columns
    value_exprs, count_exprs = [], []
    for name, column_exprs in exprs_by_column.items():
        count_exprs.append(
            f"count_if(_place >= {len(value_exprs)} AND _place < {len(value_exprs) + len(column_exprs)}) AS {name}"
        )
        value_exprs += column_exprs
    counts_df = (
        df.selectExpr(*keys, f"posexplode({array(value_exprs)}) AS (_place, _value)")
        .selectExpr(*keys, "_place", f"{bins.number('_value')} AS bin")
        .filter("bin IS NOT NULL")
        .groupBy(*keys, "bin")
        .agg(*exprs(*count_exprs))
    )
    grid_df = repartition_for_explode(groups_df, *keys).selectExpr(
        *keys, f"explode(sequence(0, {bins.count - 1})) AS bin"
    )
    return join_onto_grid(grid_df, counts_df).fillna(0, list(exprs_by_column))
