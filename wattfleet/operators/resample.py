"""Statistics per meter and time bucket. Missing values are skipped, with no time weighting or interpolation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, product

from wattfleet.functions.sql import exprs, comma_join, literal
from wattfleet.functions.times import (
    DAY_SECONDS,
    bucket_start,
    start_of_day,
    second_of_day,
)
from wattfleet.functions.values import finite_or_null
from wattfleet.operators.buckets import (
    BucketRule,
    fill_buckets,
    build_bucket_grid,
    join_onto_grid,
    spans,
    with_buckets,
)
from wattfleet.readings import POWER_COLUMNS, resolve_measure_columns, project
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.quantiles import aggregate_with_medians, compute_weighted_medians
from wattfleet.workspace import materialize

BAND_STATISTICS = ("min", "mean", "max")
OHLC_STATISTICS = ("open", "high", "low", "close")
CALENDAR_LEVELS = {"hour": "H", "day": "D", "week": "W-MON", "month": "M"}

_ORDER_KEY_TEMPLATE = "IF({0} IS NULL, NULL, struct(ts, seq))"
_AGGREGATE_TEMPLATES = {
    "count": "count({0})",
    "mean": "avg({0})",
    "min": "min({0})",
    "max": "max({0})",
    "sum": "sum({0})",
    "var": "var_samp({0})",
    "std": "stddev_samp({0})",
    "open": f"min_by({{0}}, {_ORDER_KEY_TEMPLATE})",
    "high": "max({0})",
    "low": "min({0})",
    "close": f"max_by({{0}}, {_ORDER_KEY_TEMPLATE})",
}
STATISTICS = (*_AGGREGATE_TEMPLATES, "median", "prod")


def compute_bucket_statistics(
    readings: DataFrame,
    rule: BucketRule,
    statistics: Mapping[str, Sequence[str]],
    table_stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute ``n_rows`` and a ``<measure>_<statistic>`` column per requested statistic for each non-empty bucket."""
    requested = [
        (measure, statistic)
        for measure, names in statistics.items()
        for statistic in names
    ]
    unknown = sorted({statistic for _, statistic in requested} - set(STATISTICS))
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {', '.join(STATISTICS)}"
        )
    divides_day = rule.unit == "second" and DAY_SECONDS % rule.size == 0
    aggregated = aggregate_with_medians(
        with_buckets(project(readings, list(statistics)), rule),
        ["meter_id", "bucket"],
        [
            expr("count(*) AS n_rows"),
            *(
                _build_aggregate(measure, name)
                for measure, name in requested
                if name != "median"
            ),
        ],
        {
            f"{measure}_median": measure
            for measure, name in requested
            if name == "median"
        },
        table_stats.most_per_day if divides_day else math.inf,
    )
    return aggregated.selectExpr(
        "meter_id",
        "bucket",
        "n_rows",
        *(f"{measure}_{name}" for measure, name in requested),
    )


def resample(
    readings: DataFrame,
    rule: str,
    statistics: Mapping[str, Sequence[str]],
    table_stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute statistics for every bucket from each meter's first to its last. Empty buckets get counts of 0."""
    bucket_rule = BucketRule.parse(rule)
    count_columns = [
        "n_rows",
        *(
            f"{measure}_count"
            for measure, names in statistics.items()
            if "count" in names
        ),
    ]
    return fill_buckets(
        compute_bucket_statistics(readings, bucket_rule, statistics, table_stats),
        bucket_rule,
    ).fillna(0, count_columns)


def downsample_to_means(
    readings: DataFrame, rule: str = "5min", measures: Sequence[str] | None = None
) -> DataFrame:
    """Downsample readings to bucket means, keeping the original measure column names."""
    measures = resolve_measure_columns(readings, measures)
    return resample(readings, rule, dict.fromkeys(measures, ["mean"])).toDF(
        "meter_id", "bucket", "n_rows", *measures
    )


def compute_bucket_means(readings: DataFrame, rule: str, measure: str) -> DataFrame:
    """Compute the ``mean`` of one measure for each bucket that has a non-null value."""
    values = project(readings, [measure]).filter(f"{measure} IS NOT NULL")
    return (
        with_buckets(values, BucketRule.parse(rule))
        .groupBy("meter_id", "bucket")
        .agg(*exprs(f"avg({measure}) AS mean"))
    )


def power_band(
    readings: DataFrame, rule: str = "5min", measures: Sequence[str] = POWER_COLUMNS
) -> DataFrame:
    """Compute the minimum, mean and maximum power per bucket."""
    return resample(readings, rule, dict.fromkeys(measures, BAND_STATISTICS)).drop(
        "n_rows"
    )


def compute_stacked_layers(
    readings: DataFrame, rule: str = "5min", layers: Sequence[str] = ("p3", "p1", "p2")
) -> DataFrame:
    """Compute the lower and upper bound of each layer of a stacked area chart. A null mean adds zero height."""
    row_exprs, lower_expr = [], "0D"
    for layer, measure in enumerate(layers, start=1):
        upper_expr = f"{lower_expr} + coalesce({measure}, 0)"
        row_exprs.append(
            f"{layer}, {literal(measure)}, {measure}, {lower_expr}, {upper_expr}"
        )
        lower_expr = upper_expr
    stack_expr = f"stack({len(row_exprs)}, {comma_join(row_exprs)}) AS (layer, measure, mean_w, lower_w, upper_w)"
    return downsample_to_means(readings, rule, layers).selectExpr(
        "meter_id", "bucket", stack_expr
    )


def day_matrix(
    readings: DataFrame,
    slot_seconds: int = 120,
    measures: Sequence[str] = POWER_COLUMNS,
) -> DataFrame:
    """Compute mean power and its log10 per ``day`` and time-of-day ``slot`` for heat maps, including empty slots."""
    if slot_seconds < 1 or DAY_SECONDS % slot_seconds:
        raise ValueError("Slots must divide a day")
    rule = BucketRule("second", slot_seconds)
    means = compute_bucket_statistics(readings, rule, dict.fromkeys(measures, ["mean"]))
    full_day_spans = spans(readings, "ts").selectExpr(
        "meter_id",
        f"{start_of_day('first')} AS first",
        f"{start_of_day('last')} + INTERVAL {DAY_SECONDS - slot_seconds} SECONDS AS last",
    )
    return join_onto_grid(build_bucket_grid(full_day_spans, rule), means).selectExpr(
        "meter_id",
        "CAST(bucket AS DATE) AS day",
        f"CAST({second_of_day('bucket')} DIV {slot_seconds} AS INT) AS slot",
        *(f"{measure}_mean" for measure in measures),
        *(f"log10({measure}_mean) AS {measure}_log" for measure in measures),
    )


def compute_calendar_rollup(readings: DataFrame, measure: str = "psys") -> DataFrame:
    """Compute the count, minimum, maximum, mean and median of a measure by hour, day, week and month.

    The readings are scanned once to build hourly value counts. Medians are computed from those counts; all other
    statistics are rolled up from hourly aggregates.
    """
    rules = {
        level: BucketRule.parse(rule_text)
        for level, rule_text in CALENDAR_LEVELS.items()
    }
    stack_args = comma_join(
        f"{literal(level)}, {rule.bucket('bucket')}" for level, rule in rules.items()
    )
    levels_expr = f"stack({len(rules)}, {stack_args}) AS (level, bucket)"
    keys = ["meter_id", "level", "bucket"]
    value_counts = materialize(
        readings.selectExpr(
            "meter_id",
            f"{finite_or_null(measure)} AS value",
            f"{bucket_start(3600)} AS bucket",
        )
        .groupBy("meter_id", "bucket", "value")
        .agg(*exprs("count(value) AS times"))
    )
    hourly_stats = value_counts.groupBy("meter_id", "bucket").agg(
        *exprs(
            "sum(times) AS n",
            "min(value) AS low",
            "max(value) AS high",
            "sum(value * times) AS total",
        )
    )
    rolled_up = (
        fill_buckets(hourly_stats, rules["hour"])
        .selectExpr("meter_id", "n", "low", "high", "total", levels_expr)
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(n) AS n",
                "min(low) AS low",
                "max(high) AS high",
                "sum(total) AS total",
            )
        )
    )
    medians = compute_weighted_medians(
        value_counts.filter("times > 0").selectExpr(
            "meter_id", "value", "times", levels_expr
        ),
        keys,
    )
    return rolled_up.join(medians.hint("merge"), keys, "left").selectExpr(
        *keys,
        "coalesce(n, 0) AS n_values",
        f"low AS {measure}_min",
        f"try_divide(total, n) AS {measure}_mean",
        f"median AS {measure}_median",
        f"high AS {measure}_max",
    )


def _build_aggregate(measure: str, statistic: str) -> Column:
    if statistic == "prod":
        return product(measure).alias(f"{measure}_prod")
    return expr(
        f"{_AGGREGATE_TEMPLATES[statistic].format(measure)} AS {measure}_{statistic}"
    )
