"""Energy usage derived from the meters' cumulative Wh counters.

The reports compute a period's usage as the counter's maximum minus its minimum. This misses usage between the
readings of adjacent periods and is wrong across a counter reset; ``compute_reset_aware_usage`` handles both cases.
Functions that take ``days`` expect the output of ``summarize_days`` for the counters they use.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs, literal
from wattfleet.functions.times import (
    DAY_EXPR,
    DAY_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from wattfleet.operators.buckets import fill_days
from wattfleet.operators.quality import IS_COMPLETE_SQL
from wattfleet.readings import project
from wattfleet.scaling.quantiles import sorted_quantile_expr
from wattfleet.scaling.series import PartitionedSeries

SYSTEM_COUNTER = "kwhsys_imp"
BALANCE_COUNTER = "kwhsys_bil"
PHASE_COUNTERS = {"kwh1_imp": "l1_kwh", "kwh2_imp": "l2_kwh", "kwh3_imp": "l3_kwh"}
TARIFF_COUNTERS = {
    SYSTEM_COUNTER: "imp_kwh",
    "kwhsys_t1_imp": "t1_kwh",
    "kwhsys_t2_imp": "t2_kwh",
    "kwhsys_exp": "exp_kwh",
}
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
PROFILE_PERCENTS = (1, 5, 20, 50, 80, 95, 99)

_PHASE_TOTAL_SQL = " + ".join(PHASE_COUNTERS.values()) + " AS all_kwh"


def daily_usage_sql(counter: str, mask: bool = True) -> str:
    """Return SQL for a daily summary row's usage in kWh. With ``mask``, incomplete days yield null."""
    usage_expr = f"({counter}_max - {counter}_min) / 1000"
    return f"IF({IS_COMPLETE_SQL}, {usage_expr}, NULL)" if mask else usage_expr


def use_per_day(days: DataFrame, mask: bool = True) -> DataFrame:
    """Compute energy usage per phase for every day in each meter's date range."""
    usage_exprs = [
        f"{daily_usage_sql(counter, mask)} AS {name}"
        for counter, name in PHASE_COUNTERS.items()
    ]
    return fill_days(
        days.selectExpr(
            "meter_id", "day", f"{IS_COMPLETE_SQL} AS complete", *usage_exprs
        )
    ).selectExpr(
        "meter_id",
        "day",
        "coalesce(complete, false) AS complete",
        *PHASE_COUNTERS.values(),
        _PHASE_TOTAL_SQL,
    )


def use_per_week(days: DataFrame) -> DataFrame:
    """Compute energy usage per phase for every week (Tuesday through Monday) in each meter's date range."""
    return (
        fill_days(days)
        .groupBy(*exprs("meter_id", "next_day(day - 1, 'MON') AS week_end"))
        .agg(*exprs(*_period_usage_exprs(PHASE_COUNTERS)))
        .selectExpr("*", _PHASE_TOTAL_SQL)
    )


def build_monthly_statement(days: DataFrame) -> DataFrame:
    """Compute imported energy (total and per tariff) and exported energy for each month with readings."""
    return (
        days.groupBy(*exprs("meter_id", "trunc(day, 'MONTH') AS month_start"))
        .agg(*exprs("count(*) AS n_days", *_period_usage_exprs(TARIFF_COUNTERS)))
        .selectExpr("*", "try_divide(t2_kwh, t1_kwh + t2_kwh) AS t2_share")
    )


def weekday_profile(
    days: DataFrame, percents: Sequence[int] = PROFILE_PERCENTS
) -> DataFrame:
    """Compute the mean and quantiles of usage on complete days, by day of the week (0 is Monday)."""
    return _collect_usage_by_weekday(days).selectExpr(
        "meter_id",
        "weekday",
        f"{literal(WEEKDAY_NAMES)}[weekday] AS weekday_name",
        "n_days",
        "mean_kwh",
        *(
            f"{sorted_quantile_expr('uses', percent / 100)} AS q{percent:02d}"
            for percent in percents
        ),
    )


def weekday_box(days: DataFrame, reach: float = 1.5) -> DataFrame:
    """Compute box plot statistics of usage on complete days, by day of the week.

    The whiskers extend to the most extreme values within ``reach`` times the interquartile range (IQR) of the box,
    and never end inside the box.
    """
    quartile_exprs = [
        f"{sorted_quantile_expr('uses', percent / 100)} AS q{percent}"
        for percent in (25, 50, 75)
    ]
    max_whisker_length = f"{reach}D * (q75 - q25)"
    return (
        _collect_usage_by_weekday(days)
        .selectExpr("meter_id", "weekday", "n_days", "uses", *quartile_exprs)
        .selectExpr(
            "*",
            f"least(q25, array_min(filter(uses, kwh -> kwh >= q25 - {max_whisker_length}))) AS whisker_low",
            f"greatest(q75, array_max(filter(uses, kwh -> kwh <= q75 + {max_whisker_length}))) AS whisker_high",
        )
        .selectExpr(
            "*",
            "filter(uses, kwh -> kwh < whisker_low OR kwh > whisker_high) AS outliers",
        )
        .drop("uses")
    )


def compute_reset_aware_usage(
    readings: DataFrame, counter: str = SYSTEM_COUNTER
) -> DataFrame:
    """Compute daily usage as the sum of counter increments, so that it is additive over longer periods.

    A reading of 0 is a dropout and is ignored. A decrease is treated as a reset, with the new value as the increment.
    """
    counter_series = PartitionedSeries.split(
        project(readings, [counter]).filter(f"{counter} > 0")
    )
    return (
        counter_series.look_back(
            1, lambda window: [f"{counter} - lag({counter}) OVER ({window}) AS _rise"]
        )
        .groupBy(*exprs("meter_id", f"{DAY_EXPR} AS day"))
        .agg(
            *exprs(
                f"coalesce(sum(IF(_rise < 0, {counter}, _rise)), 0) / 1000 AS used_kwh",
                f"(max({counter}) - min({counter})) / 1000 AS range_kwh",
                "count_if(_rise < 0) AS n_resets",
            )
        )
    )


def compute_interval_profile(
    readings: DataFrame,
    counter: str = SYSTEM_COUNTER,
    bucket_s: int = 900,
    max_measured_s: int = 900,
) -> DataFrame:
    """Compute ``used_kwh`` for every time bucket between a meter's first and last counter value.

    Each increment is prorated over the interval between its two readings, regardless of length. ``covered_s`` counts
    the bucket's seconds that fall between readings, and ``estimated_s`` those in intervals that exceed
    ``max_measured_s`` or contain a reset. Zero values are ignored, and only the first value per second is kept.
    """
    if bucket_s < 1 or DAY_SECONDS % bucket_s:
        raise ValueError("Buckets must divide a day")
    counter_df = (
        project(readings, [counter])
        .filter(f"{counter} > 0")
        .selectExpr("*", f"{epoch_seconds('ts')} AS _to")
    )
    intervals_df = PartitionedSeries.one_per_second(counter_df).look_back(
        1,
        lambda window: [
            f"lag(_to) OVER ({window}) AS _from",
            f"{counter} - lag({counter}) OVER ({window}) AS _rise",
        ],
    )
    # Explode into days first, then into buckets, so that a multi-year interval does not create a huge array.
    day_starts = f"sequence(_from - pmod(_from, {bucket_s}), _to - 1, {DAY_SECONDS})"
    bucket_starts = (
        f"sequence(_page, least(_page + {DAY_SECONDS}, _to) - 1, {bucket_s})"
    )
    return (
        intervals_df.filter("_from IS NOT NULL")
        .selectExpr("*", f"explode({day_starts}) AS _page")
        .selectExpr("*", f"explode({bucket_starts}) AS _start")
        .selectExpr(
            "*",
            f"least(_start + {bucket_s}, _to) - greatest(_start, _from) AS _seconds",
        )
        .groupBy(*exprs("meter_id", f"{from_epoch_seconds('_start')} AS bucket"))
        .agg(
            *exprs(
                "sum(_seconds) AS covered_s",
                f"sum(IF(_rise < 0 OR _to - _from > {max_measured_s}, _seconds, 0)) AS estimated_s",
                f"sum(IF(_rise < 0, {counter}, _rise) * (_seconds / (_to - _from))) / 1000 AS used_kwh",
            )
        )
    )


def reconcile_power_with_counter(
    readings: DataFrame,
    max_gap_s: int = 900,
    abs_tolerance_wh: float = 10,
    rel_tolerance: float = 0.2,
) -> DataFrame:
    """Compare each day's logged power, integrated by the trapezoidal rule, with the change in the balance counter.

    Only consecutive readings at most ``max_gap_s`` apart are included. A day is flagged ``suspect`` if the two totals
    differ by more than the absolute and relative tolerances combined.
    """
    valid_df = project(readings, ["psys", BALANCE_COUNTER]).filter(
        f"psys IS NOT NULL AND {BALANCE_COUNTER} IS NOT NULL"
    )
    intervals_df = PartitionedSeries.split(valid_df).look_back(
        1,
        lambda window: [
            f"{seconds_between(f'lag(ts) OVER ({window})', 'ts')} AS _seconds",
            f"(psys + lag(psys) OVER ({window})) / 2 AS _watts",
            f"{BALANCE_COUNTER} - lag({BALANCE_COUNTER}) OVER ({window}) AS _rise",
        ],
    )
    sum_exprs = (
        "sum(_seconds) AS covered_s",
        "sum(_watts * _seconds) / 3600 AS power_wh",
        "sum(_rise) AS counter_wh",
    )
    return (
        intervals_df.filter(f"_seconds BETWEEN 1 AND {max_gap_s}")
        .groupBy(*exprs("meter_id", f"{DAY_EXPR} AS day"))
        .agg(*exprs(*sum_exprs))
        .selectExpr(
            "*",
            f"abs(power_wh - counter_wh) > {abs_tolerance_wh}D + {rel_tolerance}D * abs(power_wh) AS suspect",
        )
    )


def _period_usage_exprs(counters: Mapping[str, str]) -> list[str]:
    return [
        f"(max({counter}_max) - min({counter}_min)) / 1000 AS {name}"
        for counter, name in counters.items()
    ]


def _collect_usage_by_weekday(days: DataFrame) -> DataFrame:
    """Collect daily usage into a sorted ``uses`` array per meter and weekday.

    Each array holds at most 53 values per year, regardless of the sampling rate.
    """
    return (
        fill_days(
            days.selectExpr(
                "meter_id", "day", f"{daily_usage_sql(SYSTEM_COUNTER)} AS kwh"
            )
        )
        .groupBy(*exprs("meter_id", "weekday(day) AS weekday"))
        .agg(
            *exprs(
                "count(kwh) AS n_days",
                "avg(kwh) AS mean_kwh",
                "sort_array(collect_list(kwh)) AS uses",
            )
        )
    )
