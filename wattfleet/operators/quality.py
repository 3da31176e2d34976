"""Daily per-meter summaries and data quality checks.

The summary is a single aggregation over all readings. The daily, weekly and monthly reports are all derived from it.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs, struct
from wattfleet.functions.times import (
    DAY_SECONDS,
    bucket_start,
    in_clock_window,
    seconds_between,
)
from wattfleet.functions.values import (
    row_hashes,
    finite_or_null,
    finite_columns,
    is_finite,
)
from wattfleet.operators.buckets import fill_days
from wattfleet.readings import READING_KEY_COLUMNS, resolve_measure_columns, project
from wattfleet.scaling.series import PartitionedSeries
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

# Readings after this time do not count toward the day's ``has_late`` flag.
LATE_WINDOW_END = time(23, 55, 59)
IS_COMPLETE_SQL = "coalesce(has_early AND has_late, false)"


def summarize_days(
    readings: DataFrame, counters: Sequence[str] = (), minutes_from_midnight: int = 10
) -> DataFrame:
    """Aggregate readings to one row per meter and ``day`` with data.

    Each row contains ``n_rows``, ``first_ts``, ``last_ts``, flags for readings near the start (``has_early``) and
    end (``has_late``) of the day, and ``<counter>_min`` and ``<counter>_max``.
    """
    if not 5 <= minutes_from_midnight <= 59:
        raise ValueError("minutes_from_midnight must lie between 5 and 59")
    in_early_window = in_clock_window(
        "min(ts)", time(0), time(0, minutes_from_midnight)
    )
    in_late_window = in_clock_window(
        "ts", time(23, 60 - minutes_from_midnight), LATE_WINDOW_END
    )
    min_max_exprs = [
        f"{agg}({finite_or_null(counter)}) AS {counter}_{agg}"
        for counter in counters
        for agg in ("min", "max")
    ]
    return (
        readings.selectExpr(
            "meter_id", "ts", *counters, f"{bucket_start(DAY_SECONDS)} AS _midnight"
        )
        .groupBy("meter_id", "_midnight")
        .agg(
            *exprs(
                "CAST(_midnight AS DATE) AS day",
                "count(*) AS n_rows",
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                f"{in_early_window} AS has_early",
                f"bool_or({in_late_window}) AS has_late",
                *min_max_exprs,
            )
        )
        .drop("_midnight")
    )


def merge_summaries(days: DataFrame) -> DataFrame:
    """Merge partial summaries per meter and day. The result is equivalent to summarizing all their readings at once."""
    agg_by_column = {
        "first_ts": "min",
        "last_ts": "max",
        "has_early": "bool_or",
        "has_late": "bool_or",
    }
    agg_by_column |= {
        column: "sum" for column in days.columns if column.startswith("n_")
    }
    agg_by_column |= {
        column: column[-3:]
        for column in days.columns
        if column.endswith(("_min", "_max"))
    }
    return days.groupBy("meter_id", "day").agg(
        *exprs(*(f"{agg}({name}) AS {name}" for name, agg in agg_by_column.items()))
    )


def extent(days: DataFrame) -> DataFrame:
    """Return each meter's first and last timestamp and the number of days with data in that range."""
    return days.groupBy("meter_id").agg(
        *exprs(
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
            "min(day) AS first_day",
            "max(day) AS last_day",
            "datediff(max(day), min(day)) + 1L AS n_days",
            "count(*) AS n_days_with_data",
            "sum(n_rows) AS n_rows",
        )
    )


def check_days(
    days: DataFrame, min_rows: int = 16_000, max_rows: int = 17_000
) -> DataFrame:
    """Check the row count and completeness of every day in each meter's date range.

    The default thresholds assume a five-second polling interval.
    """
    status_expr = f"CASE WHEN n_rows > {max_rows} THEN 'too_many' WHEN n_rows < {min_rows} THEN 'too_few' ELSE 'ok' END"
    return (
        fill_days(days.select("meter_id", "day", "n_rows", "has_early", "has_late"))
        .fillna({"n_rows": 0, "has_early": False, "has_late": False})
        .selectExpr(
            "meter_id",
            "day",
            "n_rows",
            f"{status_expr} AS count_status",
            "has_early",
            "has_late",
            f"{IS_COMPLETE_SQL} AS complete",
        )
    )


def filter_row_count_outliers(checked_days: DataFrame) -> DataFrame:
    """Return the days from ``check_days`` that have too few or too many rows."""
    return checked_days.filter("count_status != 'ok'").select(
        "meter_id", "day", "n_rows", "count_status"
    )


def find_outages(
    readings: DataFrame, gap_factor: float = 3, counter: str = "kwhsys_imp"
) -> DataFrame:
    """Find gaps longer than ``gap_factor`` times a meter's median interval, with the energy used during each."""
    intervals_df = materialize(
        PartitionedSeries.one_per_second(project(readings, [counter]))
        .look_back(
            1,
            lambda window: [
                f"lag(ts) OVER ({window}) AS gap_start",
                f"({counter} - lag({counter}) OVER ({window})) / 1000 AS missed_kwh",
            ],
        )
        .selectExpr("meter_id", "gap_start", "ts AS gap_end", "missed_kwh")
        .selectExpr("*", f"{seconds_between('gap_start', 'gap_end')} AS gap_s")
    )
    # The exact median buffers one count per distinct interval. Intervals are whole seconds and sum to the meter's
    # time range, so even a century of data has fewer than 80,000 distinct values.
    median_intervals_df = intervals_df.groupBy("meter_id").agg(
        *exprs("median(gap_s) AS usual_s")
    )
    return (
        attach(intervals_df, median_intervals_df, ["meter_id"])
        .filter(f"gap_s > {gap_factor} * usual_s")
        .select("meter_id", "gap_start", "gap_end", "gap_s", "usual_s", "missed_kwh")
    )


def find_frozen_runs(
    readings: DataFrame, min_rows: int = 3, output_measure: str = "psys"
) -> DataFrame:
    """Find runs of readings in which no measure changes, which indicate a gateway serving a stale snapshot."""
    measures = resolve_measure_columns(readings)
    has_value = f"coalesce({' OR '.join(map(is_finite, measures))}, false) AS has_value"
    snapshot_expr = struct(
        [*row_hashes(measures), has_value, *finite_columns([output_measure])]
    )
    series = PartitionedSeries.one_per_second(
        readings.selectExpr(*READING_KEY_COLUMNS, f"{snapshot_expr} AS _snapshot")
    )
    runs = series.runs("_snapshot", keep=f"state.has_value AND n_rows >= {min_rows}")
    return runs.rows.selectExpr(
        "meter_id", "ts AS first_ts", "last_ts", "n_rows", f"state.{output_measure}"
    )
