"""Dashboard queries: single time series requests, presets, and batch processing of a request log."""

from collections.abc import Sequence
from datetime import date
from math import gcd
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattfleet.functions.ranges import DayRange, day_range_sql
from wattfleet.functions.sql import array, exprs, comma_join, literal, pushdown_barrier
from wattfleet.functions.times import (
    DAY_EXPR,
    DAY_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
)
from wattfleet.operators.buckets import UNIT_SECONDS, BucketRule, fill_slots
from wattfleet.operators.resample import compute_bucket_statistics, downsample_to_means
from wattfleet.operators.selection import filter_by_days, filter_by_range
from wattfleet.readings import resolve_measure_columns, project
from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import attach, repartition_by_output_size
from wattfleet.workspace import materialize

DEFAULT_RULE = "2min"

_RULE_PATTERN = rf"^([0-9]{{1,4}})({'|'.join(UNIT_SECONDS)})\z"
_IN_RANGE_SQL = "kind = 'all' OR entry.day BETWEEN first_day AND last_day"
_METER_DAY_COLUMNS = ["meter_id", "day"]

# Memory footprint, in fields, of one bucket sum in an aggregation's two hash tables, including keys and pointers.
_FIELDS_PER_SUM = 32


class Preset(NamedTuple):
    measures: tuple[str, ...]
    rule: str = DEFAULT_RULE


PRESETS = {
    "power": Preset(("p1", "p2", "p3")),
    "energy": Preset(("kwhsys_bil",)),
    "frequency": Preset(("f",)),
    "voltages": Preset(("v1n", "v2n", "v3n")),
    "landing": Preset(("p1", "p2", "p3"), "1min"),
}


def query_time_series(
    readings: DataFrame,
    measure_list: str,
    range_text: str = "",
    rule: str = "",
    today: date | None = None,
) -> DataFrame:
    """Return each meter's bucket means of the comma-separated measures over a time range, including empty buckets."""
    filtered = filter_by_range(readings, range_text, today)
    return downsample_to_means(
        filtered, rule or DEFAULT_RULE, measure_list.split(",")
    ).drop("n_rows")


def query_preset_series(
    readings: DataFrame,
    presets: Sequence[str] = ("power",),
    range_text: str = "yesterday",
    today: date | None = None,
    rule: str = "",
) -> DataFrame:
    """Return the time series of the named ``PRESETS`` in long format.

    Each preset uses its own rule unless ``rule`` is given, which must divide a day evenly. The readings are
    pre-aggregated once, at the greatest common divisor of the bucket widths.
    """
    unknown = [name for name in presets if name not in PRESETS]
    if unknown or not presets:
        raise ValueError(f"Unknown presets {unknown}; choose from {', '.join(PRESETS)}")
    rules = {name: BucketRule.parse(rule or PRESETS[name].rule) for name in presets}
    if any(
        bucket_rule.unit != "second" or DAY_SECONDS % bucket_rule.size
        for bucket_rule in rules.values()
    ):
        raise ValueError(
            f"The rule of a preset must divide a day, which {rule!r} does not"
        )
    preset_measures = [
        (name, measure) for name in presets for measure in PRESETS[name].measures
    ]
    measures = list(dict.fromkeys(measure for _, measure in preset_measures))
    widths = {bucket_rule.size for bucket_rule in rules.values()}

    filtered = filter_by_range(readings, range_text, today)
    partial_sums = compute_bucket_statistics(
        filtered,
        BucketRule("second", gcd(*widths)),
        dict.fromkeys(measures, ["sum", "count"]),
    )
    means = (
        partial_sums.selectExpr("*", f"explode({literal(sorted(widths))}) AS width_s")
        .groupBy(
            *exprs(
                "meter_id",
                "width_s",
                f"floor({epoch_seconds('bucket')} / width_s) AS slot",
            )
        )
        .agg(
            *exprs(
                *(
                    f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
                    for name in measures
                )
            )
        )
    )
    stack_args = comma_join(
        f"{literal(name)}, {rules[name].size}, {literal(measure)}, {measure}"
        for name, measure in preset_measures
    )
    return (
        fill_slots(means, ["meter_id", "width_s"])
        .selectExpr(
            "*",
            f"stack({len(preset_measures)}, {stack_args}) AS (preset, _width_s, measure, mean_value)",
        )
        .filter("width_s = _width_s")
        .selectExpr(
            "meter_id",
            "preset",
            "measure",
            f"{from_epoch_seconds('slot * width_s')} AS bucket",
            "mean_value",
        )
    )


def resolve_ranges(requests: DataFrame) -> DataFrame:
    """Parse ``range_text`` and add ``kind`` (range, all or invalid), ``first_day`` and ``last_day``."""
    kind_expr = "CASE WHEN coalesce(range_text, '') = '' THEN 'all' WHEN _range IS NULL THEN 'invalid' ELSE 'range' END"
    return (
        requests.selectExpr(
            "*",
            f"{pushdown_barrier(day_range_sql('range_text', 'CAST(requested_at AS DATE)'))} AS _range",
        )
        .selectExpr("*", f"{kind_expr} AS kind", "_range.*")
        .drop("_range")
    )


def validate_requests(
    requests: DataFrame, available_measures: Sequence[str]
) -> DataFrame:
    """Add each request's date range, ``measures``, bucket ``width_s`` and rejection ``reason`` (null if valid)."""
    rule_expr = f"coalesce(nullif(resample_rule, ''), '{DEFAULT_RULE}')"
    unit_map_args = comma_join(
        f"'{unit}', {seconds}L" for unit, seconds in UNIT_SECONDS.items()
    )
    lowercase_expr = (
        f"translate(measure_list, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    count_expr, unit_expr = (
        f"regexp_extract({rule_expr}, r'{_RULE_PATTERN}', {group})" for group in (1, 2)
    )
    return (
        resolve_ranges(requests)
        .selectExpr(
            "*",
            f"array_distinct(split({lowercase_expr}, ',')) AS measures",
            f"nullif(try_cast({count_expr} AS INT), 0) * try_element_at(map({unit_map_args}), {unit_expr}) AS width_s",
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN kind = 'invalid' THEN 'invalid_range'
                WHEN width_s IS NULL THEN 'invalid_rule'
                WHEN coalesce(measure_list, '') = '' THEN 'no_measure'
                WHEN size(array_except(measures, {literal(available_measures)})) > 0 THEN 'unknown_measure'
            END AS reason""",
        )
    )


def get_rejected_requests(
    requests: DataFrame, available_measures: Sequence[str]
) -> DataFrame:
    """Return the requests that fail validation, with their rejection ``reason``."""
    return (
        validate_requests(requests, available_measures)
        .filter("reason IS NOT NULL")
        .select(*requests.columns, "reason")
    )


def count_selected_readings(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each request's date range and the number of readings in it, summed from daily counts."""
    count_expr = f"aggregate(filter(_days, entry -> {_IN_RANGE_SQL}), 0L, (total, entry) -> total + entry.n_rows)"
    return _with_available_days(resolve_ranges(requests), readings).selectExpr(
        "request_id",
        "kind",
        "first_day",
        "last_day",
        f"IF(kind = 'invalid', NULL, nvl({count_expr}, 0)) AS n_readings",
    )


def answer_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute ``mean_value`` per valid request, measure and bucket. Buckets are aligned to the first selected day.

    Raw readings are never joined to requests. Each requested meter-day is pre-aggregated once into cells whose width
    divides all its requested bucket widths. The cells are rolled up once per distinct bucket grid, and only those
    sums are joined to the requests that share the grid. Daily row counts give an upper bound on the number of sums,
    which determines the partition count.
    """
    request_measures = materialize(
        _with_available_days(
            validate_requests(requests, resolve_measure_columns(readings)).filter(
                "reason IS NULL"
            ),
            readings,
        )
        .selectExpr(
            "*",
            pushdown_barrier(f"filter(_days, entry -> {_IN_RANGE_SQL})") + " AS days",
        )
        .filter("size(days) > 0")
        .selectExpr(
            "request_id",
            "meter_id",
            "days",
            "explode(measures) AS measure",
            "width_s",
            f"pmod({DAY_SECONDS}L * unix_date(array_min(days.day)), width_s) AS shift_s",
        )
    )
    request_days = request_measures.selectExpr("*", "inline(days)").drop("days")
    max_sums_expr = f"nvl(sum(least(n_rows, {DAY_SECONDS} DIV width_s + 2)), 0)"
    measures, *day_bounds, max_sums = request_days.selectExpr(
        "sort_array(collect_set(measure))", "min(day)", "max(day)", max_sums_expr
    ).first()
    if measures:
        readings = filter_by_days(readings, DayRange(*day_bounds))
    else:
        readings, measures = (
            readings.filter("false"),
            resolve_measure_columns(readings)[:1],
        )

    grid_keys = [*_METER_DAY_COLUMNS, "measure", "width_s", "shift_s"]
    bucket_keys = ["request_id", "measure", "_start"]
    grids = request_days.selectExpr(
        *grid_keys, f"int(array_position({literal(measures)}, measure)) - 1 AS _place"
    ).distinct()
    n_fields = _FIELDS_PER_SUM * max_sums
    grid_sums = (
        attach(
            _cells(readings, request_days, measures, n_fields),
            grids,
            _METER_DAY_COLUMNS,
        )
        .selectExpr(*grid_keys, "_second", "inline(array(_sums[_place]))")
        .filter("n > 0")
        .groupBy(
            *exprs(*grid_keys, "_second - pmod(_second - shift_s, width_s) AS _start")
        )
        .agg(*exprs("sum(total) AS total", "sum(n) AS n"))
    )
    request_sums = repartition_by_output_size(grid_sums, n_fields, *grid_keys).join(
        request_days.hint("merge"), grid_keys
    )
    return (
        repartition_by_output_size(request_sums, n_fields, *bucket_keys)
        .groupBy(*bucket_keys)
        .agg(*exprs("sum(total) / sum(n) AS mean_value"))
        .selectExpr(
            "request_id",
            "measure",
            f"{from_epoch_seconds('_start')} AS bucket",
            "mean_value",
        )
    )


def _with_available_days(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``_days``, an array of row counts for the days on which the meter has readings (at most 366 per year)."""
    daily_counts = (
        readings.groupBy(*exprs("meter_id", f"{DAY_EXPR} AS day"))
        .agg(*exprs("count(*) AS n_rows"))
        .groupBy("meter_id")
        .agg(*exprs("collect_list(struct(day, n_rows)) AS _days"))
    )
    return attach(requests, daily_counts, ["meter_id"], "left")


def _cells(
    readings: DataFrame,
    request_days: DataFrame,
    measures: Sequence[str],
    n_sum_fields: int,
) -> DataFrame:
    """Pre-aggregate the requested meter-days into cells, with each measure's ``total`` and ``n`` in ``_sums``.

    The result is partitioned by meter-day, with enough partitions to also hold ``n_sum_fields`` downstream fields.
    """
    divisors = literal(
        seconds for seconds in range(1, DAY_SECONDS + 1) if DAY_SECONDS % seconds == 0
    )
    cell_width_expr = f"array_max(filter({divisors}, cell -> forall(collect_set(width_s), width -> width % cell = 0)))"
    meter_days = materialize(
        request_days.groupBy(*_METER_DAY_COLUMNS).agg(
            *exprs(f"{cell_width_expr} AS _cell_s", "max(n_rows) AS _n_rows")
        )
    )
    max_cells_expr = f"nvl(sum(least(_n_rows, {DAY_SECONDS} DIV _cell_s)), 0)"
    max_cells, max_daily_rows = meter_days.selectExpr(
        max_cells_expr, "nvl(max(_n_rows), 0)"
    ).first()
    n_fields = n_sum_fields + max_cells * (_FIELDS_PER_SUM + 4 * len(measures))

    def aggregate_cells(df: DataFrame) -> DataFrame:
        sums_expr = array(
            f"struct(sum({name}) AS total, count({name}) AS n)" for name in measures
        )
        return df.groupBy(
            *exprs(*_METER_DAY_COLUMNS, "_at - pmod(_at, _cell_s) AS _second")
        ).agg(*exprs(f"{sums_expr} AS _sums"))

    projected = project(readings, measures).selectExpr(
        "*", f"{DAY_EXPR} AS day", f"{epoch_seconds('ts')} AS _at"
    )
    requested_readings = attach(projected, meter_days, _METER_DAY_COLUMNS)
    if max_daily_rows > MAX_GROUP_ROWS.of(readings.sparkSession):
        return repartition_by_output_size(
            aggregate_cells(requested_readings), n_fields, *_METER_DAY_COLUMNS
        )
    return aggregate_cells(
        repartition_by_output_size(requested_readings, n_fields, *_METER_DAY_COLUMNS)
    )
