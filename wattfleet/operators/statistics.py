"""Descriptive statistics per meter and measure."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from wattfleet.catalog import Catalog, column_names
from wattfleet.functions.sql import array, exprs, comma_join, literal
from wattfleet.functions.values import is_finite
from wattfleet.readings import (
    catalog_lookup_exprs,
    resolve_measure_columns,
    posexplode_measures,
    project,
)
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.quantiles import (
    compute_quantiles_from_bounds,
    sorted_quantile_expr,
    approx_quantile_bounds_expr,
)
from wattfleet.scaling.skew import attach, can_broadcast
from wattfleet.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Grouping key of a series. A numeric surrogate key hashes several times faster than the meter ID string.
_SERIES = ["_owner", "place"]

# Keeps rows narrow enough for Spark's codegen, and gives every core a task even when the table has few files.
_MEASURES_PER_SCAN = 12


class _MeasureScan(NamedTuple):
    """A batch of measures read in one scan. ``first`` is the batch's offset in the full measure list."""

    first: int
    measures: Sequence[str]


def list_available_measures(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """List the measures that have values for each meter, with their identifiers, value count and time span."""
    available_measures = catalog.held_by(readings).measures
    lookup_exprs = catalog_lookup_exprs(
        available_measures, "measure", "api_no", "code", "csv_code"
    )
    return (
        posexplode_measures(
            readings, column_names(available_measures), keep=["meter_id", "ts"]
        )
        .groupBy("meter_id", "place")
        .agg(
            *exprs("count(*) AS n_values", "min(ts) AS first_ts", "max(ts) AS last_ts")
        )
        .selectExpr("meter_id", *lookup_exprs, "n_values", "first_ts", "last_ts")
    )


def describe(
    readings: DataFrame,
    measures: Sequence[str] | None = None,
    percentiles: Sequence[float] = QUARTILES,
    by_size: Collection[str] = (),
    census: TableStats = TableStats(),
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per meter and measure.

    Measures with no values are included. The 25th percentile is named ``q25``. Statistics for the measures in
    ``by_size`` are computed on absolute values.

    The readings are scanned twice, in batches of columns. The first pass builds a quantile sketch of each series to
    bound its percentiles. The second keeps only the few values within those bounds and aggregates the rest. If the
    table fits in one task, each series is sorted directly instead.
    """
    if not percentiles or not all(0 <= fraction <= 1 for fraction in percentiles):
        raise ValueError("Give at least one percentile, each between 0 and 1")
    measures = resolve_measure_columns(readings, measures)
    if not measures:
        raise ValueError("There is no measure to describe")
    fractions = {
        _percentile_column_name(fraction): fraction for fraction in percentiles
    }
    measure_exprs = (
        f"abs({name}) AS {name}" if name in by_size else name for name in measures
    )
    readings = readings.selectExpr("meter_id", *measure_exprs)
    offsets = range(0, len(measures), _MEASURES_PER_SCAN)
    scans = [
        _MeasureScan(offset, measures[offset : offset + _MEASURES_PER_SCAN])
        for offset in offsets
    ]
    n_rows = readings.count() if census.rows is None else census.rows
    if n_rows <= MAX_GROUP_ROWS.of(readings.sparkSession):
        return _union_all(
            _describe_by_sorting(readings, scan.measures, fractions) for scan in scans
        )
    bounds = _union_all(_brackets(readings, scan, fractions) for scan in scans)
    bounds = materialize(bounds.withColumn("_owner", monotonically_increasing_id()))
    return _describe_with_brackets(readings, scans, fractions, bounds)


def describe_as_json(
    readings: DataFrame, measure: str = "all", percentiles: Sequence[float] = QUARTILES
) -> DataFrame:
    """Run ``describe`` for one or all measures and serialize each row's statistics as JSON, omitting nulls."""
    columns_by_key = {
        "count": "n",
        "mean": "mean_value",
        "std": "std_value",
        "min": "min_value",
    }
    columns_by_key |= {
        f"{100 * fraction:g}%": _percentile_column_name(fraction)
        for fraction in percentiles
    } | {"max": "max_value"}
    struct_args = comma_join(
        f"'{key}', {column}" for key, column in columns_by_key.items()
    )
    return describe(
        readings, None if measure == "all" else [measure], percentiles
    ).selectExpr(
        "meter_id",
        "measure",
        "n",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true')) AS stats_json",
    )


def _describe_by_sorting(
    readings: DataFrame, measures: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    series_expr = array(
        f"struct({literal(name)}, avg({name}), stddev_samp({name}), sort_array(collect_list({name})))"
        for name in measures
    )
    min_expr = "get(_sorted, 0)"
    max_expr = "get(_sorted, size(_sorted) - 1)"
    return (
        project(readings, measures, keep=["meter_id"])
        .groupBy("meter_id")
        .agg(*exprs(f"{series_expr} AS _series"))
        .selectExpr(
            "meter_id", "inline(_series) AS (measure, _mean, _deviation, _sorted)"
        )
        .selectExpr(
            "meter_id",
            "measure",
            "bigint(size(_sorted)) AS n",
            # Guard against accumulated rounding error: a constant series must have an exact mean and zero stddev.
            f"least(greatest(_mean, {min_expr}), {max_expr}) AS mean_value",
            f"IF({min_expr} < {max_expr}, _deviation, 0 * _deviation) AS std_value",
            f"{min_expr} AS min_value",
            *(
                f"{sorted_quantile_expr('_sorted', fraction)} AS {name}"
                for name, fraction in fractions.items()
            ),
            f"{max_expr} AS max_value",
        )
    )


def _brackets(
    readings: DataFrame, scan: _MeasureScan, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``_brackets`` per meter: the index, quantile bounds and approximate median of each non-empty measure."""
    field_exprs = comma_join(
        f"found[{index}] AS {name}"
        for index, name in enumerate([*_edge_column_names(fractions), "_centre"])
    )
    sketches_expr = array(
        approx_quantile_bounds_expr(name, [*fractions.values(), 0.5])
        for name in scan.measures
    )
    indexed_expr = f"transform({sketches_expr}, (found, place) -> struct({scan.first} + place AS place, {field_exprs}))"
    bounds_expr = f"filter({indexed_expr}, one -> one._centre IS NOT NULL) AS _brackets"
    # Project first: inside the sketch aggregate, the missing-value check would be interpreted instead of compiled.
    values = project(readings, scan.measures, keep=["meter_id"])
    return values.groupBy("meter_id").agg(
        *exprs(f"{scan.first} AS _first", bounds_expr)
    )


def _describe_with_brackets(
    readings: DataFrame,
    scans: Sequence[_MeasureScan],
    fractions: Mapping[str, float],
    bounds: DataFrame,
) -> DataFrame:
    """Run the second pass of ``describe``, splitting the scans until their bounds can be broadcast or one remains."""
    bounds = bounds.filter(f"_first BETWEEN {scans[0].first} AND {scans[-1].first}")
    is_broadcastable = can_broadcast(bounds)
    if not is_broadcastable and len(scans) > 1:
        halves = scans[: len(scans) // 2], scans[len(scans) // 2 :]
        return _union_all(
            _describe_with_brackets(readings, half, fractions, bounds)
            for half in halves
        )

    def unpivot_with_bounds(scan: _MeasureScan) -> DataFrame:
        scan_bounds = bounds.filter(f"_first = {scan.first}")
        joined = (
            readings.join(broadcast(scan_bounds), "meter_id")
            if is_broadcastable
            else attach(readings, scan_bounds, ["meter_id"])
        )
        return (
            joined.selectExpr(
                "_owner",
                f"CAST({array(scan.measures)} AS ARRAY<DOUBLE>) AS _values",
                "_brackets",
            )
            .selectExpr("_owner", "_values", "inline(_brackets)")
            .selectExpr("*", f"_values[place % {_MEASURES_PER_SCAN}] AS value")
            .filter(is_finite("value"))
        )

    measure_lookup = literal(
        {"place": index, "measure": name}
        for offset, names in scans
        for index, name in enumerate(names, offset)
    )
    scan_measures_expr = f"inline(slice({measure_lookup}, _first - {scans[0].first} + 1, {_MEASURES_PER_SCAN}))"
    centre_expr = (
        "get(filter(_brackets, one -> one.place = place), 0)._centre AS _centre"
    )
    series = bounds.selectExpr("*", scan_measures_expr).selectExpr(
        *_SERIES, "meter_id", "measure", centre_expr
    )
    return _compute_summary_statistics(
        series, [unpivot_with_bounds(scan) for scan in scans], fractions
    )


def _compute_summary_statistics(
    series: DataFrame, value_dfs: Sequence[DataFrame], fractions: Mapping[str, float]
) -> DataFrame:
    # Centring on the approximate median avoids catastrophic cancellation and gives a constant series zero stddev.
    centred_expr = "(value - _centre)"
    stats = compute_quantiles_from_bounds(
        value_dfs,
        _SERIES,
        fractions,
        _edge_column_names(fractions),
        _total=centred_expr,
        _squares=f"{centred_expr} * {centred_expr}",
    )
    return series.join(stats.hint("merge"), _SERIES, "left").selectExpr(
        "meter_id",
        "measure",
        "nvl(n, 0) AS n",
        "_centre + _total / n AS mean_value",
        "sqrt(try_divide(greatest(_squares - _total / n * _total, 0), n - 1)) AS std_value",
        "low AS min_value",
        *fractions,
        "high AS max_value",
    )


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _edge_column_names(fractions: Mapping[str, float]) -> list[str]:
    return [f"_edge{index}" for index in range(2 * len(fractions))]


def _percentile_column_name(fraction: float) -> str:
    return f"q{100 * fraction:02g}".replace(".", "_")
