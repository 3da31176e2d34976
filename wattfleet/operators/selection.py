"""Measure selection, row filters and row-wise arithmetic. None of these transformations requires a shuffle."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import PHASES, Catalog, Measure, column_names
from wattfleet.functions.ranges import DayRange, parse_period, parse_time_range
from wattfleet.functions.sql import array, literal
from wattfleet.functions.times import in_clock_window, start_of_day
from wattfleet.functions.values import finite_or_null, finite_columns
from wattfleet.readings import (
    READING_KEY_COLUMNS,
    catalog_lookup_exprs,
    resolve_measure_columns,
    posexplode_measures,
    project,
    add_missing_measures,
)

KILO_UNITS = ("W", "VA", "var", "Wh", "VAh", "varh")


def pick_measures(
    readings: DataFrame, catalog: Catalog, names: Sequence[str | int] = ()
) -> DataFrame:
    """Select measures by number, symbolic code or CSV code, in the given order. Select all if ``names`` is empty."""
    measures = catalog.resolve(names)
    return project(
        add_missing_measures(readings, measures),
        list(dict.fromkeys(column_names(measures))),
    )


def unpivot_with_catalog(readings: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Unpivot the ``measures`` present in ``readings`` to one row per finite value, with catalog metadata."""
    available_measures = Catalog(measures).held_by(readings).measures
    return posexplode_measures(
        readings, column_names(available_measures), READING_KEY_COLUMNS
    ).selectExpr(
        *READING_KEY_COLUMNS,
        *catalog_lookup_exprs(available_measures, "measure", "api_no"),
        "value",
        *catalog_lookup_exprs(
            available_measures, "code", "descr", "unit", "phases", "measure_group"
        ),
    )


def filter_by_days(readings: DataFrame, days: DayRange | None) -> DataFrame:
    """Filter readings to ``days``, or keep all if it is None. Enables partition pruning on day-partitioned stores."""
    if days is None:
        return readings
    if "day" in readings.columns:
        readings = readings.filter(
            f"day BETWEEN {literal(days.first)} AND {literal(days.last)}"
        )
    return readings.filter(_day_range_sql(days))


def filter_by_range(
    readings: DataFrame, range_text: str | None, today: datetime.date | None = None
) -> DataFrame:
    """Filter to a range such as ``yesterday``, ``2024-02`` or ``2024-02-29 18:30,2024-03``, or keep all if empty."""
    time_range = parse_time_range(range_text, today)
    if time_range is None:
        return readings
    day_filtered = filter_by_days(
        readings, DayRange(time_range.first.date(), time_range.last.date())
    )
    return day_filtered.filter(
        f"ts >= {literal(time_range.first)} AND ts <= {literal(time_range.last)}"
    )


def filter_by_meters(readings: DataFrame, meter_ids: Sequence[str]) -> DataFrame:
    """Filter readings by exact meter ID, or keep all if ``meter_ids`` is empty."""
    return (
        readings.filter(readings["meter_id"].isin(*meter_ids))
        if meter_ids
        else readings
    )


def filter_by_periods(readings: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return the readings in each period (day, month or year), tagged with ``period_text``."""
    return _tag_by_conditions(
        readings,
        {period: _day_range_sql(parse_period(period)) for period in periods},
        "period_text",
    )


def filter_by_clock_windows(
    readings: DataFrame, windows: Mapping[str, tuple[datetime.time, datetime.time]]
) -> DataFrame:
    """Return the readings in each time-of-day window, tagged with ``window_name``. Windows may wrap past midnight."""
    return _tag_by_conditions(
        readings,
        {name: in_clock_window("ts", *bounds) for name, bounds in windows.items()},
        "window_name",
    )


def compute_apparent_energy(readings: DataFrame) -> DataFrame:
    """Compute imported apparent energy per phase as the sum of the inductive and capacitive counters."""
    sum_exprs = (
        f"{finite_or_null(f'kvah{phase}_l_imp')} + {finite_or_null(f'kvah{phase}_c_imp')} AS kvah{phase}_imp"
        for phase in PHASES
    )
    return readings.selectExpr(*READING_KEY_COLUMNS, *sum_exprs)


def compute_power_magnitudes(readings: DataFrame) -> DataFrame:
    """Return apparent power, active power, absolute reactive power and absolute power factor per phase."""
    columns = []
    for phase in PHASES:
        columns += finite_columns([f"s{phase}", f"p{phase}"])
        columns += [
            f"abs({finite_or_null(name)}) AS abs_{name}"
            for name in (f"q{phase}", f"pf{phase}")
        ]
    return readings.selectExpr(*READING_KEY_COLUMNS, *columns)


def convert_to_kilo_units(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all measures, with power and energy divided by 1000. Despite their names, ``kwh`` counters hold Wh."""
    measures_to_scale = {
        entry.measure for entry in catalog.measures if entry.unit in KILO_UNITS
    }
    columns = (
        f"{finite_or_null(name)}{' / 1000' if name in measures_to_scale else ''} AS {name}"
        for name in resolve_measure_columns(readings)
    )
    return readings.selectExpr(*READING_KEY_COLUMNS, *columns)


def cast_to_single_precision(
    readings: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Cast measures to 32-bit floats. This halves storage, but counter resolution drops to 2 Wh above 16.8 MWh."""
    cast_exprs = (f"CAST({name} AS FLOAT) AS {name}" for name in column_names(measures))
    return add_missing_measures(readings, measures).selectExpr(
        *READING_KEY_COLUMNS, *cast_exprs
    )


def _day_range_sql(days: DayRange) -> str:
    return f"(ts >= {start_of_day(literal(days.first))} AND ts < {start_of_day(f'date_add({literal(days.last)}, 1)')})"


def _tag_by_conditions(
    readings: DataFrame, conditions: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return one labelled row per reading and matching condition, using a single scan."""
    labels_expr = array(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return (
        readings.filter(" OR ".join(conditions.values()))
        .selectExpr(f"explode({labels_expr}) AS {label_column}", "*")
        .filter(f"{label_column} IS NOT NULL")
    )
