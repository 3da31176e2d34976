"""Helpers for reshaping readings between wide (one column per measure), long (one row per value) and array formats.

Every reading and capture has a ``meter_id``, a wall-clock timestamp ``ts``, and a sequence number ``seq`` that breaks
ties within the same second.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import Measure, column_names
from wattfleet.functions.sql import array, comma_join, literal
from wattfleet.functions.values import finite_columns, is_finite

READING_KEY_COLUMNS = ["seq", "meter_id", "ts"]
PHASE_POWER_COLUMNS = ("p1", "p2", "p3")
POWER_COLUMNS = (*PHASE_POWER_COLUMNS, "psys")
N_VALUES_EXPR = "size(array_compact(values)) AS n_values"


def resolve_measure_columns(
    readings: DataFrame, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the ``requested`` measure columns of ``readings``, matched case-insensitively, or all by default."""
    available = [
        name for name, dtype in readings.dtypes if dtype in ("double", "float")
    ]
    if requested is None:
        return available
    unknown = [name for name in requested if name.lower() not in available]
    if unknown:
        raise ValueError(f"Unknown measures: {', '.join(map(repr, unknown))}")
    return list(dict.fromkeys(name.lower() for name in requested))


def as_measure_list(measure: str | Sequence[str]) -> list[str]:
    return [measure] if isinstance(measure, str) else list(measure)


def add_missing_measures(readings: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Add a null column for each of ``measures`` that is missing from ``readings``."""
    existing = set(readings.columns)
    missing = [
        name for name in dict.fromkeys(column_names(measures)) if name not in existing
    ]
    return (
        readings.selectExpr(
            "*", *(f"CAST(NULL AS DOUBLE) AS {name}" for name in missing)
        )
        if missing
        else readings
    )


def project(
    readings: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = READING_KEY_COLUMNS,
) -> DataFrame:
    """Select the ``keep`` columns and the measure ``columns``, replacing NaN and infinite measures with null."""
    return readings.selectExpr(*keep, *finite_columns(columns))


def posexplode_measures(
    readings: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode ``columns`` into one row per finite ``value``, with the column's index in ``place``."""
    explode_expr = (
        f"posexplode(CAST({array(columns)} AS ARRAY<DOUBLE>)) AS (place, value)"
    )
    return readings.selectExpr(*keep, explode_expr).filter(is_finite("value"))


def unpivot_measures(
    readings: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = READING_KEY_COLUMNS,
) -> DataFrame:
    """Unpivot ``columns`` into ``measure`` and ``value`` rows, dropping null and non-finite values."""
    measure_expr = f"CAST({literal(columns)} AS ARRAY<STRING>)[place] AS measure"
    return posexplode_measures(readings, columns, keep).selectExpr(
        *keep, measure_expr, "value"
    )


def apply_per_measure(
    df: DataFrame,
    columns: Mapping[str, str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an operator to several measures in one plan, adding a ``measure`` column after ``meter_id`` in the result.

    Each measure's column becomes the ``value`` of a separate series. Rows with null values are retained.
    """
    stack_args = comma_join(
        f"{literal(f'{measure}:')} || meter_id, {column}"
        for measure, column in columns.items()
    )
    stacked_df = df.selectExpr(
        "seq", "ts", f"stack({len(columns)}, {stack_args}) AS (id, value)"
    )
    return operator(
        stacked_df.selectExpr("seq", "id AS meter_id", "ts", "value")
    ).selectExpr(
        "substr(meter_id, instr(meter_id, ':') + 1) AS meter_id",
        "substring_index(meter_id, ':', 1) AS measure",
        "* EXCEPT (meter_id)",
    )


def catalog_lookup_exprs(measures: Sequence[Measure], *fields: str) -> list[str]:
    """Build SQL to look up catalog ``fields`` by ``place``. Indexing an array literal is cheaper than a join."""
    entries = [entry._replace(phases=",".join(entry.phases)) for entry in measures]
    lookup_exprs = []
    for field in fields:
        sql_type = "BIGINT" if field == "api_no" else "STRING"
        array_literal = literal([getattr(entry, field) for entry in entries])
        lookup_exprs.append(
            f"CAST({array_literal} AS ARRAY<{sql_type}>)[place] AS {field}"
        )
    return lookup_exprs


def value_column_exprs(measures: Sequence[Measure]) -> list[str]:
    """Build SQL expressions that expand the ``values`` array into one column per measure."""
    return [
        f"values[{index}] AS {entry.measure}" for index, entry in enumerate(measures)
    ]
