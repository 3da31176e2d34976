"""Deduplicate readings to one row per meter and second, handling repeated loads and re-downloaded corrections."""

from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs, struct
from wattfleet.functions.values import row_hashes, finite_or_null
from wattfleet.readings import resolve_measure_columns
from wattfleet.scaling.layout import get_task_key

DEDUP_KEY_COLUMNS = ("meter_id", "ts")


def deduplicate_readings(readings: DataFrame, **extra_aggs: str) -> DataFrame:
    """Keep the entire row with the lowest ``seq`` per meter and second, replacing NaN and infinities with null.

    ``extra_aggs`` adds named aggregates computed over all readings of that second. Partitioning applied by a
    ``PartitionLayout`` is preserved.
    """
    measures = resolve_measure_columns(readings)
    keys = [*DEDUP_KEY_COLUMNS, *get_task_key(readings)]
    other_columns = [
        column
        for column in readings.columns
        if column not in (*keys, *measures, *extra_aggs)
    ]
    agg_exprs = (f"{aggregate} AS {name}" for name, aggregate in extra_aggs.items())
    return (
        readings.selectExpr("*", f"{struct([*other_columns, *measures])} AS _row")
        .groupBy(*keys)
        .agg(*exprs("min_by(_row, seq) AS _row", *agg_exprs))
        .selectExpr(
            *keys,
            *(f"_row.{column}" for column in other_columns),
            *extra_aggs,
            *(f"{finite_or_null(f'_row.{name}')} AS {name}" for name in measures),
        )
    )


def deduplicate_with_conflict_check(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding ``n_copies`` and a ``conflicting`` flag for duplicates that differ in any measure."""
    hashed_df = readings.selectExpr(
        "*", f"{struct(row_hashes(resolve_measure_columns(readings)))} AS _print"
    )
    return deduplicate_readings(
        hashed_df, n_copies="count(*)", conflicting="min(_print) != max(_print)"
    ).drop("_print")


def get_latest_log_lines(lines: DataFrame) -> DataFrame:
    """Return the latest valid log line per meter and second, ordered by landing time, file path and line number."""
    return (
        lines.filter("reason IS NULL")
        .groupBy(*DEDUP_KEY_COLUMNS)
        .agg(
            *exprs(
                "max_by(struct(seq, reason, values), struct(landed_at, file_path, line_no)) AS _line"
            )
        )
        .selectExpr(*DEDUP_KEY_COLUMNS, "_line.*")
    )


def merge_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``stored``, keeping the stored value wherever the correction is null.

    Both inputs must have one row per meter and second. ``action`` records the outcome of the latest merge that
    affected a row: ``inserted`` or ``matched``, or null if none has. Pre-partitioned inputs must both come from the
    same ``PartitionLayout``, in which case their partitioning is preserved.
    """
    if "action" not in stored.columns:
        stored = stored.selectExpr("*", "CAST(NULL AS STRING) AS action")
    measures = resolve_measure_columns(corrections)
    join_keys = [*DEDUP_KEY_COLUMNS, *get_task_key(stored)]
    passthrough_columns = [
        column
        for column in stored.columns
        if column not in (*join_keys, "seq", "action", *measures)
    ]
    action_expr = "CASE WHEN new.seq IS NULL THEN old.action WHEN old.seq IS NULL THEN 'inserted' ELSE 'matched' END"
    return (
        stored.alias("old")
        .join(corrections.alias("new"), join_keys, "full")
        .selectExpr(
            *join_keys,
            "coalesce(old.seq, new.seq) AS seq",
            f"{action_expr} AS action",
            *passthrough_columns,
            *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in measures),
        )
    )
