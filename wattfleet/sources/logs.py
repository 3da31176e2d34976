"""Parse semicolon-separated meter logs.

Every file has its own header, with any subset of the measures in any order. Spark's CSV reader maps columns by
position and would misalign them, so each file is split into lines and parsed against its own header. A single query
plan handles all layouts without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import Measure
from wattfleet.functions.sql import literal, pushdown_barrier
from wattfleet.functions.times import parse_day_first_date, parse_day_first_timestamp
from wattfleet.functions.values import number
from wattfleet.readings import N_VALUES_EXPR, value_column_exprs
from wattfleet.sources.downloads import BASENAME, IS_LOG

# Log lines have no sequence number, so generate one that preserves order within a file and sorts after captured
# readings. It only has to break ties between lines with the same meter and second; two such lines collide with a
# probability of 1 in 2^61.
_LINE_SEQ_EXPR = (
    "shiftleft(1L, 62) + shiftrightunsigned(xxhash64(file_path), 3) + line_no"
)


def parse_log_lines(files: DataFrame, measures: Sequence[Measure] = ()) -> DataFrame:
    """Parse log files into one row per non-empty line after the header.

    Each row has ``file_path``, ``landed_at``, ``line_no``, the raw ``line`` and a rejection ``reason``. When
    ``reason`` is null, the parsed reading is in ``seq``, ``meter_id``, ``ts``, ``values`` (one per measure) and
    ``n_values`` (the count of numeric values).
    """

    def header_index_expr(name_expr: str) -> str:
        return f"CAST(array_position(_header, {name_expr}) - 1 AS INT)"

    csv_codes_expr = (
        f"CAST({literal([measure.csv_code for measure in measures])} AS ARRAY<STRING>)"
    )
    logs = (
        files.filter(IS_LOG)
        .selectExpr("file_path", "landed_at", r"split(body, r'\r?\n') AS _lines")
        .selectExpr("*", "split(_lines[0], ';') AS _header")
        .selectExpr(
            "*",
            f"substring_index({BASENAME}, '_', 1) AS _named_serial",
            "size(_header) AS _width",
            f"{header_index_expr(literal('SN'))} AS _serial_at",
            f"{header_index_expr(literal('Date'))} AS _date_at",
            f"{header_index_expr(literal('Time'))} AS _time_at",
            f"transform({csv_codes_expr}, code -> {header_index_expr('code')}) AS _places",
        )
    )
    date_expr = "get(_fields, _date_at)"
    time_expr = "get(_fields, _time_at)"
    reason_expr = f"""CASE
        WHEN size(_fields) != _width THEN 'field_count'
        WHEN ts IS NULL THEN IF({parse_day_first_date(date_expr)} IS NULL, 'bad_date', 'bad_time')
    END"""
    return (
        logs.selectExpr("*", "posexplode_outer(_lines) AS (_index, line)")
        .filter("_index > 0 AND line != ''")
        .selectExpr(
            "*",
            "_index + 1L AS line_no",
            pushdown_barrier("split(line, ';')") + " AS _fields",
        )
        .selectExpr(
            "*",
            f"{pushdown_barrier(parse_day_first_timestamp(date_expr, time_expr))} AS ts",
        )
        .selectExpr(
            "file_path",
            "landed_at",
            "line_no",
            "line",
            f"{reason_expr} AS reason",
            f"{_LINE_SEQ_EXPR} AS seq",
            "coalesce(nullif(get(_fields, _serial_at), ''), _named_serial) AS meter_id",
            "ts",
            f"transform(_places, place -> IF(place < 0, NULL, {number('get(_fields, place)')})) AS values",
        )
        .selectExpr("*", N_VALUES_EXPR)
    )


def extract_valid_readings(
    lines: DataFrame, measures: Sequence[Measure], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert valid ``parse_log_lines`` rows to readings with one column per measure, after the ``keep`` columns."""
    return lines.filter("reason IS NULL").selectExpr(
        *keep, "seq", "meter_id", "ts", *value_column_exprs(measures)
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line"
    )


def read_logs(
    files: DataFrame, measures: Sequence[Measure], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid readings from a DataFrame of log files. Measures not in ``measures`` are not parsed."""
    return extract_valid_readings(parse_log_lines(files, measures), measures, keep)
