"""Queries that export stored readings to text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Measure
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    LONG_FORMAT_CTE,
    each,
    format_number_sql,
)
from wattfleet.readings import catalog_lookup_exprs
from wattfleet.scaling.skew import spread
from wattfleet.sources import tables
from wattfleet.sources.exports import (
    LogStyle,
    format_log_lines,
    format_report_entries,
    write_report_files,
    write_text_files,
)
from wattfleet.workspace import materialize, new_temp_path


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four measures as CSV-style logs compatible with the log reader, and return the lines."""
    measures = tables.catalog(spark, data_dir).for_columns(
        ["v1n", "psys", "kwhsys_imp", "kwhsys_exp"]
    )
    return _export(tables.readings(spark, data_dir), measures, LogStyle.named("csv"))


EXPORT_LOG_CSV_SQL = f"""
WITH {CLEAN_CTE}
SELECT seq, meter_id, concat_ws(
    ';', strftime(ts, '%d/%m/%Y;%H:%M:%S'), {each(format_number_sql("#"), ["v1n", "psys", "kwhsys_imp", "kwhsys_exp"])}) AS line
FROM clean"""


def export_log_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored measures as space-separated logs with a header of measure codes, and return the lines."""
    readings = tables.readings(spark, data_dir)
    return _export(
        readings,
        tables.catalog(spark, data_dir).held_by(readings).measures,
        LogStyle.named("plain"),
    )


EXPORT_LOG_PLAIN_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, strftime(ts, '%Y-%m-%dT%H:%M:%S ') || string_agg({format_number_sql("value")}, ' ' ORDER BY api_no) AS line
FROM cells JOIN measure_catalog USING (measure) GROUP BY seq, meter_id, ts"""


def export_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write power, power factor and energy balance as a human-readable report, and return the entries."""
    measures = tables.catalog(spark, data_dir).for_columns(
        ["psys", "pfsys", "kwhsys_bil"]
    )
    entries = format_report_entries(tables.readings(spark, data_dir), measures)
    write_report_files(entries, new_temp_path(spark, "report"))
    return entries.selectExpr("*", "posexplode(entries) AS (place, entry)").selectExpr(
        "seq", "meter_id", "ts", *catalog_lookup_exprs(measures, "measure"), "entry"
    )


EXPORT_READING_REPORT_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, ts, measure, code || ' (' || descr || ')' || IF(value IS NULL,
    ' - unit: ' || coalesce(unit, 'None'), ':' || chr(10) || concat_ws(' ', {format_number_sql("value")}, unit)) AS entry
FROM cells JOIN measure_catalog USING (measure) WHERE measure IN ('psys', 'pfsys', 'kwhsys_bil')"""


def _export(
    readings: DataFrame, measures: Sequence[Measure], style: LogStyle
) -> DataFrame:
    lines = materialize(format_log_lines(spread(readings, "seq"), measures, style))
    write_text_files(
        lines,
        new_temp_path(readings.sparkSession, "logs"),
        style.suffix,
        style.header(measures),
    )
    return lines.drop("ts")
