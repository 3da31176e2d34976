"""Queries that select measures, filter readings by time and add simple derived columns."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from wattfleet.operators import selection
from wattfleet.plans.sql_parts import CLEAN_CTE, LONG_FORMAT_CTE, each
from wattfleet.readings import READING_KEY_COLUMNS, project
from wattfleet.sources import tables

# Reference date for relative ranges, fixed so that results are reproducible.
TODAY = date(2024, 3, 6)

CLOCK_WINDOWS = {
    "early": (time(0, 0), time(0, 10)),
    "late": (time(23, 50), time(23, 55, 59)),
    "night": (time(22, 0), time(6, 0)),
}


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw power series, one voltage and two counters by API number, symbolic code or CSV code."""
    measure_ids = ["16", "P2", "P3", "P∑", "V1", "+kWh∑", "kWh SYS_exp"]
    return selection.pick_measures(
        tables.readings(spark, data_dir), tables.catalog(spark, data_dir), measure_ids
    )


SELECT_MEASURES_SQL = f"WITH {CLEAN_CTE} SELECT seq, meter_id, ts, p1, p2, p3, psys, v1n, kwhsys_imp, kwhsys_exp FROM clean"


def select_measure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters of the ``total`` measure group in long format."""
    total_measures = tables.catalog(spark, data_dir).in_group("total")
    long_df = selection.unpivot_with_catalog(
        tables.readings(spark, data_dir), total_measures
    )
    return long_df.select(*READING_KEY_COLUMNS, "measure", "api_no", "value")


SELECT_MEASURE_GROUP_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, ts, measure, api_no, value FROM long JOIN measure_catalog USING (measure)
WHERE measure_group = 'total'"""


def filter_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of all measures that involve phase 2, in long format."""
    phase_measures = tables.catalog(spark, data_dir).on_phase("2")
    return selection.unpivot_with_catalog(
        tables.readings(spark, data_dir), phase_measures
    ).select(*READING_KEY_COLUMNS, "measure", "value")


FILTER_BY_PHASE_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, ts, measure, value FROM long JOIN measure_catalog USING (measure) WHERE '2' IN phases"""


def annotate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all readings to long format and enrich each value with its code, description, unit, phases and group."""
    measures = tables.catalog(spark, data_dir).measures
    return selection.unpivot_with_catalog(
        tables.readings(spark, data_dir), measures
    ).drop("api_no")


ANNOTATE_MEASURES_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT seq, meter_id, ts, measure, value, code, descr, unit, array_to_string(phases, ',') AS phases, measure_group
FROM long JOIN measure_catalog USING (measure)"""


def slice_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power readings for a day, a month and a year, each specified as a partial date string."""
    filtered_df = selection.filter_by_periods(
        tables.readings(spark, data_dir), ["2024-03-05", "2024-02", "2024"]
    )
    return project(
        filtered_df, ["p1", "p2", "p3"], keep=["period_text", *READING_KEY_COLUMNS]
    )


SLICE_PERIOD_SQL = f"""
WITH {CLEAN_CTE}
SELECT period_text, seq, meter_id, ts, p1, p2, p3
FROM (SELECT *, unnest(['2024-03-05', '2024-02', '2024']) AS period_text FROM clean)
WHERE starts_with(ts::TEXT, period_text)"""


def slice_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in a date range, including the entire end date."""
    filtered_df = selection.filter_by_range(
        tables.readings(spark, data_dir), "2024-02-29,2024-03-04"
    )
    return project(filtered_df, ["v1n", "psys", "kwhsys_imp"])


SLICE_RANGE_SQL = f"""
WITH {CLEAN_CTE}
SELECT seq, meter_id, ts, v1n, psys, kwhsys_imp FROM clean WHERE ts::DATE BETWEEN '2024-02-29' AND '2024-03-04'"""


def slice_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for ``last_week``, which runs from seven days before ``TODAY`` through ``TODAY``."""
    filtered_df = selection.filter_by_range(
        tables.readings(spark, data_dir), "last_week", TODAY
    )
    return project(filtered_df, ["v1n", "psys", "kwhsys_imp"])


SLICE_RELATIVE_SQL = f"""
WITH {CLEAN_CTE}
SELECT seq, meter_id, ts, v1n, psys, kwhsys_imp FROM clean WHERE DATE '{TODAY}' - ts::DATE BETWEEN 0 AND 7"""


def filter_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total power in three time-of-day windows: just after midnight, just before midnight and overnight."""
    filtered_df = selection.filter_by_clock_windows(
        tables.readings(spark, data_dir), CLOCK_WINDOWS
    )
    return project(filtered_df, ["psys"], keep=["window_name", *READING_KEY_COLUMNS])


FILTER_TIME_OF_DAY_SQL = f"""
WITH {CLEAN_CTE}, power AS (SELECT seq, meter_id, ts, psys FROM clean)
SELECT 'early' AS window_name, * FROM power WHERE ts::TIME <= '00:10:00'
UNION ALL SELECT 'late', * FROM power WHERE ts::TIME BETWEEN '23:50:00' AND '23:55:59'
UNION ALL SELECT 'night', * FROM power WHERE ts::TIME >= '22:00:00' OR ts::TIME <= '06:00:00'"""


def combine_apparent_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imported apparent energy per phase as the sum of the inductive and capacitive counters."""
    return selection.compute_apparent_energy(tables.readings(spark, data_dir))


COMBINE_APPARENT_ENERGY_SQL = f"""
WITH {CLEAN_CTE} SELECT seq, meter_id, ts, {each("kvah#_l_imp + kvah#_c_imp AS kvah#_imp", [1, 2, 3, "sys"])} FROM clean"""


def abs_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apparent and active power with the absolute values of reactive power and power factor."""
    return selection.compute_power_magnitudes(tables.readings(spark, data_dir))


ABS_MEASURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT seq, meter_id, ts, {each("s#, p#, abs(q#) AS abs_q#, abs(pf#) AS abs_pf#", [1, 2, 3, "sys"])} FROM clean"""


def scale_to_kilo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with power and energy converted to kilo units."""
    return selection.convert_to_kilo_units(
        tables.readings(spark, data_dir), tables.catalog(spark, data_dir)
    )


SCALE_TO_KILO_SQL = f"""
WITH {CLEAN_CTE}, scaled AS (SELECT measure FROM measure_catalog WHERE unit IN ('W', 'VA', 'var', 'Wh', 'VAh', 'varh'))
SELECT seq, meter_id, ts, {each("# / IF('#' IN (FROM scaled), 1000, 1) AS #", tables.STORED_MEASURES)} FROM clean"""
