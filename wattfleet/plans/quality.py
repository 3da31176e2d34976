"""Data profiling and data quality queries for the readings store."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import PHASES
from wattfleet.operators import fleet, quality, statistics
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    HAS_EARLY_SQL,
    HAS_LATE_SQL,
    IS_COMPLETE_SQL,
    LONG_FORMAT_CTE,
    each,
    day_grid_cte,
)
from wattfleet.sources import tables

POWER_FACTORS = [f"pf{phase}" for phase in PHASES]
DESCRIBED_MEASURES = [
    *("v1n", "v2n", "v3n", "v12", "v23", "v31", "an", "f"),
    *(
        template.format(phase)
        for template in ("a{}", "pf{}", "p{}", "s{}", "q{}", "kwh{}_imp")
        for phase in PHASES
    ),
]


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's first and last timestamp, the number of days spanned and the number of days with data."""
    return quality.extent(quality.summarize_days(tables.readings(spark, data_dir)))


TIME_EXTENT_SQL = """
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, first_ts::DATE AS first_day, last_ts::DATE AS last_day,
    last_day - first_day + 1 AS n_days, count(DISTINCT ts::DATE) AS n_days_with_data, count(*) AS n_rows
FROM readings GROUP BY meter_id"""


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each meter has readings, with the first and last timestamp of each date."""
    return quality.summarize_days(tables.readings(spark, data_dir)).select(
        "meter_id", "day", "first_ts", "last_ts"
    )


DISTINCT_DATES_SQL = """
SELECT meter_id, ts::DATE AS day, min(ts) AS first_ts, max(ts) AS last_ts FROM readings GROUP BY ALL"""


def daily_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-report checks: daily row counts within thresholds, and data near the start and end of each day."""
    return quality.check_days(quality.summarize_days(tables.readings(spark, data_dir)))


DAILY_QUALITY_CHECK_SQL = f"""
WITH {day_grid_cte("readings")}
SELECT meter_id, day, count(ts) AS n_rows,
    CASE WHEN n_rows > 17000 THEN 'too_many' WHEN n_rows < 16000 THEN 'too_few' ELSE 'ok' END AS count_status,
    {HAS_EARLY_SQL} AS has_early, {HAS_LATE_SQL} AS has_late, {IS_COMPLETE_SQL} AS complete
FROM dated GROUP BY meter_id, day"""


def daily_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter-days with too few or too many rows for a five-second polling interval."""
    return quality.filter_row_count_outliers(daily_quality_check(spark, data_dir))


DAILY_COUNT_OUTLIERS_SQL = f"""
SELECT meter_id, day, n_rows, count_status FROM ({DAILY_QUALITY_CHECK_SQL}) WHERE n_rows NOT BETWEEN 16000 AND 17000"""


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logging gaps in each meter's time series and the energy consumed during each gap."""
    return quality.find_outages(tables.readings(spark, data_dir))


LOGGING_GAPS_SQL = f"""
WITH {CLEAN_CTE},
seconds AS (FROM clean QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq) = 1),
intervals AS (
    SELECT meter_id, lag(ts) OVER series AS gap_start, ts AS gap_end, date_diff('second', gap_start, ts) AS gap_s,
        (kwhsys_imp - lag(kwhsys_imp) OVER series) / 1000 AS missed_kwh
    FROM seconds WINDOW series AS (PARTITION BY meter_id ORDER BY ts)
)
SELECT meter_id, gap_start, gap_end, gap_s, median(gap_s) OVER (PARTITION BY meter_id) AS usual_s, missed_kwh
FROM intervals QUALIFY gap_s > 3 * usual_s"""


def frozen_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical consecutive readings, which occur when a failed gateway repeats its last snapshot."""
    return quality.find_frozen_runs(tables.readings(spark, data_dir))


FROZEN_VALUE_RUNS_SQL = f"""
WITH {CLEAN_CTE},
seconds AS (
    SELECT meter_id, ts, psys, [{each("#", tables.STORED_MEASURES)}] AS snapshot
    FROM clean QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
        - row_number() OVER (PARTITION BY meter_id, snapshot ORDER BY ts) AS island
    FROM seconds
)
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, psys
FROM islands WHERE list_count(snapshot) > 0 GROUP BY meter_id, snapshot, psys, island HAVING n_rows >= 3"""


def list_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures for which each meter has data."""
    return statistics.list_available_measures(
        tables.readings(spark, data_dir), tables.catalog(spark, data_dir)
    )


LIST_MEASURES_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT meter_id, measure, api_no, code, csv_code, count(*) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM long JOIN measure_catalog USING (measure) GROUP BY ALL"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-meter statistics for voltage, current, absolute power factor, power, frequency and imported energy."""
    return statistics.describe(
        tables.readings(spark, data_dir), DESCRIBED_MEASURES, by_size=POWER_FACTORS
    )


DESCRIBE_MEASURES_SQL = f"""
WITH {LONG_FORMAT_CTE}
SELECT meter_id, measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    {each("quantile_cont(x, 0.#) AS q#", [25, 50, 75])}, max(x) AS max_value
FROM (SELECT *, IF(measure LIKE 'pf%', abs(value), value) AS x FROM cells)
WHERE measure IN ({each("'#'", DESCRIBED_MEASURES)}) GROUP BY ALL"""


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting meters and readings, per day and over an eight-day window."""
    return fleet.estimate_daily_coverage(tables.readings(spark, data_dir))


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of voltage, frequency and power across the fleet."""
    return fleet.compute_daily_quantiles(tables.readings(spark, data_dir))
