"""Queries that downsample readings to regular time grids."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.operators import fleet, resample
from wattfleet.plans.sql_parts import CLEAN_CTE, each, day_grid_cte, bucket_grid_cte
from wattfleet.readings import POWER_COLUMNS
from wattfleet.sources import tables


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute means of every measure, including rows for empty buckets."""
    return resample.downsample_to_means(tables.readings(spark, data_dir), "5min")


RESAMPLE_MEAN_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(5)}
SELECT meter_id, bucket, count(ts) AS n_rows, {each("avg(#) AS #", tables.STORED_MEASURES)} FROM gridded GROUP BY ALL"""


def resample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute min, max, median, sum and variance of phase 1 power, and the product of its power factor."""
    aggregations = {"p1": ["min", "max", "median", "sum", "var"], "pf1": ["prod"]}
    return resample.resample(
        tables.readings(spark, data_dir), "5min", aggregations
    ).drop("n_rows")


RESAMPLE_STATS_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(5)}
SELECT meter_id, bucket, {each("#(p1) AS p1_#", ["min", "max", "median", "sum"])}, var_samp(p1) AS p1_var,
    product(pf1) AS pf1_prod
FROM gridded GROUP BY ALL"""


def resample_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low and close (OHLC) of phase 1 power per five-minute bucket."""
    return resample.resample(
        tables.readings(spark, data_dir), "5min", {"p1": resample.OHLC_STATISTICS}
    ).drop("n_rows")


RESAMPLE_OHLC_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(5)}
SELECT meter_id, bucket, first(p1 ORDER BY ts, seq) FILTER (p1 IS NOT NULL) AS p1_open, max(p1) AS p1_high,
    min(p1) AS p1_low, last(p1 ORDER BY ts, seq) FILTER (p1 IS NOT NULL) AS p1_close
FROM gridded GROUP BY ALL"""


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total power by hour, day, week and month to support zooming in long time series."""
    return resample.compute_calendar_rollup(tables.readings(spark, data_dir))


RESAMPLE_CALENDAR_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(60)},
levels AS (
    SELECT meter_id, psys, unnest(['hour', 'day', 'week', 'month']) AS level, unnest(
        [bucket, bucket::DATE, bucket::DATE + ((8 - isodow(bucket)) % 7)::INT, last_day(bucket)]::TIMESTAMP[]) AS label
    FROM gridded
)
SELECT meter_id, level, label AS bucket, count(psys) AS n_values,
    {each("#(psys) AS psys_#", ["min", "mean", "median", "max"])}
FROM levels GROUP BY ALL"""


def min_max_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute min, mean and max power, per phase and in total."""
    return resample.power_band(tables.readings(spark, data_dir))


MIN_MAX_BAND_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(5)}
SELECT meter_id, bucket, {each("min(#) AS #_min, avg(#) AS #_mean, max(#) AS #_max", POWER_COLUMNS)}
FROM gridded GROUP BY ALL"""


def stacked_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phase's lower and upper bounds for a stacked area chart of five-minute mean power."""
    return resample.compute_stacked_layers(tables.readings(spark, data_dir))


STACKED_POWER_SQL = f"""
WITH {CLEAN_CTE}, {bucket_grid_cte(5)},
layers AS (
    SELECT meter_id, bucket, unnest([1, 2, 3]) AS layer, unnest(['p3', 'p1', 'p2']) AS measure,
        unnest([avg(p3), avg(p1), avg(p2)]) AS mean_w
    FROM gridded GROUP BY meter_id, bucket
)
SELECT *, coalesce(sum(mean_w) OVER below, 0) AS lower_w, lower_w + coalesce(mean_w, 0) AS upper_w
FROM layers
WINDOW below AS (PARTITION BY meter_id, bucket ORDER BY layer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def power_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power by date and two-minute time-of-day slot for a heat map."""
    return resample.day_matrix(tables.readings(spark, data_dir))


POWER_DAY_MATRIX_SQL = f"""
WITH {CLEAN_CTE}, {day_grid_cte()}
SELECT meter_id, day, slot, {each("avg(#) AS #_mean", POWER_COLUMNS)},
    {each("CASE WHEN #_mean > 0 THEN log10(#_mean) END AS #_log", POWER_COLUMNS)}
FROM (SELECT *, unnest(range(720))::INT AS slot FROM days)
LEFT JOIN (SELECT *, (epoch(ts::TIME)::INT // 120) AS slot FROM dated) USING (meter_id, day, slot)
GROUP BY meter_id, day, slot"""


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total fleet load per five-minute bucket and flag each day's peak."""
    return fleet.compute_load_curve(tables.readings(spark, data_dir))


FLEET_LOAD_CURVE_SQL = f"""
WITH {CLEAN_CTE},
means AS (
    SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(psys) AS watts
    FROM clean WHERE psys IS NOT NULL GROUP BY ALL
)
SELECT bucket, count(*) AS n_meters, sum(watts) AS total_w, max(watts) AS largest_w,
    row_number() OVER (PARTITION BY bucket::DATE ORDER BY sum(watts) DESC, bucket) = 1 AS day_peak
FROM means GROUP BY bucket"""
