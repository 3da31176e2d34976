"""Energy report queries, from daily usage to long-term trends, and the job that writes all standard reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattfleet.jobs.reports import write_reports
from wattfleet.operators import energy, trend
from wattfleet.operators.quality import summarize_days
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    METER_WINDOW_SPEC,
    IS_COMPLETE_SQL,
    each,
    day_grid_cte,
)
from wattfleet.sources import tables
from wattfleet.sources.outputs import replace_output
from wattfleet.workspace import new_temp_path

_DAILY_USES = f"""{CLEAN_CTE}, {day_grid_cte()},
uses AS (
    SELECT meter_id, day, (isodow(day) - 1)::INT AS weekday,
        CASE WHEN {IS_COMPLETE_SQL} THEN (max(kwhsys_imp) - min(kwhsys_imp)) / 1000 END AS kwh
    FROM dated GROUP BY meter_id, day
)"""

_BALANCE_POINTS = f"""{CLEAN_CTE},
points AS (
    SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket, avg(kwhsys_bil) AS wh,
        epoch(bucket) - epoch(min(bucket) OVER (PARTITION BY meter_id)) AS elapsed
    FROM clean WHERE kwhsys_bil IS NOT NULL GROUP BY meter_id, bucket
)"""

_CLOSING_MONDAY = "# + ((8 - isodow(#)) % 7)::INT"


def energy_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy usage per phase. Usage is null for days with incomplete coverage."""
    return energy.use_per_day(
        _load_daily_summaries(spark, data_dir, energy.PHASE_COUNTERS)
    )


ENERGY_PER_DAY_SQL = f"""
WITH {CLEAN_CTE}, {day_grid_cte()}
SELECT meter_id, day, {IS_COMPLETE_SQL} AS complete,
    {each("CASE WHEN complete THEN (max(kwh#_imp) - min(kwh#_imp)) / 1000 END AS l#_kwh", "123")},
    l1_kwh + l2_kwh + l3_kwh AS all_kwh
FROM dated GROUP BY meter_id, day"""


def energy_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly energy usage per phase. Weeks run from Tuesday through Monday."""
    return energy.use_per_week(
        _load_daily_summaries(spark, data_dir, energy.PHASE_COUNTERS)
    )


ENERGY_PER_WEEK_SQL = f"""
WITH {CLEAN_CTE}, {day_grid_cte()}
SELECT meter_id, {each(_CLOSING_MONDAY, ["day"])} AS week_end,
    {each("(max(kwh#_imp) - min(kwh#_imp)) / 1000 AS l#_kwh", "123")}, l1_kwh + l2_kwh + l3_kwh AS all_kwh
FROM dated GROUP BY meter_id, week_end"""


def monthly_tariff_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly statement per meter with imported energy by tariff and exported energy."""
    return energy.build_monthly_statement(
        _load_daily_summaries(spark, data_dir, energy.TARIFF_COUNTERS)
    )


MONTHLY_TARIFF_ENERGY_SQL = f"""
WITH {CLEAN_CTE}
SELECT meter_id, date_trunc('month', ts)::DATE AS month_start, count(DISTINCT ts::DATE) AS n_days,
    (max(kwhsys_imp) - min(kwhsys_imp)) / 1000 AS imp_kwh,
    {each("(max(kwhsys_t#_imp) - min(kwhsys_t#_imp)) / 1000 AS t#_kwh", "12")},
    (max(kwhsys_exp) - min(kwhsys_exp)) / 1000 AS exp_kwh, t2_kwh / nullif(t1_kwh + t2_kwh, 0) AS t2_share
FROM clean GROUP BY meter_id, month_start"""


def weekday_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and quantiles of daily energy usage by day of week."""
    return energy.weekday_profile(
        _load_daily_summaries(spark, data_dir, [energy.SYSTEM_COUNTER])
    )


WEEKDAY_ENERGY_PROFILE_SQL = f"""
WITH {_DAILY_USES}
SELECT meter_id, weekday, dayname(day) AS weekday_name, count(kwh) AS n_days, avg(kwh) AS mean_kwh,
    {each("quantile_cont(kwh, 0.#) AS q#", ["01", "05", 20, 50, 80, 95, 99])}
FROM uses GROUP BY ALL"""


def weekday_energy_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily energy usage by day of week, including outliers."""
    return energy.weekday_box(
        _load_daily_summaries(spark, data_dir, [energy.SYSTEM_COUNTER])
    )


WEEKDAY_ENERGY_BOX_SQL = f"""
WITH {_DAILY_USES},
boxes AS (
    SELECT *, {each("quantile_cont(kwh, 0.#) OVER (PARTITION BY meter_id, weekday) AS q#", [25, 50, 75])},
        kwh BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS usual
    FROM uses
)
SELECT meter_id, weekday, count(kwh) AS n_days, q25, q50, q75,
    least(q25, min(kwh) FILTER (usual)) AS whisker_low, greatest(q75, max(kwh) FILTER (usual)) AS whisker_high,
    coalesce(list(kwh ORDER BY kwh) FILTER (NOT usual), []) AS outliers
FROM boxes GROUP BY meter_id, weekday, q25, q50, q75"""


def reset_aware_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily imported energy, correcting for counter resets and dropouts."""
    return energy.compute_reset_aware_usage(tables.readings(spark, data_dir))


RESET_AWARE_DAILY_ENERGY_SQL = f"""
WITH {CLEAN_CTE},
counts AS (
    SELECT meter_id, ts, kwhsys_imp AS wh, wh - lag(wh) OVER ({METER_WINDOW_SPEC}) AS rise FROM clean WHERE kwhsys_imp > 0
)
SELECT meter_id, ts::DATE AS day, coalesce(sum(IF(rise < 0, wh, rise)), 0) / 1000 AS used_kwh,
    (max(wh) - min(wh)) / 1000 AS range_kwh, count(*) FILTER (rise < 0) AS n_resets
FROM counts GROUP BY ALL"""


def power_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's logged power, integrated over time, with the energy balance counter."""
    return energy.reconcile_power_with_counter(tables.readings(spark, data_dir))


POWER_COUNTER_CHECK_SQL = f"""
WITH {CLEAN_CTE},
pairs AS (
    SELECT meter_id, ts, date_diff('second', lag(ts) OVER series, ts) AS apart,
        (psys + lag(psys) OVER series) / 2 AS watts, kwhsys_bil - lag(kwhsys_bil) OVER series AS rise
    FROM clean WHERE psys IS NOT NULL AND kwhsys_bil IS NOT NULL WINDOW series AS ({METER_WINDOW_SPEC})
)
SELECT meter_id, ts::DATE AS day, sum(apart)::BIGINT AS covered_s, sum(watts * apart / 3600) AS power_wh,
    sum(rise) AS counter_wh, abs(power_wh - counter_wh) > 10 + 0.2 * abs(power_wh) AS suspect
FROM pairs WHERE apart BETWEEN 1 AND 900 GROUP BY meter_id, day"""


def energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's long-term consumption by fitting a linear trend to its energy balance."""
    return trend.fit_linear_trend(tables.readings(spark, data_dir))


ENERGY_TREND_SQL = f"""
WITH {_BALANCE_POINTS}
SELECT meter_id, count(*) AS n_buckets, IF(n_buckets > 1, 3600 * regr_slope(wh, elapsed), NULL) AS mean_watts,
    IF(n_buckets > 1, 31536 * regr_slope(wh, elapsed), NULL) AS kwh_per_year,
    IF(n_buckets > 1, regr_intercept(wh, elapsed), NULL) AS start_wh
FROM points GROUP BY meter_id"""


def energy_detrended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the linear trend from the energy balance to show periods of above- and below-average usage."""
    return trend.detrended(tables.readings(spark, data_dir))


ENERGY_DETRENDED_SQL = f"""
WITH {_BALANCE_POINTS},
lines AS (
    SELECT meter_id, regr_slope(wh, elapsed) AS slope, regr_intercept(wh, elapsed) AS start_wh
    FROM points GROUP BY meter_id HAVING count(*) > 1
)
SELECT meter_id, bucket, wh AS mean_wh, start_wh + slope * elapsed AS trend_wh, (wh - trend_wh) / 1000 AS residual_kwh
FROM points LEFT JOIN lines USING (meter_id)"""


def robust_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each meter's consumption trend with Huber regression to limit the influence of counter dropouts."""
    return trend.fit_robust_trend(tables.readings(spark, data_dir))


def interval_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gap-free 15-minute energy profile interpolated from irregular counter readings, flagging estimates."""
    profile = energy.compute_interval_profile(tables.readings(spark, data_dir))
    return replace_output(
        profile, new_temp_path(spark, "reports"), "interval_energy_profile"
    )


INTERVAL_ENERGY_PROFILE_SQL = f"""
WITH {CLEAN_CTE},
counts AS (FROM clean WHERE kwhsys_imp > 0 QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq) = 1),
spans AS (
    SELECT meter_id, epoch(lag(ts) OVER ({METER_WINDOW_SPEC}))::BIGINT AS since, epoch(ts)::BIGINT AS until,
        kwhsys_imp - lag(kwhsys_imp) OVER ({METER_WINDOW_SPEC}) AS rise, IF(rise < 0, kwhsys_imp, rise) AS gain
    FROM counts
),
pieces AS (
    SELECT *, least(until, opens + 900) - greatest(since, opens) AS seconds
    FROM (SELECT *, unnest(range(floor(since / 900)::BIGINT * 900, until, 900)) AS opens FROM spans)
)
SELECT meter_id, make_timestamp(opens * 1000000) AS bucket, sum(seconds)::BIGINT AS covered_s,
    sum(IF(rise < 0 OR until - since > 900, seconds, 0))::BIGINT AS estimated_s,
    sum(gain * seconds / (until - since)) / 1000 AS used_kwh
FROM pieces GROUP BY ALL"""


def write_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the readings, write the tables for all nine reports, and return their row counts."""
    return write_reports(
        spark, tables.table_path(data_dir, "readings"), new_temp_path(spark, "reports")
    )


WRITE_ALL_REPORTS_SQL = f"""
WITH sizes AS (
    SELECT meter_id, max(ts)::DATE - min(ts)::DATE + 1 AS energy_per_day, count(*) AS power_series,
        (floor(epoch(max(ts)) / 300) - floor(epoch(min(ts)) / 300))::BIGINT + 1 AS min_max_band,
        720 * energy_per_day AS power_day_matrix, 400 * energy_per_day AS daily_diff_histogram,
        count(DISTINCT time_bucket(INTERVAL 30 MINUTE, ts)) FILTER (isfinite(kwhsys_bil)) AS energy_detrended,
        ({each(f"({_CLOSING_MONDAY})", ["max(ts)::DATE", "min(ts)::DATE"], " - ")}) // 7 + 1 AS energy_per_week,
        least(energy_per_day, 7) AS weekday_energy_profile, least(energy_per_day, 7) AS weekday_energy_box
    FROM readings GROUP BY meter_id
)
UNPIVOT sizes ON COLUMNS(* EXCLUDE (meter_id)) INTO NAME report VALUE n_rows"""


def _load_daily_summaries(
    spark: SparkSession, data_dir: str, counters: Iterable[str]
) -> DataFrame:
    return summarize_days(tables.readings(spark, data_dir), list(counters))
