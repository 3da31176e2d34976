"""Signal analysis queries on the raw series: lagged differences (steps), histograms, moving averages and spectra."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattfleet.functions.sql import exprs, literal
from wattfleet.jobs import analysis
from wattfleet.operators import histograms, smoothing, spectra, steps
from wattfleet.operators.recipes import Settings
from wattfleet.plans.sql_parts import (
    CLEAN_CTE,
    METER_WINDOW_SPEC,
    each,
    day_grid_cte,
    bucket_grid_cte,
)
from wattfleet.readings import PHASE_POWER_COLUMNS, POWER_COLUMNS
from wattfleet.sources import tables
from wattfleet.workspace import new_temp_path

ANALYZED_RANGE = "2024-02,2024-03-05"

# Aggregate expression that summarizes each recipe's output table.
_RECIPE_FIGURES = {
    "resampled": "max(value_median) AS median_max",
    "rolling_mean": "max(value_rolling) AS rolling_max",
    "ewma": "max(value_ewma) AS ewma_max",
    "step_noise": "max(noise_w) AS noise_max",
    "spectrum": "max(psd) FILTER (WHERE k > 0) AS psd_max",
    "value_histogram": "sum(value_n) AS n_binned",
    "step_histogram": "sum(value_n) AS n_steps",
    "spectrogram": "count_if(k = 0) AS n_segments",
}


def _step_sizes_cte(partition_by: str) -> str:
    """Build the ``sizes`` CTE: the absolute differences of each power measure at lags 1 to 4."""
    return f"""{CLEAN_CTE},
powers AS (FROM clean UNPIVOT INCLUDE NULLS (watts FOR measure IN (p1, p2, p3, psys))),
sizes AS (
    SELECT meter_id, ts::DATE AS day, measure, unnest([1, 2, 3, 4]) AS lag_rows, abs(watts - unnest(earlier)) AS size
    FROM (
        SELECT *, [{each("lag(watts, #) OVER series", "1234")}] AS earlier
        FROM powers WINDOW series AS (PARTITION BY {partition_by}, measure ORDER BY ts, seq)
    )
)"""


_IN_WATT_BINS = """
FROM (SELECT meter_id, unnest(range(999))::INT AS bin FROM readings GROUP BY meter_id)
LEFT JOIN (
    SELECT *, least(floor(size) - 1, 998)::INT AS bin FROM sizes WHERE size BETWEEN 1 AND 1000
) USING (meter_id, bin)
GROUP BY meter_id, bin"""


def lag_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences in phase 1 power at lags of one to four readings."""
    return steps.compute_lagged_differences(tables.readings(spark, data_dir))


LAG_DIFFS_SQL = f"""
WITH {CLEAN_CTE},
lagged AS (SELECT *, [{each(f"lag(p1, #) OVER ({METER_WINDOW_SPEC})", "1234")}] AS earlier FROM clean)
SELECT *, abs(diff_w) AS abs_diff_w
FROM (SELECT seq, meter_id, ts, unnest([1, 2, 3, 4]) AS lag_rows, p1 - unnest(earlier) AS diff_w FROM lagged)"""


def diff_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of phase 1 power steps per five-minute bucket, excluding switching events."""
    return steps.step_noise(tables.readings(spark, data_dir))


DIFF_NOISE_SQL = f"""
WITH {CLEAN_CTE},
small AS (SELECT meter_id, ts, p1 - lag(p1) OVER ({METER_WINDOW_SPEC}) AS step FROM clean QUALIFY abs(step) < 50),
{bucket_grid_cte(5, "small")}
SELECT meter_id, bucket, count(step) AS n_steps, stddev_samp(step) AS noise_w FROM gridded GROUP BY ALL"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of power values between 1 and 1000 W for each phase."""
    return histograms.count_values(tables.readings(spark, data_dir))


VALUE_HISTOGRAM_SQL = f"""
WITH {CLEAN_CTE}, sizes AS (FROM clean UNPIVOT (size FOR measure IN (p1, p2, p3)))
SELECT meter_id, bin, {each("count(*) FILTER (measure = '#') AS #_n", PHASE_POWER_COLUMNS)} {_IN_WATT_BINS}"""


def diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of absolute phase 1 power steps at lags 1 and 2; peaks indicate appliance switching."""
    return histograms.count_steps_by_lag(tables.readings(spark, data_dir))


DIFF_HISTOGRAM_SQL = f"""
WITH {_step_sizes_cte("meter_id")}
SELECT meter_id, bin, {each("count(*) FILTER (measure = 'p1' AND lag_rows = #) AS lag#_n", "12")} {_IN_WATT_BINS}"""


def multi_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of absolute power steps per phase, pooling lags 1 to 4 to detect slow switching."""
    return histograms.count_pooled_steps(tables.readings(spark, data_dir))


MULTI_LAG_HISTOGRAM_SQL = f"""
WITH {_step_sizes_cte("meter_id")}
SELECT meter_id, bin, {each("count(*) FILTER (measure = '#') AS #_n", PHASE_POWER_COLUMNS)} {_IN_WATT_BINS}"""


def daily_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of absolute power steps per day to show which appliances switched on each day."""
    return histograms.daily_step_counts(tables.readings(spark, data_dir))


DAILY_DIFF_HISTOGRAM_SQL = f"""
WITH {_step_sizes_cte("meter_id, ts::DATE")}, {day_grid_cte()}
SELECT meter_id, day, bin, {each("count(*) FILTER (measure = '#') AS #_n", POWER_COLUMNS)},
    {each("log10(nullif(#_n, 0)) AS #_log", POWER_COLUMNS)}
FROM (SELECT *, unnest(range(400))::INT AS bin FROM days)
LEFT JOIN (SELECT *, least(floor(size / 10), 399)::INT AS bin FROM sizes WHERE size <= 4000) USING (meter_id, day, bin)
GROUP BY meter_id, day, bin"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth phase 1 power with a trailing mean over 60 readings."""
    return smoothing.compute_rolling_mean(tables.readings(spark, data_dir))


ROLLING_MEAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT seq, meter_id, ts, CASE WHEN count(p1) OVER recent = 60 THEN avg(p1) OVER recent END AS p1_rolling
FROM clean WINDOW recent AS ({METER_WINDOW_SPEC} ROWS 59 PRECEDING)"""


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth phase 1 power with an exponentially weighted moving average of span 20."""
    return smoothing.compute_ewma(tables.readings(spark, data_dir))


def power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each meter's full phase 1 series to detect periodic loads."""
    return spectra.compute_power_spectrum(tables.readings(spark, data_dir))


def spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectrogram of phase 1 voltage to show how ripple varies over time."""
    return spectra.compute_spectrogram(tables.readings(spark, data_dir))


def analyze_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile five weeks of readings, run all recipes on the phase powers and summarize the output tables."""
    output_tables = analysis.analyze(
        spark,
        tables.table_path(data_dir, "readings"),
        new_temp_path(spark, "analysis"),
        tables.catalog(spark, data_dir),
        ANALYZED_RANGE,
        percentiles=(0.05, 0.5, 0.95),
        settings=Settings(aggregate="median"),
    )
    series_keys = ["meter_id", "measure"]
    metric_dfs = (
        output_tables[name].groupBy(*series_keys).agg(*exprs(agg_expr))
        for name, agg_expr in _RECIPE_FIGURES.items()
    )
    summary = reduce(
        lambda acc, df: acc.join(df, series_keys, "left"),
        metric_dfs,
        output_tables[analysis.STATISTICS],
    )
    n_segments_expr = f"IF(array_contains({literal(PHASE_POWER_COLUMNS)}, measure), nvl(n_segments, 0), NULL) AS n_segments"
    return summary.selectExpr(
        "* EXCEPT (min_value, max_value, n_segments)", n_segments_expr
    )
