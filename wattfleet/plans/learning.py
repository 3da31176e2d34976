"""Machine learning queries on load data: appliance detection, daily profile clustering and forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattfleet.operators import appliances, disaggregation, profiles
from wattfleet.plans.sql_parts import CLEAN_CTE
from wattfleet.sources import tables
from wattfleet.workspace import new_temp_path

FORECAST_START = datetime(2024, 3, 4)


def appliance_step_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely appliances on each phase from the five highest peaks of its power step histogram."""
    return appliances.find_step_peaks(tables.readings(spark, data_dir))


APPLIANCE_STEP_PEAKS_SQL = f"""
WITH {CLEAN_CTE},
steps AS (
    SELECT meter_id, measure, watts - lag(watts) OVER (PARTITION BY meter_id, measure ORDER BY ts, seq) AS step
    FROM clean UNPIVOT INCLUDE NULLS (watts FOR measure IN (p1, p2, p3)) QUALIFY abs(step) BETWEEN 50 AND 4000
),
bins AS (
    SELECT meter_id, measure, least(floor(abs(step) / 10), 399)::INT AS bin, count(*) AS n_steps,
        count(*) FILTER (step > 0) AS n_up, avg(abs(step)) AS mean_w
    FROM steps GROUP BY ALL
)
SELECT meter_id, measure,
    row_number() OVER (PARTITION BY meter_id, measure ORDER BY n_steps DESC, bin)::INT AS peak_rank,
    bin, n_steps, n_up, mean_w
FROM bins AS own
WHERE NOT EXISTS (
    FROM bins WHERE meter_id = own.meter_id AND measure = own.measure
        AND (bin = own.bin - 1 AND n_steps >= own.n_steps OR bin = own.bin + 1 AND n_steps > own.n_steps)
)
QUALIFY peak_rank <= 5"""


def cluster_step_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each meter's switching steps into four appliance size classes."""
    return appliances.cluster_switching_steps(tables.readings(spark, data_dir))


def disaggregate_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each meter's daily energy by appliance, inferring the appliances from its switching steps."""
    return disaggregation.estimate_daily_appliance_energy(
        tables.readings(spark, data_dir)
    )


def cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fleet's daily load profiles into four clusters, write their means, and label each meter-day."""
    clusters = profiles.cluster_days(tables.readings(spark, data_dir))
    clusters.mean_shapes.write.parquet(new_temp_path(spark, "day_shapes.parquet"))
    return clusters.days


def forecast_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's hourly power for three days from its daily and weekly seasonality."""
    return profiles.forecast_load(tables.readings(spark, data_dir), FORECAST_START)
