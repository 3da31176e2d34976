"""Fleet-wide clustering of daily load shapes and per-meter load forecasts, both based on hourly mean power."""

from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattfleet.functions.sql import array, exprs, literal
from wattfleet.functions.times import epoch_seconds, from_epoch_seconds
from wattfleet.operators.resample import compute_bucket_means
from wattfleet.workspace import materialize

HOURS_PER_DAY = 24

# Forecast weights for historical hours, relative to a recent hour with the same time of day and day type.
ADJACENT_HOUR_WEIGHT = 0.05
OTHER_DAY_TYPE_WEIGHT = 0.3
HALF_LIFE_DAYS = 28


class DayClusters(NamedTuple):
    days: DataFrame
    mean_shapes: DataFrame


def compute_day_shapes(readings: DataFrame, measure: str = "psys") -> DataFrame:
    """Return the 24 hourly means of each fully logged day, normalized by their mean absolute value, ``level_w``."""
    return (
        compute_bucket_means(readings, "1H", measure)
        .groupBy(*exprs("meter_id", "CAST(bucket AS DATE) AS day"))
        .agg(*exprs("sort_array(collect_list(struct(bucket, mean))).mean AS _means"))
        .selectExpr(
            "*",
            f"aggregate(_means, 0D, (total, mean) -> total + abs(mean)) / {HOURS_PER_DAY} AS level_w",
        )
        .where(f"size(_means) = {HOURS_PER_DAY} AND level_w > 0")
        .selectExpr(
            "meter_id",
            "day",
            "level_w",
            "CAST(array_position(_means, array_max(_means)) - 1 AS INT) AS peak_hour",
            "transform(_means, mean -> mean / level_w) AS shape",
        )
    )


def cluster_days(
    readings: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DayClusters:
    """Cluster all meters' daily load shapes with k-means and compute each day's Euclidean distance to its centroid."""
    shapes_df = materialize(compute_day_shapes(readings))
    n_clusters = shapes_df.select("shape").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        clustered_df = shapes_df.selectExpr("*", "0 AS cluster_no")
    else:
        features_df = shapes_df.withColumn("features", array_to_vector("shape"))
        clustered_df = (
            KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_no")
            .fit(features_df)
            .transform(features_df)
        )
    centroid_expr = array(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    centroids_df = materialize(
        clustered_df.groupBy("cluster_no").agg(
            *exprs("count(*) AS n_days", f"{centroid_expr} AS mean_shape")
        )
    )
    squared_diffs = (
        "zip_with(shape, mean_shape, (own, typical) -> pow(own - typical, 2))"
    )
    days_df = clustered_df.join(broadcast(centroids_df), "cluster_no").selectExpr(
        "meter_id",
        "day",
        "level_w",
        "peak_hour",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
    return DayClusters(days_df, centroids_df)


def forecast_load(
    readings: DataFrame,
    start: datetime,
    hours: int = 72,
    min_history_hours: int = 72,
    measure: str = "psys",
) -> DataFrame:
    """Forecast each meter's power for ``hours`` hours from ``start``, alongside actuals and a constant baseline.

    The forecast is the weighted median of the meter's hourly means before ``start``, which minimizes absolute error.
    Hours are weighted by similarity in time of day and day type (weekday or weekend), and by recency. The baseline
    is their unweighted median. Each model receives 8,760 points per year of history, regardless of the sampling rate.
    """
    first_hour, remainder = divmod(start - datetime(1970, 1, 1), timedelta(hours=1))
    if remainder or min_history_hours < 1:
        raise ValueError("A forecast starts on the hour and needs some history")
    forecast_hours = first_hour + np.arange(hours)

    def forecast_meter(key: tuple, hourly_means: pa.Table) -> pa.Table:
        hourly_means = hourly_means.sort_by("mean")
        epoch_hours = hourly_means["_hour"].to_numpy()
        watts = hourly_means["mean"].to_numpy()
        is_history = epoch_hours < first_hour
        actual, baseline, predicted = np.full((3, hours), np.nan)
        actual[epoch_hours[~is_history] - first_hour] = watts[~is_history]
        if is_history.sum() >= min_history_hours:
            baseline[:] = np.median(watts[is_history])
            predicted[:] = _compute_weighted_medians(
                epoch_hours[is_history], watts[is_history], forecast_hours
            )
        columns = {"actual_w": actual, "baseline_w": baseline, "forecast_w": predicted}
        nullable_columns = {
            name: pa.array(column, from_pandas=True) for name, column in columns.items()
        }
        return pa.table(
            {
                "meter_id": pa.repeat(key[0], hours),
                "_hour": forecast_hours,
                **nullable_columns,
            }
        )

    schema = "meter_id STRING, _hour BIGINT, actual_w DOUBLE, baseline_w DOUBLE, forecast_w DOUBLE"
    hour_start = from_epoch_seconds("3600 * _hour")
    return (
        compute_bucket_means(
            readings.where(f"ts < {literal(start + timedelta(hours=hours))}"),
            "1H",
            measure,
        )
        .selectExpr("meter_id", f"{epoch_seconds('bucket')} DIV 3600 AS _hour", "mean")
        .groupBy("meter_id")
        .applyInArrow(forecast_meter, schema)
        .where("forecast_w IS NOT NULL")
        .selectExpr(
            "meter_id",
            f"{hour_start} AS hour_start",
            "actual_w",
            "baseline_w",
            "forecast_w",
        )
    )


def _compute_weighted_medians(
    history_hours: np.ndarray, sorted_watts: np.ndarray, forecast_hours: np.ndarray
) -> np.ndarray:
    """Return one weighted median per forecast hour. Hours are counted from the Unix epoch, which was a Thursday."""

    def is_weekend(hour: np.ndarray) -> np.ndarray:
        return (hour // HOURS_PER_DAY + 3) % 7 >= 5

    circular_distance = np.minimum(
        np.arange(HOURS_PER_DAY), HOURS_PER_DAY - np.arange(HOURS_PER_DAY)
    )
    hour_weights = (ADJACENT_HOUR_WEIGHT ** (circular_distance**2.0))[
        (history_hours - forecast_hours[:, None]) % HOURS_PER_DAY
    ]
    day_type_weights = np.where(
        is_weekend(history_hours) == is_weekend(forecast_hours)[:, None],
        1,
        OTHER_DAY_TYPE_WEIGHT,
    )
    recency_weights = 0.5 ** (
        (history_hours.max() - history_hours) / (HOURS_PER_DAY * HALF_LIFE_DAYS)
    )
    cumulative_weights = np.cumsum(
        hour_weights * day_type_weights * recency_weights, axis=1
    )
    return sorted_watts[
        np.argmax(cumulative_weights >= cumulative_weights[:, -1:] / 2, axis=1)
    ]
