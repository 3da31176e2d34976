"""Detect fixed-power appliances from the power steps they cause when switching on or off."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.functions.sql import array, exprs, literal
from wattfleet.operators.histograms import TEN_WATT_BINS, Bins
from wattfleet.operators.steps import step_column, with_steps
from wattfleet.readings import PHASE_POWER_COLUMNS, unpivot_measures
from wattfleet.scaling.skew import attach, apply_by_group_size
from wattfleet.workspace import materialize

MIN_SWITCHING_STEP_W = 50
MAX_SWITCHING_STEP_W = 4000
SIZE_CLASSES_W = (100.0, 500.0, 1500.0, 3000.0)


def find_step_peaks(
    readings: DataFrame,
    measures: Sequence[str] = PHASE_POWER_COLUMNS,
    top_n: int = 5,
    bins: Bins = TEN_WATT_BINS,
) -> DataFrame:
    """Return the ``top_n`` peaks of each phase's switching-step histogram, which indicate its likeliest appliances."""
    rank_expr = (
        "row_number() OVER (PARTITION BY meter_id, measure ORDER BY n_steps DESC, bin)"
    )
    return (
        _extract_switching_steps(readings, measures, bins.high)
        .groupBy(*exprs("meter_id", "measure", f"{bins.number('abs(value)')} AS bin"))
        .agg(
            *exprs(
                "count(*) AS n_steps",
                "count_if(value > 0) AS n_up",
                "avg(abs(value)) AS mean_w",
            )
        )
        .selectExpr(
            "*",
            f"{_adjacent_bin_sql('n_steps', -1)} AS _below",
            f"{_adjacent_bin_sql('n_steps', 1)} AS _above",
        )
        .filter("bin IS NOT NULL AND n_steps > _below AND n_steps >= _above")
        .selectExpr(
            "meter_id",
            "measure",
            f"{rank_expr} AS peak_rank",
            "bin",
            "n_steps",
            "n_up",
            "mean_w",
        )
        .filter(f"peak_rank <= {top_n}")
    )


def cluster_switching_steps(
    readings: DataFrame,
    measure: str = "psys",
    initial_centroids: Sequence[float] = SIZE_CLASSES_W,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster each meter's switching steps with k-means. An empty cluster keeps its previous centroid.

    Steps are pre-aggregated into counts per size. A meter whose distinct sizes fit in one task is clustered in that
    task; for larger meters, each iteration runs as a distributed aggregation.
    """
    if max_iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    size_counts = materialize(
        _extract_switching_steps(readings, [measure], MAX_SWITCHING_STEP_W)
        .groupBy(*exprs("meter_id", "abs(value) AS size_w"))
        .agg(*exprs("count(*) AS n"))
    )
    return apply_by_group_size(
        size_counts,
        ["meter_id"],
        lambda small_groups: _cluster_in_tasks(
            small_groups, initial_centroids, max_iterations
        ),
        lambda large_groups: _cluster_by_aggregation(
            materialize(large_groups), initial_centroids, max_iterations
        ),
    )


def _adjacent_bin_sql(column: str, offset: int) -> str:
    """Return SQL for ``column`` in the previous (-1) or next (1) bin of a sparse histogram, or 0 if it is empty."""
    window_template = f"{'lead' if offset > 0 else 'lag'}({{}}) OVER (PARTITION BY meter_id, measure ORDER BY bin)"
    return f"IF({window_template.format('bin')} = bin + {offset}, {window_template.format(column)}, 0)"


def _extract_switching_steps(
    readings: DataFrame, measures: Sequence[str], max_step_w: float
) -> DataFrame:
    signed_steps = with_steps(readings, measures).selectExpr(
        "meter_id", *(f"{step_column(name)} AS {name}" for name in measures)
    )
    in_range = f"abs(value) BETWEEN {MIN_SWITCHING_STEP_W} AND {max_step_w}"
    return unpivot_measures(signed_steps, measures, keep=["meter_id"]).filter(in_range)


def _cluster_in_tasks(
    size_counts: DataFrame, initial_centroids: Sequence[float], max_iterations: int
) -> DataFrame:
    def cluster_meter(key: tuple, meter_table: pa.Table) -> pa.Table:
        sizes = meter_table["size_w"].to_numpy()
        weights = meter_table["n"].to_numpy()
        centroids = np.array(initial_centroids, float)
        for _ in range(max_iterations):
            assignments = np.abs(sizes[:, None] - centroids).argmin(axis=1)
            counts = np.bincount(assignments, weights, len(centroids))
            totals = np.bincount(assignments, weights * sizes, len(centroids))
            previous_centroids = centroids
            centroids = np.divide(
                totals, counts, out=centroids.copy(), where=counts > 0
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return pa.table(
            {
                "meter_id": pa.repeat(key[0], len(centroids)),
                "cluster_no": np.arange(len(centroids), dtype=np.int32),
                "centre_w": centroids,
                "n_steps": counts.astype(np.int64),
            }
        )

    schema = "meter_id STRING, cluster_no INT, centre_w DOUBLE, n_steps BIGINT"
    return size_counts.groupBy("meter_id").applyInArrow(cluster_meter, schema)


def _cluster_by_aggregation(
    size_counts: DataFrame, initial_centroids: Sequence[float], max_iterations: int
) -> DataFrame:
    cluster_ids = range(len(initial_centroids))
    distances_expr = array(
        f"abs(size_w - centres[{cluster_id}])" for cluster_id in cluster_ids
    )
    counts_expr = array(
        f"sum(IF(_nearest = {cluster_id}, n, 0))" for cluster_id in cluster_ids
    )
    totals_expr = array(
        f"sum(IF(_nearest = {cluster_id}, n * size_w, 0))" for cluster_id in cluster_ids
    )
    means_expr = "transform(centres, (centre, i) -> coalesce(try_divide(_totals[i], _members[i]), centre))"
    model = (
        size_counts.select("meter_id")
        .distinct()
        .selectExpr("*", f"{literal(map(float, initial_centroids))} AS centres")
    )
    for _ in range(max_iterations):
        model = materialize(
            attach(size_counts, model.select("meter_id", "centres"), ["meter_id"])
            .selectExpr(
                "*",
                f"array_position({distances_expr}, array_min({distances_expr})) - 1 AS _nearest",
            )
            .groupBy("meter_id", "centres")
            .agg(*exprs(f"{counts_expr} AS _members", f"{totals_expr} AS _totals"))
            .selectExpr(
                "meter_id",
                "_members",
                f"{means_expr} != centres AS _moved",
                f"{means_expr} AS centres",
            )
        )
        if model.filter("_moved").isEmpty():
            break
    return model.selectExpr(
        "meter_id", "_members", "posexplode(centres) AS (cluster_no, centre_w)"
    ).selectExpr(
        "meter_id", "cluster_no", "centre_w", "_members[cluster_no] AS n_steps"
    )
