"""Moving averages over row-based windows. Multiple measures share one sort, with one output column per measure."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs, comma_join
from wattfleet.functions.values import finite_or_null
from wattfleet.readings import READING_KEY_COLUMNS, as_measure_list, project
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.series import BLOCK_COLUMN, PartitionedSeries


def compute_rolling_mean(
    readings: DataFrame,
    measure: str | Sequence[str] = "p1",
    size: int = 60,
    table_stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute the trailing mean over ``size`` rows. The result is null unless the window has ``size`` finite values."""
    if size < 1:
        raise ValueError("A rolling mean needs at least one row")
    measures = as_measure_list(measure)

    def build_mean_exprs(window: str) -> list[str]:
        is_full_expr = f"lag(true, {size - 1}, false) OVER ({window})"
        frame = f"OVER ({window} ROWS {size - 1} PRECEDING)"
        sum_exprs = {name: f"nanvl(sum({name}) {frame}, NULL)" for name in measures}
        return [
            f"IF({is_full_expr}, {sum_expr} / {size}, NULL) AS {name}_rolling"
            for name, sum_expr in sum_exprs.items()
        ]

    # Spark rescans the window frame for every row. NaN propagates through the sum, which avoids a separate count.
    values = readings.selectExpr(
        *READING_KEY_COLUMNS,
        *(f"nvl({finite_or_null(name)}, double('nan')) AS {name}" for name in measures),
    )
    series = PartitionedSeries.split(values, census=table_stats)
    return series.look_back(size - 1, build_mean_exprs).select(
        *READING_KEY_COLUMNS, *(f"{name}_rolling" for name in measures)
    )


def compute_ewma(
    readings: DataFrame,
    measure: str | Sequence[str] = "p1",
    span: float = 20,
    table_stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute the exponentially weighted moving average, with a per-row decay of (span - 1) / (span + 1).

    A row with a missing value still decays the weights and repeats the previous mean. The mean is a ratio of two
    linear recurrences, so each block is first aggregated independently. A short sequential pass over those aggregates
    gives the exact initial state of every block, and all blocks are then smoothed in parallel.
    """
    if span <= 1:
        raise ValueError("The span must exceed 1")
    decay = (span - 1) / (span + 1)
    measures = as_measure_list(measure)
    series = PartitionedSeries.split(project(readings, measures), census=table_stats)
    # Both passes over the blocks reuse this shuffle.
    blocks = series.rows.repartition("meter_id", BLOCK_COLUMN)
    last_position_exprs = []
    agg_exprs = ["count(*) AS n_rows"]
    state_fields = ["meter_id STRING", f"{BLOCK_COLUMN} BIGINT"]
    for name in measures:
        last_position_column = f"{name}_last_place"
        weight_expr = (
            f"IF({name} IS NULL, NULL, pow({decay}D, {last_position_column} - _place))"
        )
        last_position_exprs.append(
            f"max(IF({name} IS NULL, 0, _place)) OVER (PARTITION BY meter_id, {BLOCK_COLUMN}) AS {last_position_column}"
        )
        agg_exprs += [
            f"max({last_position_column}) AS {last_position_column}",
            f"sum({weight_expr} * {name}) AS {name}_total",
        ]
        agg_exprs.append(f"sum({weight_expr}) AS {name}_weight")
        state_fields += [f"{name}_mean DOUBLE", f"{name}_weight DOUBLE"]
    initial_states = (
        blocks.selectExpr("*", f"row_number() OVER ({series.in_block}) AS _place")
        .selectExpr("*", *last_position_exprs)
        .groupBy("meter_id", BLOCK_COLUMN)
        .agg(*exprs(*agg_exprs))
        .groupBy("meter_id")
        .applyInArrow(
            lambda block_sums: _starts(block_sums, measures, decay),
            comma_join(state_fields),
        )
    )
    return (
        blocks.groupBy("meter_id", BLOCK_COLUMN)
        .cogroup(initial_states.groupBy("meter_id", BLOCK_COLUMN))
        .applyInArrow(
            lambda block, initial_state: _smooth_block(
                block, initial_state, measures, decay
            ),
            series.rows.drop(BLOCK_COLUMN).schema,
        )
        .selectExpr(
            *READING_KEY_COLUMNS, *(f"{name} AS {name}_ewma" for name in measures)
        )
    )


def _starts(block_sums: pa.Table, measures: Sequence[str], decay: float) -> pa.Table:
    """Compute the initial means and weights of a meter's blocks. Each block's sums are as of its last non-null row."""
    block_sums = block_sums.sort_by(BLOCK_COLUMN)
    blocks = block_sums.to_pylist()
    columns = {
        "meter_id": block_sums["meter_id"],
        BLOCK_COLUMN: block_sums[BLOCK_COLUMN],
    }
    for name in measures:
        mean, weight, means, weights = np.nan, 0.0, [], []
        for block in blocks:
            means.append(mean)
            weights.append(weight)
            if last_position := block[f"{name}_last_place"]:
                decayed_weight = weight * decay**last_position
                weight = decayed_weight + block[f"{name}_weight"]
                mean = (
                    (decayed_weight * mean if decayed_weight else 0)
                    + block[f"{name}_total"]
                ) / weight
            weight *= decay ** (block["n_rows"] - last_position)
        columns |= {f"{name}_mean": means, f"{name}_weight": weights}
    return pa.table(columns)


def _smooth_block(
    block: pa.Table, initial_state: pa.Table, measures: Sequence[str], decay: float
) -> pa.Table:
    sort_indices = np.lexsort((block["seq"].to_numpy(), block["ts"].to_numpy()))
    smoothed = block.select(READING_KEY_COLUMNS)
    for name in measures:
        mean = initial_state[f"{name}_mean"][0].as_py()
        weight = initial_state[f"{name}_weight"][0].as_py()
        values = np.append(mean, block[name].to_numpy()[sort_indices])
        has_value = ~np.isnan(values)
        weights = np.append(weight, has_value[1:])
        sums = np.stack([np.where(has_value, values, 0) * weights, weights])
        # Prefix scan: each iteration doubles the number of rows that a sum covers.
        for offset in 2 ** np.arange(len(sort_indices).bit_length()):
            sums[:, offset:] += decay**offset * sums[:, :-offset]
        has_value[0] = False
        means = np.empty(len(sort_indices))
        means[sort_indices] = np.append(mean, sums[0, has_value] / sums[1, has_value])[
            np.cumsum(has_value[1:])
        ]
        smoothed = smoothed.append_column(name, pa.array(means, from_pandas=True))
    return smoothed
