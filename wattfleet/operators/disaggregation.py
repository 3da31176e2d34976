"""Disaggregate a meter's energy into appliances using switching edges, following Hart (1992).

1. A step size that recurs on a phase in both directions is an appliance signature, unless it can be explained by two
   more frequent appliances switching simultaneously.
2. A falling edge ends a run if the appliance's previous edge was rising and the load has not dropped below the
   appliance's power in between.
3. A run's energy is its power times its duration excluding outages, split across the days it spans.
4. A phase's residual energy is reported as ``other``: the base load plus any variable or infrequent loads.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.functions.sql import exprs
from wattfleet.functions.times import (
    DAY_EXPR,
    DAY_SECONDS,
    start_of_day,
    seconds_between,
)
from wattfleet.operators.appliances import MIN_SWITCHING_STEP_W
from wattfleet.readings import PHASE_POWER_COLUMNS, unpivot_measures
from wattfleet.scaling.series import BLOCK_COLUMN, PartitionedSeries
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

PHASE_KEY_COLUMNS = ("meter_id", "measure")
OTHER_APPLIANCE = "other"

# Variance grows with step size, so steps are compared in log-scale bins with a width of 10 W plus 2.5% of the step.
_BIN_SCALE, _BIN_KNEE_W = 40, 400

# A step is assigned to the nearest candidate within this many bins. Two-appliance candidates get a distance penalty.
_MATCH_TOLERANCE_BINS = 2
_PAIR_PENALTY_BINS = 1

# Also count steps too small for an appliance, so the tail of the noise distribution is not mistaken for a peak.
_NOISE_W = 30

# An appliance is considered off while its phase draws less than this fraction of the appliance's power.
_RUNNING_SHARE = 0.75


def estimate_daily_appliance_energy(
    readings: DataFrame,
    measures: Sequence[str] = PHASE_POWER_COLUMNS,
    min_cycles: int = 3,
    max_gap_s: int = 4000,
) -> DataFrame:
    """Return one row per meter, day, phase and appliance with its ``power_w``, run count, on-time, energy and share.

    The rows for a phase and day sum to its total energy consumption. An appliance is named after its phase and power,
    and requires at least ``min_cycles`` steps in each direction. Runs may be of any length. A gap longer than
    ``max_gap_s`` between two values of a phase is an outage and is excluded from both energy and on-time.
    ``uncovered_s`` is the part of the day that falls in outages, before the first value or after the last.
    """
    phase_summary = materialize(_summarize_phase_days(readings, measures, max_gap_s))
    step_bin_expr = (
        f"CAST({_BIN_SCALE} * log1p(abs(edge.step_w) / {_BIN_KNEE_W}) AS INT)"
    )
    edges = phase_summary.filter("edge IS NOT NULL").selectExpr(
        *PHASE_KEY_COLUMNS, "edge.*", f"{step_bin_expr} AS bin"
    )
    steps = attach(
        edges, _learn_signatures(edges, min_cycles), [*PHASE_KEY_COLUMNS, "bin"]
    )
    daily_totals = phase_summary.groupBy(*PHASE_KEY_COLUMNS, "day").agg(
        *exprs(
            "sum(drawn_ws) / 3.6e6 AS _drawn_kwh",
            "sum(covered_s) AS _covered_s",
            "min(lowest_w) AS _lowest_w",
            "collect_list(outage) AS _outages",
        )
    )
    appliance_expr = "struct(power_w, n_runs, _run_s)"
    outage_overlap_expr = seconds_between(
        "greatest(since, outage.begins)", "least(ts, outage.ends)"
    )
    daily_appliances = (
        _split_at_midnight(_runs(steps))
        .join(daily_totals, [*PHASE_KEY_COLUMNS, "day"])
        .selectExpr(
            "*",
            f"aggregate(_outages, seconds, (rest, outage) -> rest - greatest({outage_overlap_expr}, 0)) AS _seen_s",
        )
        .filter("_seen_s > 0")
        .groupBy(*PHASE_KEY_COLUMNS, "day", "power_w")
        .agg(*exprs("count(*) AS n_runs", "sum(_seen_s) AS _run_s"))
        .groupBy(*PHASE_KEY_COLUMNS, "day")
        .agg(
            *exprs(
                "sum(power_w * _run_s) / 3.6e6 AS _run_kwh",
                f"collect_list({appliance_expr}) AS _all",
            )
        )
    )
    # A missed edge makes a run too long, so scale runs down if they exceed the energy consumed above the base load.
    base_load_kwh_expr = (
        "min(_lowest_w) OVER (PARTITION BY meter_id, measure) * _covered_s / 3.6e6"
    )
    return (
        daily_totals.join(daily_appliances, [*PHASE_KEY_COLUMNS, "day"], "left")
        .selectExpr(
            "*",
            f"least(greatest(_drawn_kwh - {base_load_kwh_expr}, 0), coalesce(_run_kwh, 0)) AS _explained_kwh",
        )
        .selectExpr("*", "explode_outer(array_append(_all, NULL)) AS _appliance")
        .selectExpr(
            "*",
            "_appliance.*",
            "_appliance._run_s * _explained_kwh / _run_kwh AS _on_s",
        )
        .selectExpr(
            "*",
            "coalesce(power_w * _on_s / 3.6e6, _drawn_kwh - _explained_kwh) AS energy_kwh",
        )
        .selectExpr(
            "meter_id",
            "day",
            "measure",
            f"coalesce(concat(measure, '_', CAST(round(power_w) AS BIGINT), 'W'), '{OTHER_APPLIANCE}') AS appliance",
            "power_w",
            "n_runs",
            "CAST(round(_on_s) AS BIGINT) AS on_s",
            "energy_kwh",
            "try_divide(energy_kwh, _drawn_kwh) AS share",
            f"{DAY_SECONDS} - _covered_s AS uncovered_s",
        )
    )


def _summarize_phase_days(
    readings: DataFrame, measures: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Aggregate each phase and day to one row per ``edge`` or ``outage``, plus one for all steady-state intervals.

    Each row holds the seconds it covers and the energy consumed during them, in watt-seconds.
    """
    intervals = PartitionedSeries.split(
        unpivot_measures(readings, measures), PHASE_KEY_COLUMNS
    ).look_back(
        1,
        lambda window: [
            f"lag(ts) OVER ({window}) AS since",
            f"lag(value) OVER ({window}) AS _before",
        ],
    )
    edge_expr = f"""IF(day = {DAY_EXPR} AND abs(value - _before) >= {_NOISE_W},
        struct(ts, seq, {BLOCK_COLUMN}, value - _before AS step_w, value AS load_w), NULL)"""
    outage_expr = f"""IF({seconds_between("since", "ts")} > {max_gap_s},
        struct(greatest(since, {start_of_day("day")}) AS begins, least(ts, {start_of_day("day + 1")}) AS ends), NULL)"""
    return (
        _split_at_midnight(intervals.filter("since IS NOT NULL"))
        .selectExpr(
            "*",
            f"{edge_expr} AS edge",
            f"{outage_expr} AS outage",
            "greatest((_before + value) / 2, 0) AS _watts",
        )
        .selectExpr("*", "IF(outage IS NULL, seconds, 0) AS _seconds")
        .groupBy(*PHASE_KEY_COLUMNS, "day", "edge", "outage")
        .agg(
            *exprs(
                "sum(_watts * _seconds) AS drawn_ws",
                "sum(_seconds) AS covered_s",
                "min(_watts) AS lowest_w",
            )
        )
    )


def _learn_signatures(edges: DataFrame, min_cycles: int) -> DataFrame:
    """Return every appliance's ``power_w`` and ``sense`` for each phase and step bin.

    ``sense`` is 1 if the appliance switches in the same direction as a step in that bin, -1 if it switches in the
    opposite direction, and 0 otherwise.
    """
    return (
        edges.groupBy(*PHASE_KEY_COLUMNS, "bin")
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(step_w > 0) AS n_up",
                "sum(abs(step_w)) AS total_w",
            )
        )
        .groupBy(*PHASE_KEY_COLUMNS)
        .applyInArrow(
            lambda histogram: _match_bins_to_appliances(
                histogram, _select_appliance_powers(histogram, min_cycles)
            ),
            "meter_id STRING, measure STRING, bin INT, power_w DOUBLE, sense DOUBLE",
        )
    )


def _to_bin_position(watts: np.ndarray | float) -> np.ndarray:
    return _BIN_SCALE * np.log1p(np.abs(watts) / _BIN_KNEE_W)


def _enumerate_power_combinations(powers: Sequence[float]) -> np.ndarray:
    """Return the signed power pairs that can form a step: each appliance alone, and plus or minus each smaller one."""
    pairs = [
        (large, sign * small)
        for small, large in combinations(sorted(powers), 2)
        for sign in (1, -1)
    ]
    return np.array([*((power, 0) for power in powers), *pairs]).reshape(-1, 2)


def _select_appliance_powers(histogram: pa.Table, min_cycles: int) -> list[float]:
    """Greedily select peaks of a phase's step histogram, most frequent first, skipping any that earlier ones explain."""
    bins = histogram["bin"].to_numpy()
    dense_histogram = np.zeros((3, bins.max() + 2))
    dense_histogram[:, bins] = [
        histogram[name].to_numpy() for name in ("n", "n_up", "total_w")
    ]
    below, current, above = (dense_histogram[:, bins + offset] for offset in (-1, 0, 1))
    n, n_up, total_w = below + current + above
    peaks = np.flatnonzero(
        (current[0] > below[0])
        & (current[0] >= above[0])
        & (np.minimum(n_up, n - n_up) >= min_cycles)
    )

    powers: list[float] = []
    for peak in sorted(peaks, key=lambda peak: (-n[peak], bins[peak])):
        power = total_w[peak] / n[peak]
        distances = np.abs(
            _to_bin_position(_enumerate_power_combinations(powers).sum(axis=1))
            - _to_bin_position(power)
        )
        if power >= MIN_SWITCHING_STEP_W and np.all(
            distances > _MATCH_TOLERANCE_BINS - _PAIR_PENALTY_BINS
        ):
            powers.append(power)
    return powers


def _match_bins_to_appliances(histogram: pa.Table, powers: Sequence[float]) -> pa.Table:
    candidates = _enumerate_power_combinations(powers)
    distances = np.abs(
        histogram["bin"].to_numpy()[:, None]
        + 0.5
        - _to_bin_position(candidates.sum(axis=1))
    )
    distances += _PAIR_PENALTY_BINS * (candidates[:, 1] != 0)
    # Append a fallback candidate meaning that no known appliance switched.
    best_indices = np.column_stack(
        [distances, np.full(len(distances), _MATCH_TOLERANCE_BINS)]
    ).argmin(axis=1)
    best_matches = np.vstack([candidates, [0, 0]])[best_indices]
    powers = np.array(powers, float)
    directions = np.sum(
        np.sign(best_matches)[:, :, None]
        * (np.abs(best_matches)[:, :, None] == powers),
        axis=1,
    )
    bins = histogram.select([*PHASE_KEY_COLUMNS, "bin"]).take(
        np.repeat(np.arange(len(best_matches)), len(powers))
    )
    return bins.append_column(
        "power_w", [np.tile(powers, len(best_matches))]
    ).append_column("sense", [directions.ravel()])


def _runs(steps: DataFrame) -> DataFrame:
    """Return a run from ``since`` to ``ts`` for each on event directly followed by the same appliance's off event."""
    min_load_expr = f"{_RUNNING_SHARE}D * power_w"
    event_expr = f"""CASE
        WHEN sense * step_w > 0 THEN 'on'
        WHEN sense * step_w < 0 THEN 'off'
        WHEN load_w < {min_load_expr} AND load_w - step_w >= {min_load_expr} THEN 'missed off'
    END AS _event"""
    return (
        PartitionedSeries(
            steps.selectExpr("*", event_expr).filter("_event IS NOT NULL"),
            [*PHASE_KEY_COLUMNS, "power_w"],
        )
        .look_back(
            1,
            lambda window: [
                f"lag(ts) OVER ({window}) AS since",
                f"lag(_event) OVER ({window}) AS _before",
            ],
        )
        .filter("_before = 'on' AND _event = 'off'")
        .select(*PHASE_KEY_COLUMNS, "power_w", "since", "ts")
    )


def _split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval from ``since`` to ``ts`` into one row per ``day``, with its ``seconds`` on that day."""
    seconds_expr = seconds_between(
        f"greatest(since, {start_of_day('day')})",
        f"least(ts, {start_of_day('day + 1')})",
    )
    return (
        intervals.selectExpr(
            "*",
            f"explode(sequence(0, datediff({DAY_EXPR}, CAST(since AS DATE)))) AS _days_back",
        )
        .selectExpr("*", f"{DAY_EXPR} - _days_back AS day")
        .selectExpr("*", f"{seconds_expr} AS seconds")
    )
