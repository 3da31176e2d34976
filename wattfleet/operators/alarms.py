"""Operators for alarms reported by meters and alarms derived from their readings."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattfleet.catalog import Coil
from wattfleet.functions.sql import array, exprs, comma_join, literal
from wattfleet.functions.times import DAY_EXPR, epoch_seconds, seconds_between
from wattfleet.functions.values import finite_or_null, is_finite
from wattfleet.readings import READING_KEY_COLUMNS, project
from wattfleet.scaling.series import BLOCK_COLUMN, PartitionedSeries
from wattfleet.scaling.skew import attach
from wattfleet.sources.coils import (
    decode_alarm_masks,
    explode_coils,
    decode_active_coils,
)
from wattfleet.workspace import materialize

# Alarm thresholds from the meter's documentation.
VOLTAGE_TOLERANCE_PERCENT = 20
FREQUENCY_LIMITS_HZ = (45, 65)

# Monitored measures, mapped to their alarm code suffixes.
PHASE_VOLTAGES = {"v1n": "1", "v2n": "2", "v3n": "3"}
LINE_VOLTAGES = {"v12": "12", "v23": "23", "v31": "31"}
CURRENTS = {"a1": "1", "a2": "2", "a3": "3", "an": "N", "asys": "∑"}


class _LimitCheck(NamedTuple):
    code: str
    measure: str
    condition: str


def get_active_warnings(frames: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Return one warning for each active alarm bit."""
    message_expr = "concat('Warning: Coil ', code, ' (', descr, ') is ON!') AS message"
    return decode_active_coils(frames, coils).selectExpr(
        *READING_KEY_COLUMNS, "code", message_expr
    )


def find_limit_violations(
    readings: DataFrame,
    nominal_v: float = 230,
    full_scale_a: float = 80,
    start_a: float | None = None,
) -> DataFrame:
    """Derive alarms from stored readings. Comparisons are strict; under-current is checked only with ``start_a``."""
    low_v, high_v = (
        nominal_v * (100 + sign * VOLTAGE_TOLERANCE_PERCENT) / 100 for sign in (-1, 1)
    )
    checks = [
        _LimitCheck(
            "F", "f", f"f < {FREQUENCY_LIMITS_HZ[0]} OR f > {FREQUENCY_LIMITS_HZ[1]}"
        )
    ]
    for voltages, factor in ((PHASE_VOLTAGES, 1), (LINE_VOLTAGES, math.sqrt(3))):
        for measure, suffix in voltages.items():
            checks.append(
                _LimitCheck(f"OV{suffix}", measure, f"{measure} > {high_v * factor}D")
            )
            checks.append(
                _LimitCheck(f"UV{suffix}", measure, f"{measure} < {low_v * factor}D")
            )
    for measure, suffix in CURRENTS.items():
        checks.append(
            _LimitCheck(f"OI{suffix}", measure, f"abs({measure}) > {full_scale_a}D")
        )
        if start_a is not None:
            checks.append(
                _LimitCheck(f"UI{suffix}", measure, f"abs({measure}) < {start_a}D")
            )
    checks = [check for check in checks if check.measure in readings.columns]

    violations_expr = array(
        f"IF({check.condition}, CAST({check.measure} AS DOUBLE), NULL)"
        for check in checks
    )
    return (
        readings.filter(" OR ".join(check.condition for check in checks))
        .selectExpr(
            *READING_KEY_COLUMNS, f"posexplode({violations_expr}) AS (_test, value)"
        )
        .filter(is_finite("value"))
        .selectExpr(
            *READING_KEY_COLUMNS,
            f"{literal([check.code for check in checks])}[_test] AS code",
            f"{literal([check.measure for check in checks])}[_test] AS measure",
            "value",
        )
    )


def find_alarm_episodes(frames: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Return one row per run of consecutive frames with a coil on, with its start time, duration and clear time."""
    masks = PartitionedSeries.split(decode_alarm_masks(frames, coils).distinct())
    # For each coil, keep only the frames where it is on or has just cleared, plus the first frame of each block.
    relevant_bits_expr = (
        f"mask | lag(mask, 1, -1L) OVER ({masks.in_block}) AS _of_interest"
    )
    coil_states = (
        explode_coils(
            masks.rows.selectExpr("*", relevant_bits_expr).filter("_of_interest != 0"),
            coils,
        )
        .filter("bit_get(_of_interest, bit_no) = 1")
        .select(*READING_KEY_COLUMNS, BLOCK_COLUMN, "code", "is_on")
    )
    return (
        PartitionedSeries(coil_states, ["meter_id", "code"])
        .runs("is_on", keep="state")
        .rows.selectExpr(
            "meter_id",
            "code",
            "seq AS start_seq",
            "ts AS start_ts",
            "last_ts AS last_on_ts",
            "next_ts AS cleared_ts",
            "n_rows AS n_frames",
            f"{seconds_between('ts', 'next_ts')} AS duration_s",
        )
    )


def with_latest_reading(
    frames: DataFrame, coils: Sequence[Coil], readings: DataFrame, max_age_s: int = 300
) -> DataFrame:
    """As-of join each active alarm to the latest value of its monitored measure, if at most ``max_age_s`` old.

    Alarms are rare, so readings are prefiltered: time is split into buckets of ``max_age_s``, and only readings in an
    alarm's bucket or the previous one are kept. These are unioned with the alarms into one series per meter and
    measure.
    """
    coils_with_measure = [coil for coil in coils if coil.measure]
    monitored_measures = sorted(
        {coil.measure for coil in coils_with_measure} & set(readings.columns)
    )
    bucket_expr = f"floor({epoch_seconds('ts')} / {max_age_s})"
    alarms = decode_active_coils(frames, coils_with_measure).select(
        *READING_KEY_COLUMNS, "code", "measure"
    )
    alarm_buckets = alarms.selectExpr(
        "meter_id",
        "measure",
        f"explode(array({bucket_expr} - 1, {bucket_expr})) AS _cell",
    ).distinct()
    bucketed_readings = project(readings, monitored_measures).selectExpr(
        "*", f"{bucket_expr} AS _cell"
    )
    measure_exprs = [
        f"IF(measure = {literal(name)}, {name}, NULL)" for name in monitored_measures
    ]
    value_expr = f"coalesce({comma_join([*measure_exprs, 'double(NULL)'])})"
    # These rows have a null seq after the union, so they sort before alarms in the same second.
    candidate_readings = (
        attach(bucketed_readings, alarm_buckets, ["meter_id", "_cell"])
        .selectExpr(*READING_KEY_COLUMNS, "measure", f"{value_expr} AS value")
        .filter("value IS NOT NULL")
        .groupBy("meter_id", "measure", "ts")
        .agg(*exprs("max_by(value, seq) AS value", "max(seq) AS reading_seq"))
    )
    age_expr = seconds_between("_latest.ts", "ts")
    return (
        PartitionedSeries.split(
            materialize(
                alarms.unionByName(candidate_readings, allowMissingColumns=True)
            ),
            ["meter_id", "measure"],
        )
        .latest("value IS NOT NULL", ["reading_seq", "value"], "_latest")
        .filter("code IS NOT NULL")
        .selectExpr(
            *READING_KEY_COLUMNS,
            "code",
            "measure",
            f"IF({age_expr} <= {max_age_s}, _latest, NULL) AS _latest",
        )
        .selectExpr(
            *READING_KEY_COLUMNS,
            "code",
            "measure",
            "_latest.reading_seq",
            f"{age_expr} AS age_s",
            "_latest.value",
        )
    )


def count_daily_overcurrent(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Count readings per meter and day that exceed the full-scale current configured at the time of the reading.

    ``devices`` holds the decoded device configuration.
    """
    abs_current_exprs = [
        f"abs({finite_or_null(phase)})" for phase in ("a1", "a2", "a3")
    ]
    currents = readings.selectExpr(
        *READING_KEY_COLUMNS, f"greatest({comma_join(abs_current_exprs)}) AS _amps"
    ).filter("_amps IS NOT NULL")
    # Settings have a null seq after the union, so they sort before readings in the same second.
    settings = devices.groupBy("meter_id", "ts").agg(
        *exprs("max_by(full_scale_a, seq) AS full_scale_a")
    )
    return (
        PartitionedSeries.split(
            currents.unionByName(settings, allowMissingColumns=True)
        )
        .latest("full_scale_a IS NOT NULL", ["full_scale_a"], "_setting")
        .filter("_amps IS NOT NULL")
        .groupBy(*exprs("meter_id", f"{DAY_EXPR} AS day"))
        .agg(
            *exprs(
                "count(*) AS n_readings",
                "count_if(_setting IS NULL) AS n_unrated",
                "count_if(_amps > _setting.full_scale_a) AS n_over",
                "max(_amps / _setting.full_scale_a) AS peak_ratio",
            )
        )
    )
