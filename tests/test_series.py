"""Test that operations on a series partitioned into blocks match those on the unpartitioned series."""

from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
)
from wattfleet.scaling.series import BLOCK_COLUMN, PartitionedSeries

EDGE_CASE_READINGS = make_edge_case_readings()


@pytest.fixture
def fleet(spark, either_plan) -> PartitionedSeries:
    return PartitionedSeries.split(
        readings_from_pandas(spark, EDGE_CASE_READINGS).selectExpr(
            "meter_id", "ts", "seq", "nanvl(p1, NULL) AS p1"
        )
    )


def test_skewed_timestamp_is_split_across_blocks(spark, small_limits):
    blocks = to_sorted_pandas(
        PartitionedSeries.split(readings_from_pandas(spark, EDGE_CASE_READINGS)).rows
    )
    assert blocks.groupby(["meter_id", BLOCK_COLUMN]).size().max() <= 60
    assert blocks.groupby("meter_id")[BLOCK_COLUMN].is_monotonic_increasing.all()


def test_lookback_spans_multiple_short_blocks(fleet):
    actual = to_sorted_pandas(
        fleet.look_back(7, lambda window: [f"lag(seq, 7) OVER ({window}) AS earlier"])
    )
    np.testing.assert_array_equal(
        actual["earlier"], EDGE_CASE_READINGS.groupby("meter_id")["seq"].shift(7)
    )


def test_row_numbers_are_consecutive_across_blocks(fleet):
    np.testing.assert_array_equal(
        to_sorted_pandas(fleet.numbered("place"))["place"],
        EDGE_CASE_READINGS.groupby("meter_id").cumcount(),
    )


def test_latest_match_is_forward_filled_across_blocks(fleet):
    actual = to_sorted_pandas(
        fleet.latest("p1 > 2200", ["p1"], "match").selectExpr(
            "meter_id", "ts", "seq", "match.p1"
        )
    )
    np.testing.assert_array_equal(
        actual["p1"],
        EDGE_CASE_READINGS["p1"]
        .where(EDGE_CASE_READINGS["p1"] > 2200)
        .groupby(EDGE_CASE_READINGS["meter_id"])
        .ffill(),
    )


@pytest.mark.parametrize("shortest", [1, 3])
def test_runs_continue_across_blocks(fleet, shortest):
    expected = []
    for meter_id, meter_readings in EDGE_CASE_READINGS.groupby("meter_id"):
        state_groups = groupby(
            meter_readings.itertuples(),
            key=lambda row: None if pd.isna(row.p1) else row.p1 > -300,
        )
        runs = [(state, list(group)) for state, group in state_groups]
        for (state, run), next_run in zip(runs, [*runs[1:], None], strict=True):
            if len(run) >= shortest:
                next_ts = next_run and next_run[1][0].ts
                expected.append(
                    (
                        meter_id,
                        run[0].ts,
                        run[0].seq,
                        state,
                        run[-1].ts,
                        len(run),
                        next_ts,
                    )
                )
    runs_df = fleet.runs("p1 > -300", keep=f"n_rows >= {shortest}").rows
    assert (
        rows(runs_df, "meter_id", "ts", "seq", "state", "last_ts", "n_rows", "next_ts")
        == expected
    )
