import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    INF,
    NAN,
    at,
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
    make_meter_readings,
)
from wattfleet.operators import fleet, resample
from wattfleet.operators.buckets import BucketRule


@pytest.mark.parametrize(
    "rule", ["1800s", "7min", "5h", "2D", "W-MON", "2W", "ME", "3ME"]
)
def test_downsampled_means_match_pandas(spark, rule):
    readings = make_edge_case_readings()
    readings.loc[readings.index[-1], "ts"] = pd.Timestamp("2024-08-31 23:59:59")
    expected = (
        readings.set_index("ts")
        .groupby("meter_id")["p1"]
        .resample(rule)
        .mean()
        .reset_index()
    )
    actual = to_sorted_pandas(
        resample.downsample_to_means(readings_from_pandas(spark, readings), rule),
        "meter_id",
        "bucket",
    )
    assert actual["bucket"].tolist() == expected["ts"].tolist()
    np.testing.assert_allclose(actual["p1"], expected["p1"])


@pytest.mark.parametrize(
    "rule", ["", "0min", "often", "5 min", "-5min", "1.5H", "W-XYZ"]
)
def test_rejects_unknown_resampling_rule(rule):
    with pytest.raises(ValueError, match="Unknown resampling rule"):
        BucketRule.parse(rule)


def test_statistics_skip_missing_values_and_keep_empty_buckets(spark):
    readings = make_meter_readings(
        spark,
        [at(299), at(0), at(0), at(10), at(20), at(299), at(600)],
        p1=[4, NAN, 3, -9, 1, INF, 40],
    )
    statistics = ["count", "median", "sum", "prod", "var", *resample.OHLC_STATISTICS]
    assert rows(
        resample.resample(readings, "5min", {"p1": statistics}).drop("meter_id")
    ) == [
        (
            at(0),
            6,
            4,
            2,
            -1,
            -108,
            pytest.approx(np.var([4, 3, -9, 1], ddof=1)),
            3,
            4,
            -9,
            4,
        ),
        (at(300), 0, 0, *[None] * 8),
        (at(600), 1, 1, 40, 40, 40, None, 40, 40, 40, 40),
    ]
    with pytest.raises(ValueError, match="mode"):
        resample.resample(readings, "5min", {"p1": ["mode"]})


def test_calendar_rollup_matches_pandas_at_every_level(spark, either_plan):
    readings = make_edge_case_readings()
    rollup = to_sorted_pandas(
        resample.compute_calendar_rollup(readings_from_pandas(spark, readings), "p1"),
        "meter_id",
        "bucket",
    )
    for level, rule in {
        "hour": "h",
        "day": "D",
        "week": "W-MON",
        "month": "ME",
    }.items():
        buckets = readings.set_index("ts").groupby("meter_id")["p1"].resample(rule)
        expected = buckets.agg(["count", "min", "mean", "median", "max"])
        actual = (
            rollup[rollup["level"] == level]
            .drop(columns="level")
            .set_index(["meter_id", "bucket"])
        )
        assert actual.index.tolist() == expected.index.tolist()
        np.testing.assert_allclose(actual, expected)


def test_stacked_layers_preserve_signs_and_skip_null_means(spark):
    layers_df = resample.compute_stacked_layers(
        make_meter_readings(spark, [at()], p1=[None], p2=[-30], p3=[100])
    )
    assert rows(layers_df.drop("meter_id", "bucket")) == [
        (1, "p3", 100, 0, 100),
        (2, "p1", None, 100, 100),
        (3, "p2", -30, 100, 70),
    ]


def test_day_matrix_pads_to_full_days(spark):
    readings = make_meter_readings(spark, [at(130), at(days=1)], p1=[100, -5])
    matrix = to_sorted_pandas(
        resample.day_matrix(readings, measures=["p1"]), "day", "slot"
    )
    assert len(matrix) == 2 * 720
    assert matrix["p1_mean"].dropna().to_dict() == {1: 100, 720: -5}
    assert matrix["p1_log"].dropna().to_dict() == {1: 2}


def test_load_curve_counts_each_meter_once_and_flags_earliest_peak(spark):
    readings = make_meter_readings(
        spark, [at(0), at(1), at(300)], psys=[10, 30, 15]
    ).union(make_meter_readings(spark, [at(2)], "B", psys=[-5]))
    assert rows(fleet.compute_load_curve(readings)) == [
        (at(0), 2, 15, 20, True),
        (at(300), 1, 15, 15, False),
    ]
