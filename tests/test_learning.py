"""Tests for the load models against synthetic ground truth, reference implementations and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    NAN,
    START_TIME,
    at,
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
    make_meter_readings,
)
from tests.compare import run_sql
from wattfleet.operators import appliances, disaggregation, profiles
from wattfleet.plans import learning

HOURLY_MEANS_SQL = """
SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(psys) AS watts
FROM readings WHERE isfinite(psys) GROUP BY ALL"""


def reference_k_means(
    step_sizes: list[float], iterations: int
) -> list[tuple[float, int]]:
    centroids = list(appliances.SIZE_CLASSES_W)
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for size in step_sizes:
            distances = [abs(size - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(size)
        centroids = [
            np.mean(members) if members else centroid
            for members, centroid in zip(clusters, centroids, strict=True)
        ]
    return [
        (centroid, len(members))
        for centroid, members in zip(centroids, clusters, strict=True)
    ]


def test_step_peaks_exceed_previous_bin_and_may_tie_next_bin(spark):
    steps = [105, -105, 115, -115, 49, 4000, -4001, 2000, -2000, 2000]
    readings_df = make_meter_readings(
        spark, [at(second) for second in range(11)], p1=np.cumsum([0, *steps]).tolist()
    )
    assert rows(
        appliances.find_step_peaks(readings_df, ["p1"]).drop("meter_id", "measure")
    ) == [
        (1, 200, 3, 2, 2000),
        (2, 10, 2, 1, 105),
        (3, 399, 1, 1, 4000),
    ]


def test_step_clusters_match_reference_k_means(spark, either_plan):
    tied_pdf = pd.DataFrame(
        {
            "meter_id": "tied",
            "ts": [at(0), at(1)],
            "seq": [1000, 1001],
            "p1": [0.0, 300.0],
        }
    )
    readings_pdf = pd.concat([make_edge_case_readings(), tied_pdf], ignore_index=True)
    expected = []
    for meter_id, power in readings_pdf.groupby("meter_id")["p1"]:
        if step_sizes := [size for size in power.diff().abs() if 50 <= size <= 4000]:
            clusters = reference_k_means(step_sizes, iterations=3)
            expected += [
                pytest.approx((meter_id, cluster_no, *cluster))
                for cluster_no, cluster in enumerate(clusters)
            ]
    assert (
        rows(
            appliances.cluster_switching_steps(
                readings_from_pandas(spark, readings_pdf), "p1", max_iterations=3
            )
        )
        == expected
    )


def test_fleet_step_clusters_match_reference_k_means(spark, data_dir):
    step_sizes_sql = """SELECT meter_id, list(size) AS sizes FROM (
        SELECT meter_id, abs(psys - lag(psys) OVER (PARTITION BY meter_id ORDER BY ts, seq)) AS size FROM readings
    ) WHERE size BETWEEN 50 AND 4000 GROUP BY meter_id ORDER BY meter_id"""
    expected = [
        cluster
        for step_sizes in run_sql(data_dir, step_sizes_sql)["sizes"].to_pylist()
        for cluster in reference_k_means(step_sizes, 20)
    ]
    result_pdf = to_sorted_pandas(
        learning.cluster_step_sizes(spark, data_dir), "meter_id", "cluster_no"
    )
    np.testing.assert_allclose(result_pdf[["centre_w", "n_steps"]], expected)


def test_disaggregation_recovers_synthetic_appliance_energy(spark, either_plan):
    minutes = np.arange(2 * 1440)
    is_on_by_watts = {120: (minutes + 10) % 53 < 20, 2000: (minutes + 30) % 360 < 47}
    power = np.random.default_rng(0).normal(60, 2, len(minutes))
    power += sum(watts * is_on for watts, is_on in is_on_by_watts.items())
    power[[200, 1700]] = NAN
    timestamps = START_TIME + pd.to_timedelta(minutes, "min")
    readings_pdf = pd.DataFrame(
        {"meter_id": "A", "seq": minutes, "ts": timestamps, "p1": power}
    )
    result_pdf = to_sorted_pandas(
        disaggregation.estimate_daily_appliance_energy(
            readings_from_pandas(spark, readings_pdf), ["p1"]
        ),
        "day",
        "appliance",
    )

    energy = result_pdf.groupby("power_w")["energy_kwh"].sum()
    np.testing.assert_allclose(energy.index, list(is_on_by_watts), rtol=0.01)
    complete_runs = {
        watts: np.trim_zeros(is_on - 1) + 1 for watts, is_on in is_on_by_watts.items()
    }
    np.testing.assert_allclose(
        energy,
        [watts * runs.sum() / 60_000 for watts, runs in complete_runs.items()],
        rtol=0.05,
    )
    assert result_pdf["energy_kwh"].sum() == pytest.approx(
        np.nanmean(power) * 48 / 1000, rel=0.01
    )
    np.testing.assert_allclose(result_pdf.groupby("day")["share"].sum(), 1)


def test_simultaneous_switching_is_not_detected_as_third_appliance(spark):
    separate_pattern = [0, 2000, 2000, 0, 3400, 0]
    simultaneous_pattern = [0, 5400, 0, 2000, 3400, 0, 3400, 2000, 0]
    power = [50 + watts for watts in separate_pattern * 8 + simultaneous_pattern * 4]
    readings_df = make_meter_readings(
        spark, [at(360 * step) for step in range(len(power))], p1=power
    )
    result_df = disaggregation.estimate_daily_appliance_energy(readings_df, ["p1"])
    assert rows(result_df, "appliance", "n_runs", "round(energy_kwh, 6)") == [
        ("other", None, 0.415),
        ("p1_2000W", 20, 5.6),
        ("p1_3400W", 20, 6.8),
    ]


def test_multi_day_runs_are_counted_excluding_outages(spark):
    hours = [hour for hour in range(4 * 40) if not 50 < hour < 55]
    power = [50 + 2000 * (5 <= hour % 40 < 35) for hour in hours]
    readings_df = make_meter_readings(
        spark, [at(3600 * hour) for hour in hours], p1=power
    )
    result_pdf = to_sorted_pandas(
        disaggregation.estimate_daily_appliance_energy(readings_df, ["p1"]),
        "day",
        "appliance",
    )

    heater_pdf = result_pdf[result_pdf["appliance"] == "p1_2000W"]
    assert heater_pdf["on_s"].sum() == pytest.approx((4 * 30 - 5) * 3600, rel=0.02)
    np.testing.assert_allclose(
        heater_pdf["energy_kwh"], 2 * heater_pdf["on_s"] / 3600, atol=1e-3
    )
    assert result_pdf.groupby("day")["uncovered_s"].first().tolist() == [
        0,
        0,
        5 * 3600,
        0,
        0,
        0,
        9 * 3600,
    ]


def test_fleet_appliance_shares_sum_to_one_per_phase(spark, data_dir):
    result_pdf = to_sorted_pandas(
        learning.disaggregate_appliances(spark, data_dir),
        "meter_id",
        "day",
        "measure",
        "appliance",
    )
    assert not result_pdf.duplicated(["meter_id", "day", "measure", "appliance"]).any()
    assert (result_pdf["energy_kwh"] >= 0).all()
    detected_pdf = result_pdf.dropna(subset="power_w")
    assert (detected_pdf["on_s"] + detected_pdf["uncovered_s"]).max() <= 86_400
    np.testing.assert_allclose(
        detected_pdf["energy_kwh"] * 3.6e6 / detected_pdf["power_w"],
        detected_pdf["on_s"],
        atol=0.5,
    )
    np.testing.assert_allclose(
        result_pdf.dropna(subset="share")
        .groupby(["meter_id", "day", "measure"])["share"]
        .sum(),
        1,
    )


def test_day_clusters_are_compact_with_correct_centroid_distances(spark, data_dir):
    hourly_pdf = run_sql(data_dir, HOURLY_MEANS_SQL).to_pandas()
    profiles_pdf = hourly_pdf.pivot_table(
        "watts",
        ["meter_id", hourly_pdf["hour_start"].dt.date],
        hourly_pdf["hour_start"].dt.hour,
    ).dropna()
    profiles_pdf = profiles_pdf[profiles_pdf.abs().mean(axis=1) > 0]
    levels = profiles_pdf.abs().mean(axis=1).to_numpy()
    shapes = profiles_pdf.to_numpy() / levels[:, None]

    result_pdf = to_sorted_pandas(
        learning.cluster_day_profiles(spark, data_dir), "meter_id", "day"
    )
    assert (
        list(zip(result_pdf["meter_id"], result_pdf["day"], strict=True))
        == profiles_pdf.index.tolist()
    )
    np.testing.assert_allclose(result_pdf["level_w"], levels)
    assert result_pdf["peak_hour"].tolist() == shapes.argmax(axis=1).tolist()

    labels = result_pdf["cluster_no"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        shapes[:, None]
        - [shapes[labels == cluster_no].mean(axis=0) for cluster_no in range(4)],
        axis=2,
    )
    np.testing.assert_allclose(
        result_pdf["distance"], distances[np.arange(len(labels)), labels], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(result_pdf["distance"] ** 2) <= 0.85 * np.sum(
        (shapes - shapes.mean(axis=0)) ** 2
    )


def test_day_clustering_is_scale_invariant(spark):
    peak_hours = [2, 8, 14, 20] * 3
    power = [
        (day + 1) * (500 if hour == peak_hour else -20)
        for day, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    idle_day = [0] * 24
    incomplete_day = [NAN, *[1] * 23]
    power += idle_day + incomplete_day
    clusters = profiles.cluster_days(
        make_meter_readings(
            spark, [at(3600 * hour) for hour in range(len(power))], psys=power
        )
    )
    result_pdf = to_sorted_pandas(clusters.days, "day")
    assert result_pdf["peak_hour"].tolist() == peak_hours
    assert (
        result_pdf["cluster_no"].tolist() == result_pdf["cluster_no"][:4].tolist() * 3
    )
    assert (
        rows(clusters.mean_shapes, "n_days", "array_max(mean_shape)") == [(3, 12.5)] * 4
    )


@pytest.mark.parametrize("hours", [23, 48])
def test_day_clustering_handles_no_complete_days_and_identical_profiles(spark, hours):
    readings_df = make_meter_readings(
        spark,
        [at(3600 * hour) for hour in range(hours)],
        psys=[1 + hour % 24 for hour in range(hours)],
    )
    actual = rows(
        profiles.cluster_days(readings_df).days, "cluster_no", "peak_hour", "distance"
    )
    assert actual == [(0, 23, 0)] * (hours // 24)


def test_forecast_beats_median_baseline_on_held_out_days(spark, data_dir):
    hourly_pdf = run_sql(data_dir, HOURLY_MEANS_SQL).to_pandas()
    training_stats_pdf = (
        hourly_pdf[hourly_pdf["hour_start"] < learning.FORECAST_START]
        .groupby("meter_id")["watts"]
        .agg(["size", "median"])
    )
    baselines = training_stats_pdf.loc[training_stats_pdf["size"] >= 72, "median"]

    result_pdf = to_sorted_pandas(
        learning.forecast_hourly_load(spark, data_dir), "meter_id", "hour_start"
    ).merge(hourly_pdf, how="left")
    assert result_pdf["meter_id"].tolist() == np.repeat(baselines.index, 72).tolist()
    np.testing.assert_allclose(result_pdf["baseline_w"], np.repeat(baselines, 72))
    np.testing.assert_allclose(result_pdf["actual_w"], result_pdf["watts"])
    assert np.isfinite(result_pdf["forecast_w"]).all()
    mae = (
        result_pdf[["forecast_w", "baseline_w"]]
        .sub(result_pdf["actual_w"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_w"] < 0.7 * mae["baseline_w"]


def test_forecast_learns_weekend_pattern_without_data_leakage(spark):
    timestamps = [at(3600 * hour) for hour in range(17 * 24)]
    forecast_start = START_TIME + timedelta(days=14)
    true_power = [
        1000 if ts.weekday() < 5 and 8 <= ts.hour < 17 else 100 for ts in timestamps
    ]
    logged_power = [
        watts if ts < forecast_start else 1e6
        for ts, watts in zip(timestamps, true_power, strict=True)
    ]
    logged_power[10], logged_power[100] = NAN, None
    result_pdf = to_sorted_pandas(
        profiles.forecast_load(
            make_meter_readings(spark, timestamps, psys=logged_power), forecast_start
        ),
        "hour_start",
    )
    assert result_pdf["forecast_w"].tolist() == true_power[-72:]
