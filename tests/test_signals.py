"""Test step changes, histograms, moving averages and spectra against NumPy, pandas and reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    INF,
    NAN,
    START_TIME,
    at,
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
    make_meter_readings,
)
from wattfleet.operators import histograms, smoothing, spectra, steps
from wattfleet.operators.histograms import Bins
from wattfleet.plans import signals
from wattfleet.sources.tables import table_path

EDGE_CASE_READINGS = make_edge_case_readings()


def make_evenly_spaced_readings(
    length_by_meter: dict[str, int], spacing_s: int = 600
) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    meter_frames = [
        pd.DataFrame({"meter_id": meter_id, "place": np.arange(length)})
        for meter_id, length in length_by_meter.items()
    ]
    readings = pd.concat(meter_frames, ignore_index=True)
    return readings.assign(
        seq=readings.index,
        ts=START_TIME + pd.to_timedelta(spacing_s * readings.pop("place"), unit="s"),
        p1=rng.normal(230, 20, len(readings)),
    )


def reference_dft(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return (
        np.exp(-2j * np.pi * (np.outer(indices, indices) % len(values)) / len(values))
        @ values
    )


def test_histogram_includes_upper_edge_and_drops_out_of_range_values(spark):
    readings = make_meter_readings(
        spark, [at()] * 8, p1=[0, 9.999, 10, 4000, 4001, -1, NAN, INF]
    )
    counts = to_sorted_pandas(
        histograms.count_values(readings, ["p1"], Bins(0, 4000, 400)), "bin"
    )["p1_n"]
    assert len(counts) == 400
    assert counts[counts > 0].to_dict() == {0: 2, 1: 1, 399: 1}


def test_daily_step_counts_match_numpy_histograms(spark, either_plan):
    actual = to_sorted_pandas(
        histograms.daily_step_counts(
            readings_from_pandas(spark, EDGE_CASE_READINGS), ["p1"]
        ),
        "meter_id",
        "day",
        "bin",
    )
    expected = []
    for _, meter_readings in EDGE_CASE_READINGS.groupby("meter_id"):
        for day in pd.date_range(
            meter_readings["ts"].min().date(), meter_readings["ts"].max().date()
        ):
            power = meter_readings.loc[meter_readings["ts"].dt.floor("D") == day, "p1"]
            step_sizes = np.concatenate(
                [power.diff(lag).abs().dropna() for lag in (1, 2, 3, 4)]
            )
            expected.extend(np.histogram(step_sizes, bins=400, range=(0, 4000))[0])
    assert actual["p1_n"].tolist() == expected


def test_step_noise_excludes_large_steps(spark):
    readings = make_meter_readings(
        spark, [at(second) for second in range(4)], p1=[100, 110, 160, 150]
    )
    assert rows(steps.step_noise(readings)) == [
        ("A", at(), 2, pytest.approx(14.142136))
    ]


@pytest.mark.parametrize("size", [1, 6])
def test_rolling_mean_matches_pandas(spark, size):
    actual = to_sorted_pandas(
        smoothing.compute_rolling_mean(
            readings_from_pandas(spark, EDGE_CASE_READINGS), size=size
        )
    )
    np.testing.assert_allclose(
        actual["p1_rolling"],
        EDGE_CASE_READINGS.groupby("meter_id")["p1"].rolling(size).mean(),
    )


def test_ewma_matches_reference_formula(spark, either_plan):
    expected = []
    for _, power in EDGE_CASE_READINGS.groupby("meter_id")["p1"]:
        for length in range(1, len(power) + 1):
            values = power.to_numpy()[:length]
            weights = np.where(
                np.isnan(values), 0, (19 / 21) ** np.arange(length)[::-1]
            )
            expected.append(
                np.nansum(weights * values) / weights.sum() if weights.any() else NAN
            )
    actual = to_sorted_pandas(
        smoothing.compute_ewma(readings_from_pandas(spark, EDGE_CASE_READINGS))
    )
    assert actual.columns.tolist() == ["seq", "meter_id", "ts", "p1_ewma"]
    np.testing.assert_allclose(actual["p1_ewma"], expected)


def test_ewma_carries_forward_when_weights_underflow_in_long_nan_run(spark):
    readings = make_evenly_spaced_readings({"A": 3000}, spacing_s=100).assign(
        p1=[NAN, 10, NAN, 30, *[NAN] * 2995, 7]
    )
    actual = to_sorted_pandas(
        smoothing.compute_ewma(readings_from_pandas(spark, readings), span=3)
    )["p1_ewma"]
    np.testing.assert_allclose(actual, [NAN, 10, 10, *[26] * 2996, 7])


def test_power_spectrum_of_four_samples(spark):
    readings = make_meter_readings(
        spark, [at(second) for second in range(5)], p1=[1, 2, NAN, 3, 4]
    )
    actual = to_sorted_pandas(spectra.compute_power_spectrum(readings), "k")
    np.testing.assert_allclose(
        actual[["freq_hz", "psd"]], [(0, 100), (0.05, 8), (-0.1, 4), (-0.05, 8)]
    )
    assert actual["psd_db"][0] == 20
    assert rows(spectra.compute_power_spectrum(readings, positive_only=True), "k") == [
        (1,)
    ]


def test_power_spectrum_matches_reference_dft_for_any_length(spark, either_plan):
    readings = make_evenly_spaced_readings(
        {"one": 1, "just long": 41, "power of two": 256, "one more": 257, "prime": 1009}
    )
    actual = to_sorted_pandas(
        spectra.compute_power_spectrum(readings_from_pandas(spark, readings)),
        "meter_id",
        "k",
    )
    for meter_id, power in readings.groupby("meter_id")["p1"]:
        spectrum = actual[actual["meter_id"] == meter_id]
        expected = np.abs(reference_dft(power.to_numpy())) ** 2
        np.testing.assert_allclose(
            spectrum["psd"], expected, rtol=1e-9, atol=1e-15 * expected.max()
        )
        np.testing.assert_allclose(spectrum["freq_hz"], np.fft.fftfreq(len(power), 5))


@pytest.mark.parametrize(("size", "overlap"), [(16, 4), (9, 0), (40, 39)])
def test_spectrogram_matches_windowed_dft_of_each_full_segment(spark, size, overlap):
    readings = make_evenly_spaced_readings(
        {"long": 900, "exact": size, "short": size - 1}
    )
    readings.loc[[3, 400, 401], "p1"] = NAN, INF, -INF
    hann_window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(size) / (size - 1))
    hop_size = size - overlap
    expected = []
    for _, power in readings[np.isfinite(readings["p1"])].groupby("meter_id")["p1"]:
        for start in range(0, len(power) - size + 1, hop_size):
            coefficients = reference_dft(
                hann_window * power.to_numpy()[start : start + size]
            )
            for k in range(size // 2 + 1):
                density = (
                    abs(coefficients[k]) ** 2
                    / (12 * np.sum(hann_window**2))
                    * (1 if k in (0, size / 2) else 2)
                )
                expected.append(
                    (
                        start // hop_size,
                        k,
                        (start + size / 2) / 12,
                        12 * k / size,
                        density,
                    )
                )
    spectrogram_df = spectra.compute_spectrogram(
        readings_from_pandas(spark, readings), "p1", size, overlap
    )
    actual = to_sorted_pandas(spectrogram_df, "meter_id", "segment", "k").drop(
        columns=["meter_id", "density_db"]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def test_builtin_signal_queries_match_pandas_and_numpy(spark, data_dir):
    readings = pd.read_parquet(
        table_path(data_dir, "readings"), columns=["meter_id", "ts", "seq", "p1", "v1n"]
    )
    by_meter = (
        readings.replace([INF, -INF], NAN)
        .sort_values(["meter_id", "ts", "seq"])
        .groupby("meter_id")
    )

    expected_ewma = by_meter["p1"].transform(lambda power: power.ewm(span=20).mean())
    np.testing.assert_allclose(
        to_sorted_pandas(signals.ewma(spark, data_dir))["p1_ewma"],
        expected_ewma,
        rtol=1e-9,
        atol=1e-9,
    )

    expected_spectra = [
        np.abs(np.fft.fft(power.dropna())) ** 2
        for _, power in by_meter["p1"]
        if power.notna().any()
    ]
    actual = to_sorted_pandas(signals.power_spectrum(spark, data_dir), "meter_id", "k")
    np.testing.assert_allclose(
        actual["psd"], np.concatenate(expected_spectra), rtol=1e-9
    )

    voltages = [voltage.dropna().to_numpy() for _, voltage in by_meter["v1n"]]
    segments = [
        values[start : start + 1024]
        for values in voltages
        for start in range(0, len(values) - 1023, 896)
    ]
    expected_densities = np.abs(np.fft.rfft(np.hanning(1024) * segments)) ** 2 / (
        12 * np.sum(np.hanning(1024) ** 2)
    )
    expected_densities[:, 1:-1] *= 2
    actual = to_sorted_pandas(
        signals.spectrogram(spark, data_dir), "meter_id", "segment", "k"
    )
    np.testing.assert_allclose(actual["density"], expected_densities.ravel(), rtol=1e-9)
