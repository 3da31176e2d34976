"""Tests for the analysis job, using pandas and NumPy as reference implementations of the recipes."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    NAN,
    at,
    replicate_for_meters,
    readings_from_pandas,
    to_sorted_pandas,
    make_edge_case_readings,
    rows,
    make_meter_readings,
)
from tests.compare import run_sql
from wattfleet.cli import main
from wattfleet.jobs.analysis import analyze
from wattfleet.operators.histograms import Bins
from wattfleet.operators.recipes import RECIPES, Settings, apply_recipe
from wattfleet.plans import signals
from wattfleet.plans.sql_parts import LONG_FORMAT_CTE
from wattfleet.readings import PHASE_POWER_COLUMNS
from wattfleet.scaling import skew
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.series import BLOCK_COLUMN, PartitionedSeries
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store


def reference_summary(values: pd.Series, with_recipes: bool) -> list[float]:
    stats = [
        values.count(),
        values.mean(),
        (values - values.min()).std(),
        *values.quantile([0.05, 0.5, 0.95]),
    ]
    if not with_recipes:
        return stats + [np.nan] * 8
    diffs = values.diff()
    samples = values.dropna().to_numpy()
    return [
        *stats,
        values.resample("5min").median().max(),
        values.rolling(60).mean().max(),
        values.ewm(span=20).mean().max(),
        diffs[diffs.abs() < 50].resample("5min").std().max(),
        pd.Series(np.abs(np.fft.fft(samples))[1:] ** 2).max(),
        values.between(1, 1000).sum(),
        sum(values.diff(lag).abs().between(1, 1000).sum() for lag in (1, 2, 3, 4)),
        max((len(samples) - 128) // 896, 0),
    ]


def test_five_week_summary_matches_pandas(spark, data_dir):
    range_query = f"WITH {LONG_FORMAT_CTE} FROM cells WHERE ts >= '2024-02-01' AND ts < '2024-03-06' ORDER BY ts, seq"
    expected = {
        key: reference_summary(
            group.set_index("ts")["value"], key[1] in PHASE_POWER_COLUMNS
        )
        for key, group in run_sql(data_dir, range_query)
        .to_pandas()
        .groupby(["meter_id", "measure"])
        if group["value"].count()
    }
    actual = to_sorted_pandas(
        signals.analyze_store(spark, data_dir), "meter_id", "measure"
    ).set_index(["meter_id", "measure"])
    assert " ".join(actual.columns) == (
        "n mean_value std_value q05 q50 q95 median_max rolling_max ewma_max noise_max psd_max "
        "n_binned n_steps n_segments"
    )
    assert actual.index.tolist() == list(expected)
    np.testing.assert_allclose(
        actual.to_numpy(float), list(expected.values()), rtol=1e-7, atol=1e-7
    )


def test_recipes_respect_custom_settings(spark, catalog, tmp_path):
    readings = make_edge_case_readings()
    store = Store(spark, str(tmp_path / "meters.store"))
    readings["meter_id"] = "a:" + readings["meter_id"]
    store.commit(TableChange(READINGS_TABLE, readings_from_pandas(spark, readings)))
    settings = Settings(
        "1D", "max", 3, 4, [2, 5], Bins(-500, 1500, 8), 900, spacing_s=2, segment=16
    )
    outputs = analyze(
        spark,
        store.folder.path,
        str(tmp_path / "out"),
        catalog,
        measures=["P1"],
        settings=settings,
    )
    values = readings[readings["meter_id"] == "a:busy"].set_index("ts")["p1"]

    def collect_column(name: str, column: str, *order_by: str) -> pd.Series:
        return to_sorted_pandas(
            outputs[name].where("meter_id = 'a:busy' AND measure = 'p1'"), *order_by
        )[column]

    diffs = values.diff()
    step_sizes = pd.concat([values.diff(2), values.diff(5)]).abs()
    for actual, expected in [
        (
            collect_column("resampled", "value_max", "bucket"),
            values.resample("1D").max(),
        ),
        (collect_column("rolling_mean", "value_rolling"), values.rolling(3).mean()),
        (collect_column("ewma", "value_ewma"), values.ewm(span=4).mean()),
        (
            collect_column("value_histogram", "value_n", "bin"),
            np.histogram(values, 8, (-500, 1500))[0],
        ),
        (
            collect_column("step_histogram", "value_n", "bin"),
            np.histogram(step_sizes, 8, (-500, 1500))[0],
        ),
        (
            collect_column("step_noise", "noise_w", "bucket"),
            diffs[diffs.abs() < 900].resample("1D").std(),
        ),
        (collect_column("spectrum", "freq_hz", "k"), np.fft.fftfreq(values.count(), 2)),
        (
            collect_column("spectrogram", "centre_min", "segment").unique(),
            (np.arange(0, values.count() - 15, 14) + 8) / 30,
        ),
    ]:
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(
    "name", ["resampled", "rolling_mean", "ewma", "step_histogram", "step_noise"]
)
def test_multi_measure_recipe_matches_single_measure_runs(spark, name, capsys):
    readings = readings_from_pandas(spark, make_edge_case_readings()).selectExpr(
        "*", "IF(seq % 7 = 0, NULL, double(seq % 90)) AS p2"
    )
    settings = Settings("7H", "median", window=3, bins=Bins(0, 800, 4))
    combined_df = apply_recipe(name, readings, ["p1", "p2"], settings)
    combined_df.explain()
    assert not re.search(
        r"Generate stack.*\n.*Project.*\n.*Scan", capsys.readouterr().out
    )
    per_measure_rows = [
        row
        for measure in ("p1", "p2")
        for row in rows(apply_recipe(name, readings, [measure], settings))
    ]
    per_measure_rows.sort(key=lambda row: row[:2])
    pd.testing.assert_frame_equal(
        pd.DataFrame(rows(combined_df)), pd.DataFrame(per_measure_rows), rtol=1e-9
    )


def test_recipes_reuse_daily_row_counts_for_skew_detection(
    spark, catalog, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "meters.store"))
    checked_keys = []
    original_over_limit = skew._over_limit
    store.commit(
        TableChange(
            READINGS_TABLE,
            make_meter_readings(spark, [at(), at(1), at(days=1)], p1=[1, 3, 99]),
        )
    )

    def spy_over_limit(table, keys, *limit):
        checked_keys.append(list(keys))
        return original_over_limit(table, keys, *limit)

    monkeypatch.setattr(skew, "_over_limit", spy_over_limit)
    output = str(tmp_path / "out")
    settings = Settings("1H", "median")
    analyze(
        spark, store.folder.path, output, catalog, measures=["p1"], settings=settings
    )
    # Only the spectrum recipe runs its own row count, because it loads a meter's entire series.
    assert checked_keys == [["meter_id"]]


@pytest.mark.parametrize("name", RECIPES)
def test_table_stats_do_not_change_recipe_results_on_edge_cases(spark, name):
    base_df = make_meter_readings(
        spark, [at(), at(1), at(2), at(3), at(days=1), None], p1=[1, 3, NAN, 4, 9, 5]
    )
    null_meter_df = make_meter_readings(spark, [at(), at(1)], None, p1=[2, 6])
    null_value_df = make_meter_readings(spark, [at()], "B", p1=[None])
    readings = (
        base_df.union(base_df.where("seq = 1"))
        .union(null_meter_df)
        .union(null_value_df)
    )
    settings = Settings("12H", "median", window=2, bins=Bins(0, 10, 2), segment=3)
    expected = rows(apply_recipe(name, readings, ["p1"], settings))
    assert (
        rows(apply_recipe(name, readings, ["p1"], settings, TableStats.of(readings)))
        == expected
    )


def test_skewed_days_are_still_split_with_table_stats(spark, small_limits):
    readings = readings_from_pandas(spark, make_edge_case_readings())
    stats = TableStats.of(readings)
    assert stats.rows == len(make_edge_case_readings())
    partitionings = [
        PartitionedSeries.split(readings, census=stats),
        PartitionedSeries.by_day(readings),
    ]
    n_split_blocks, n_daily_blocks = (
        series.rows.select("meter_id", BLOCK_COLUMN).distinct().count()
        for series in partitionings
    )
    assert n_split_blocks > n_daily_blocks
    empty_stats = TableStats.of(readings.limit(0))
    assert (empty_stats.rows, empty_stats.most_per_day) == (0, 0)


def test_rerun_overwrites_output_and_invalid_arguments_leave_it_unchanged(
    spark, catalog, tmp_path
):
    store = Store(spark, str(tmp_path / "meters.store"))
    output = tmp_path / "out"
    store.commit(
        TableChange(
            READINGS_TABLE,
            replicate_for_meters(
                make_meter_readings(
                    spark, [at(), at(1), at(days=1)], p1=[1, 3, 99], f=[None] * 3
                ),
                2,
            ),
        )
    )
    original_store_paths = set((tmp_path / "meters.store").rglob("*"))

    analyze(
        spark,
        store.folder.path,
        str(output),
        catalog,
        measures=["p1"],
        recipes=["ewma"],
    )
    options = "--range 2024-03-08 --measures P1 --percentiles 50 97.5 --recipes value_histogram --bins 0,4,2"
    main(["analyze", store.folder.path, str(output), *options.split()])
    for invalid_kwargs in (
        {"range_text": "2024-13"},
        {"measures": ["p4"]},
        {"percentiles": [50]},
        {"recipes": ["pie"]},
    ):
        with pytest.raises(ValueError):
            analyze(
                spark,
                store.folder.path,
                str(output),
                catalog,
                **{"measures": ["p1"], **invalid_kwargs},
            )

    assert {path.name for path in output.iterdir()} == {
        "measures",
        "statistics",
        "value_histogram",
        "_replaced",
    }
    assert (
        rows(spark.read.parquet(str(output / "measures")), "measure", "n_values")
        == [("p1", 2)] * 2
    )
    assert (
        rows(spark.read.parquet(str(output / "statistics")), "q50", "q97_5")
        == [(2, 2.95)] * 2
    )
    assert (
        rows(spark.read.parquet(str(output / "value_histogram")), "value_n")
        == [(1,)] * 4
    )
    assert set((tmp_path / "meters.store").rglob("*")) == original_store_paths


@pytest.mark.parametrize(
    "invalid",
    [
        {"rule": "often"},
        {"aggregate": "mode"},
        {"window": 0},
        {"span": 1},
        {"lags": []},
        {"spacing_s": float("nan")},
    ],
)
def test_rejects_invalid_settings(invalid):
    with pytest.raises(ValueError):
        Settings(**invalid)
