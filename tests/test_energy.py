from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import NAN, at, to_sorted_pandas, rows, make_meter_readings
from wattfleet.operators import energy, quality, trend
from wattfleet.operators.quality import summarize_days
from wattfleet.plans.energy import robust_energy_trend
from wattfleet.sources.tables import table_path

LATE_EVENING_SECONDS = 23 * 3600 + 52 * 60


def test_complete_day_requires_readings_near_start_and_end(spark):
    times = [
        "2024-01-01 00:10:00",
        "2024-01-01 23:55:59",
        "2024-01-02 00:10:01",
        "2024-01-02 23:50:00",
    ]
    times += ["2024-01-04 00:00:00", "2024-01-04 23:49:59", "2024-01-04 23:56:00"]
    readings = make_meter_readings(spark, times)
    assert rows(
        quality.check_days(summarize_days(readings), min_rows=2, max_rows=2).drop(
            "meter_id"
        )
    ) == [
        (date(2024, 1, 1), 2, "ok", True, True, True),
        (date(2024, 1, 2), 2, "ok", False, True, False),
        (date(2024, 1, 3), 0, "too_few", False, False, False),
        (date(2024, 1, 4), 3, "too_many", True, False, False),
    ]
    assert (
        summarize_days(readings, minutes_from_midnight=11)
        .where(quality.IS_COMPLETE_SQL)
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="between 5 and 59"):
        summarize_days(readings, minutes_from_midnight=60)


def test_incomplete_days_are_null_when_masking_is_enabled(spark):
    readings = make_meter_readings(
        spark,
        [at(4), at(LATE_EVENING_SECONDS), at(9000, days=1)],
        kwh1_imp=[120_000, 124_500, 130_000],
        kwh2_imp=[0, 1000, 1000],
        kwh3_imp=[5, NAN, None],
    )
    daily_summary = summarize_days(readings, list(energy.PHASE_COUNTERS))
    assert [row[2:] for row in rows(energy.use_per_day(daily_summary))] == [
        (True, 4.5, 1, 0, 5.5),
        (False, *[None] * 4),
    ]
    assert rows(energy.use_per_day(daily_summary, mask=False))[1][2:] == (
        False,
        0,
        0,
        None,
        None,
    )


def test_weekly_buckets_end_on_monday_inclusive(spark):
    counter_values = dict.fromkeys(energy.PHASE_COUNTERS, [0, 2000, 9000, 9500])
    readings = make_meter_readings(
        spark,
        ["2015-04-12", "2015-04-13 23:59:59", "2015-04-14", "2015-04-28"],
        **counter_values,
    )
    assert rows(
        energy.use_per_week(summarize_days(readings, list(counter_values))),
        "week_end",
        "all_kwh",
    ) == [
        (date(2015, 4, 13), 6),
        (date(2015, 4, 20), 0),
        (date(2015, 4, 27), None),
        (date(2015, 5, 4), 0),
    ]


def test_weekday_quantiles_whiskers_and_outliers(spark):
    daily_kwh = [1, 2, 3, 4, 100]
    times = [
        at(second, days=7 * week)
        for week in range(len(daily_kwh))
        for second in (0, LATE_EVENING_SECONDS)
    ]
    readings = make_meter_readings(
        spark, times, kwhsys_imp=[wh for kwh in daily_kwh for wh in (0, 1000 * kwh)]
    )
    daily_summary = summarize_days(readings, [energy.SYSTEM_COUNTER])
    profile = rows(energy.weekday_profile(daily_summary))
    box_stats = rows(energy.weekday_box(daily_summary))
    assert profile[4][2:] == pytest.approx(
        ("Friday", 5, 22, 1.04, 1.2, 1.8, 3, 23.2, 80.8, 96.16)
    )
    assert box_stats[4][2:] == (5, 2, 3, 4, 1, 4, [100])
    assert box_stats[0][2:] == (0, None, None, None, None, None, [])


def test_usage_handles_counter_dropouts_and_resets(spark):
    times = [at(0), at(1), at(2), at(days=2), at(1, days=2), at(2, days=2)]
    usage = energy.compute_reset_aware_usage(
        make_meter_readings(spark, times, kwhsys_imp=[5000, 0, 6000, 9000, 500, 700])
    )
    assert rows(usage.drop("meter_id")) == [
        (at().date(), 1, 1, 0),
        (at(days=2).date(), 3.7, 8.5, 1),
    ]


def test_reconciles_power_with_counter_for_readings_within_max_gap(spark):
    times = [at(0), at(900), at(900), at(1801), at(-1, days=1), at(899, days=1)]
    readings = make_meter_readings(
        spark,
        times,
        psys=[1000, 3000, 0, 0, 400, 400],
        kwhsys_bil=[0, 500, 500, 9000, 9000, 9131],
    )
    reconciled = energy.reconcile_power_with_counter(readings)
    assert [row[2:] for row in rows(reconciled)] == [
        (900, 500, 500, False),
        (900, 100, 131, True),
    ]


def test_outages_are_gaps_longer_than_three_typical_intervals(spark):
    seconds = [0, 10, 20, 30, 60, 60, 90_000]
    readings = make_meter_readings(
        spark, list(map(at, seconds)), kwhsys_imp=[0, 0, 0, 0, 1000, 7777, 3500]
    )
    assert rows(quality.find_outages(readings)) == [
        ("A", at(60), at(90_000), 89_940, 10, 2.5)
    ]


def test_frozen_runs_ignore_duplicates_and_rows_without_values(spark):
    seconds = [-1, 0, 0, 90_000, 90_001, 90_002, 90_003, 90_004, 90_004, 90_005]
    readings = make_meter_readings(
        spark,
        list(map(at, seconds)),
        psys=[5, 5, 6, 5, None, NAN, None, 7, 7, 7],
        f=[NAN, *[None] * 9],
    )
    assert rows(quality.find_frozen_runs(readings)) == [("A", at(-1), at(90_000), 3, 5)]


def test_linear_trend_and_residuals(spark):
    readings = make_meter_readings(
        spark,
        [at(1800 * step) for step in range(4)],
        kwhsys_bil=[1000, 1600, 1900, 2500],
    )
    readings = readings.union(make_meter_readings(spark, [at()], "B", kwhsys_bil=[7]))
    assert rows(trend.fit_linear_trend(readings)) == [
        pytest.approx(("A", 4, 960, 8409.6, 1030)),
        ("B", 1, *[None] * 3),
    ]
    assert [row[-1] for row in rows(trend.detrended(readings))] == pytest.approx(
        [-0.03, 0.09, -0.09, 0.03, None]
    )


def test_robust_trend_is_insensitive_to_counter_dropout(spark):
    counter_values = [5e6 + 400.0 * step for step in range(60)]
    counter_values[10], counter_values[55] = NAN, 0
    readings = make_meter_readings(
        spark, [at(1800 * step) for step in range(60)], kwhsys_bil=counter_values
    )
    short_series = make_meter_readings(spark, [at(), at(1800)], "B", kwhsys_bil=[1, 2])
    [(_, n_buckets, ols_slope, robust_slope)] = rows(
        trend.fit_robust_trend(readings.union(short_series))
    )
    assert (n_buckets, robust_slope) == (59, pytest.approx(800, abs=0.1))
    assert ols_slope < 0


def test_robust_trend_matches_iteratively_reweighted_polyfit(spark, data_dir):
    readings = pd.read_parquet(
        table_path(data_dir, "readings"), columns=["meter_id", "ts", "kwhsys_bil"]
    )
    readings = readings[np.isfinite(readings["kwhsys_bil"])]
    expected = []
    for _, meter_readings in readings.groupby("meter_id"):
        wh = meter_readings.groupby(meter_readings["ts"].dt.floor("30min"))[
            "kwhsys_bil"
        ].mean()
        hours = (wh.index - wh.index[0]).total_seconds() / 3600
        if len(wh) >= 3:
            ols_fit = robust_fit = np.polyfit(hours, wh, 1)
            for _ in range(10):
                residuals = np.abs(wh - np.polyval(robust_fit, hours))
                huber_threshold = max(1, 2 * residuals.median())
                robust_fit = np.polyfit(
                    hours, wh, 1, w=np.sqrt((huber_threshold / residuals).clip(upper=1))
                )
            expected.append((len(wh), ols_fit[0], robust_fit[0]))
    actual = to_sorted_pandas(robust_energy_trend(spark, data_dir), "meter_id").drop(
        columns="meter_id"
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-4)


def test_counter_deltas_are_prorated_across_15_minute_buckets(spark, either_plan):
    seconds = [600, 600, 900, 1200, 3000, 3300]
    counter_values = [1000, 7777, 0, 1600, 3400, 150]
    readings = make_meter_readings(
        spark, [at(second) for second in seconds], kwhsys_imp=counter_values
    )
    assert rows(
        energy.compute_interval_profile(readings),
        "bucket",
        "covered_s",
        "estimated_s",
        "round(used_kwh, 9)",
    ) == [
        (at(0), 300, 0, 0.3),
        (at(900), 900, 600, 0.9),
        (at(1800), 900, 900, 0.9),
        (at(2700), 600, 600, 0.45),
    ]
