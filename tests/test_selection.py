from datetime import time

import pytest

from tests.builders import INF, NAN, at, rows, make_meter_readings
from wattfleet.operators import selection


def test_range_filter_includes_entire_end_date(spark):
    readings = make_meter_readings(
        spark,
        ["2024-01-04 23:59:59", "2024-01-05", "2024-01-06 23:59:59", "2024-01-07"],
    )
    assert rows(
        selection.filter_by_range(readings, "2024-01-05,2024-01-06"), "seq"
    ) == [(1,), (2,)]
    assert selection.filter_by_range(readings, "2024-01-06,2024-01-05").isEmpty()
    assert selection.filter_by_range(readings, "").count() == 4


def test_period_filter_returns_one_row_per_matching_period(spark):
    readings = make_meter_readings(
        spark, ["2024-02-29 23:59:59", "2024-03-01", "2025-01-01"]
    )
    filtered_df = selection.filter_by_periods(readings, ["2024-02", "2024"])
    assert rows(filtered_df, "period_text", "seq") == [
        ("2024", 0),
        ("2024", 1),
        ("2024-02", 0),
    ]
    with pytest.raises(ValueError, match="2024-02-30"):
        selection.filter_by_periods(readings, ["2024-02-30"])


def test_clock_windows_are_inclusive_and_can_span_midnight(spark):
    times_of_day = ["06:00:00", "06:00:01", "06:20:00", "21:59:59", "22:00:00"]
    readings = make_meter_readings(
        spark, [f"2024-01-05 {time_of_day}" for time_of_day in times_of_day]
    )
    windows = {"night": (time(22), time(6)), "nearly all": (time(6, 30), time(6, 10))}
    assert rows(
        selection.filter_by_clock_windows(readings, windows), "window_name", "seq"
    ) == [
        *(("nearly all", seq) for seq in (0, 1, 3, 4)),
        ("night", 0),
        ("night", 4),
    ]


def test_selects_all_measures_by_default(spark, catalog):
    selected_df = selection.pick_measures(
        make_meter_readings(spark, [at()], p1=[INF], p2=[2]), catalog
    )
    assert len(selected_df.columns) == 3 + 165
    assert rows(selected_df, "p1", "p2", "v1n") == [(None, 2, None)]


def test_unpivot_skips_missing_values_and_measures(spark, catalog):
    readings = make_meter_readings(spark, [at(), at(1)], v31=[400, NAN], pf1=[None, 0])
    assert rows(
        selection.unpivot_with_catalog(readings, catalog.measures),
        "seq",
        "code",
        "value",
        "unit",
        "phases",
    ) == [
        (0, "V31", 400, "V", "3,1"),
        (1, "PF1", 0, None, "1"),
    ]
    assert (
        rows(selection.unpivot_with_catalog(readings, catalog.in_group("balance")))
        == []
    )


def test_single_precision_rounds_large_counters(spark, catalog):
    downcast_df = selection.cast_to_single_precision(
        make_meter_readings(spark, [at()], kwhsys_imp=[20000001.3]), catalog.logged
    )
    assert rows(downcast_df, "kwhsys_imp", "p1") == [(20000002.0, None)]


def test_apparent_energy_sums_both_counters_per_phase(spark):
    values_by_phase = {"1": (10, 1), "2": (20, None), "3": (NAN, 3), "sys": (40.5, 4)}
    counters = {
        f"kvah{phase}_{kind}_imp": [value]
        for phase, pair in values_by_phase.items()
        for kind, value in zip("lc", pair)
    }
    assert rows(
        selection.compute_apparent_energy(
            make_meter_readings(spark, [at()], **counters)
        )
    )[0][3:] == (11, None, None, 44.5)


def test_absolute_value_applies_only_to_reactive_power_and_power_factor(spark):
    signed_values = {"s": -5, "p": -4, "q": -3, "pf": -0.8}
    measures = {
        f"{name}{phase}": [value]
        for phase in ("1", "2", "3", "sys")
        for name, value in signed_values.items()
    }
    magnitudes_df = selection.compute_power_magnitudes(
        make_meter_readings(spark, [at()], **measures | {"q2": [-INF]})
    )
    assert rows(magnitudes_df, "s1", "p1", "abs_q1", "abs_pfsys", "abs_q2") == [
        (-5, -4, 3, 0.8, None)
    ]


def test_only_power_and_energy_are_converted_to_kilo_units(spark, catalog):
    readings = make_meter_readings(
        spark,
        [at()],
        v1n=[230],
        pf1=[0.5],
        p1=[-1500],
        q1=[250],
        kwhsys_imp=[12_345],
        s1=[INF],
    )
    assert rows(selection.convert_to_kilo_units(readings, catalog))[0][3:] == (
        230,
        0.5,
        -1.5,
        0.25,
        12.345,
        None,
    )
