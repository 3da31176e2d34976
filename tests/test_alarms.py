from tests.builders import (
    INF,
    NAN,
    at,
    make_device_config_block,
    make_coil_frame,
    rows,
    make_meter_readings,
    table,
)
from wattfleet.operators import alarms
from wattfleet.sources.devices import device_info
from wattfleet.standard import build_standard_coils

OV1, OV2, COM = 1, 2, 15
DAY_SECONDS = 86_400


def test_limit_violations_use_strict_comparison_and_ignore_missing_values(spark):
    readings = make_meter_readings(
        spark,
        [at()] * 6,
        v1n=[183.9, 184, 276, 276.1, NAN, INF],
        a1=[80, -80.5, 0.01, None, NAN, -INF],
    )
    assert rows(alarms.find_limit_violations(readings), "code", "value") == [
        ("OI1", -80.5),
        ("OV1", 276.1),
        ("UV1", 183.9),
    ]
    assert ("UI1", 0.01) in rows(
        alarms.find_limit_violations(readings, start_a=0.02), "code", "value"
    )


def test_episode_ends_only_on_valid_frame_with_alarm_bit_cleared(spark, either_plan):
    frames = [make_coil_frame(seq, 5, OV1) for seq in range(100)]
    frames += [
        make_coil_frame(100, DAY_SECONDS, length=39),
        make_coil_frame(101, DAY_SECONDS + 1, OV1),
        make_coil_frame(101, DAY_SECONDS + 1, OV1),
    ]
    frames += [
        make_coil_frame(102, 2 * DAY_SECONDS),
        make_coil_frame(103, 2 * DAY_SECONDS + 1),
    ]
    frames += [
        make_coil_frame(104, 3 * DAY_SECONDS, OV1),
        make_coil_frame(105, 3 * DAY_SECONDS + 1, OV1, OV2),
    ]
    assert rows(
        alarms.find_alarm_episodes(
            table(spark, "coil_frames", frames), build_standard_coils()
        ).drop("meter_id")
    ) == [
        (
            "OV1",
            0,
            at(5),
            at(DAY_SECONDS + 1),
            at(2 * DAY_SECONDS),
            101,
            2 * DAY_SECONDS - 5,
        ),
        ("OV1", 104, at(3 * DAY_SECONDS), at(3 * DAY_SECONDS + 1), None, 2, None),
        ("OV2", 105, at(3 * DAY_SECONDS + 1), at(3 * DAY_SECONDS + 1), None, 1, None),
    ]


def test_alarm_joins_latest_reading_within_five_minute_lookback(spark):
    readings = make_meter_readings(
        spark, [at(-10), at(-10), at(5), at(292)], v1n=[280, 281, NAN, 282]
    )
    frames = [
        make_coil_frame(0, -11, OV1),
        make_coil_frame(1, 290, OV1, OV2, COM),
        make_coil_frame(2, 291, OV1),
        make_coil_frame(3, 292, OV1),
    ]
    actual = alarms.with_latest_reading(
        table(spark, "coil_frames", frames), build_standard_coils(), readings
    )
    assert rows(actual, "seq", "code", "reading_seq", "age_s", "value") == [
        (0, "OV1", None, None, None),
        (1, "OV1", 1, 300, 281),
        (1, "OV2", None, None, None),
        (2, "OV1", None, None, None),
        (3, "OV1", 3, 0, 282),
    ]


def test_overcurrent_uses_setting_as_of_reading_time(spark, either_plan):
    settings = [
        make_device_config_block(900, 10, {17: 0}),
        make_device_config_block(901, 10, {17: 1}),
        make_device_config_block(902, 5 * DAY_SECONDS + 1, {17: 2}),
    ]
    times = [
        at(9),
        *[at(10)] * 100,
        at(11),
        at(5 * DAY_SECONDS),
        at(5 * DAY_SECONDS + 1),
    ]
    nulls = [None] * len(times)
    readings = make_meter_readings(
        spark, times, a1=[99, *[5] * 100, NAN, -10, 40], a2=nulls, a3=nulls
    )
    actual = alarms.count_daily_overcurrent(
        readings, device_info(table(spark, "device_blocks", settings))
    )
    assert [row[2:] for row in rows(actual)] == [(101, 1, 0, 1), (2, 0, 1, 2)]
