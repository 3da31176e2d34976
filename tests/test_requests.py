from collections import Counter

import pytest

from tests.builders import (
    NAN,
    at,
    replicate_for_meters,
    limited,
    rows,
    make_meter_readings,
    table,
)
from wattfleet.operators import requests
from wattfleet.scaling.limits import MAX_TASK_BYTES

DAY_SECONDS = 86_400


@pytest.fixture
def readings(spark):
    timestamps = [
        at(-DAY_SECONDS),
        at(0),
        at(419),
        at(DAY_SECONDS + 100),
        at(DAY_SECONDS + 130),
    ]
    return make_meter_readings(
        spark, timestamps, p1=[NAN, 10, 30, 50, 70], f=[None] * 5
    )


def logged(spark, *request_params: tuple):
    return table(
        spark,
        "series_requests",
        [
            (request_id, "A", at(DAY_SECONDS + 5), *params)
            for request_id, params in enumerate(request_params)
        ],
    )


def test_buckets_align_to_first_selected_day_of_each_request(spark, readings):
    requests_df = logged(
        spark,
        ("P1,p1,F", "2024-03-08,2024", "7min"),
        ("p1", "today", "7min"),
        ("P1", None, "2D"),
        ("P1", "today", ""),
    )
    assert rows(requests.answer_requests(requests_df, readings).drop("measure")) == [
        (0, at(0), 20),
        (0, at(DAY_SECONDS - 300), 50),
        (0, at(DAY_SECONDS + 120), 70),
        (1, at(DAY_SECONDS), 60),
        (2, at(-DAY_SECONDS), 20),
        (2, at(DAY_SECONDS), 60),
        (3, at(DAY_SECONDS), 50),
        (3, at(DAY_SECONDS + 120), 70),
    ]


def test_partition_size_stays_bounded_for_many_requests(spark, either_plan):
    readings = replicate_for_meters(
        make_meter_readings(
            spark, [at(30 * step) for step in range(200)], p1=range(200), f=[None] * 200
        ),
        20,
    )
    request_rows = [
        (request_id, f"M{request_id % 20}", at(), "F,P1", "", "1min")
        for request_id in range(40)
    ]
    with limited(spark, MAX_TASK_BYTES, 100_000):
        responses_df = requests.answer_requests(
            table(spark, "series_requests", request_rows), readings
        )
    actual = rows(responses_df, "*", "spark_partition_id()")
    expected = [
        (request_id, "p1", at(60 * minute), 2 * minute + 0.5)
        for request_id in range(40)
        for minute in range(100)
    ]
    assert [row[:-1] for row in actual] == expected
    assert max(Counter(row[-1] for row in actual).values()) < 200


def test_rejected_requests_have_reason_and_return_no_rows(spark, readings):
    reason_by_request = {
        ("P1", "Today", "1min"): "invalid_range",
        ("P1", "", "0min"): "invalid_rule",
        ("P1", "", "1h"): "invalid_rule",
        ("P1", "", "10000s"): "invalid_rule",
        (None, "", ""): "no_measure",
        ("P1, F", "", ""): "unknown_measure",
        ("P1,", "", ""): "unknown_measure",
        ("seq", "", ""): "unknown_measure",
    }
    requests_df = logged(spark, *reason_by_request)
    assert [
        row[-1]
        for row in rows(requests.get_rejected_requests(requests_df, ["p1", "f"]))
    ] == list(reason_by_request.values())
    assert rows(requests.answer_requests(requests_df, readings)) == []


def test_counts_selected_readings_for_each_range_kind(spark, readings):
    requests_df = logged(
        spark,
        *(
            ("P1", range_text, "")
            for range_text in (None, "yesterday", "2024,2023", "soon")
        ),
    )
    requests_df = requests_df.union(
        table(spark, "series_requests", [(4, "unknown", at(), "P1", "", "")])
    )
    assert rows(
        requests.count_selected_readings(requests_df, readings),
        "request_id",
        "kind",
        "n_readings",
    ) == [
        (0, "all", 5),
        (1, "range", 2),
        (2, "range", 0),
        (3, "invalid", None),
        (4, "all", 0),
    ]


def test_default_preset_returns_previous_day_power(spark):
    readings = make_meter_readings(
        spark,
        [at(0), at(250), at(DAY_SECONDS)],
        p1=[1, 2, 3],
        p2=[None] * 3,
        p3=[None] * 3,
    )
    actual = rows(
        requests.query_preset_series(readings, today=at(DAY_SECONDS).date()).drop(
            "meter_id"
        )
    )
    assert len(actual) == 9
    assert actual[:3] == [
        ("power", "p1", at(0), 1),
        ("power", "p1", at(120), None),
        ("power", "p1", at(240), 2),
    ]
    with pytest.raises(ValueError, match="Unknown presets"):
        requests.query_preset_series(readings, ["weather"])
