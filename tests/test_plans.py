"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from tests.builders import at, rows, make_meter_readings, table
from wattfleet.operators.resample import downsample_to_means
from wattfleet.operators.selection import filter_by_meters, filter_by_range
from wattfleet.plans import all_queries
from wattfleet.scaling.limits import MAX_BROADCAST_BYTES
from wattfleet.scaling.skew import attach, can_broadcast
from wattfleet.sources.store import READINGS_TABLE, TableChange, Store
from wattfleet.sources.tables import readings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_report_scans_five_columns_once(spark, data_dir, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(all_queries()["energy_per_day"](spark, data_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "meter_id",
        "ts",
        "kwh1_imp",
        "kwh2_imp",
        "kwh3_imp",
    ]


@pytest.mark.parametrize("name", ["slice_range", "slice_period", "dashboard_presets"])
def test_time_range_filters_are_pushed_down_to_every_scan(
    spark, data_dir, plan_of, name
):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", plan_of(all_queries()[name](spark, data_dir))
    )
    assert pushed_filters
    assert all("GreaterThanOrEqual(ts" in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "name", ["min_max_band", "dashboard_presets", "diff_noise", "ewma"]
)
def test_readings_are_scanned_once(spark, data_dir, plan_of, name):
    result_df = all_queries()[name](spark, data_dir)
    result_df.toArrow()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_resample_shuffles_buckets_once_after_partial_aggregation(
    spark, data_dir, plan_of
):
    result_df = all_queries()["resample_mean"](spark, data_dir)
    result_df.toArrow()
    final_plan, _, details = plan_of(result_df).partition("== Initial Plan ==")
    exchange_ids = re.findall(r"(?<!Reused)Exchange \((\d+)\)", final_plan)
    exchange_inputs = [
        re.search(rf"\({node_id}\) Exchange\nInput \[(\d+)\]: (.*)", details).groups()
        for node_id in exchange_ids
    ]
    [wide_input] = [
        columns for num_columns, columns in exchange_inputs if int(num_columns) > 5
    ]
    assert "sum#" in wide_input and final_plan.count("Scan parquet") == 1


def test_long_gap_fill_is_distributed_across_tasks(spark):
    filled_df = downsample_to_means(
        make_meter_readings(spark, ["1970-01-01", "2024-03-01"], p1=[1, 2])
    )
    rows_per_task = [
        count
        for _, count in rows(
            filled_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(rows_per_task) == 5_697_505 and max(rows_per_task) < sum(rows_per_task) / 6
    )


def test_meter_and_timestamp_filters_are_pushed_down(spark, data_dir, plan_of):
    filtered_df = filter_by_range(
        filter_by_meters(readings(spark, data_dir), ["A"]),
        "2024-03-05 06:00,2024-03-05 09:00",
    )
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan_of(filtered_df))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(meter_id,A)",
            "(ts,2024-03-05T06:00)",
            "(ts,2024-03-05T09:00:59.9",
        )
    )


def test_range_filter_prunes_day_partitions(spark, tmp_path, plan_of):
    store = Store(spark, str(tmp_path))
    store.commit(
        TableChange(READINGS_TABLE, make_meter_readings(spark, [at(), at(days=1)]))
    )
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-03-09",
        plan_of(filter_by_range(store.read(), "2024-03-09")),
    )


@pytest.mark.parametrize(
    "name",
    ["annotate_measures", "threshold_alarms", "scale_to_kilo", "filter_time_of_day"],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(all_queries()[name](spark, data_dir)))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "decode_ieee_blocks",
            "assemble_snapshots",
            "decode_xml_readings",
            "alarm_context",
            "alarm_episodes",
        ),
        *(
            "resample_calendar",
            "multi_lag_histogram",
            "frozen_value_runs",
            "fleet_load_curve",
            "approx_daily_coverage",
        ),
        *("describe_measures", "describe_json"),
    ],
)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, data_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_lookup_over_broadcast_limit_is_not_broadcast_or_salted(
    spark, small_limits, plan_of
):
    lookup_df = table(spark, "meter_id STRING, rating INT", [("A", 5), ("B", 80)])
    joined_df = attach(
        make_meter_readings(spark, [at(0), at(1)]).union(
            make_meter_readings(spark, [at()], "C")
        ),
        lookup_df,
        ["meter_id"],
        "left",
    )
    assert not re.search("Broadcast|Generate|_salt", plan_of(joined_df))
    assert rows(joined_df, "meter_id", "rating") == [("A", 5), ("A", 5), ("C", None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, small_limits, plan_of, how):
    lookup_df = table(spark, "key INT", [(key,) for key in range(0, 500, 37)])
    skewed_df = spark.range(500).selectExpr(
        "IF(id % 2 = 0, 37, nullif(id, 7)) AS key", "id"
    )
    joined_df = attach(
        skewed_df.selectExpr("*", "map(id, id) AS extra"), lookup_df, ["key"], how
    ).drop("extra")
    assert "_salt" in plan_of(joined_df)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


def test_lookup_with_few_large_rows_is_not_broadcast(spark):
    def make_lookup(text_length: int):
        return spark.range(4).selectExpr(
            "id", f"array(struct(repeat('x', {text_length}) AS text)) AS texts"
        )

    assert can_broadcast(make_lookup(100)) and not can_broadcast(
        make_lookup(MAX_BROADCAST_BYTES.default // 4)
    )
