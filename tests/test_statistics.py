import json
import math

import numpy as np
import pytest

from tests.builders import (
    INF,
    NAN,
    at,
    readings_from_pandas,
    to_sorted_pandas,
    limited,
    make_edge_case_readings,
    rows,
    make_meter_readings,
    table,
)
from tests.compare import assert_same_rows, run_sql
from wattfleet.operators import fleet, statistics
from wattfleet.plans import dashboard, quality
from wattfleet.plans.sql_parts import LONG_FORMAT_CTE
from wattfleet.scaling import quantiles
from wattfleet.scaling.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from wattfleet.scaling.quantiles import (
    aggregate_with_medians,
    compute_exact_quantiles,
    build_histogram,
)


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "spread": rng.lognormal(0, 5, 2001) * rng.choice([-1, 1], 2001),
        "two values": rng.choice([1.0, 2.0], 300),
        "mostly zero": np.where(rng.random(500) < 0.7, 0, rng.normal(size=500)),
        "a gap at the median": np.concatenate([rng.random(250), 1e9 + rng.random(250)]),
        "a cluster within a cell": np.append(1e6 + 1e-3 * rng.random(500), 1e6 + 100),
        "constant": np.full(300, 7.0),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([-5e-324]),
    }


@pytest.fixture
def values(spark, groups):
    records = [
        (name, value) for name, group in groups.items() for value in group.tolist()
    ]
    return table(
        spark,
        "name STRING, value DOUBLE",
        records + [("pair", None)] + [("empty", None)] * 99,
    )


def test_quantiles_are_exact_for_any_distribution(values, groups, either_plan):
    probabilities = (0, 0.013, 0.5, 0.9, 1)
    non_null_df = values.dropna()
    probability_by_column = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    quantiles_df = compute_exact_quantiles(
        non_null_df,
        build_histogram(non_null_df, ["name"]),
        ["name"],
        probability_by_column,
    )
    expected = {
        name: pytest.approx(np.quantile(group, probabilities), rel=1e-13)
        for name, group in groups.items()
    }
    assert {
        name: quantile_values for name, *quantile_values in rows(quantiles_df)
    } == expected


def test_medians_are_exact_for_small_and_large_groups(values, groups, either_plan):
    expected = {
        name: pytest.approx(np.median(group), rel=1e-13)
        for name, group in groups.items()
    }
    assert dict(
        rows(aggregate_with_medians(values, ["name"], [], {"median": "value"}))
    ) == expected | {"empty": None}


@pytest.mark.parametrize(
    "margin",
    [quantiles.BRACKET_MARGIN, 0.3, -0.05],
    ids=["usual", "overlapping", "missing"],
)
@pytest.mark.parametrize("group_rows", [3000, 40])
def test_percentiles_are_exact_for_any_bracket_margin(
    spark, values, groups, monkeypatch, margin, group_rows
):
    monkeypatch.setattr(quantiles, "BRACKET_MARGIN", margin)
    probabilities = (0, 0.013, 0.5, 0.9, 1)
    with limited(spark, MAX_GROUP_ROWS, group_rows):
        summary_df = statistics.describe(
            values.toDF("meter_id", "p1"), percentiles=probabilities
        ).where("n > 0")
    expected = {
        name: pytest.approx(np.quantile(group, probabilities), rel=1e-13)
        for name, group in groups.items()
    }
    assert {row[0]: row[6:-1] for row in rows(summary_df)} == expected


def test_describe_materializes_only_small_fraction_of_values(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = quantiles.materialize
    monkeypatch.setattr(
        quantiles,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    readings = spark.range(300_001).selectExpr(
        "'A' AS meter_id", "double(id * 7919 % 300001) AS p1"
    )
    assert rows(statistics.describe(readings), "q25", "q50", "q75") == [
        (75_000, 150_000, 225_000)
    ]
    assert max(df.count() for df in materialized_dfs) < 0.06 * 300_001


def test_describe_processes_wide_table_in_column_batches(spark):
    readings = spark.range(5).selectExpr(
        "'A' AS meter_id", *(f"float({n} * id) AS m{n:03}" for n in range(165))
    )
    assert rows(statistics.describe(readings), "measure", "q75") == [
        (f"m{n:03}", 3 * n) for n in range(165)
    ]


def test_brackets_over_broadcast_limit_are_split_by_column(spark, monkeypatch):
    readings = spark.range(101).selectExpr(
        "'A' AS meter_id", *(f"float({n} * id) AS m{n:02}" for n in range(30))
    )
    monkeypatch.setattr(
        statistics,
        "attach",
        lambda *_: pytest.fail("The readings were about to be shuffled"),
    )
    with limited(spark, MAX_GROUP_ROWS, 100), limited(spark, MAX_BROADCAST_BYTES, 1500):
        summary_df = statistics.describe(readings)
    assert rows(summary_df, "measure", "mean_value", "q75") == [
        (f"m{n:02}", 50 * n, 75 * n) for n in range(30)
    ]


def test_describe_measures_with_brackets_matches_reference_sql(spark, data_dir):
    with limited(spark, MAX_GROUP_ROWS, 10_000):
        summary_df = quality.describe_measures(spark, data_dir)
    assert_same_rows(summary_df, run_sql(data_dir, quality.DESCRIBE_MEASURES_SQL))


def test_describe_supports_custom_percentiles_and_absolute_values(spark):
    readings = make_meter_readings(
        spark,
        [at()] * 7,
        p1=[1, 2, 3, 4, 100, NAN, INF],
        pf1=[-0.5, *[None] * 6],
        f=[None] * 7,
    )
    summary_df = statistics.describe(
        readings, percentiles=[0.05, 0.975], by_size=["pf1"]
    )
    assert summary_df.columns[-3:] == ["q05", "q97_5", "max_value"]
    assert rows(summary_df.drop("meter_id")) == [
        ("f", 0, None, None, None, None, None, None),
        pytest.approx(("p1", 5, 22, 43.617657, 1, 1.2, 90.4, 100)),
        ("pf1", 1, 0.5, None, 0.5, 0.5, 0.5, 0.5),
    ]


def test_describe_matches_pandas_for_short_and_long_series(spark, either_plan):
    readings_pdf = make_edge_case_readings()
    readings = readings_from_pandas(spark, readings_pdf).selectExpr(
        "*", "17660225.7D AS constant"
    )
    actual = to_sorted_pandas(
        statistics.describe(readings), "measure", "meter_id"
    ).set_index(["measure", "meter_id"])
    np.testing.assert_allclose(
        actual.loc["p1"], readings_pdf.groupby("meter_id")["p1"].describe(), rtol=1e-12
    )
    assert actual.loc["constant", "std_value"].max() == 0


def test_json_summaries_omit_null_statistics(spark):
    readings = make_meter_readings(spark, [at()], p1=[5], f=[None])
    assert [
        json.loads(stats_json)
        for _, stats_json in rows(
            statistics.describe_as_json(readings), "measure", "stats_json"
        )
    ] == [
        {"count": 0},
        {"count": 1, "mean": 5, "min": 5, "25%": 5, "50%": 5, "75%": 5, "max": 5},
    ]
    assert rows(statistics.describe_as_json(readings, "P1"), "measure") == [("p1",)]
    with pytest.raises(ValueError, match="P4"):
        statistics.describe_as_json(readings, "P4")


def test_json_summaries_match_pandas(spark, data_dir):
    long_pdf = run_sql(
        data_dir, f"WITH {LONG_FORMAT_CTE} SELECT meter_id, measure, value FROM cells"
    ).to_pandas()
    by_series = long_pdf.groupby(["meter_id", "measure"])["value"]
    # The grouped std() is exactly 0 for a constant counter, whereas describe() leaves some rounding error.
    expected = by_series.describe().assign(std=by_series.std())
    actual = rows(dashboard.describe_json(spark, data_dir))
    assert len(actual) == len(expected)
    for meter_id, measure, n, stats_json in actual:
        summary = expected.loc[meter_id, measure].dropna().to_dict()
        assert (n, json.loads(stats_json)) == (
            summary["count"],
            pytest.approx(summary, rel=1e-7, abs=1e-9),
        )


def test_fleet_sketches_skip_missing_values_and_exclude_duplicates_from_distinct_counts(
    spark,
):
    meter_a_readings = make_meter_readings(
        spark, [at(0), at(0), at(1), at(2), at(days=8)], f=[49, 49, NAN, 51, INF]
    )
    readings = meter_a_readings.union(
        make_meter_readings(spark, [at(0), at(days=1)], "", f=[50, None])
    )
    readings = readings.union(make_meter_readings(spark, [at(3)], "C", f=[52]))
    assert rows(fleet.compute_daily_quantiles(readings, ["f"])) == [
        (at().date(), "f", 5, 49, 52, 49, 50, 52)
    ]
    assert [row[1:] for row in rows(fleet.estimate_daily_coverage(readings))] == [
        (6, 3, 5, 3),
        (1, 1, 1, 3),
        (1, 1, 1, 2),
    ]


def test_fleet_quantile_rank_error_is_within_half_percent(spark, data_dir):
    sorted_values_sql = f"WITH {LONG_FORMAT_CTE} SELECT ts::DATE AS day, measure, list(value ORDER BY value) AS sorted FROM long GROUP BY ALL"
    values_by_key = {
        (row["day"], row["measure"]): row["sorted"]
        for row in run_sql(data_dir, sorted_values_sql).to_pylist()
    }
    actual = rows(quality.approx_fleet_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        key for key in values_by_key if key[1] in ("v1n", "v2n", "v3n", "f", "psys")
    )
    for day, measure, n, min_value, max_value, *estimates in actual:
        sorted_values = values_by_key[day, measure]
        assert (n, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            min_rank = math.floor((probability - 0.005) * n) - 1
            max_rank = math.ceil((probability + 0.005) * n)
            assert (
                sorted_values[max(min_rank, 0)]
                <= estimate
                <= sorted_values[min(max_rank, n - 1)]
            )


def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT *,
            (SELECT count(DISTINCT meter_id) FROM readings WHERE day - ts::DATE BETWEEN 0 AND 7) AS n_meters_week
        FROM (SELECT ts::DATE AS day, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters,
            count(DISTINCT (meter_id, ts)) AS n_points FROM readings GROUP BY day) ORDER BY day""",
    ).to_pandas()
    actual = to_sorted_pandas(quality.approx_daily_coverage(spark, data_dir), "day")
    assert actual[["day", "n_rows"]].equals(expected[["day", "n_rows"]])
    for column in ("n_meters", "n_points", "n_meters_week"):
        np.testing.assert_allclose(actual[column], expected[column], rtol=0.03)
