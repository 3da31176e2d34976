from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_sql,
    table,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.outliers import detect_outliers
from wattfleet.llm.robust_covariance import RobustCovariance
from wattfleet.llm.text_statistics import text_statistics

POINTS_SCHEMA = {"group": pa.string(), "x": pa.list_(pa.float64())}


def generate_tabular_text(seed: int) -> str:
    return generate_text(seed).replace(" ", " | ")


def test_text_statistics_match_hand_computed_values(spark):
    texts = [
        "a b c d e X a b c d e",
        "go go go go go go",
        "one <b>\n \none <b>\n \nÉ",
        "a b c d",
        None,
    ]
    actual = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", text_statistics("text"))
        .collect()
    )
    # Counts of words, word characters, symbols, uppercase letters, lines, repeated lines and repeated words.
    assert [tuple(counts) for _, counts in sorted(actual)] == [
        (11, 11, 0, 1, 1, 0, 10),
        (6, 12, 0, 0, 1, 0, 6),
        (5, 13, 4, 1, 3, 1, 0),
        (4, 4, 0, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_fit_is_robust_to_20_percent_outliers(spark, either_plan):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9, 0.0], [0.9, 1.0, 0.0], [0.0, 0.0, 4.0]])
    centers = {"near": np.zeros(3), "far": np.array([50.0, -20.0, 5.0])}
    rows = []
    for group, center in centers.items():
        # The outliers are not extreme in any single dimension; they only violate the correlation structure.
        outliers = rng.normal([2, -2, 0], 0.2, (500, 3))
        inliers = rng.multivariate_normal([0] * 3, covariance, 2000)
        rows += [(group, x) for x in center + np.vstack([inliers, outliers])]

    estimates = (
        RobustCovariance([0.001] * 3).fit(table(spark, rows, POINTS_SCHEMA)).collect()
    )

    assert {row.group for row in estimates} == set(centers)
    for row in estimates:
        precision = np.reshape(row.precision, (3, 3))
        np.testing.assert_allclose(row.center, centers[row.group], atol=0.15)
        np.testing.assert_allclose(
            np.linalg.inv(precision), covariance, rtol=0.15, atol=0.15
        )
        assert row.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])


def test_raw_fit_converges_to_minimum_determinant_subset(spark):
    rng = np.random.default_rng(2)
    shear = np.array([[1.0, 0.8], [0.0, 0.6]])
    outlier_mask = np.arange(12)[:, None] < 3
    groups = {
        str(n): rng.normal(size=(12, 2)) @ shear
        + outlier_mask * rng.normal(0, 200, (12, 2))
        for n in range(10)
    }
    points = table(
        spark,
        [(group, x) for group, members in groups.items() for x in members],
        POINTS_SCHEMA,
    )

    estimates = RobustCovariance([1e-6] * 2, support=0.75).raw_fit(points).collect()

    assert len(estimates) == len(groups)
    for row in estimates:
        best_subset = min(
            map(np.array, combinations(groups[row.group], 9)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        np.testing.assert_allclose(row.center, best_subset.mean(axis=0))
        expected_cov = np.cov(best_subset.T).ravel()
        np.testing.assert_allclose(
            np.divide(row.covariance, row.covariance[0]),
            expected_cov / expected_cov[0],
            rtol=1e-6,
        )


def test_distances_use_group_estimate_shrunk_toward_parent(spark):
    rng = np.random.default_rng(3)
    estimator = RobustCovariance([0.1] * 2)
    rows = [
        (group, x)
        for group, n in {"a": 1, "b": 7, "c": 90}.items()
        for x in rng.normal(n % 3, 1, (n, 2))
    ]
    fitted = (
        estimator.fit(table(spark, rows + [("all", x) for _, x in rows], POINTS_SCHEMA))
        .toPandas()
        .set_index("group")
    )
    points = table(spark, rows, POINTS_SCHEMA).withColumn("everything", lit("all"))

    for row in estimator.distances(
        points, ["everything", "group"], even_points=10
    ).collect():
        estimates = fitted.loc[[row.group, "all"]]
        weights = np.array([estimates.n.iloc[0] ** 2, 100]) / (
            estimates.n.iloc[0] ** 2 + 100
        )
        offset = row.x - weights @ np.stack(estimates.center)
        covariance = (weights @ np.stack(estimates.covariance)).reshape(2, 2)
        assert row.distance == pytest.approx(
            offset @ np.linalg.solve(covariance, offset)
        )


def test_distance_changes_smoothly_with_source_size_for_identical_documents(spark):
    rows = [(n, generate_text(n, 60 + n % 90), "en", "web") for n in range(900)]
    rows += [
        (1000 + size, generate_tabular_text(0), "en", f"{size} tables")
        for size in (1, 28, 29, 30, 31)
        for _ in range(size)
    ]
    scored = (
        detect_outliers(documents(spark, rows))
        .where("doc_id > 1000")
        .select("doc_id", "kept", "distance")
    )

    singleton, *larger_sources = sorted(scored.distinct().collect())
    assert not singleton.kept and [row.kept for row in larger_sources] == [True] * 4
    deltas = np.diff([row.distance for row in larger_sources])
    assert all(-0.2 < delta < 0 for delta in deltas)


def test_outliers_are_detected_relative_to_their_group(spark):
    rows = [(n, generate_text(n, 60 + n), "en", "web") for n in range(60)]
    rows += [(100 + n, generate_tabular_text(n), "en", "tables") for n in range(40)]
    rows += [
        (200, generate_tabular_text(200), "en", "web"),
        (201, generate_text(201).upper(), "en", "web"),
    ]
    rows += [(202, generate_text(202), "en", "tables")]
    rows += [
        (300 + n, generate_text(300 + n), "de", f"blog {n}") for n in range(40)
    ] + [(400, generate_tabular_text(400), "de", "forum")]

    rejected = detect_outliers(documents(spark, rows)).where("NOT kept").collect()

    assert sorted(row.doc_id for row in rejected) == [200, 201, 202, 400]
    assert not any(row.base_failed for row in rejected)


def test_classifies_all_edge_case_rows(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (20, " ".join([generate_text(20, 30_000)] * 2))]
    )
    scored = detect_outliers(with_clashing_columns(docs)).toArrow()
    expected = run_duckdb_sql(queries.TEXT_STATISTICS_SQL, documents=docs)
    assert_same_rows(scored.select(expected.column_names), expected)
    for row in scored.to_pylist():
        assert row["kept"] in ((False,) if row["base_failed"] else (False, True))
        assert (row["distance"] is None) == row["base_failed"]


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_handles_input_with_no_rows_to_fit(spark, rows):
    assert [row.kept for row in detect_outliers(documents(spark, rows)).collect()] == [
        False
    ] * len(rows)


def test_query_matches_reference_sql_and_quality_labels(spark, data_dir):
    scored = queries.robust_outliers(spark, data_dir)
    expected = run_duckdb_sql(
        queries.TEXT_STATISTICS_SQL,
        documents=queries.read_corpus_table(spark, data_dir),
    )
    assert_same_rows(scored.select(expected.column_names), expected)

    labelled = scored.where("NOT base_failed").join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
