from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_sql,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import prefix_sums, queries
from wattfleet.llm.columns import word_count
from wattfleet.llm.mixing import mix_documents, plan_mix
from wattfleet.workspace import materialize

SIZES_SCHEMA = {"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()}


def assert_budgets_are_met(plan: list) -> None:
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        assert (
            sum(row.taken for row in rows)
            == rows[0].budget
            == pytest.approx(rows[0].target, abs=0.5)
        )
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_redistributes_small_source_shortfall(spark, either_plan):
    rows = [(n, "web", 10) for n in range(900)] + [(n, "books", 9) for n in range(100)]
    sizes_df = table(
        spark, [*rows, (0, None, 50), (1, None, None), (0, "spam", 50)], SIZES_SCHEMA
    )
    weights = {"web": 1, "books": 0.25, None: 10}

    plan = plan_mix(sizes_df, weights).collect()

    assert {row.source: row.target for row in plan} == pytest.approx(
        {"web": 7880, "books": 1970, None: 150, "spam": 0}
    )
    assert_budgets_are_met(plan)


def test_sampled_word_counts_match_sort_and_running_sum(spark, either_plan):
    def compute_sampling_hash(row: tuple) -> int:
        digest = 42
        for value, num_bytes in ((7, 4), (row[0], 8), (row[2], 8)):
            digest = xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
        return digest - (digest >> 63 << 64)

    rows = [(n, "aaaabbc"[n % 7], n * n % 41) for n in range(700)]
    plan = plan_mix(
        table(spark, rows, SIZES_SCHEMA), {"a": 1, "b": 2, "c": 1}, seed=7
    ).collect()

    expected_counts = Counter()
    for source, remaining_budget in {row.source: row.budget for row in plan}.items():
        for doc_id, _, size in 3 * sorted(
            (row for row in rows if row[1] == source), key=compute_sampling_hash
        ):
            expected_counts[doc_id] += min(size, remaining_budget)
            remaining_budget -= min(size, remaining_budget)
    assert {row.doc_id: row.taken for row in plan} == dict(expected_counts)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    sizes_df = table(
        spark, [(n, "ab"[n % 2], n % 17) for n in range(400)], SIZES_SCHEMA
    )
    plan = collect_sorted_tuples(plan_mix(sizes_df, (3, 1)))
    assert (
        collect_sorted_tuples(plan_mix(sizes_df.repartition(13), (3, 1)))
        == plan
        != collect_sorted_tuples(plan_mix(sizes_df, (3, 1), seed=1))
    )


def test_upsampling_is_capped_at_max_epochs(spark):
    sizes_df = table(spark, [(1, "a", 5), (2, "b", 7)], SIZES_SCHEMA)
    assert collect_sorted_tuples(
        plan_mix(sizes_df, (1, 9), share=10), "doc_id", "taken"
    ) == [(1, 15), (2, 21)]


def test_handles_more_sources_than_group_row_limit(spark, small_limits):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 1 + n**3 % 89), "en", f"site {n % 130}" if n else None)
            for n in range(200)
        ],
    )
    plan = plan_mix(docs.withColumn("size", word_count("text")), queries.SOURCE_WEIGHTS)
    expected = run_duckdb_sql(queries.SOURCE_TARGETS_SQL, documents=docs)
    assert_same_rows(plan.select(expected.column_names), expected)


def test_duplicate_rows_share_remaining_budget_at_cutoff(spark):
    docs = documents(spark, [(1, "a b c d", "en", "web")] * 5)
    assert Counter(
        row.text for row in mix_documents(docs, (1,), share=1.5).collect()
    ) == {"a b c d": 7, "a b": 1}


def test_prefix_sum_splits_large_tie_at_cutoff_into_bounded_ranges(
    spark, small_limits, monkeypatch
):
    captured_dfs = []
    original_attach = prefix_sums.attach
    monkeypatch.setattr(
        prefix_sums,
        "attach",
        lambda df, *args: captured_dfs.append(df) or original_attach(df, *args),
    )
    rows = [(1, "web", 4)] * 301 + [(None, "books", 7)] * 200

    plan = plan_mix(table(spark, rows, SIZES_SCHEMA), (1, 2), share=0.9).collect()

    assert Counter(row[:3] for row in plan) == Counter(rows)
    assert_budgets_are_met(plan)
    range_sizes = Counter(row["_range"] for row in captured_dfs[-1].collect())
    assert range_sizes.total() == len(rows) and max(range_sizes.values()) <= 80


def test_mix_matches_plan_and_preserves_partitioning(spark):
    docs = documents(
        spark, [(n, generate_text(n, n % 23), "en", "abc"[n % 3]) for n in range(300)]
    )
    plan = plan_mix(docs.withColumn("size", word_count("text")), (5, 2, 1))

    mixed = mix_documents(
        materialize(docs).withColumn("before", spark_partition_id()), (5, 2, 1)
    )
    mixed = mixed.withColumn("after", spark_partition_id()).collect()

    word_counts = Counter(row.doc_id for row in mixed for _ in row.text.split())
    assert word_counts == {row.doc_id: row.taken for row in plan.collect() if row.taken}
    assert all(row.before == row.after for row in mixed)


def test_edge_case_documents_are_upsampled_and_truncated_to_exact_budget(
    spark, either_plan
):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n).replace(" ", " \n", 9), "en", "web")
        for n in range(30)
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (200, " ", "en", "blank")]))
    docs = docs.withColumn("headers", create_map(lit("language"), "lang"))

    plan = plan_mix(docs.withColumn("size", word_count("text")), queries.SOURCE_WEIGHTS)
    expected = run_duckdb_sql(
        queries.SOURCE_TARGETS_SQL, documents=docs.select("doc_id", "source", "text")
    )
    assert_same_rows(plan.select(expected.column_names), expected)
    assert_budgets_are_met(plan := plan.collect())

    mixed_df = mix_documents(docs, queries.SOURCE_WEIGHTS)
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.encode().split())
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, *_ in rows
            if text
        )
    assert word_counts == {row.source: row.budget for row in plan if row.budget}


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SIZES_SCHEMA), (1,)).isEmpty()
    assert mix_documents(documents(spark, []), (1,)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    expected = run_duckdb_sql(
        queries.SOURCE_TARGETS_SQL, documents=queries.read_corpus_table(spark, data_dir)
    )
    assert_same_rows(mix_df.select(expected.column_names), expected)
    assert_budgets_are_met(mix_df.collect())
