import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.lexical_search import NUM_STAGES, Bm25, search

ITEMS_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(
    docs: list[tuple], items: list[tuple], top_k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_tfs = [
        (doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)

    def score_document(tf: Counter, query_terms: list[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_tfs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms
            if term in tf
        )

    results = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = [
            term
            for other_id, text in set(items)
            if other_id == item_id
            for term in terms(text)
        ]
        top_docs = sorted(
            (-score_document(tf, query_terms), doc_id is not None, doc_id)
            for doc_id, tf in doc_tfs
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sort_rows(results)


def make_edge_case_corpus() -> list[tuple]:
    duplicates = [(1000 - i, generate_text(3)) for i in range(60)]
    return [
        *make_edge_case_rows(),
        *duplicates,
        (None, generate_text(3)),
        *((100 + seed, generate_text(seed, 5 + seed)) for seed in range(150)),
    ]


def make_edge_case_items() -> list[tuple]:
    return [
        *((seed, generate_text(seed, 12)) for seed in range(20)),
        (3, generate_text(3, 12)),
        (4, "ka ka KA, lo"),
        (None, "TWO words; Two"),
        (30, "äö ÄÖ straße İ 漢字 😀 y"),
        (31, None),
        (32, " ... "),
        (33, "unheard"),
        (34, "x" * 50_000),
        (35, generate_text(35, 5000)),
    ]


def test_rankings_match_brute_force_bm25(spark):
    docs = documents(spark, make_edge_case_corpus())
    items = table(spark, make_edge_case_items(), ITEMS_SCHEMA)
    clashing_dfs = (
        with_clashing_columns(df).selectExpr("*", "1 AS term", "2 AS number")
        for df in (docs, items)
    )
    assert collect_sorted_tuples(search(*clashing_dfs)) == reference_bm25_search(
        make_edge_case_corpus(), make_edge_case_items(), 20
    )


def test_rankings_match_reference_with_small_batches_and_unfiltered_index(
    spark, small_limits
):
    docs = documents(spark, make_edge_case_corpus()).repartition(3)
    items = table(spark, make_edge_case_items(), ITEMS_SCHEMA)
    ranked_df = search(
        docs, items, top=7, scoring=Bm25(k1=20, b=75), block_docs=9, bundle_items=4
    )
    assert collect_sorted_tuples(ranked_df) == reference_bm25_search(
        make_edge_case_corpus(), make_edge_case_items(), 7, k1=20, b=75
    )


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id = 5, 'the rare', 'the') AS text"
    )
    assert collect_sorted_tuples(
        search(docs, table(spark, [(1, "the"), (2, "the rare")], ITEMS_SCHEMA)),
        "item_id",
        "doc_id",
    ) == [(2, 5)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "ka")]), ([(1, "ka")], []), ([(1, None)], [(1, "ka")])]
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, docs, items):
    assert (
        collect_sorted_tuples(
            search(documents(spark, docs), table(spark, items, ITEMS_SCHEMA))
        )
        == []
    )


def test_query_matches_reference_sql_and_plan_includes_all_stages(
    spark, data_dir, capsys
):
    ranked_df = queries.ranked_documents(spark, data_dir)
    ranked_df.explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == NUM_STAGES
    assert_same_rows(ranked_df, run_sql(data_dir, queries.RANKED_DOCUMENTS_SQL))
