import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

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
from wattfleet.llm.components import connected_components
from wattfleet.llm.gray_index import GrayIndex, gray_rank
from wattfleet.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, {a}):
            merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def brute_force_edges(codes, radius: int = 2) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in itertools.combinations(sorted(set(codes)), 2)
        if (a ^ b).bit_count() <= radius
    }


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    group_by_code = {
        code: group
        for group in reference_components(
            brute_force_edges(code for _, code in fingerprints)
        )
        for code in group
    }

    def min_doc_id(code: int) -> int | None:
        return min(
            (
                n
                for n, other in fingerprints
                if other in group_by_code.get(code, {code}) and n is not None
            ),
            default=None,
        )

    return sort_rows((doc_id, code, min_doc_id(code)) for doc_id, code in fingerprints)


def collect_component_sets(components) -> set[frozenset]:
    rows = sorted((component, node % 2**64) for node, component in components.collect())
    return {
        frozenset(node for _, node in group)
        for _, group in itertools.groupby(rows, lambda row: row[0])
    }


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate a dense cluster of fingerprints differing in a few bits, plus random ones with near duplicates."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
        for _ in range(600)
    ]
    random_codes = [rng.getrandbits(64) for _ in range(200)]
    return (
        cluster
        + random_codes
        + [
            code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
            for code in random_codes
        ]
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_gray_index_pairs_match_brute_force(radius):
    codes = generate_clustered_fingerprints(radius)
    index = GrayIndex(np.array(codes, np.uint64))
    actual = [
        sorted(pair)
        for link in index.links(radius)
        for pair in index.codes[np.stack(link)].T.tolist()
    ]
    assert sorted(map(tuple, actual)) == sorted(brute_force_edges(codes, radius))


def test_splitting_skewed_buckets_preserves_components(spark, either_plan):
    codes = generate_clustered_fingerprints(7)
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": np.array(codes, np.uint64).view(np.int64)})
    )
    assert collect_component_sets(
        find_fingerprint_components(fingerprints, 2)
    ) == reference_components(brute_force_edges(codes))


def test_connected_components_on_path_and_star_graphs(spark, either_plan):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(1000, 1001 + n) for n in range(300)]
        + [(5000, 5001), (5001, 5000)]
    )
    actual = connected_components(
        table(
            spark, [*edges, (7, None), (9000, 9000)], {"a": pa.int64(), "b": pa.int64()}
        )
    )
    assert collect_component_sets(actual) == reference_components(edges)


def test_many_iterations_do_not_slow_query_planning(spark):
    components = connected_components(
        spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [
        row["count"] for row in components.groupBy("component").count().collect()
    ] == [200_001]


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    original = generate_text(50, 5000)
    rows = make_edge_case_rows() + [
        (50, original),
        (51, original.upper() + " the end"),
        *((60 + n, generate_text(60)) for n in range(40)),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    groups = [
        (doc_id, code % 2**64, component)
        for doc_id, code, component in find_near_duplicate_groups(docs).collect()
    ]
    assert sort_rows(groups) == reference_groups(rows)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == sort_rows(
        (n,) for n in [1, 4, 5, None, 7, 8, 8, -9, 2**62, 11, 12, 50, 60]
    )


def test_handles_duplicate_group_too_large_for_one_task(spark, small_limits):
    docs = documents(spark, [(n, generate_text(n if n % 3 else 0)) for n in range(300)])
    expected = [(n, n if n % 3 else 0) for n in range(300)]
    assert (
        sorted(
            collect_sorted_tuples(
                find_near_duplicate_groups(docs), "doc_id", "component_id"
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = collect_sorted_tuples(queries.near_duplicates(spark, data_dir))
    assert actual == sort_rows(
        (doc_id, f"{code:016x}", component) for doc_id, code, component in expected
    )
