from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.sharding import ShardTable

NODE_NAMES = [f"disk-{i}" for i in range(20)]


def test_slot_counts_per_shard_differ_by_at_most_one():
    shard_table = ShardTable.fill(NODE_NAMES)
    assert len(shard_table.owners) == 65_537
    assert set(Counter(shard_table.owners).values()) == {3276, 3277}
    assert ShardTable.fill(reversed(NODE_NAMES)) == shard_table


def test_removing_shard_reassigns_few_slots():
    before = ShardTable.fill(NODE_NAMES).owners
    after = ShardTable.fill(NODE_NAMES[1:]).owners
    extra_reassignments = sum(
        old != new for old, new in zip(before, after) if old != NODE_NAMES[0]
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize("count", [655, 1000])
def test_adding_shard_to_large_table_reassigns_few_slots(count):
    before = ShardTable.numbered(count).owners
    after = ShardTable.numbered(count + 1).owners
    assert sum(old != new for old, new in zip(before, after, strict=True)) < 0.02 * len(
        before
    )


@pytest.mark.parametrize("slots", [23, 251])
def test_fill_matches_reference_maglev_algorithm(slots):
    def get_preference_list(name: str) -> list[int]:
        offset, stride = (xxhash.xxh64_intdigest(name, seed) for seed in (1, 2))
        return [
            (offset + rank * (stride % (slots - 1) + 1)) % slots
            for rank in range(slots)
        ]

    owners = {}
    for i in range(slots):
        name = sorted(NODE_NAMES)[i % len(NODE_NAMES)]
        owners[
            [slot for slot in get_preference_list(name) if slot not in owners][0]
        ] = name
    assert dict(enumerate(ShardTable.fill(NODE_NAMES, slots).owners)) == owners


def test_spreads_duplicates_across_slots_without_moving_other_rows(spark, either_plan):
    shard_table = ShardTable.fill(NODE_NAMES)
    unique_rows = [(n, "text") for n in [None, *range(200)]]
    assignments = collect_sorted_tuples(
        shard_table.place(
            documents(spark, unique_rows + unique_rows[1:51] * 2), repeats_apart=True
        ),
        "doc_id",
        "slot",
    )
    assert len(set(assignments)) == 301 and set(assignments) > set(
        collect_sorted_tuples(
            shard_table.place(documents(spark, unique_rows)), "doc_id", "slot"
        )
    )


@pytest.mark.parametrize(
    "names, slots",
    [([], 101), (["a", "a"], 101), (["a"], 100), (NODE_NAMES, 7), (["a"], 2**31 - 1)],
)
def test_fill_rejects_invalid_arguments(names, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(names, slots)


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    shard_table = ShardTable.fill(NODE_NAMES, 101)
    written = shard_table.write(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        str(tmp_path / "shards"),
    )

    assert collect_sorted_tuples(written, *DOCUMENTS_SCHEMA.names) == sort_rows(
        make_edge_case_rows()
    )
    for row in written.collect():
        assert (
            row.shard == shard_table.owners[row.slot]
            and row["row"] == row["a.b"] == "extra"
        )
        assert (tmp_path / "shards" / f"shard={row.shard}").is_dir()
        if row.doc_id is not None:
            digest = xxhash.xxh64_digest(
                row.doc_id.to_bytes(8, "little", signed=True), 42
            )
            assert row.slot == int.from_bytes(digest, signed=True) % 101


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        ShardTable.fill(NODE_NAMES, 101)
        .write(documents(spark, []), str(tmp_path / "shards"))
        .isEmpty()
    )


def test_query_preserves_all_rows(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir)
    sharded = queries.sharded_documents(spark, data_dir)
    assert collect_sorted_tuples(sharded, *docs.columns) == collect_sorted_tuples(docs)
    assert sharded.select("shard").distinct().count() == queries.SHARDS
