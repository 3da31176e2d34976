from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.columns import word_count
from wattfleet.workspace import materialize

BENCHMARK_ITEM = generate_text(5000, 30)
HIGH_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n), "en", f"site {n % 3}") for n in range(60)
]
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(200 + n).upper().replace(" ", "!! "), "en", "web")
    for n in range(60)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row in HIGH_QUALITY_DOCS))
        for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ]
    table(spark, labels, {"doc_id": pa.int64(), "quality": pa.int32()}).write.parquet(
        f"{path}/labels.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": pa.int64(), "text": pa.string()}
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def ids(docs) -> set[int]:
    return {row.doc_id for row in docs.select("doc_id").collect()}


def count_total_words(docs) -> int:
    return docs.select(word_count("text")).groupBy().sum().first()[0]


def test_each_stage_removes_only_expected_documents(spark, folder):
    injected_rows = [
        (300, HIGH_QUALITY_DOCS[0][1], "en", "web"),
        (301, f"{generate_text(301)} {BENCHMARK_ITEM}", "en", "web"),
    ]
    stage_dfs = [documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + injected_rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))

    removed_ids = [
        ids(before) - ids(after) for before, after in zip(stage_dfs, stage_dfs[1:4])
    ]
    assert removed_ids == [{row[0] for row in LOW_QUALITY_DOCS}, {300}, {301}]
    words_per_source = [
        count_total_words(stage_dfs[-1].filter(f"source = 'site {n}'"))
        for n in range(3)
    ]
    assert words_per_source == [3000, 1200, 600]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    )
    result = stage(spark, docs, folder)
    sharded_columns = [*docs.drop("slot", "shard").columns, "slot", "shard"]
    assert result.columns == (
        sharded_columns if stage is corpus_pipeline.place_in_shards else docs.columns
    )
    # Source mixing may drop any individual row, but never an entire source.
    assert {row.source for row in result.select("source").collect()} >= {
        "web",
        "books",
        None,
    }
    assert stage is corpus_pipeline.mix_sources or {4, 5, None, 7, -9} <= ids(result)
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_pipeline_runs_end_to_end_and_resumes(spark, data_dir, tmp_path):
    docs = queries.read_corpus_table(spark, data_dir)
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert set(corpus_pipeline.run(spark, data_dir, str(tmp_path)).inputFiles()) == set(
        result.inputFiles()
    )
    assert result.columns == [*docs.columns, "slot", "shard"]
    assert result.filter("n_chars != length(text)").isEmpty()
    assert not ids(result) & ids(
        queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    )
    assert 0.7 < count_total_words(result) / count_total_words(docs) < 0.9

    assert len(list(tmp_path.glob("sharding/shard=*"))) == queries.SHARDS
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in tmp_path.glob("sharding/*/*.parquet")
    ]
    adjacent_duplicates = sum(
        prev_id == next_id
        for file_ids in ids_per_file
        for prev_id, next_id in pairwise(file_ids)
    )
    assert adjacent_duplicates < 0.05 * (result.count() - len(ids(result)))
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(
            spark, str(Path(data_dir).with_name("sf0.001")), str(tmp_path)
        )
