"""Operators concatenate the texts in a batch. Check that results never depend on adjacent rows, however a text starts or ends."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, run_duckdb_sql, collect_sorted_tuples
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_token_store import encode_with_eos, get_tokenizer_path
from wattfleet.llm import queries
from wattfleet.llm.near_duplicates import find_near_duplicate_groups
from wattfleet.llm.personal_data import find_personal_data

# The partial addresses and numbers are synthetic.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x00\x1c\x85\xa0\u2028.-@#İßé漢😀",
    *[
        "\n\n",
        "  ",
        "Word",
        "word ",
        " KA",
        "jo@exam",
        "ple.org",
        "10.0.",
        "0.1",
        "+49 30 ",
        "12345678",
    ],
    *["4111 1111 ", "1111 1111", "jo [at] ", "example [dot] org"],
]
PASSAGE_WORDS = generate_text(0, 130).split()
BENCHMARK_ITEMS = [" ".join(PASSAGE_WORDS[20:44]), "word ka İ", "漢ß é", "", None]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)

    def sample_fragments() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))

    def sample_passage() -> str:
        start = rng.randrange(80)
        return rng.choice([" ", "\n", " \t"]).join(
            PASSAGE_WORDS[start : start + rng.choice([0, 0, 1, 2, 25, 49, 50, 51])]
        )

    return [
        sample_fragments() + sample_passage() + sample_fragments() if i % 50 else None
        for i in range(1200)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts) -> str:
    path = tmp_path_factory.mktemp("ragged")
    metadata_columns = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)}
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts, **metadata_columns}),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(BENCHMARK_ITEMS)), "text": BENCHMARK_ITEMS}),
        path / "benchmark.parquet",
    )
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.robust_outliers, queries.TEXT_STATISTICS_SQL),
        (queries.ranked_documents, queries.RANKED_DOCUMENTS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["statistics", "search", "passages"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    tables = {
        name: queries.read_corpus_table(spark, folder, name)
        for name in ("documents", "benchmark")
    }
    expected = run_duckdb_sql(statement, **tables)
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_token_ids_match_per_document_tokenization(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        zlib.crc32(np.array(encode_with_eos(tokenizer, text), "<u4")) for text in texts
    ]
    assert [
        row.ids_crc32
        for row in sorted(queries.compressed_token_ids(spark, folder).collect())
    ] == expected


def test_fingerprints_match_per_document_simhash(spark, folder, texts):
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(queries.read_corpus_table(spark, folder))
    )
    assert {(doc_id, code % 2**64, group) for doc_id, code, group in actual} == set(
        reference_groups([*enumerate(texts)])
    )


def test_pii_spans_do_not_cross_document_boundaries(spark, folder, texts):
    rows = sorted(
        find_personal_data(queries.read_corpus_table(spark, folder)).collect()
    )
    actual = [
        {(span.kind, span.start, span.end) for span in row.spans if not span.disguised}
        for row in rows
    ]
    assert actual == [set(reference_spans(text or "")) for text in texts]


@pytest.mark.parametrize(
    "query", [queries.benchmark_leaks, queries.personal_data_spans]
)
def test_results_are_independent_of_row_order(spark, folder, tmp_path, query):
    docs = pq.read_table(f"{folder}/documents.parquet")
    pq.write_table(
        docs.take(np.random.default_rng(0).permutation(len(docs))),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{folder}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        query(spark, folder)
    )
