import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.substring_dedup import remove_repeated_passages
from wattfleet.llm.super_kmers import Windows


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - width + 1):
            min_doc_id_by_window.setdefault(words[start : start + width], doc_id)

    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if min_doc_id_by_window[words[start : start + width]] < doc_id
        ]
        removed = {
            position
            for start in duplicate_starts
            for position in range(start, start + width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for position, w in enumerate(words) if position not in removed],
            )
        )
    return sort_rows(results)


def collect_dedup_results(cleaned) -> list[tuple]:
    rows = collect_sorted_tuples(cleaned, "doc_id", "n_words", "n_removed", "kept_text")
    return sort_rows(
        (*row, (kept_text or "").encode().split()) for *row, kept_text in rows
    )


def generate_overlapping_docs(width: int) -> list[tuple]:
    """Generate documents sharing passages of about `width` words from a few source texts, plus periodic documents."""
    rng = random.Random(width)
    sources = [generate_text(seed, 4 * width).split() for seed in range(3)]

    def sample_passage() -> str:
        start = rng.randrange(2 * width)
        return rng.choice([" ", "\n", " \t"]).join(
            rng.choice(sources)[start : start + width + rng.randint(-1, 9)]
        )

    overlapping = [
        (
            rng.randrange(100, 160),
            f"{sample_passage()} {generate_text(n, rng.randrange(4))} {sample_passage()}",
        )
        for n in range(50)
    ]
    periodic = [
        (200, "ha " * 400),
        (201, "ha " * (width - 1)),
        (202, "oh " + "ha " * width),
        (203, "ha ho " * 300),
    ]
    return [
        *overlapping,
        *periodic,
        (204, "ho ha " * 200),
        (None, " ".join(sources[0])),
        (300, generate_text(6)),
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=90), max_size=4),
    st.integers(1, 6),
    st.integers(0, 5),
)
def test_super_kmers_cover_each_window_once_and_equal_windows_share_a_minimiser(
    texts, gram_words, extra_words
):
    width = gram_words + extra_words
    super_kmers = Windows(
        pa.array(map(" ".join, texts), pa.string()), width
    ).super_kmers(gram_words)
    covered = [
        (row, first + offset, minimiser)
        for row, first, count, minimiser in zip(*super_kmers)
        for offset in range(count)
    ]

    assert [window[:2] for window in covered] == [
        (row, start)
        for row, words in enumerate(texts)
        for start in range(len(words) - width + 1)
    ]
    pairs = {
        (tuple(texts[row][start : start + width]), minimiser)
        for row, start, minimiser in covered
    }
    assert len(pairs) == len(dict(pairs))


@pytest.mark.parametrize("width", [50, 3])
def test_dedup_matches_reference_on_edge_case_rows(spark, width):
    rows = [
        *make_edge_case_rows(),
        *generate_overlapping_docs(width),
        (400, generate_text(10, 60_000)),
        (6, generate_text(7)),
        (9, generate_text(9).upper()),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(docs, width)

    assert cleaned.columns == [
        *docs.columns,
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert collect_dedup_results(cleaned) == reference_substring_dedup(rows, width)


def test_dedup_matches_reference_when_skewed_minimisers_are_split(spark, small_limits):
    boilerplate = generate_text(1, 20)
    phrase = generate_text(2, 4)
    rows = [
        (
            900 - n,
            f"{generate_text(n, 3)} {boilerplate} {generate_text(n + 1, 6)} {phrase} {generate_text(n % 7, 6)}",
        )
        for n in range(40)
    ]
    rows += [(950, "ha ho " * 60)] * 3 + [(951, "ho ha " * 60)]
    cleaned = remove_repeated_passages(
        documents(spark, rows), window_words=10, minimiser_words=3
    )
    assert collect_dedup_results(cleaned) == reference_substring_dedup(rows, 10)


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    rows = [
        (1, "b c d"),
        (2, " a\nb c d e\n\nf  b c d"),
        (3, "c d e g"),
        (4, None),
        (5, "a e f"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), 3),
        "doc_id",
        "removed",
        "kept_text",
    ) == [
        (1, [], "b c d"),
        (2, [(1, 4), (6, 9)], " a\ne\n\nf  "),
        (3, [(0, 3)], "g"),
        (4, [], None),
        (5, [], "a e f"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_reference_sql_and_reuses_shuffle_exchange(
    spark, data_dir, capsys
):
    result = queries.repeated_passages(spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, queries.REPEATED_PASSAGES_SQL))
    result.explain()
    assert "ReusedExchange [key" in capsys.readouterr().out
