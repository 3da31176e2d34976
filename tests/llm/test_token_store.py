import itertools
import json
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.grammar import Grammar
from wattfleet.llm.token_store import TokenStore
from wattfleet.llm.tokenizing import TextEncoder

# Fragments that a byte-level tokenizer splits differently depending on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'sé1漢<",
    "  ",
    "'re",
    "word",
    "<|endoftext|>",
    "́",
    "😀",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_does_not_change_token_ids(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), memo_bytes=2000
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    check()


def test_tokenization_is_independent_of_adjacent_texts(tokenizer):
    fragments = ["", " ", "\n", "\n\n", "  ", " \n", "a", "0", ".", "..", "'s", "é"]
    short_texts = ["".join(pair) for pair in itertools.product(fragments, repeat=2)]
    texts = [text for pair in itertools.product(short_texts, repeat=2) for text in pair]
    ids, offsets = TextEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    expected = {
        text: tokenizer.encode(text, add_special_tokens=False).ids
        for text in short_texts
    }
    assert [
        text
        for text, text_ids in zip(texts, np.split(ids, offsets[1:-1]))
        if text_ids.tolist() != expected[text]
    ] == []


def test_cache_misses_are_batched_into_few_tokenizer_inputs(tokenizer, monkeypatch):
    encoder = TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    tokenizer_inputs = []
    original_tokenize = encoder._ask_tokenizer
    monkeypatch.setattr(
        encoder,
        "_ask_tokenizer",
        lambda texts: tokenizer_inputs.extend(texts) or original_tokenize(texts),
    )
    text = "".join(f" wört{i}" for i in range(3000))
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(tokenizer_inputs) < 10


def test_token_ids_match_reference_when_vocabulary_is_missing_a_byte():
    config = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    # A byte-level vocabulary represents byte 0x01 as U+0101.
    del config["model"]["vocab"]["ā"]
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = ["one\x01\x01\x01 two three", "three two"]
    ids, offsets = TextEncoder(json.dumps(config)).encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), min_size=1), st.integers(1, 9)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_round_trips_any_range(runs, data):
    ids = np.array([token_id for run, repeats in runs for token_id in run * repeats])
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert (
        max(Counter(zip(grammar.sequence, grammar.sequence[1:])).values(), default=0)
        < 4
    )


def test_grammar_replaces_most_frequent_pair_first():
    ids = np.array([1, 2, 3] * 4 + [9, 2, 3, 8, 2, 3])
    grammar = Grammar.compress(ids)
    assert grammar.terminals[[grammar.left[0], grammar.right[0]]].tolist() == [2, 3]
    assert grammar.lengths.tolist() == [2, 3]


def test_grammar_compresses_repeats_with_symbols_wider_than_16_bits():
    ids = np.tile(np.arange(70_000), 8)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert len(grammar.sequence) <= 8 + 2 * np.log2(70_000)
    assert grammar.expand(69_998, 70_002).tolist() == [69_998, 69_999, 0, 1]


def test_store_round_trips_edge_case_rows_in_doc_id_order(spark, tmp_path, tokenizer):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n % 7)) for n in range(60)]
    docs = with_clashing_columns(documents(spark, rows))
    store = TokenStore.write(
        docs, str(tmp_path / "tokens"), get_tokenizer_path(), shard_bytes=2000
    )

    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sort_rows(actual) == sort_rows(
        (row[0], encode_with_eos(tokenizer, row[1])) for row in rows
    )
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored[:-1]]
    ).tolist()

    stream = [token_id for _, ids in actual for token_id in ids]
    for start, stop in [
        (0, 3),
        (len(stream) - 5000, len(stream) - 10),
        (len(stream), len(stream) + 5),
    ]:
        chunks = sorted(store.between(start, stop).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:stop
        ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(
            documents(spark, []), str(tmp_path / "tokens"), get_tokenizer_path()
        )
        .documents()
        .isEmpty()
    )


def test_query_matches_reference_tokenizer(spark, data_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.compressed_token_ids(spark, data_dir).collect()) == expected
