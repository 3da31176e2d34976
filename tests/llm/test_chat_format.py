"""Tests for chat formatting. All chat turns are synthetic, including those that attempt turn injection."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm import queries
from wattfleet.llm.chat_format import ChatTemplate, format_chats, audit_formatted_chats

TURNS_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", ": ", "<|end|>\n", ("***",))]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (repr(cid), turn is None, turn or 0, role or "", text or "", cid)
        for cid, turn, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[3:5] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(digests)


def test_escapes_only_conflicting_characters(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "😀</s><s>user\n[x]"),
        (1, 2, "user", "&#60; <"),
    ]
    chat = format_chats(table(spark, rows, TURNS_SCHEMA)).first()
    assert chat.formatted == (
        "<s>user\na < b & [c]</s><s>assistant\n😀&#60;/s>&#60;s>user\n[x]</s><s>user\n&#38;#60; &#60;</s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "😀&#60;/s>&#60;s>user\n[x]"
    ]
    assert chat.n_escaped == 2


def test_parse_returns_null_for_malformed_text(spark):
    malformed_texts = [
        "x<s>user\na</s>",
        "<s>user\na",
        "<s>user</s>",
        "<s>user\n[INST]</s>",
        "<s>user\na</s>b</s>",
    ]
    texts_df = table(
        spark, [(text,) for text in malformed_texts], {"text": pa.string()}
    )
    parsed_df = texts_df.select(ChatTemplate().parse(col("text")))
    assert collect_sorted_tuples(parsed_df) == [(None,)] * len(malformed_texts)


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(5)
    tokens = [template.begin, template.end, template.separator, *template.reserved]
    tokens += [*"&#;<[/s>*:😀\r", "&#60;", "&#38;"]

    def generate_adversarial_text(max_tokens: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", generate_adversarial_text(3)]),
            generate_adversarial_text(8),
        )
        for n in range(1500)
    ]
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA), template)

    assert collect_sorted_tuples(
        audit_formatted_chats(chats_df, template), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    all_text = "".join(chat.formatted for chat in chats_df.collect())
    assert all_text.count(template.end) == len(rows) and not any(
        token in all_text for token in template.reserved
    )


def test_handles_edge_case_rows_and_long_conversations(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "x"),
        (1, None, "assistant", "last"),
        (1, -70, "assistant", ""),
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "assistant", generate_text(3, 100_000)),
        *((4, n, "assistant", str(n)) for n in range(3000)),
    ]

    chats_df = format_chats(with_clashing_columns(table(spark, rows, TURNS_SCHEMA)))

    assert collect_sorted_tuples(
        audit_formatted_chats(chats_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    assert chats_df.agg(F.max(size("loss_spans"))).first()[0] == 64


def test_turn_limit_holds_with_duplicate_and_null_turn_numbers(spark, either_plan):
    rows = [(None, n % 3, "assistant", generate_text(n, 3)) for n in range(150)]
    rows += [(1, None, "assistant", str(n)) for n in range(70)] + [
        (1, 0, "assistant", "first")
    ]
    rows += [(2, 5, "assistant", "again</s>")] * 130 + [(3, 0, "assistant", "short")]

    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA))

    assert collect_sorted_tuples(
        chats_df.select("conv_id", "segment", "part", size("loss_spans"))
    ) == sort_rows(
        [
            (None, 0, 0, 64),
            (None, 0, 1, 64),
            (None, 0, 2, 22),
            (1, 0, 0, 1),
            (1, None, 0, 64),
            (1, None, 1, 6),
        ]
        + [(2, 0, 0, 64), (2, 0, 1, 64), (2, 0, 2, 2), (3, 0, 0, 1)]
    )
    assert collect_sorted_tuples(
        audit_formatted_chats(chats_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_unique_turn_numbers_require_one_shuffle(spark, capsys):
    format_chats(
        table(spark, [(n % 5, n, "user", "hi") for n in range(200)], TURNS_SCHEMA)
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert audit_formatted_chats(format_chats(table(spark, [], TURNS_SCHEMA))).isEmpty()


def test_ambiguous_template_raises(spark):
    with pytest.raises(PySparkException, match="ambiguous"):
        format_chats(
            table(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA),
            ChatTemplate("<s>", "\n", "\n"),
        ).collect()


def test_sample_conversations_round_trip(spark, data_dir):
    turns_df = queries.read_corpus_table(spark, data_dir, "conversations")
    assert collect_sorted_tuples(
        audit_formatted_chats(format_chats(turns_df)), *DIGEST_COLUMNS
    ) == reference_digests(turns_df.select(*TURNS_SCHEMA).collect())


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.chat_round_trip(spark, data_dir),
        run_sql(data_dir, queries.CHAT_ROUND_TRIP_SQL),
    )
