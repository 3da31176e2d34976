"""Tests for conversation repair, checked against a brute-force search over edits. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.conversation_repair import repair_conversations, build_repair_report
from wattfleet.llm.edit_lattice import (
    END,
    START,
    find_min_cost_edits,
    crossings,
    find_boundary_states,
)

TURNS_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
SYMBOLS = "suaxSUAX-"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def enumerate_repairs(
    symbols: str, output_roles: str = "", consecutive_inserts: int = 0
):
    """Yield the cost and audit string of every valid repair with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", output_roles):
        return
    steps = [
        ("I", 3, symbols, role, consecutive_inserts + 1)
        for role in "ua"
        if consecutive_inserts < 2
    ]
    if symbols:
        steps.append(("D", 4, symbols[1:], "", 0))
    if symbols and symbols[0] != "-":
        penalty = 3 * symbols[0].isupper()
        steps.append(("K", penalty, symbols[1:], symbols[0].lower(), 0))
        steps += [("R", 3 + penalty, symbols[1:], role, 0) for role in "ua"]
    if not symbols and re.fullmatch("(s?(ua)+)?", output_roles):
        yield 0, ""
    for edit, cost, suffix, role, inserts in steps:
        yield from (
            (cost + suffix_cost, edit + audit)
            for suffix_cost, audit in enumerate_repairs(
                suffix, output_roles + role, inserts
            )
        )


def reference_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, list[str]]:
    """Return the cost, audit string and output lines of the cheapest repair of ``(role, text, fault)`` rows.

    Uses dynamic programming, with the first letter of the previous role as the state.
    """
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    role_names = {"u": "user", "a": "assistant"}

    def prepend_edit(cost, edit, lines, suffix):
        return cost + suffix[0], edit + suffix[1], lines + suffix[2]

    def relax_insertions(best):
        for _, state in itertools.product(range(2), transitions):
            next_state = transitions[state][-1]
            best[state] = min(
                best[state],
                prepend_edit(3, "I", [f"{role_names[next_state]}:"], best[next_state]),
            )
        return best

    best = relax_insertions(
        {state: (0 if state in ("", "a") else 10**9, "", []) for state in transitions}
    )
    for role, text, fault in reversed(rows):
        candidates = {
            state: [prepend_edit(4, "D", [], best[state])] for state in transitions
        }
        for state in transitions if fault in (None, "truncated") else ():
            penalty, next_state = 3 * bool(fault), transitions[state][-1]
            candidates[state].append(
                prepend_edit(
                    3 + penalty,
                    "R",
                    [f"{role_names[next_state]}:{text}"],
                    best[next_state],
                )
            )
            if role and role[0] in transitions[state]:
                candidates[state].append(
                    prepend_edit(penalty, "K", [f"{role}:{text}"], best[role[0]])
                )
        best = relax_insertions(
            {state: min(repairs) for state, repairs in candidates.items()}
        )
    return best[""]


def reference_report(conv_id: int | None, turns: list[tuple]) -> tuple:
    turns = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in turns
    )
    rows, seen = [], set()
    for _, _, role, text in turns:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        rows.append(
            (role, text, next(fault for fault, applies in faults.items() if applies))
        )
        seen.add((role, text))
    turn_numbers = {turn for has_number, turn, _, _ in turns if has_number}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == fault for row in rows)
        for fault in ("blank", "duplicate", "truncated")
    ]
    num_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(rows)
    )
    cost, audit, lines = reference_repair(rows)
    return (
        conv_id,
        gaps,
        *fault_counts,
        num_illegal,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple], conv_ids=()) -> list[tuple]:
    conv_ids = {*conv_ids, *(row[0] for row in rows)}
    return sort_rows(
        reference_report(conv_id, [row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    )


def generate_malformed_turns(seed: int, turn_counts: dict) -> list[tuple]:
    rng = random.Random(seed)
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "User", "uncle", "", None]
    )
    endings = [".", "!", "? \n", ".", ".", "", " …", ".\u00a0"]

    def generate_turn_text() -> str | None:
        message = f"Say {rng.randrange(400)}{rng.choice(endings)}"
        return (
            rng.choice([None, "", " \t\x0b", "Again."])
            if rng.random() < 0.15
            else message
        )

    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(-3, 2 * num_turns)] * 15]),
            rng.choice(roles),
            generate_turn_text(),
        )
        for conv_id, num_turns in turn_counts.items()
        for _ in range(num_turns)
    ]


def summarize_edits(edits: list[dict]) -> tuple[int, str]:
    return sum(step["cost"] for step in edits), "".join(step["edit"] for step in edits)


@settings(deadline=None, max_examples=60)
@given(st.text(SYMBOLS, max_size=4))
def test_min_cost_edits_match_brute_force(symbols):
    assert summarize_edits(find_min_cost_edits(symbols, START, END)) == min(
        enumerate_repairs(symbols)
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(SYMBOLS, min_size=1, max_size=25), min_size=1, max_size=25))
def test_chunked_and_unchunked_edits_match_reference(chunks):
    symbols = "".join(chunks)
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    expected = reference_repair(
        [(symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)]
    )[:2]

    boundaries = itertools.pairwise(find_boundary_states(map(crossings, chunks)))
    chunked_edits = [
        step
        for chunk, states in zip(chunks, boundaries, strict=True)
        for step in find_min_cost_edits(chunk, *states)
    ]
    assert (
        summarize_edits(chunked_edits)
        == summarize_edits(find_min_cost_edits(symbols, START, END))
        == expected
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (4, "user", "Yes, hello."),
        (5, "assistant", " "),
        (6, "user", "And so"),
    ]
    [chunk] = repair_conversations(
        table(spark, [(7, *row) for row in turns], TURNS_SCHEMA)
    ).collect()
    assert (
        chunk.gaps,
        chunk.blank,
        chunk.duplicate,
        chunk.truncated,
        chunk.illegal,
    ) == (2, 1, 1, 1, 2)
    assert (chunk.audit, chunk.cost, chunk.whole) == ("KKDRDD", 15, True)
    assert chunk.turns == [
        ("system", "Be brief.", 0),
        ("user", "Hello?", 1),
        ("assistant", "Yes, hello.", 4),
    ]


@pytest.mark.parametrize("piece_rows", [256, 3])
def test_report_matches_reference_on_edge_cases(spark, piece_rows):
    rows = generate_malformed_turns(
        1, {None: 9, -1: 700} | {conv_id: 1 + conv_id % 9 for conv_id in range(150)}
    )
    rows += [
        (500, 0, "user", "x" * 300_000),
        (500, 1, "user", "x" * 300_000 + "."),
        (501, None, None, None),
    ]
    rows += [(502, 0, "user", "Once more.")] * 20
    turns_df = with_clashing_columns(table(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 AS piece", "2 AS chat", "3 AS seen"
    )
    expected_ids_df = table(
        spark, [(999,), (999,), (None,), (3,)], {"conv_id": pa.int64()}
    )

    assert collect_sorted_tuples(
        build_repair_report(repair_conversations(turns_df, piece_rows), expected_ids_df)
    ) == reference_reports(rows, [999])


def test_long_conversation_is_repaired_in_bounded_chunks(spark):
    chunks = repair_conversations(
        table(spark, generate_malformed_turns(2, {1: 2000}), TURNS_SCHEMA),
        piece_rows=100,
    ).collect()
    assert sum(len(chunk.audit.replace("I", "")) for chunk in chunks) == 2000
    assert all(
        len(chunk.audit.replace("I", "")) <= 100 and not chunk.whole for chunk in chunks
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            build_repair_report(repair_conversations(table(spark, [], TURNS_SCHEMA)))
        )
        == []
    )


def test_query_matches_reference_implementation(spark, data_dir):
    input_rows = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir, "conversations"), *TURNS_SCHEMA
    )
    assert collect_sorted_tuples(
        queries.repaired_conversations(spark, data_dir)
    ) == reference_reports(input_rows)
