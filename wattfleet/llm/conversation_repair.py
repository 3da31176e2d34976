"""Repair conversation structure with minimum-cost edits, found by an auction algorithm over the edit lattice.

Conversations are grouped into bounded-size chunks, identified by the ``piece`` column; most fit in one chunk. For a
longer one, each chunk first computes its transition cost between every pair of states. A search over those costs
fixes the states at the chunk boundaries, and the chunks are then repaired independently. The result matches a single
search over the whole conversation. Only one symbol per row is sent to Python for the search.
"""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wattfleet.llm.columns import WORD_PATTERN, sanitize_text
from wattfleet.llm.edit_lattice import (
    END,
    FORCED_DELETE,
    START,
    find_min_cost_edits,
    crossings,
    find_boundary_states,
)
from wattfleet.scaling.skew import attach, apply_by_group_size
from wattfleet.workspace import materialize

ROWS_PER_CHUNK = 256

FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "row": pa.int32(),
            "role": pa.string(),
        }
    )
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"entry": pa.int8(), "leaving": pa.int8(), "cost": pa.int32()})
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *METRIC_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)

_FAULTS_EXPR = rf"""transform(rows, (row, place) -> CASE
    WHEN row.text NOT RLIKE r'{WORD_PATTERN}' THEN 'blank'
    WHEN row.seen OR exists(slice(rows, 1, place), other -> other.role = row.role AND other.text = row.text)
        THEN 'duplicate'
    WHEN row.text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated'
END)"""
_ROLE_INITIAL_EXPR = "IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'x')"
_SYMBOLS_EXPR = f"""array_join(zip_with(rows, faults, (row, fault) -> CASE
    WHEN fault IS NULL THEN {_ROLE_INITIAL_EXPR} WHEN fault = 'truncated' THEN upper({_ROLE_INITIAL_EXPR}) ELSE '{FORCED_DELETE}'
END), '')"""


def repair_conversations(
    turns_df: DataFrame, piece_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Edit each conversation in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) into a valid role sequence.

    A row's fault is the first that applies: ``blank``; ``duplicate``, with the same role and text as an earlier row;
    ``truncated``, not ending in ``.``, ``!`` or ``?``. The edits are **K**eep, **R**eassign the role, **D**elete
    (required for blank and duplicate rows) and **I**nsert an empty turn, with the costs defined in ``edit_lattice``.

    Returns one row per ``conv_id`` and ``piece``, to be read in ``piece`` order; ``whole`` marks a conversation that
    was not split. Each row has the repaired ``turns`` (``role``, ``text`` and original ``turn``), the edits' initials
    as ``audit``, their ``cost``, and counts of each fault, ``illegal`` role transitions and ``gaps`` (skipped turn
    numbers).

    Rows are ordered by turn, nulls first, then by role and text. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. A repeated row counts as a duplicate. Texts are compared in full
    regardless of length, empty input returns no rows, and other columns are ignored.
    """
    if piece_rows < 1:
        raise ValueError("A piece needs at least one row")
    rows = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        col("turn").cast("long"),
        *(sanitize_text(column).alias(column) for column in ("role", "text")),
    )
    return _repair_chunks(
        apply_by_group_size(
            rows,
            ["chat"],
            _build_single_chunks,
            lambda df: _split_into_chunks(df, piece_rows),
            piece_rows,
        )
    )


def build_repair_report(
    chunks_df: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per repaired conversation with its metrics, ``audit`` and the SHA-256 of its ``role:text`` lines.

    A ``conv_id`` in ``expected`` that has no rows gets zero metrics, an empty audit and the digest of an empty string.
    Partial digests cannot be merged, so a long conversation's chunks are streamed through one task without buffering.
    """
    lines = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
    )
    chunks_df = chunks_df.select(
        "conv_id", "piece", "whole", *METRIC_COLUMNS, "audit", lines.alias("lines")
    )
    unsplit_df = (
        chunks_df.where("whole")
        .withColumn("repaired_sha256", sha2("lines", 256))
        .select(*_REPORT_SCHEMA.names)
    )
    sorted_df = (
        chunks_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    report_df = unsplit_df.unionByName(
        sorted_df.mapInArrow(_aggregate_chunks, from_arrow_schema(_REPORT_SCHEMA))
    )
    if expected is None:
        return report_df
    expected_ids_df = expected.select(
        col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    joined_df = report_df.join(
        expected_ids_df, col("conv_id").eqNullSafe(col("expected_id")), "full"
    )
    defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined_df.withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    chunks_df = _group_chunk_rows(
        rows.withColumns({"piece": lit(0).cast("long"), "seen": lit(False)})
    )
    boundary_values = {
        "entry": START,
        "leaving": END,
        "turn_before": None,
        "role_before": None,
        "whole": True,
    }
    return chunks_df.withColumns(
        {name: lit(value) for name, value in boundary_values.items()}
    )


def _split_into_chunks(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Split long conversations into chunks, each with its boundary states and the preceding turn and role."""

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(map(crossings, symbols.to_pylist()), _TRANSITIONS_TYPE)

    def assign_boundary_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("piece")
        states = pa.array(
            find_boundary_states(
                transitions.as_py() for transitions in summaries["ways"]
            ),
            pa.int32(),
        )
        return (
            summaries.drop_columns("ways")
            .append_column("entry", states[:-1])
            .append_column("leaving", states[1:])
        )

    partitioned_df = rows.repartitionByRange(
        "chat", "turn", "role", substring("text", 1, 200)
    )
    chunk_id = expr(f"monotonically_increasing_id() DIV {piece_rows}")
    numbered_df = materialize(
        partitioned_df.sortWithinPartitions("chat", "turn", "role", "text").withColumn(
            "piece", chunk_id
        )
    )
    numbered_df = numbered_df.withColumn("digest", unhex(sha2("text", 256)))
    dedup_keys = ["chat", "role", "digest"]
    first_seen_df = numbered_df.groupBy(*dedup_keys).agg(
        F.min("piece").alias("piece"), lit(False).alias("seen")
    )
    chunks_df = materialize(
        _group_chunk_rows(
            numbered_df.join(first_seen_df, [*dedup_keys, "piece"], "left").fillna(
                {"seen": True}
            )
        )
    )

    chunk_window = Window.partitionBy("chat").orderBy("piece")
    last_rows_df = chunks_df.select(
        "chat",
        "piece",
        compute_transitions("symbols").alias("ways"),
        expr("inline(slice(rows, -1, 1))"),
    )
    lag_columns = (
        lag(column).over(chunk_window).alias(f"{column}_before")
        for column in ("turn", "role")
    )
    summaries_df = last_rows_df.select("chat", "piece", "ways", *lag_columns)
    schema = (
        summaries_df.drop("ways")
        .schema.add("entry", "integer")
        .add("leaving", "integer")
    )
    boundaries_df = summaries_df.groupBy("chat").applyInArrow(
        assign_boundary_states, schema
    )
    return attach(chunks_df, boundaries_df, ["chat", "piece"]).withColumn(
        "whole", lit(False)
    )


def _group_chunk_rows(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk, with its sorted ``rows`` and their ``faults`` and ``symbols``."""
    sorted_rows = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    chunks_df = rows.groupBy("chat", "piece").agg(sorted_rows.alias("rows"))
    return chunks_df.withColumn("faults", expr(_FAULTS_EXPR)).withColumn(
        "symbols", expr(_SYMBOLS_EXPR)
    )


def _repair_chunks(chunks_df: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def compute_edits(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Many conversations have the same symbol sequence, so solve each distinct input only once.
        inputs = list(
            zip(
                symbols.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
                strict=True,
            )
        )
        edits_by_input = {args: find_min_cost_edits(*args) for args in set(inputs)}
        return pa.array([edits_by_input[args] for args in inputs], _EDITS_TYPE)

    def build_sum_expr(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"

    def build_lag_expr(field: str) -> str:
        return f"IF(place = 0, {field}_before, rows[place - 1].{field})"

    gaps_expr = f"transform(rows, (row, place) -> greatest(row.turn - {build_lag_expr('turn')} - 1, 0))"
    is_illegal_expr = f"left({build_lag_expr('role')}, 1) || left(row.role, 1) NOT IN ('su', 'ua', 'au')"
    return chunks_df.withColumn(
        "edits", compute_edits("symbols", "entry", "leaving")
    ).selectExpr(
        "chat.conv_id",
        "piece",
        "whole",
        f"{build_sum_expr(gaps_expr)} AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"bigint(size(filter(rows, (row, place) -> {is_illegal_expr}))) AS illegal",
        f"{build_sum_expr('edits.cost')} AS cost",
        "array_join(edits.edit, '') AS audit",
        """transform(filter(edits, step -> step.edit != 'D'), step -> struct(
            coalesce(step.role, rows[step.row].role) AS role,
            IF(step.edit = 'I', '', rows[step.row].text) AS text,
            IF(step.edit = 'I', NULL, rows[step.row].turn) AS turn)) AS turns""",
    )


def _aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, chunks in itertools.groupby(rows, itemgetter("conv_id")):
        metrics = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for chunk in chunks:
            metrics.update({name: chunk[name] for name in METRIC_COLUMNS})
            audits.append(chunk["audit"])
            if chunk["lines"]:
                digest.update(separator + chunk["lines"].encode())
                separator = b"\n"
        report = {
            "conv_id": conv_id,
            **metrics,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)
