"""Render conversations as training text that is verified to parse back into the same turns.

A turn that contains the template's control strings could inject or terminate turns. Each rendered turn is therefore
parsed and compared with its source, and the escape level is raised until it round-trips. Text without conflicts is
left unchanged. Only DataFrame operations are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wattfleet.llm.columns import bind_once, sanitize_text
from wattfleet.llm.prefix_sums import with_prefix_sums
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

_ESCAPE_CHARACTERS = set("&#;0123456789")

# Escape levels: none, the first character of each control string, and every character that could start one.
UNESCAPED, CONTROLS, THOROUGH = range(3)

_SEGMENT_KEY = "conv_id", "segment"
_TURN_ORDER = "turn", "role", "text"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(begin role separator text end)*``.

    The control strings are ``begin``, ``end`` and those in ``reserved``. A rendered role or text must not contain one,
    and a role must not contain the separator. Characters are escaped as ``&#<code>;``, so neither the parser nor a
    tokenizer sees an escaped control string.
    """

    begin: str = "<s>"
    separator: str = "\n"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        markers = (*self._controls, self.separator)
        if not all(markers) or {marker[0] for marker in markers} & _ESCAPE_CHARACTERS:
            raise ValueError(
                "A marker must not be empty, nor begin with a digit, &, # or ;"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return concat(lit(self.begin), role, lit(self.separator), text, lit(self.end))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs, or null if it violates the grammar."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.begin) + 1))
            is_valid = (
                raw_turn.startswith(self.begin)
                & body.contains(self.separator)
                & ~self._has_control(body)
            )
            fields = transform(split(body, re.escape(self.separator), 2), self.unescape)
            return when(
                is_valid,
                bind_once(
                    fields,
                    lambda pair: struct(pair[0].alias("role"), pair[1].alias("text")),
                ),
            )

        def parse_turns(raw_turns: Column) -> Column:
            turns = array_compact(
                transform(F.slice(raw_turns, 1, size(raw_turns) - 1), parse_turn)
            )
            is_terminated = element_at(raw_turns, -1) == ""
            return bind_once(
                turns,
                lambda valid: when(
                    is_terminated & (size(valid) == size(raw_turns) - 1), valid
                ),
            )

        return bind_once(split(rendered, re.escape(self.end)), parse_turns)

    def survives(self, role: Column, text: Column, level: int) -> Column:
        """Check whether a turn escaped at ``level`` round-trips through rendering and parsing."""
        parsed = self.parse(self.render(*self.escape(role, text, level)))
        return parsed.eqNullSafe(array(struct(role.alias("role"), text.alias("text"))))

    def escape(self, role: Column, text: Column, level: int) -> tuple[Column, Column]:
        role_markers = (*self._controls, self.separator)
        return _escape(role, role_markers, level), _escape(text, self._controls, level)

    def unescape(self, text: Column) -> Column:
        for character in reversed(
            _get_escapable_chars((*self._controls, self.separator))
        ):
            text = replace(text, lit(_to_char_entity(character)), lit(character))
        return text

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.end, *self.reserved

    def _has_control(self, text: Column) -> Column:
        return bind_once(
            text,
            lambda value: greatest(
                *(value.contains(control) for control in self._controls)
            ),
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int = 64,
) -> DataFrame:
    """Render the rows of ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) as training text, ordered by ``turn``.

    Returns ``conv_id``, ``segment``, ``part``, the ``formatted`` text, ``loss_spans`` and ``n_escaped``, the number of
    escaped turns. The spans form the loss mask: the ``start`` and exclusive ``end`` of each ``trained_role`` text, as
    zero-based code point offsets. Each formatted text is parsed again in full, and raises an error if it does not
    round-trip.

    Each output row has at most ``segment_turns`` turns, so no task collects an unbounded conversation. A segment spans
    that many consecutive turn numbers, and is split into parts only if duplicate or null turn numbers give it more
    rows. Concatenating a conversation's texts in segment and part order gives its full text.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation, and rows with a null
    ``turn`` form a final, null segment. Rows with the same ``turn`` are all kept, ordered by role and text. Empty
    input returns no rows, and other columns are ignored. Texts are never truncated.
    """
    if segment_turns < 1:
        raise ValueError("A segment needs at least one turn")
    role = col("role")
    text = col("text")
    group_keys = [*_SEGMENT_KEY, "part"]
    source_df = turns_df.select(
        "conv_id",
        expr(f"turn DIV {segment_turns:d} AS segment"),
        "turn",
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )

    def render_at_level(level: int) -> Column:
        escaped_role, escaped_text = template.escape(role, text, level)
        rendered = template.render(escaped_role, escaped_text).alias("rendered")
        return struct(
            rendered,
            length(escaped_text).alias("text_chars"),
            lit(level).alias("level"),
        )

    candidates = (
        when(template.survives(role, text, level), render_at_level(level))
        for level in (UNESCAPED, CONTROLS)
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_df = (
        _partition_segments(source_df, segment_turns)
        .withColumn("accepted", coalesce(*candidates, render_at_level(THOROUGH)))
        .select("*", "accepted.*")
        .withColumn(
            "end", F.sum(length("rendered")).over(running_window) - len(template.end)
        )
        .withColumn("start", col("end") - col("text_chars"))
    )
    segments_df = rendered_df.groupBy(*group_keys).agg(
        sort_array(
            collect_list(struct("start", "end", "role", "text", "rendered"))
        ).alias("turns"),
        count_if(col("level") > UNESCAPED).alias("n_escaped"),
    )

    def validate_round_trip(formatted: Column) -> Column:
        expected = transform(
            "turns",
            lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
        )
        error = raise_error(
            lit("The chat template is ambiguous: a conversation does not parse back")
        )
        return when(template.parse(formatted) == expected, formatted).otherwise(error)

    trained_turns = F.filter("turns", lambda turn: turn["role"] == trained_role)
    return segments_df.select(
        *group_keys,
        bind_once(array_join("turns.rendered", ""), validate_round_trip).alias(
            "formatted"
        ),
        transform(
            trained_turns, lambda turn: turn.dropFields("role", "text", "rendered")
        ).alias("loss_spans"),
        "n_escaped",
    )


def audit_formatted_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation, using only the output of ``format_chats``.

    ``turns_sha256`` covers the role, a newline, the text and a newline of each parsed turn; ``loss_sha256`` covers the
    unescaped text under the loss mask. Partial digests cannot be merged, so the text of a multi-row conversation is
    collected before hashing; single-row conversations are hashed in place.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    # Wrap the id in an array to make the join key null-safe.
    keyed_df = chats_df.withColumn("key", array("conv_id"))
    segments_df = (
        attach(
            keyed_df,
            keyed_df.groupBy("key").count().filter("count > 1"),
            ["key"],
            "left",
        )
        .withColumn("turns", template.parse(col("formatted")))
        .withColumns(
            {"lines": array_join(lines, ""), "loss": array_join(loss_texts, "")}
        )
    )

    def aggregate_digest(column: str) -> Column:
        is_single_row = col("count").isNull()
        parts = collect_list(
            when(
                ~is_single_row,
                struct(col("segment").isNull(), "segment", "part", column),
            )
        )
        multi_row_digest = sha2(array_join(sort_array(parts)[column], ""), 256)
        return coalesce(F.max(when(is_single_row, sha2(column, 256))), multi_row_digest)

    return segments_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest("lines").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def _partition_segments(source_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Assign each turn to a ``part`` of its segment, and repartition to co-locate the turns of each part.

    Only oversized segments are ranked, using range-partitioned prefix sums so that no single task holds a whole one.
    """
    first_part = lit(0).cast("long").alias("part")
    keyed_df = source_df.withColumn("key", struct(*_SEGMENT_KEY))
    oversized_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > rows_per_part)
    )
    n_segments, n_rows = oversized_df.agg(count("*"), F.sum("count")).first()
    if not n_segments:
        return source_df.repartition(*_SEGMENT_KEY).select("*", first_part)

    offsets_df = with_prefix_sums(
        oversized_df, n_segments, ["key"], first_rank=col("count")
    )
    flagged_df = attach(keyed_df, offsets_df, ["key"], "left")
    # A materialized id breaks ties between duplicate rows, so that a range boundary can fall between them.
    skewed_df = materialize(
        flagged_df.filter("count IS NOT NULL").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ranked_df = with_prefix_sums(
        skewed_df, n_rows, ["key", *_TURN_ORDER, "copy"], rank=lit(1)
    )
    split_df = ranked_df.select(
        *source_df.columns, expr(f"(rank - first_rank) DIV {rows_per_part:d} AS part")
    )
    return (
        flagged_df.filter("count IS NULL")
        .select(*source_df.columns, first_part)
        .union(split_df)
        .repartition(*_SEGMENT_KEY, "part")
    )


def _escape(text: Column, markers: tuple[str, ...], level: int) -> Column:
    if level == CONTROLS:
        for marker in markers:
            text = replace(
                text, lit(marker), lit(_to_char_entity(marker[0]) + marker[1:])
            )
    elif level == THOROUGH:
        for character in _get_escapable_chars(markers):
            text = replace(text, lit(character), lit(_to_char_entity(character)))
    return text


def _get_escapable_chars(markers: tuple[str, ...]) -> list[str]:
    return ["&", *sorted({marker[0] for marker in markers})]


def _to_char_entity(character: str) -> str:
    return f"&#{ord(character)};"
