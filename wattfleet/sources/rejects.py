"""Quarantine captured replies that cannot be decoded, using one schema for all four capture types."""

from functools import partial

from pyspark.sql import DataFrame

from wattfleet.functions.sql import literal, struct
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.sources.coils import FRAME_ERROR_EXPR
from wattfleet.sources.devices import DEVICE_ERROR_EXPR
from wattfleet.sources.registers import BLOCK_ERROR_EXPR
from wattfleet.sources.repeats import DedupLookback, not_yet_in
from wattfleet.sources.store import TableChange, Store
from wattfleet.sources.xml_polls import parse_polls

REJECTED_CAPTURES_TABLE = "rejected_captures"
NO_ADDRESS = -1

_ERROR_EXPR_BY_TABLE = {
    "register_blocks": BLOCK_ERROR_EXPR,
    "device_blocks": DEVICE_ERROR_EXPR,
    "coil_frames": FRAME_ERROR_EXPR,
}


def find_rejected_captures(source_table: str, captures: DataFrame) -> DataFrame:
    """Return a source table's undecodable captures, deduplicated, with the reason and the raw reply as JSON."""
    if source_table == "xml_polls":
        return build_failed_poll_rejects(parse_polls(captures))
    reply_columns = [
        column for column in captures.columns if column not in READING_KEY_COLUMNS
    ]
    return _build_rejects(
        source_table,
        captures.selectExpr("*", f"{_ERROR_EXPR_BY_TABLE[source_table]} AS reason"),
        reply_columns,
    )


def build_failed_poll_rejects(parsed_polls: DataFrame) -> DataFrame:
    """Return the same rows as ``find_rejected_captures`` for web polls that are already parsed."""
    return _build_rejects("xml_polls", parsed_polls, ["payload"])


def out_of_order(source_table: str, decoded_df: DataFrame) -> DataFrame:
    """Build reject rows for captures that arrived after a later capture from the same meter.

    The decoded values are stored in place of the raw reply.
    """
    value_columns = [
        column for column in decoded_df.columns if column not in READING_KEY_COLUMNS
    ]
    return _build_rejects(
        source_table,
        decoded_df.selectExpr("*", "'out_of_order' AS reason"),
        value_columns,
    )


def quarantine_change(
    store: Store, rejects: DataFrame, lookback: DedupLookback | None = None
) -> TableChange:
    """Return a change that appends rejected captures to the quarantine table, skipping those already stored."""
    filter_new_rows = lookback.not_yet_in if lookback else partial(not_yet_in, store)
    return TableChange(
        REJECTED_CAPTURES_TABLE,
        filter_new_rows(
            REJECTED_CAPTURES_TABLE, rejects, ["source_table", "seq", "start_addr"]
        ),
    )


def _build_rejects(
    source_table: str, validated_df: DataFrame, raw_columns: list[str]
) -> DataFrame:
    return (
        validated_df.filter("reason IS NOT NULL")
        .selectExpr(
            f"{literal(source_table)} AS source_table",
            "seq",
            (
                "start_addr"
                if "start_addr" in raw_columns
                else f"{NO_ADDRESS} AS start_addr"
            ),
            "meter_id",
            "ts",
            "reason",
            f"to_json({struct(raw_columns)}) AS raw",
        )
        .distinct()
    )
