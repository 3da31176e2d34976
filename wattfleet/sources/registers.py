"""Decode captured register reads: blocks of 16-bit words that hold floats or fixed-point integers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattfleet.catalog import WORDS_PER_FLOAT, Measure, to_broadcast_df
from wattfleet.functions.registers import (
    decode_ieee_float,
    decode_unsigned,
    decode_sign_magnitude,
)
from wattfleet.functions.sql import exprs, literal, pushdown_barrier
from wattfleet.readings import READING_KEY_COLUMNS

FIRST_ERROR_CODE = 128
MAX_WORDS = 255

# Rejection reason for a reply that cannot be decoded; null for a valid reply.
REPLY_ERROR_EXPR = f"""CASE
    WHEN function_code IS NULL THEN 'no_reply'
    WHEN function_code >= {FIRST_ERROR_CODE} THEN 'error_code'
END"""
BLOCK_ERROR_EXPR = f"""coalesce({REPLY_ERROR_EXPR}, CASE
    WHEN num_words > {MAX_WORDS} THEN 'too_many_words'
    WHEN array_size(words) IS DISTINCT FROM num_words THEN 'wrong_length'
END)"""

_BLOCK_STRUCT_EXPR = (
    "struct(start_addr, bigint(start_addr) + num_words AS end_addr, words)"
)
_REGISTER_LAYOUT_FIELDS = (
    "ieee_addr",
    "int_addr",
    "int_words",
    "is_signed",
    "int_divisor",
)


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.filter(f"{BLOCK_ERROR_EXPR} IS NULL")


def decode_float_values(blocks: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Decode float registers into one row per valid block and measure contained in that block."""
    return _extract_registers(
        blocks, measures, "ieee_addr", str(WORDS_PER_FLOAT)
    ).selectExpr(
        *READING_KEY_COLUMNS,
        "start_addr",
        "measure",
        f"{decode_ieee_float('_bits')} AS value",
    )


def decode_integer_values(blocks: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Decode fixed-point registers into raw and scaled values, one row per valid block and measure contained in it."""
    return (
        _extract_registers(blocks, measures, "int_addr", "int_words")
        .selectExpr(
            "*",
            f"{decode_sign_magnitude('_bits', 'int_words', 'is_signed')} AS raw_value",
        )
        .selectExpr(
            *READING_KEY_COLUMNS,
            "start_addr",
            "measure",
            "raw_value",
            "raw_value / int_divisor AS value",
        )
    )


def build_poll_snapshots(
    blocks: DataFrame, measures: Sequence[Measure], with_integers: bool = False
) -> DataFrame:
    """Return one row per poll that has at least one valid block.

    ``values`` has one element per measure, and ``n_covered`` is the number of measures read. Each measure is decoded
    from the block with the lowest start address that contains all of its words. Fixed-point registers are used only
    if ``with_integers`` is set.
    """
    layout_expr = literal(
        {field: getattr(measure, field) for field in _REGISTER_LAYOUT_FIELDS}
        for measure in measures
    )
    has_float = _block_contains_expr("m.ieee_addr", str(WORDS_PER_FLOAT))
    has_integer = (
        _block_contains_expr("m.int_addr", "m.int_words") if with_integers else "false"
    )
    first_block_expr = f"get(filter(_blocks, block -> {has_float} OR {has_integer}), 0)"
    raw_expr = f"""IF({has_integer},
        struct(true AS is_integer, {_bits("m.int_addr", "m.int_words")} AS bits),
        struct(false AS is_integer, {_bits("m.ieee_addr", str(WORDS_PER_FLOAT))} AS bits))"""
    value_expr = f"""IF(raw.is_integer,
        {decode_sign_magnitude("raw.bits", "m.int_words", "m.is_signed")} / m.int_divisor,
        {decode_ieee_float("raw.bits")})"""
    # Each step transforms an array with one element per measure ``m``: find its block, extract its bits, decode them.
    return (
        filter_valid_blocks(blocks)
        .groupBy(*READING_KEY_COLUMNS)
        .agg(*exprs(f"sort_array(collect_set({_BLOCK_STRUCT_EXPR})) AS _blocks"))
        .selectExpr("*", f"{layout_expr} AS _layout")
        .selectExpr("*", f"transform(_layout, m -> {first_block_expr}) AS _sources")
        .selectExpr(
            "*",
            pushdown_barrier(f"zip_with(_layout, _sources, (m, block) -> {raw_expr})")
            + " AS _raw",
        )
        .selectExpr(
            *READING_KEY_COLUMNS,
            "size(array_compact(_raw.bits)) AS n_covered",
            f"zip_with(_layout, _raw, (m, raw) -> {value_expr}) AS values",
        )
    )


def _block_contains_expr(address: str, word_count: str) -> str:
    return f"({address} >= block.start_addr AND {address} + {word_count} <= block.end_addr)"


def _bits(address: str, word_count: str) -> str:
    return decode_unsigned("block.words", f"{address} - block.start_addr", word_count)


def _extract_registers(
    blocks: DataFrame, measures: Sequence[Measure], address: str, word_count: str
) -> DataFrame:
    """Join each valid block to the measures it fully contains, and combine each measure's words into ``_bits``."""
    return (
        filter_valid_blocks(blocks)
        .select(*READING_KEY_COLUMNS, "start_addr", "words")
        .distinct()
        .selectExpr("*", "posexplode(words) AS (_offset, _word)")
        .join(
            to_broadcast_df(blocks.sparkSession, measures),
            expr(f"bigint(start_addr) + _offset = {address}"),
        )
        .filter(f"_offset + {word_count} <= size(words)")
        .selectExpr("*", f"{decode_unsigned('words', '_offset', word_count)} AS _bits")
    )
