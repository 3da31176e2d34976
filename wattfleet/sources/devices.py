"""Decode captured configuration reads: the 33-word register block that holds a meter's identity and settings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import Measure, column_names
from wattfleet.functions.registers import decode_text, format_version
from wattfleet.functions.sql import comma_join, literal
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.sources.registers import BLOCK_ERROR_EXPR

START_ADDRESS = 0x500
WORD_COUNT = 33
SERIAL_WORDS = 5

# Word offset of each field within the block.
SERIAL_OFFSET = 0
MODEL_OFFSET = 5
TYPE_OFFSET = 6
FIRMWARE_OFFSET = 7
HARDWARE_OFFSET = 8
TARIFF_OFFSET = 11
SHOWS_SECONDARY_OFFSET = 12
PHASE_ERROR_OFFSET = 13
FULL_SCALE_OFFSET = 17
WIRING_OFFSET = 18
PARTIAL_STATUS_OFFSET = 23
MODULE_SERIAL_OFFSET = 24
MODULE_FIRMWARE_OFFSET = 31
MODULE_HARDWARE_OFFSET = 32

# Lookup tables for the coded fields. Each model code maps to (amps, phases, wires).
MODELS = {3: (6, 3, 4), 6: (6, 3, 3), 8: (80, 3, 4), 10: (80, 3, 3), 12: (80, 1, 2)}
RESETTABLE, PLAIN, CERTIFIED = 0, 1, 2
FULL_SCALE_AMPS = {0: 1, 1: 5, 2: 80}
WIRINGS = {1: "3P4W", 2: "3P3W", 3: "1P"}
VALID_CODES = {
    MODEL_OFFSET: MODELS,
    TYPE_OFFSET: (RESETTABLE, PLAIN, CERTIFIED),
    TARIFF_OFFSET: (1, 2),
    SHOWS_SECONDARY_OFFSET: (0, 1),
    PHASE_ERROR_OFFSET: (0, 1),
    FULL_SCALE_OFFSET: FULL_SCALE_AMPS,
    WIRING_OFFSET: WIRINGS,
}


def _word_expr(offset: int) -> str:
    return f"get(words, {offset})"


def _code_lookup_expr(offset: int, values_by_code: Mapping[int, object]) -> str:
    return f"map({comma_join(f'{code}, {literal(value)}' for code, value in values_by_code.items())})[{_word_expr(offset)}]"


_ALL_CODES_VALID_EXPR = " AND ".join(
    f"{_word_expr(offset)} IN ({comma_join(map(str, codes))})"
    for offset, codes in VALID_CODES.items()
)

# Rejection reason for an invalid read; null for a valid one.
DEVICE_ERROR_EXPR = f"""coalesce({BLOCK_ERROR_EXPR}, CASE
    WHEN start_addr != {START_ADDRESS} OR num_words != {WORD_COUNT} THEN 'wrong_block'
    WHEN NOT ({_ALL_CODES_VALID_EXPR}) THEN 'unknown_value'
END)"""


def device_info(reads: DataFrame) -> DataFrame:
    """Decode serials, model, versions and settings from each valid read. ``m_`` columns describe the gateway module."""
    model_expr = _code_lookup_expr(MODEL_OFFSET, MODELS)
    return _filter_valid_reads(reads).selectExpr(
        *READING_KEY_COLUMNS,
        f"{decode_text('words', SERIAL_OFFSET, SERIAL_WORDS)} AS serial",
        f"{decode_text('words', MODULE_SERIAL_OFFSET, SERIAL_WORDS)} AS m_serial",
        f"{_word_expr(MODEL_OFFSET)} AS model_code",
        f"{model_expr}[0] AS model_amps",
        f"{model_expr}[1] AS model_phases",
        f"{model_expr}[2] AS model_wires",
        f"{_word_expr(TYPE_OFFSET)} = {RESETTABLE} AS resettable",
        f"{_word_expr(TYPE_OFFSET)} = {CERTIFIED} AS certified",
        f"{format_version(_word_expr(FIRMWARE_OFFSET))} AS firmware",
        f"{format_version(_word_expr(HARDWARE_OFFSET))} AS hardware",
        f"{format_version(_word_expr(MODULE_FIRMWARE_OFFSET))} AS m_firmware",
        f"{format_version(_word_expr(MODULE_HARDWARE_OFFSET))} AS m_hardware",
        f"{_word_expr(TARIFF_OFFSET)} AS tariff",
        f"{_word_expr(SHOWS_SECONDARY_OFFSET)} = 1 AS secondary",
        f"{_word_expr(PHASE_ERROR_OFFSET)} = 1 AS phase_error",
        f"{_code_lookup_expr(FULL_SCALE_OFFSET, FULL_SCALE_AMPS)} AS full_scale_a",
        f"{_code_lookup_expr(WIRING_OFFSET, WIRINGS)} AS wiring",
    )


def decode_partial_counter_status(
    reads: DataFrame, partial_counters: Sequence[Measure]
) -> DataFrame:
    """Return one row per valid read and partial counter. Status bits follow catalog order, least significant first."""
    return (
        _filter_valid_reads(reads)
        .selectExpr(
            "*",
            f"posexplode({literal(column_names(partial_counters))}) AS (bit_no, measure)",
        )
        .selectExpr(
            *READING_KEY_COLUMNS,
            "bit_no",
            "measure",
            f"bit_get({_word_expr(PARTIAL_STATUS_OFFSET)}, bit_no) = 1 AS is_set",
        )
    )


def _filter_valid_reads(reads: DataFrame) -> DataFrame:
    return (
        reads.filter(f"{DEVICE_ERROR_EXPR} IS NULL")
        .select(*READING_KEY_COLUMNS, "words")
        .distinct()
    )
