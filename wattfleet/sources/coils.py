"""Decode captured alarm frames. Each frame has 40 bits; some are named coils and the rest are reserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattfleet.catalog import Coil
from wattfleet.functions.sql import literal
from wattfleet.readings import READING_KEY_COLUMNS
from wattfleet.sources.registers import REPLY_ERROR_EXPR

FRAME_BITS = 40

# Rejection reason for a frame that cannot be decoded; null for a valid frame.
FRAME_ERROR_EXPR = f"coalesce({REPLY_ERROR_EXPR}, IF(array_size(bits) IS DISTINCT FROM {FRAME_BITS}, 'wrong_length', NULL))"


def decode_alarm_masks(frames: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Return valid frames with the bits of ``coils`` packed into the integer ``mask``. Duplicates are kept."""
    mask_expr = " | ".join(
        [
            "0L",
            *(
                f"IF(get(bits, {coil.bit_no}), {1 << coil.bit_no}L, 0L)"
                for coil in coils
            ),
        ]
    )
    return frames.filter(f"{FRAME_ERROR_EXPR} IS NULL").selectExpr(
        *READING_KEY_COLUMNS, f"{mask_expr} AS mask"
    )


def explode_coils(masks: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Explode each mask into one row per coil, with the coil's catalog fields and ``is_on``."""
    coils_expr = literal([coil._asdict() for coil in coils])
    typed_coils_expr = f"CAST({coils_expr} AS ARRAY<STRUCT<code: STRING, bit_no: INT, descr: STRING, measure: STRING>>)"
    return masks.selectExpr("*", f"inline({typed_coils_expr})").selectExpr(
        "*", "bit_get(mask, bit_no) = 1 AS is_on"
    )


def decode_coil_states(frames: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Return the state of every coil in every valid frame."""
    return explode_coils(decode_alarm_masks(frames, coils).distinct(), coils).select(
        *READING_KEY_COLUMNS, "code", "descr", "is_on"
    )


def decode_active_coils(frames: DataFrame, coils: Sequence[Coil]) -> DataFrame:
    """Return one row per valid frame and active coil. Frames with no active coil are dropped before the shuffle."""
    active_masks = decode_alarm_masks(frames, coils).filter("mask != 0").distinct()
    return (
        explode_coils(active_masks, coils)
        .filter("is_on")
        .select(*READING_KEY_COLUMNS, "code", "descr", "measure")
    )
