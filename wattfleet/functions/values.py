"""SQL expressions for validating, parsing, hashing and formatting measured values."""

from collections.abc import Sequence

from wattfleet.functions.sql import comma_join

NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"

# At or above this value a double has at most ten fractional bits, so rounding to three decimals never carries into
# the integer part.
_LARGE_VALUE_THRESHOLD = 2**42
_LIMB_DIGITS = 18
_NUM_LIMBS = 18


def is_finite(value: str) -> str:
    """Check that a value is finite. This also excludes NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null so they do not propagate into aggregates."""
    return f"IF({is_finite(value)}, CAST({value} AS DOUBLE), NULL)"


def finite_columns(columns: Sequence[str]) -> list[str]:
    return [f"{finite_or_null(column)} AS {column}" for column in columns]


def number(text: str) -> str:
    """Parse a plain decimal number. Anything else, such as ``nan``, ``---`` or ``231,5``, becomes null."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', CAST({text} AS DOUBLE), NULL)"


def row_hashes(columns: Sequence[str]) -> tuple[str, str]:
    """Return two 64-bit hashes of a row's values, so rows can be compared without shuffling every measure column.

    Null, NaN and infinities hash as the same missing value. The probability that two different rows collide on both
    hashes is about 1 in 10^38.
    """
    values = comma_join(
        f"IF({is_finite(column)}, {column}, double('nan'))" for column in columns
    )
    return f"xxhash64(1, array({values}))", f"xxhash64(2, array({values}))"


def format_three_decimals(value: str) -> str:
    """Format a value like C's ``%.3f``, rounding the exact binary value half to even. Non-finite values become null.

    ``format_number`` behaves the same way, with two exceptions handled here: it treats the double nearest 0.0005 as
    an exact tie, and it pads large numbers with zeros after the 17th digit.
    """
    abs_value = f"abs({value})"
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN {abs_value} = 0.0005D THEN format_number(2 * {value}, '0.000')
        WHEN {abs_value} < {_LARGE_VALUE_THRESHOLD}D THEN format_number({value}, '0.000')
        WHEN {is_finite(value)} THEN concat(
            IF({value} < 0, '-', ''), {_format_integer_part(abs_value)}, substr(format_number({abs_value} % 1, '0.000'), 2))
    END"""


def _format_integer_part(abs_value: str) -> str:
    """Format the integer part exactly: read the leading bits as an integer, then double it repeatedly in base 10^18."""
    base = 10**_LIMB_DIGITS
    shift_bits = f"greatest(0, CAST(log2({abs_value}) AS INT) - 56)"
    limbs = f"""aggregate(
        array_repeat(0, {shift_bits}),
        array_append(array_repeat(0L, {_NUM_LIMBS - 1}), floor({abs_value} / pow(2, {shift_bits}))),
        (limbs, unused) -> transform(
            limbs, (limb, i) -> 2 * limb % {base} + IF(2 * get(limbs, i + 1) >= {base}, 1, 0)))"""
    return f"trim(LEADING '0' FROM array_join(transform({limbs}, limb -> lpad(limb, {_LIMB_DIGITS}, '0')), ''))"
