"""SQL expressions that decode values from 16-bit register words, high word first."""

from wattfleet.functions.sql import comma_join


def decode_unsigned(words: str, offset: str, count: str) -> str:
    """Decode an unsigned integer from ``count`` (one to three) words, starting at index ``offset``."""
    first, second, third = (
        f"CAST(get({words}, {offset} + {i}) AS BIGINT)" for i in range(3)
    )
    return f"""CASE {count}
        WHEN 1 THEN {first}
        WHEN 2 THEN shiftleft({first}, 16) | {second}
        ELSE shiftleft({first}, 32) | shiftleft({second}, 16) | {third}
    END"""


def decode_sign_magnitude(bits: str, count: str, is_signed: str) -> str:
    """Decode an integer of ``count`` words. If signed, it uses sign-magnitude encoding, not two's complement."""
    sign_bit = f"shiftleft(1L, 16 * {count} - 1)"
    return f"IF({is_signed} AND {bits} >= {sign_bit}, {sign_bit} - {bits}, {bits})"


def decode_ieee_float(bits: str) -> str:
    """Decode a 32-bit IEEE 754 float to a double without loss. NaN and infinities become null."""
    exponent = f"(shiftright({bits}, 23) & 255)"
    fraction = f"({bits} & {2**23 - 1})"
    return f"""IF({bits} >= {2**31}, -1D, 1D) * CASE {exponent}
        WHEN 255 THEN NULL
        WHEN 0 THEN {fraction} * pow(2, -149)
        ELSE ({fraction} + {2**23}) * pow(2, {exponent} - 150)
    END"""


def decode_text(words: str, offset: int, count: int) -> str:
    """Decode a string from ``count`` words, one character per byte, high byte first."""
    word_exprs = [f"get({words}, {offset + i})" for i in range(count)]
    return f"concat({comma_join(f'char(shiftright({word}, 8)), char({word} & 255)' for word in word_exprs)})"


def format_version(word: str) -> str:
    """Format a version number stored in hundredths: 213 becomes ``2.13`` and 5 becomes ``0.05``."""
    return f"concat({word} DIV 100, '.', lpad({word} % 100, 2, '0'))"
