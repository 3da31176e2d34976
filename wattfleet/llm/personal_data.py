"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text, and again after a cascade of transducers has normalized it. Matches in the
normalized text are mapped back through the cascade, so all span offsets refer to the original text.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattfleet.llm.columns import pack_row, unpack_row, sanitize_text
from wattfleet.llm.transducers import Transducer, standard_cascade

PII_TYPES = ("email", "ip", "card", "phone")

# A full-address regex would retry at every offset of a long word. Matching backwards from the @ takes linear time.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")

# Prefilter: every numeric match lies inside one of these runs, which are rare and cheap to find.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][+0-9 ().-]{6,}")
_NUMERIC_PII_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)
_FINDINGS_TYPE = pa.struct({"spans": _SPANS_TYPE, "redacted": pa.string()})

Span = tuple[str, int, int, bool]


def find_personal_data(
    docs: DataFrame, cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add the PII ``spans`` found in ``text``, and a ``redacted`` copy with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and an ``end`` (zero-based code point offsets, end exclusive), and is flagged
    ``disguised`` if it was detected only after normalization. Spans are sorted by kind in ``PII_TYPES`` order, then by
    position. Overlapping spans are replaced with a single placeholder.

    Null or empty text has no spans and is returned unchanged. Texts of any length are scanned in full, in linear time
    and without a shuffle. Duplicate rows are preserved, and empty input returns no rows.
    """
    cascade = standard_cascade() if cascade is None else cascade

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_detect_and_redact(text.as_py(), cascade) for text in texts),
            _FINDINGS_TYPE,
        )

    findings_df = pack_row(docs, found=detect_pii_udf(sanitize_text("text")))
    output_cols = {
        "spans": col("found.spans"),
        "redacted": coalesce("found.redacted", "row.text"),
    }
    return unpack_row(findings_df.withColumns(output_cols), *output_cols)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _detect_and_redact(
    text: str, cascade: Sequence[Transducer]
) -> tuple[list[Span], str | None]:
    raw_matches = set(_detect(text))
    rewrites, normalized = [], text
    for transducer in cascade:
        rewrites.append(transducer.rewrite(normalized))
        normalized = rewrites[-1].text

    normalized_matches = set()
    for kind, start, end in _detect(normalized) if normalized != text else ():
        # An obfuscated email address must end in two letters, so that prices such as "3 @ 4.50" do not match.
        if kind != "email" or normalized[end - 2 : end].isalpha():
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            normalized_matches.add((kind, start, end))

    spans = [
        (*span, span not in raw_matches) for span in raw_matches | normalized_matches
    ]
    spans.sort(key=lambda span: (PII_TYPES.index(span[0]), span))
    return spans, _redact(text, spans) if spans else None


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type. Matches that fail validation are not retried."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE_PATTERN.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield "email", local_part.start(), last_end
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern in _NUMERIC_PII_PATTERNS.items():
            matches = pattern.finditer(text, *run.span())
            yield from (
                (kind, *match.span()) for match in matches if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in candidate.split(".")
        )
    digits = [int(char) for char in candidate if char.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _redact(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= last_end:
            parts += text[last_end:start], f"[{kind.upper()}]"
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
