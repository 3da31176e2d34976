"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.personal_data import PII_TYPES, find_personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_EXAMPLES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)example(.)org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo AT example DOT co DOT uk"),
    ("email", "jo @ example.org"),
    ("email", "jo  [at]\nexample.org"),
    ("email", "jo @ example . org"),
    ("email", "jo (at) example punkt de"),
    ("email", "jo arroba example punto es"),
    ("email", "jo point doe arobase example point fr"),
    ("email", "jo at example dot it"),
    ("email", "jo at " + "sub dot " * 15 + "example dot museum"),
    ("phone", "plus one, two, zero, two, five five five, zero one four two"),
    ("email", "jо＠ехаmрlе．оrg"),
    ("email", "oﬃce@exam​ple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "l98.5l.1O0.1O"),
    ("card", "4lll-1I11-1111-11l1"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "four one one one 1111 one-one-one-one 1111"),
    ("card", "４１１１ 𝟏𝟏𝟏𝟏–١١١١ 1111"),
    ("phone", "plus one (202) five five five zero one four two"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins"),
]

NON_PII_TEXTS = [
    "look at example.org or at the dot on the map",
    "one two three, go at once",
    "3 @ 4.50 each",
    "we are at this point in time, at boiling point and at the dot com peak",
    "Привет, как дела? ２０２４",
    "four one one one 1111 1111 1112",
]

SPELLED_OUT_WORDS = {
    "en": "zero one two three four five six seven eight nine at dot plus",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun at punkt plus",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf arobase point plus",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve arroba punto más",
}


def generate_obfuscated_identifier(rng: random.Random, kind: str, language: str) -> str:
    """Generate an identifier with one random obfuscation style for separators and another for digits and letters."""
    identifier = {
        "email": f"{rng.choice(['jo', 'jo.doe', 'info_desk'])}@{rng.choice(['example', 'mail.example'])}."
        + rng.choice(["org", "it", "co.uk", "museum"]),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": rng.choice(["4111111111111111", "5555555555554444"]),
        "phone": f"+{rng.randrange(10**9, 10**11)}",
    }[kind]
    spellings = dict(
        zip("0123456789@.+", SPELLED_OUT_WORDS[language].split(), strict=True)
    )
    whitespace = rng.choice([" ", " ", "  ", "\n", " \t"])
    apply_case = rng.choice([str.lower, str.upper, str.title])
    separator_template = rng.choice(
        [
            "{1}{0}{1}",
            "[{0}]",
            "{1}({0}){1}",
            "{1}<{0}>",
            "{{ {0} }}{1}",
            "{1}{2}{1}",
            "[{2}]",
            "{2}",
        ]
    )
    char_style = rng.choice(["plain", "spelled", "wide", "lookalike"])
    digit_separator = rng.choice([" ", "-", ", ", "\n"])

    def obfuscate(match: re.Match) -> str:
        if match[0] in "@.":
            return separator_template.format(
                apply_case(spellings[match[0]]), whitespace, match[0]
            )
        if char_style == "spelled" and match[0] == "+":
            return f"{spellings['+']} "
        if char_style == "spelled" and match[0].isdigit():
            return digit_separator.join(
                apply_case(spellings[digit]) for digit in match[0]
            )
        fullwidth = "".join(chr(ord(character) + 0xFEE0) for character in match[0])
        return {
            "wide": fullwidth,
            "lookalike": match[0].translate(str.maketrans("aeo0", "аеоO")),
        }.get(char_style, match[0])

    return re.sub(r"[@.+]|[^@.+]+", obfuscate, identifier)


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub(r"\D", "", candidate)
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + position % 2))
                for position, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_findings(spark, texts: list[str]) -> list:
    return sorted(
        find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    )


def test_obfuscated_span_offsets_refer_to_original_text(spark):
    prefix = "😀 ﬁve [dot] nine​: "
    for (kind, identifier), row in zip(
        OBFUSCATED_EXAMPLES,
        collect_findings(
            spark, [f"{prefix}{text}, two" for _, text in OBFUSCATED_EXAMPLES]
        ),
    ):
        assert [(span.kind, row.text[span.start : span.end]) for span in row.spans] == [
            (kind, identifier)
        ]
        assert (
            row.spans[0].disguised and row.redacted == f"{prefix}[{kind.upper()}], two"
        )


@pytest.mark.parametrize("language", SPELLED_OUT_WORDS)
def test_exact_span_recall_on_generated_obfuscations(spark, language):
    rng = random.Random(language)
    identifiers = [
        (kind, generate_obfuscated_identifier(rng, kind, language))
        for kind in PII_TYPES
        for _ in range(250)
    ]
    rows = collect_findings(
        spark,
        [
            f"{generate_text(n, 9)}: {identifier}; {generate_text(-n, 9)}"
            for n, (_, identifier) in enumerate(identifiers)
        ],
    )
    detected = [
        expected in [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for expected, row in zip(identifiers, rows, strict=True)
    ]
    assert sum(detected) >= 0.9 * len(identifiers)


def test_non_pii_text_is_not_redacted(spark):
    assert [
        (row.spans, row.redacted) for row in collect_findings(spark, NON_PII_TEXTS)
    ] == [([], text) for text in NON_PII_TEXTS]


def test_reports_overlapping_plain_and_obfuscated_spans(spark):
    [row] = collect_findings(spark, ["to jo dot doe@example.org!"])
    assert [tuple(span) for span in row.spans] == [
        ("email", 3, 25, True),
        ("email", 10, 25, False),
    ]
    assert row.redacted == "to [EMAIL]!"


@pytest.mark.parametrize("seed", [1, 2])
def test_plain_spans_match_reference_patterns(spark, seed):
    rng = random.Random(seed)
    fragments = [
        *"@@..-+ (a_é01",
        "256",
        "0007",
        "a.b",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 202",
        "5550142",
    ]
    fragments += [" dot ", "two"]
    rows = collect_findings(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)],
    )
    assert {span.kind for row in rows for span in row.spans} == set(PII_TYPES)
    for row in rows:
        assert [
            span[:3] for span in row.spans if not span.disguised
        ] == reference_spans(row.text)


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_texts = ["a" * 300_000, "1" * 300_000, "1.1.1." + "1" * 9000]
    long_texts += ["a at " * 60_000, "one " * 60_000, "+1" + "(" * 99_999]
    long_texts += [" " * 300_000, "b dot " * 50_000 + "!", "c at " + "d." * 99_999]
    rows = make_edge_case_rows() + [
        (100, f"{text} x@example.org") for text in long_texts
    ]
    actual = find_personal_data(with_clashing_columns(documents(spark, rows)))
    expected = (
        (row[0], row[1] and row[1].replace("x@example.org", "[EMAIL]"), "extra")
        for row in rows
    )
    assert collect_sorted_tuples(actual, "doc_id", "redacted", "found") == sort_rows(
        expected
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_reference_patterns(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in PII_TYPES] == [
            sum(span[0] == kind for span in spans) for kind in PII_TYPES
        ]
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
