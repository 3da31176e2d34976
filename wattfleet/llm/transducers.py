"""Text normalization steps that undo common identifier obfuscations and track offsets back to the source text."""

import bisect
import functools
import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
_LOOKALIKES = {
    "авекмнорстухіјѕАВЕКМНОРСТУХІЈЅ": "abekmhopctyxijsABEKMHOPCTYXIJS",
    "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aikvopuABEZHIKMNOPTYX",
    "。−": ".-",
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Prefilter on the first two letters and the last letter, so most words skip the full alternation of digit names.
_FIRST, _SECOND, _LAST = (
    "".join(sorted({name[index] for name in _DIGIT_BY_NAME})) for index in (0, 1, -1)
)
_DIGIT_NAME_PREFILTER_PATTERN = rf"[{_FIRST}][{_SECOND}]\w{{0,{max(map(len, _DIGIT_BY_NAME)) - 2}}}+\b(?<=[{_LAST}])"
_DIGIT_NAME_PATTERN = (
    rf"(?={_DIGIT_NAME_PREFILTER_PATTERN})(?:{'|'.join(_DIGIT_BY_NAME)})\b"
)

# Commas may separate every digit of a number, or groups of digits. A single digit after a comma is not a group.
_SPELLED_NUMBER_PATTERN = rf"\b{_DIGIT_NAME_PATTERN}(?:(?:,\s*+{_DIGIT_NAME_PATTERN}){{2,}}+|[\s-]++{_DIGIT_NAME_PATTERN}|,\s*+{_DIGIT_NAME_PATTERN}[\s-]++{_DIGIT_NAME_PATTERN})*+"

# Letters that resemble digits. They are replaced only in words made up of such letters and at least one real digit.
_LETTER_TO_DIGIT_TABLE = str.maketrans("OolI", "0011")
_MIXED_NUMBER_PATTERN = r"[0-9OolI](?<!\w.)(?:(?<=[0-9])|[OolI]*+[0-9])[0-9OolI]*+\b"

# Spelled-out forms of "@" and "." in the same languages.
_AT_NAMES, _DOT_NAMES = "at|arobase|arroba", "dot|punkt|point|punto"

# Match only from the start of a whitespace run to keep the search linear in time.
_GAP, _ANY_GAP = r"\s(?<!\s\s)\s*+", r"(?:\s(?<!\s\s)\s*+)?"
_DOMAIN_LABEL_PATTERN = r"[a-z0-9-]++"
_SPACED_DOT_PATTERN = rf"{_GAP}(?:\.|{_DOT_NAMES})\s++"

# In a domain that also contains a literal dot, a common word such as "point" is not treated as a separator.
_DOMAIN_PATTERN = rf"{_DOMAIN_LABEL_PATTERN}(?:(?:{_SPACED_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})++|(?:(?:\.|{_GAP}dot\s++){_DOMAIN_LABEL_PATTERN})*+)"

# "at" is also a common word, so it only matches before a domain with a spelled-out dot and no leading determiner.
_DETERMINERS = "a an the this that these those some any each every no one which what my your his her its our their"
_SPELLED_DOMAIN_PATTERN = rf"(?!(?:{'|'.join(_DETERMINERS.split())})\s){_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*+{_GAP}(?:dot|punkt|punto)\s++[a-z0-9]"


class RewrittenText(NamedTuple):
    """Rewritten text, with ``(new_start, new_end, old_start, old_end)`` offsets for each length-changing edit."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_index = bisect.bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, new_end, old_start, old_end = (
            self.edits[edit_index - 1] if edit_index else (0, 0, 0, 0)
        )
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1


class Transducer(NamedTuple):
    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> RewrittenText:
        edits, offset = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset
            (start, end), replacement = match.span(), self.output(match)
            if len(replacement) != end - start:
                edits.append(
                    (start + offset, start + offset + len(replacement), start, end)
                )
                offset += len(replacement) - (end - start)
            return replacement

        return RewrittenText(self.pattern.sub(replace, text), edits)


@functools.cache
def standard_cascade() -> tuple[Transducer, ...]:
    """Return the default transducers in the order they are applied.

    Homoglyphs and invisible characters are normalized first, then spelled-out digits, then obfuscated ``@``, ``.``
    and ``+``.
    """
    homoglyph_map = _build_homoglyph_map()

    def make_transducer(pattern: str, output: Callable[[re.Match], str]) -> Transducer:
        return Transducer(re.compile(pattern, re.IGNORECASE), output)

    spaced_dot_regex = re.compile(_SPACED_DOT_PATTERN, re.IGNORECASE)

    def convert_digit_names(match: re.Match) -> str:
        return "".join(
            _DIGIT_BY_NAME.get(name, name)
            for name in re.findall(r"\w+", match[0].lower())
        )

    def normalize_dots(text: str) -> str:
        return spaced_dot_regex.sub(".", text)

    return (
        Transducer(
            re.compile(r"[^\x00-\x7fÀ-ÿ]"),
            lambda match: homoglyph_map.get(match[0], match[0]),
        ),
        Transducer(
            re.compile(_MIXED_NUMBER_PATTERN),
            lambda match: match[0].translate(_LETTER_TO_DIGIT_TABLE),
        ),
        make_transducer(_SPELLED_NUMBER_PATTERN, convert_digit_names),
        make_transducer(
            rf"{_ANY_GAP}[\[({{<]\s*+(?:(@|{_AT_NAMES})|\.|{_DOT_NAMES})\s*+[\])}}>]\s*+",
            lambda match: "@" if match[1] else " dot ",
        ),
        make_transducer(
            rf"(?:@\s*+|{_GAP}(?:@\s*+|(?:arobase|arroba)\s++|at\s++(?={_SPELLED_DOMAIN_PATTERN})))({_DOMAIN_PATTERN})",
            lambda match: f"@{normalize_dots(match[1])}",
        ),
        make_transducer(
            rf"(?:{_SPACED_DOT_PATTERN}[a-z0-9._%+-]++)++(@)?",
            lambda match: normalize_dots(match[0]) if match[1] else match[0],
        ),
        make_transducer(
            rf"[0-9]{_SPACED_DOT_PATTERN}(?=[0-9])",
            lambda match: normalize_dots(match[0]),
        ),
        make_transducer(r"\b(?:plus|más)\s*+(?=[0-9])", lambda _: "+"),
    )


def _build_homoglyph_map() -> dict[str, str]:
    """Map non-ASCII characters to their ASCII replacements, if any, using Unicode data and ``_LOOKALIKES``."""
    homoglyph_map = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKC", character)
        if category == "Nd":
            homoglyph_map[character] = str(unicodedata.digit(character))
        elif category in ("Cf", "Pd"):
            homoglyph_map[character] = "" if category == "Cf" else "-"
        elif normalized.isascii():
            homoglyph_map[character] = normalized
    for homoglyphs, replacements in _LOOKALIKES.items():
        homoglyph_map.update(zip(homoglyphs, replacements, strict=True))
    return homoglyph_map
