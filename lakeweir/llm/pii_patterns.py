"""Regex patterns for standard PII formats, and per-kind validation that applies to spans in any format."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# A match is a candidate only if its capture group matched. Otherwise it just consumes characters where no candidate
# can start, which keeps the search linear in the length of the text.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_REQUIRED_CHARACTERS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}
_NUMBER = re.compile("[0-9]+")
_LOOSE_EMAIL_PATTERN = re.compile(
    r"[\w.%+-]+ ?(@|[(\[]at[)\]]) ?[\w-]+( ?(\.|[(\[]dot[)\]]) ?[\w-]+)+", re.IGNORECASE
)

# Every value that passes ``is_valid`` contains one of these substrings (case-insensitive; 0 represents any digit).
CLUES = ("0", "@", "(at)", "(at]", "[at)", "[at]")


class Span(NamedTuple):
    """A PII span covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for each PII kind, without validating them."""
    for kind, pattern in _PATTERNS.items():
        if any(char in text for char in _REQUIRED_CHARACTERS[kind]):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if match[1]
            )


def pattern_spans(text: str) -> list[Span]:
    """Return the regex matches that pass validation. Invalid matches are dropped without checking their substrings."""
    return sort_spans(
        [
            span
            for span in find_pattern_matches(text)
            if is_valid(span.kind, text[span.start : span.end])
        ]
    )


def is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return _LOOSE_EMAIL_PATTERN.fullmatch(value) is not None
    digit_groups = _NUMBER.findall(value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    digits = "".join(digit_groups)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )
