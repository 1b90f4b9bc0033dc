"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span: its kind and its half-open code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to (pattern, validator). If no match starts at the beginning of a character
# run, none starts inside it, so `(*SKIP)` skips the run. This avoids quadratic time on long runs.
_PII_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 10 <= len(_extract_digits(s)) <= 15,
    ),
}
KINDS = tuple(_PII_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, sorted by start and then kind.

    A match that fails validation is discarded entirely. Matches of different kinds may overlap.
    """
    if not any(char in text for char in "@0123456789"):
        return []
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
