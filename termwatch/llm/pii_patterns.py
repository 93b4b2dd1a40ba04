"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers.

Each kind uses leftmost, non-overlapping matches. A match that fails validation is dropped, and none of its substrings
are retried. Every search runs in linear time, even on a text that is a single very long token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP, card or phone match lies inside one of these runs, or starts at the plus sign just before one.
_NUMERIC_RUN = re.compile(r"[0-9][ ().0-9-]{6,}+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the kind, start and exclusive end of each match, ordered by `PATTERN_KINDS` and then by position."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    runs = [(max(0, run.start() - 1), run.end()) for run in _NUMERIC_RUN.finditer(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for run in runs
            for match in pattern.finditer(text, *run)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. A match can start mid-word only where the previous match ended."""
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_WORD_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_ip(address: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def _is_card(number: str) -> bool:
    """Check that the number has 13 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
