"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers.

Each pattern yields its leftmost non-overlapping matches. A match that fails validation is discarded,
and no part of it is rescanned. All patterns run in linear time on any input.
"""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _has_domain(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each kind to (required substring, regex, validator). The email regex also consumes words
# without a domain, so that matching does not restart at each of their characters.
_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        _has_domain,
    ),
    "ip": (".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by kind (in `PATTERN_KINDS` order) and then by start."""
    return [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
