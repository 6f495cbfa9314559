"""Regexes for fixed-syntax PII: e-mail and IP addresses, card and international phone numbers.

Matches of each kind are leftmost and non-overlapping; a match that fails validation is dropped and
not retried. Every pattern runs in linear time on any input.
"""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``, detected by a pattern or by the tagger."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdecimal()]


def _has_domain(value: str) -> bool:
    return "@" in value


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(value)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_phone_number(value: str) -> bool:
    """Return whether ``value`` has 9 to 15 digits with a country code, or 7 to 15 without one."""
    return (9 if value.startswith("+") else 7) <= len(_extract_digits(value)) <= 15


# The e-mail domain is optional only so that a long run without one is consumed in a single match.
_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _has_domain,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _has_valid_octets),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone_number),
}

PATTERN_KINDS = tuple(_RULES)

# Every valid match contains one of these characters, and no match spans a line break.
PREFILTER_PATTERN = re.compile("[0-9@]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the validated matches, sorted by start offset and then in ``PATTERN_KINDS`` order."""
    spans, line_end = [], 0
    while prefilter_match := PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", line_end, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        spans += [
            Span(kind, *match.span(), by_pattern=True)
            for kind, (pattern, is_valid) in _RULES.items()
            for match in pattern.finditer(text, line_start, line_end)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)
