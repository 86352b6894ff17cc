"""Pattern-based PII detection for emails, IP addresses, payment cards and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every IP address, card and phone number is contained in one match of this pattern.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each PII kind that pass validation, ordered by kind and start.

    Matches of the same kind do not overlap, and substrings of an invalid match are not retried.
    Runs in time linear in the text length.
    """
    spans = list(_find_emails(text))
    numeric_spans = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        matches = (
            match for span in numeric_spans for match in pattern.finditer(text, *span)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain, then scanning backwards for the local part.

    Matching the local part first would take quadratic time on long words without an ``@``.
    """
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = match.start()
        if start < match.start():
            yield "email", start, match.end()
            min_start = match.end()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15
