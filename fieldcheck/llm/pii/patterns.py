"""Linear-time regex detection of PII in standard formats."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# (start, index into PII_KINDS, exclusive end), with offsets in code points. Sorts in that order.
Span = tuple[int, int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying from every digit of a long number, without affecting the matches.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find(text: str, check_luhn: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    IP addresses need four octets of at most 255, cards 14 to 19 digits that pass the Luhn check,
    and phone numbers 10 to 15 digits. Invalid matches are dropped without retrying substrings.
    """

    def is_ip(match: str) -> bool:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))

    def is_card(match: str) -> bool:
        digits = _extract_digits(match)
        return 14 <= len(digits) <= 19 and (not check_luhn or _passes_luhn(digits))

    def is_phone(match: str) -> bool:
        return 10 <= len(_extract_digits(match)) <= 15

    spans = [
        (start, PII_KINDS.index("email"), end) for start, end in _find_emails(text)
    ]
    numeric_rules = {
        "ip": (_IP, is_ip),
        "card": (_CARD, is_card),
        "phone": (_PHONE, is_phone),
    }
    for kind, (pattern, is_valid) in numeric_rules.items():
        matches = (match for match in pattern.finditer(text) if is_valid(match[0]))
        spans += [
            (match.start(), PII_KINDS.index(kind), match.end()) for match in matches
        ]
    return sorted(spans)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back over the local part, stopping at the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
