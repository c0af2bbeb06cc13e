"""Strict PII patterns whose matches are always redacted."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind stops the search from retrying at every position of a long local part.
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def reading_order(self) -> tuple[int, int, int]:
        return self.start, KINDS.index(self.kind), self.end


def extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an alphanumeric IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Different kinds may overlap.

    An IPv4 address needs four octets up to 255, a card 14 to 19 digits and a valid check digit, and
    an international phone number 10 to 15 digits. Substrings of an invalid match are not retried.
    """
    detectors = (
        ("email", _find_emails(text), bool),
        ("ip", _IP.finditer(text), _is_ipv4_address),
        ("card", _CARD.finditer(text), _is_card),
        (
            "phone",
            _PHONE.finditer(text),
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches, is_valid in detectors
        for match in matches
        if is_valid(match[0])
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    end, last_at = 0, text.rfind("@")
    while end < last_at and (
        match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end)
    ):
        yield match
        end = match.end()


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)
