"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import pairwise

from kerbwatch.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
# (kind, prefilter, pattern) entries. The prefilter is a cheap check that every match must pass.
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "email",
            r"@|[\[({](?:at|AT|dot|DOT)[\])}]| dot | DOT ",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}})",
        ),
        ("ip", r"\.[0-9]", r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))"),
        (
            "ip",
            r":[0-9A-Fa-f]*:",
            r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)",
        ),
        ("secret", r"[=:]", r"""[=:] ?["']?([^\s"',;=:]{4,256}+)"""),
        ("secret", r"[=:]", r"""[=:] ?["']?([^\s"',;=:]{3,255}\w)[.!?)]++(?!\S)"""),
        (
            "secret",
            r"[0-9]|[A-Z][A-Z][A-Z][A-Z]",
            r"(?<![\w+/-])(?=[\w+/-]{16})(?=.[a-z]*+[\w+/-])([A-Za-z0-9_+/-]{16,256}+)(?!\w)",
        ),
    )
)
# A text that does not match this pattern contains no candidates or base spans.
PREFILTER_PATTERN = "|".join(
    prefilter.pattern for _, prefilter, _ in _CANDIDATE_PATTERNS
)

_IBAN = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
_MIN_IBAN_LENGTH = 15
_DIGIT_GROUP = re.compile(r"[0-9][0-9]*")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?\(?")
_MAX_DIGIT_GROUPS = 7
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}

# Keywords that typically precede each kind of PII, and those that precede a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write correo courriel",
    "ip": "ip address host client server from",
    "card": "card visa mastercard amex credit debit karte tarjeta carte",
    "phone": "phone tel call mobile cell fax telefon teléfono téléphone",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto cuenta compte",
    "secret": "password passwd pwd secret token key bearer passwort contraseña",
}
NON_PII_KEYWORDS = (
    "order invoice serial tracking isbn sku ref id version build commit checksum sha total price "
    "date year page"
)
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS = 32
_CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|\d+")

# Access key prefixes used by well-known services.
SECRET_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-")
_YEAR = "(?:19|20)[0-9]{2}"
_DATE = re.compile(
    rf"{_YEAR}[./-][01]?[0-9]\b|\b[0-3]?[0-9][./-]{_YEAR}\b|{_YEAR}\W{_YEAR}"
)
_HEX = re.compile("[0-9A-Fa-f-]+")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}")
_PHONE_FORMAT = re.compile(
    r"(\+?1[ .-])?(\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
)
_TOP_LEVEL_DOMAIN = re.compile(
    r"\b(com|org|net|edu|gov|info|io|de|es|fr|uk)\Z", re.IGNORECASE
)


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if prefilter.search(text):
            yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    yield from _find_iban_candidates(text)
    yield from _find_numeric_candidates(text)


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    one_hot = [span.kind == kind for kind in KINDS]
    context = _extract_context_features(
        span.kind, before, text[span.end : span.end + 2]
    )
    return [
        *one_hot,
        _is_well_formed(span.kind, value),
        *_extract_format_features(value),
        *context,
    ]


def _find_iban_candidates(text: str) -> Iterator[Span]:
    """Yield a span for each possible end offset of every IBAN-like match."""
    for match in _IBAN.finditer(text):
        for end in range(match.start() + _MIN_IBAN_LENGTH, match.end(1) + 1):
            if text[end - 1] != " " and not text[end : end + 1].isalnum():
                yield Span("iban", match.start(), end)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups whose digit count fits a phone, card or SSN."""
    window: deque[re.Match] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for group in _DIGIT_GROUP.finditer(text):
        if window and not _GROUP_SEPARATOR.fullmatch(
            text, window[-1].end(), group.start()
        ):
            window.clear()
        window.append(group)
        digit_count = 0
        for first in reversed(window):
            digit_count += len(first[0])
            prev_char = text[first.start() - 1 : first.start()]
            in_parens = (
                prev_char == "(" and first is not group and text[first.end()] == ")"
            )
            start = first.start() - (prev_char == "+" or in_parens)
            for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items():
                if digit_count in valid_counts:
                    yield Span(kind, start, group.end())


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return bool(_TOP_LEVEL_DOMAIN.search(value))
        case "card":
            return passes_luhn(extract_digits(value))
        case "phone":
            return bool(_PHONE_FORMAT.fullmatch(value))
        case "ssn":
            return bool(_SSN.fullmatch(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(SECRET_KEY_PREFIXES)
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _extract_format_features(value: str) -> list[float]:
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    char_counts, length = Counter(value), len(value)
    char_classes = [_character_class(char) for char in value]
    entropy = -sum(
        count / length * math.log2(count / length) for count in char_counts.values()
    )
    return [
        length,
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(char_counts[char] for char in " .-/:@"),
        char_counts["("] + char_counts["["] + char_counts["{"],
        char_counts["("] != char_counts[")"],
        value[0] == "+",
        int(extract_digits(value)[:1] or -1),
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        sum(left != right for left, right in pairwise(char_classes)) / length,
        entropy if any(map(str.isalpha, value)) else 0,
        bool(_HEX.fullmatch(value)),
        bool(_DATE.search(value)),
    ]


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    reversed_tokens = _CONTEXT_TOKEN.findall(before.lower())[::-1]

    def keyword_proximity(keywords: frozenset[str]) -> float:
        return next(
            (1 / i for i, token in enumerate(reversed_tokens, 1) if token in keywords),
            0,
        )

    return [
        keyword_proximity(_CONTEXT_KEYWORD_SETS[kind]),
        keyword_proximity(_NON_PII_KEYWORD_SET),
        before.rstrip("\"' ").endswith(("=", ":")),
        *map(_character_class, before[-2:].rjust(2) + after.ljust(2)),
    ]


def _character_class(char: str) -> int:
    if char.isalpha():
        return 2 + char.isupper()
    return 5 if char.isdigit() else 4 if char in ".-/()" else int(not char.isspace())
