"""Synthetic annotated texts for training a redactor when no labelled PII is available.

Every value is generated at random from a template. PII values and similar-looking hard negatives
are inserted among random words, with or without a context keyword, and are sometimes adjacent.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    SECRET_KEY_PREFIXES,
)
from kerbwatch.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Each template placeholder expands to one character from its charset; ~ expands to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "!": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.##@~#.~.org",
        "~é~@~.fr",
        "~ @ ~.net",
        "~[at]~[dot]de",
        "~.~ [at] ~ [dot] com",
        "~(at)~.es",
        "~ at ~ dot com",
        "~ AT ~ DOT org",
    ),
    "ip": (
        "1##.##.#.1##",
        "%#.1##.1##.%#",
        "2&&&:&&&:&&&&::&&&:&&&&",
        ":".join(["&&&&"] * 8),
    ),
    "card": (
        "%" + "#" * 15,
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (###) %##-####",
        "+1 %## %## ####",
        "+%# ## #### ####",
        "+%# # ## ## ## ##",
        "+%##########",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###"),
    "iban": (
        "DE00" + "#" * 18,
        "ES00 #### #### #### #### ####",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "secret": tuple(
        prefix + rest for prefix in SECRET_KEY_PREFIXES for rest in ("!" * 16, "*" * 32)
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("%" + "#" * 15, "#### #### #### ####"),
    "phone": ("%#########", "%##-####", "### ### ###", "0%# #######"),
    "ssn": ("1##%#%###", "4## %# %###"),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "*" * 10,
        "*" * 24,
        "!" * 32,
        "~##",
        "~_~#",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/1#/20## 1#:3#:0#",
    "19##-20##",
    "19## 20## 20##",
    "%#.###.###",
    "%.###.###.###",
    "% ### ###",
    "####.####",
    "0.########",
    "## ## ## ## ## ## ##",
    "### # #### ## #####",
    "978-#-###-#####-#",
    "#####-####",
    "%######",
    "%###########",
    "#.##.%##.9##",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "^" * 18,
    "^" * 22,
    "^^##^^^^########",
    "~_~_~_~",
    "~-~-~-####",
    "~: ~~",
    "~=~~",
    "https://~.com/~/~/####",
    "~::~",
    "~ at ~ dot ~",
    "~ at ~.com",
    "~@#.#.##",
)
_ASSIGNMENT_TEMPLATES = ("{}: ", "{}=", '{} = "')
_PREFIX_TEMPLATES = (*_ASSIGNMENT_TEMPLATES, "{} ", "{} ", "{} is ", "{} no. ")


def made_up_annotations(
    spark: SparkSession, texts: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``texts`` short synthetic texts annotated with their PII ``spans``."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                generate_annotated_text(Random(f"{seed}/{n}"))
                for n in batch["id"].to_pylist()
            ]
            content, spans = zip(*rows)
            yield pa.record_batch(
                {"text": content, "spans": pa.array(spans, pa.list_(span_type))}
            )

    return spark.range(texts, numPartitions=1 + texts // 1000).mapInArrow(
        generate_batches, ANNOTATED_SCHEMA
    )


def generate_annotated_text(rng: Random, num_values: int = 4) -> tuple[str, list[Span]]:
    """Return a text containing ``num_values`` synthetic values, and the spans of the PII ones."""
    text, spans = "", []
    for _ in range(num_values):
        text += _fill_template(
            rng.choice(("", "~ ", "~, ~ ~ ", "~ ~ ~ ~.\n", "~ ~ ~ ~ ~ ")), rng
        )
        kind, prefix, value = _generate_labelled_value(rng)
        if rng.random() < 0.1 and not value.startswith(SECRET_KEY_PREFIXES):
            prefix, value = prefix.upper(), value.upper()
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        separator = rng.choice((" ", " ", " ", " ", ", ", ". ", "\n", "!! ", " | "))
        text += prefix + value + '"' * prefix.count('"') + separator
    return text, spans


def _generate_labelled_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)``, where ``kind`` is None for a non-PII value."""
    is_pii = rng.random() < 0.5
    is_ambiguous = rng.random() < 0.35
    templates = _AMBIGUOUS_TEMPLATES if is_ambiguous else _UNAMBIGUOUS_TEMPLATES
    kind = rng.choice([*templates, "phone", "secret"])
    value = _fill_template(
        rng.choice(templates[kind] if is_pii or is_ambiguous else _NON_PII_TEMPLATES),
        rng,
    )
    keyword = rng.choice(
        (CONTEXT_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS).split()
    )
    if is_pii and is_ambiguous:
        prefix = rng.choice(
            _ASSIGNMENT_TEMPLATES if kind == "secret" else _PREFIX_TEMPLATES
        )
        return kind, prefix.format(keyword), value
    prefix = rng.choice(_PREFIX_TEMPLATES).format(keyword) if rng.random() < 0.4 else ""
    if is_pii or (
        is_ambiguous and kind == "card" and passes_luhn(extract_digits(value))
    ):
        return kind, prefix, _with_check_digits(kind, value)
    return None, prefix, value


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
