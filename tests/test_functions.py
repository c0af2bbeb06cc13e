"""Tests for column functions on synthetic strings, many of them deliberately malformed."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_size

from kerbwatch.functions.dates import MONTHS, parse_timestamp
from kerbwatch.functions.json_arrays import (
    FIELD_MAP,
    restore_number_literals,
    count_objects,
    parse_objects,
)
from kerbwatch.functions.money import amount_or_zero, parse_amount
from kerbwatch.functions.ratios import Ratio
from kerbwatch.functions.text import WHITESPACE, strip_to_null
from kerbwatch.schemas import MONEY_TOTAL, build_schema
from tests.support import apply_to_texts, make_df, settings


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply_to_texts(spark, column_fn, cases))) == cases


def test_strips_unicode_whitespace_but_not_zero_width_characters(spark):
    cases = {
        "007": "007",
        " a  b\t": "a  b",
        "\xa0é\u3000": "é",
        "~x~": "~x~",
        "à": "à",
        "x\r\n": "x",
        "\u200bx\ufeff": "\u200bx\ufeff",
        WHITESPACE: None,
        "": None,
        None: None,
    }
    assert_cases(spark, strip_to_null, cases)


def test_amounts_parse_as_plain_decimals_rounded_half_up(spark):
    valid = {
        "65": "65",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1",
        " +40\xa0": "40",
        ".5": "0.5",
        "30.": "30",
        "4.5e1": "45",
        "2E-1": "0.2",
        "1e000002": "100",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "",
        ".",
        "1.2.3",
        "$45",
        "1,150",
        "(20)",
        "NaN",
        "inf",
        "4d",
        "٤٥",
        "\x0145",
        None,
    ]
    invalid += ["1e", "1e30", "1e999999999", "9999999999999999.995", "- 5"]
    amounts = {text: Decimal(value) for text, value in valid.items()}
    assert_cases(spark, parse_amount, amounts | dict.fromkeys(invalid))
    assert_cases(spark, amount_or_zero, amounts | dict.fromkeys(invalid, 0))


def test_amounts_match_python_decimals_on_random_text(spark):
    def parse_expected_amount(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
            return None
        number = Decimal(text)
        return (
            number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(number) < 10**16
            else None
        )

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00159.e-+ ", k=rng.randint(1, 7))) for _ in range(4000)
    }
    assert_cases(
        spark, parse_amount, {text: parse_expected_amount(text) for text in texts}
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Apia"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    valid = {
        "2025-03-09T02:30:00.000": datetime(2025, 3, 9, 2, 30),
        "2011-12-30": datetime(2011, 12, 30),
        "2025-05-04 23:15-05:00": datetime(2025, 5, 4, 23, 15),
        "\t2025-05-04T01:02:03.12345678Z\n": datetime(2025, 5, 4, 1, 2, 3, 123456),
        "2025-05-04T01:02:03." + "9" * 30: datetime(2025, 5, 4, 1, 2, 3, 999999),
        "05/04/2025": datetime(2025, 5, 4),
        "5/4/2025 7:05:09": datetime(2025, 5, 4, 7, 5, 9),
        "13/04/2025": datetime(2025, 4, 13),
        "20240229": datetime(2024, 2, 29),
        " sEP 9, 2025": datetime(2025, 9, 9),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "Dec 31, 9999": datetime(9999, 12, 31),
    }
    invalid = [
        "02/30/2025",
        "13/04/2025 9:00",
        "2025-05-04Z",
        "2025-05-04T24:00",
        "0000-01-01",
    ]
    invalid += [
        "2025",
        "2025-5-4",
        "Sept 9, 2025",
        "Foo 9, 2025",
        "now",
        "２０２５-05-04",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_timestamp_parsing_matches_sequential_format_fallback(spark):
    def get_first_valid_datetime(*candidates):
        for candidate in candidates:
            try:
                return datetime(*candidate)
            except ValueError:
                continue
        return None

    cases = {}
    for year in (0, 1900, 2024):
        for a in range(33):
            for b in (0, 1, 2, 4, 9, 12, 13, 29, 30, 31, 32):
                month_or_day_first = get_first_valid_datetime(
                    (year, a, b), (year, b, a)
                )
                cases[f"{a}/{b}/{year:04}"] = cases[f"{a:02}/{b:02}/{year:04}"] = (
                    month_or_day_first
                )
                cases[f"{a}/{b}/{year:04} {a}:59"] = get_first_valid_datetime(
                    (year, a, b, a, 59)
                )
                cases[f"{year:04}{b:02}{a:02}"] = get_first_valid_datetime((year, b, a))
                cases[f"{year:04}-{b:02}-{a:02}T{a:02}:00Z"] = get_first_valid_datetime(
                    (year, b, a, a)
                )
                cases[f"{MONTHS[b % 12]} {a}, {year:04}"] = get_first_valid_datetime(
                    (year, b % 12 + 1, a)
                )
    assert_cases(spark, parse_timestamp, cases)


def test_ratio_formatting_rounds_half_to_even_and_preserves_sign(spark):
    def format_expected_ratio(numerator, denominator):
        quotient = Fraction(numerator) / Fraction(denominator)
        return f"{'-' if quotient < 0 else ''}{Decimal(round(abs(quotient) * 100)) / 100:,.2f}"

    rng = random.Random(2)
    pairs = [
        (n, d)
        for n in (0, 1, -1, 3, 107, 10**22 + 1)
        for d in (8, -8, 40, 1000, 10**20)
    ]
    pairs += [(125 * 10**15 + 1, 10**18), (135 * 10**15 - 1, 10**18)]
    for _ in range(500):
        pairs.append((Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 16)))
    input_df = make_df(
        spark,
        build_schema(n=MONEY_TOTAL, d=MONEY_TOTAL),
        [map(Decimal, pair) for pair in pairs],
    )
    actual = input_df.withColumn(
        "text", Ratio(input_df.n, input_df.d).text(grouped=True)
    ).collect()
    assert [row.text for row in actual] == [
        format_expected_ratio(row.n, row.d) for row in actual
    ]


@pytest.mark.parametrize("element", [(), (FIELD_MAP,)], ids=["struct", "map"])
def test_payload_must_be_single_array_of_objects(spark, element):
    expected_counts = {
        "[]": 0,
        " [ {} ]\n": 1,
        '[{"a": [1, {"b": null}]}, {"a": 2, "a": 3}]': 2,
    }
    invalid = [
        None,
        "",
        "null",
        '{"error": true}',
        "<html>",
        '[{"a": 1}',
        '[{"a": 1},]',
        "[null]",
    ]
    invalid += [
        '["{}"]',
        "[{}, 3]",
        "[[]]",
        "[{}] x",
        "[{}][{}]",
        "[],[]",
        "[]]",
        "[],[{}]]",
    ]
    invalid += ["[{'a': 1}]", '[{"a": NaN}]', '[{"county": "unclosed\n, "a": 1}]']
    invalid += [
        '],"parts":[[{"summons_number":"z"}]',
        "[{1.5: 2}]",
        '[{"a": 01.5}]',
        '[{"a": 1.}]',
    ]
    invalid += ['[{"summons_number":"x"}],[{"summons_number":"end of payload"}]]} junk']
    cases = expected_counts | dict.fromkeys(invalid)
    assert_cases(spark, lambda text: array_size(parse_objects(text, *element)), cases)
    assert_cases(spark, count_objects, cases)


def test_corrupted_payload_validation_matches_python_json_parser(spark):
    def get_expected_count(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        is_valid = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_valid else None

    payload = json.dumps(
        [{"county": "N\n", "a": [1, {"b": None}], "amount_due": -1.5}, {"t": True}]
    )
    mutated_payloads = {
        payload[:offset] + inserted + payload[offset + delete_count :]
        for offset in range(len(payload) + 1)
        for delete_count in range(4)
        for inserted in ["", *'[]{}",:\\ 0e/\n\x00']
    }
    assert_cases(
        spark,
        lambda text: array_size(parse_objects(text)),
        {t: get_expected_count(t) for t in mutated_payloads},
    )
    assert_cases(
        spark, count_objects, {t: get_expected_count(t) for t in mutated_payloads}
    )


def test_json_fields_are_parsed_as_strings(spark):
    cases = {
        '[{"amount_due": 65}]': "65",
        '[{"amount_due": " \\u00e9\\n"}]': " é\n",
        '[{"amount_due": "1", "amount_due": "2"}]': "2",
        '[{"amount_due": "1", "amount_due": null}]': None,
        '[{"amount_due": {"cents": [1]}}]': '{"cents":[1]}',
        '[{"Amount_Due": "1"}]': None,
        '[{"a": "\\\\", "amount_due": "x\\": 1.50, y", "b": 2.50}]': 'x": 1.50, y',
        '[{"a": -7, "amount_due": [0.10, {"b": 1E-400}]}]': '[0.10,{"b":1E-400}]',
        '[{"a": "' + "\\n" * 50_000 + '", "amount_due": 65.50 }]': "65.50",
    }
    numbers = (
        "999999999999999.99",
        "1.00499999999999999999",
        "1e400",
        "-0.0",
        "1" + "0" * 30,
    )
    cases |= {f'[{{"amount_due":{number}}}]': number for number in numbers}
    assert_cases(
        spark,
        lambda text: restore_number_literals(parse_objects(text)[0]["amount_due"]),
        cases,
    )
