"""Parse monetary amounts from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from kerbwatch.functions.text import full_match_pattern, strip
from kerbwatch.schemas import MONEY

_DIGITS_ONLY = r"^[0-9.]++\z"
_MANTISSA = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
# Limit the exponent length, since the cast would expand 1e-999999999 to a billion digits.
_NUMBER = full_match_pattern(rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?")
# Numbers that round to 0.00 but cannot be cast, such as 1e-999999999 or 0e50.
_ROUNDS_TO_ZERO = full_match_pattern(
    rf"[+-]?(?:0++\.?+0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}"
)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as money, rounding to cents with ties away from zero.

    A sign, an exponent and surrounding whitespace are allowed. Anything else returns null: currency
    symbols, thousands separators, ``NaN``, non-ASCII digits, and magnitudes of 10^16 or more.
    """
    return coalesce(_cast_to_money(text), when(text.rlike(_ROUNDS_TO_ZERO), _zero()))


def amount_or_zero(text: Column) -> Column:
    """Parse like :func:`parse_amount`, but return 0 for null or invalid input."""
    return coalesce(when(text != "0", _cast_to_money(text)), _zero())


def _cast_to_money(text: Column) -> Column:
    """Cast to money, checking the most common format first because it is the cheapest to match."""
    numeric_text = when(text.rlike(_DIGITS_ONLY), text).when(
        text.rlike(_NUMBER), strip(text)
    )
    return numeric_text.try_cast(MONEY)


def _zero() -> Column:
    return lit(0).cast(MONEY)
