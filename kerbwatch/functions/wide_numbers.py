"""Exact multi-precision arithmetic for integers whose squares overflow a 38-digit decimal.

A wide number is an array of base-10^10 limbs, least significant first. Limbs may be negative or
exceed the base, so addition and scalar multiplication are element-wise, and carry propagation is
deferred until the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    pmod,
    struct,
    transform,
    zip_with,
)

SQUARE_LENGTH = 5

_BASE = 10**10
_INTEGER_DECIMAL = "decimal(38,0)"


def square(number: Column) -> Column:
    """Square an integer-valued decimal of up to 36 digits, returning a wide number."""

    def square_limbs(limbs: Column) -> Column:
        a, b, c = (limbs[index] for index in range(3))
        products = a * a, a * b * 2, a * c * 2 + b * b, b * c * 2, c * c
        return array(*(product.cast(_INTEGER_DECIMAL) for product in products))

    return transform(array(array(*_split_limbs(number))), square_limbs)[0]


def scaled_difference(
    left_factor: Column, left: Column, right_factor: Column, right: Column
) -> Column:
    """Compute ``left_factor * left - right_factor * right`` for two wide numbers."""
    return zip_with(left, right, lambda x, y: left_factor * x - right_factor * y)


def is_negative(limbs: Column) -> Column:
    """Check whether a wide number is negative, without rounding error."""
    return _propagate_carries(limbs)["carry"] < 0


def to_double(limbs: Column) -> Column:
    """Convert a non-negative wide number to a double. The result is 0 only if the input is 0."""
    return _propagate_carries(limbs)["value"]


def _split_limbs(number: Column) -> list[Column]:
    low_limb = number % _BASE
    low_two_limbs = number % lit(str(_BASE**2)).cast("decimal(21,0)")
    limbs = (
        low_limb,
        (low_two_limbs - low_limb) / _BASE,
        (number - low_two_limbs) / _BASE / _BASE,
    )
    return [limb.cast("decimal(17,0)") for limb in limbs]


def _propagate_carries(limbs: Column) -> Column:
    """Normalize each limb to a base-10^10 digit. ``carry`` holds the final carry-out."""

    def make_state(carry: Column, value: Column, unit: Column) -> Column:
        return struct(
            carry.cast(_INTEGER_DECIMAL).alias("carry"),
            value.alias("value"),
            unit.alias("unit"),
        )

    def merge(acc: Column, limb: Column) -> Column:
        total, unit = limb + acc["carry"], acc["unit"]
        digit = pmod(total, lit(_BASE))
        return make_state(
            (total - digit) / _BASE, acc["value"] + digit * unit, unit * _BASE
        )

    def finish(acc: Column) -> Column:
        return acc.withField("value", acc["value"] + acc["carry"] * acc["unit"])

    return aggregate(limbs, make_state(lit(0), lit(0.0), lit(1.0)), merge, finish)
