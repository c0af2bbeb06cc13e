"""Exact comparison, rounding and formatting of ratios.

Whether a change of exactly 35% meets a threshold of 35, or whether 2.675 rounds to 2.68, should not
depend on binary floating point. The numerator and denominator are therefore kept as separate
decimals until the final step.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, signum

from kerbwatch.functions.printing import format_signed


@dataclass(frozen=True)
class Ratio:
    """A ratio of two integer or money columns. The denominator must be nonzero."""

    numerator: Column
    denominator: Column

    def reaches(self, threshold: float | Decimal) -> Column:
        """Check whether the ratio's absolute value is at least ``threshold``."""
        return F.abs(self.numerator) >= decimal_literal(threshold) * F.abs(
            self.denominator
        )

    def rounded_size(self, scale: int) -> Column:
        """Round the ratio's absolute value to ``scale`` decimal places, with ties to even."""
        unit = lit(Decimal(1).scaleb(-scale))
        divisor = F.abs(self.denominator) * unit
        dividend = F.abs(self.numerator)
        remainder = dividend % divisor
        # Rounding only depends on how the fraction compares to 0.5, so use 0.25, 0.5 or 0.75.
        fraction = ((signum(remainder * 2 - divisor) + 2) / 4).cast("decimal(2,2)")
        return bround((dividend - remainder) / divisor + fraction) * unit

    def text(self, grouped: bool = False) -> Column:
        """Format the ratio to two decimal places."""
        is_negative = signum(self.numerator) * signum(self.denominator) < 0
        return format_signed(self.rounded_size(2), is_negative, grouped)


def decimal_literal(number: float | Decimal) -> Column:
    """Build an exact decimal literal from the string representation of ``number``."""
    return lit(Decimal(f"{Decimal(str(number)):f}"))
