"""Number formatting for alerts, anomaly reasons and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace, when


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, such as ``12,500``."""
    return format_number(count, 0)


def dollar_text(amount: Column) -> Column:
    """Format an amount as dollars, such as ``$1,250.00`` or ``$-5.00``."""
    return concat(lit("$"), format_number(amount, 2))


def format_signed(
    magnitude: Column, is_negative: Column, grouped: bool = False
) -> Column:
    """Format ``magnitude`` to two decimal places. Negatives keep their sign, even as ``-0.00``."""
    digits = format_number(magnitude, 2)
    sign = when(is_negative, "-").otherwise("")
    return concat(sign, digits if grouped else replace(digits, lit(",")))
