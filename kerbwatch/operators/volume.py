"""Daily ticket counts over a fixed range of issue days, numbered from 1."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, datediff, lit

from kerbwatch.operators.tallies import as_aggregate, aggregate_tickets


def day_count(first_day: date, last_day: date) -> int:
    """Return the number of days in the inclusive range."""
    if first_day > last_day:
        raise ValueError(f"first day {first_day} is after last day {last_day}")
    return (last_day - first_day).days + 1


def date_from_day_number(first_day: date, day_no: Column) -> Column:
    """Convert ``day_no`` to a date, where day 1 is ``first_day``."""
    return date_add(lit(first_day.isoformat()), day_no - 1)


def count_daily_records(
    tickets: DataFrame, dimension: str, first_day: date, last_day: date
) -> DataFrame:
    """Count ``records`` by ``dimension`` and ``day_no`` within the range, omitting empty days."""
    day_no = datediff("issue_day", lit(first_day.isoformat())) + 1
    in_range = as_aggregate(tickets).filter(
        day_no.between(1, day_count(first_day, last_day))
    )
    return aggregate_tickets(in_range, dimension, day_no.alias("day_no")).select(
        dimension, "day_no", "records"
    )
