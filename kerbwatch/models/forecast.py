"""Daily volume forecasts from weekly seasonality and a linear trend."""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from kerbwatch.operators.volume import (
    date_from_day_number,
    count_daily_records,
    day_count,
)

_DAYS_PER_WEEK = 7


def daily_volume_forecast(
    tickets: DataFrame,
    first_day: date,
    last_day: date,
    key: str = "violation",
    horizon: int = 14,
) -> DataFrame:
    """Forecast ticket counts per key for the ``horizon`` days after ``last_day``, floored at 0.

    The model has one intercept per weekday and a shared slope, fitted by least squares to every day
    in the range. All keys share the same days, so the fit has a closed form in eight sums per key.
    Days without tickets contribute nothing to those sums, so the series need not be zero-filled.
    """
    num_days = day_count(first_day, last_day)
    if num_days <= _DAYS_PER_WEEK:
        raise ValueError("a weekday pattern with a slope needs more than seven days")
    # Day number d has weekday index d % 7.
    days_by_weekday = [
        range(weekday or _DAYS_PER_WEEK, num_days + 1, _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    day_means = [fmean(day_numbers) for day_numbers in days_by_weekday]
    sum_squares = sum(
        (day - day_means[day % _DAYS_PER_WEEK]) ** 2 for day in range(1, num_days + 1)
    )

    weekday = col("day_no") % _DAYS_PER_WEEK

    def get_for_weekday(values: Column) -> Column:
        return get(values, weekday)

    offset = col("day_no") - get_for_weekday(lit(day_means))
    totals = [
        F.sum(when(weekday == w, col("records")).otherwise(0))
        for w in range(_DAYS_PER_WEEK)
    ]
    models = (
        count_daily_records(tickets, key, first_day, last_day)
        .groupBy(key)
        .agg(
            (F.sum(offset * col("records")) / sum_squares).alias("slope"),
            array(*totals).alias("weekday_totals"),
        )
    )
    level = get_for_weekday(col("weekday_totals")) / get_for_weekday(
        lit([*map(len, days_by_weekday)])
    )
    forecast_days = explode(
        sequence(lit(num_days + 1), lit(num_days + horizon), lit(1))
    )
    return models.withColumn("day_no", forecast_days).select(
        key,
        date_from_day_number(first_day, col("day_no")).alias("issue_day"),
        greatest(level + col("slope") * offset, lit(0.0)).alias("expected_count"),
    )
