"""Parse dates whose format varies from row to row.

Each supported format is normalized to an ISO string and cast to ``timestamp_ntz``. Parsing is
independent of the session time zone and never raises on invalid values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from kerbwatch.functions.text import full_match_pattern, strip

# English month abbreviations and weekday names, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_PLAIN_ISO = rf"^{_ISO_DATE}(?:{_ISO_TIME})?\z"
_PLAIN_MONTH_FIRST = rf"^(?:0\d|1[0-2])/\d\d/{_YEAR}\z"
_MONTH_NAME = full_match_pattern(rf"[A-Za-z]{{3}} \d\d?, {_YEAR}")

# The numeric formats share one regex, each with its own named groups for year, month, day and time.
# The day-first format applies only when the first number cannot be a month.
_NUMERIC = full_match_pattern(
    rf"(?<y1>{_YEAR})-(?<m1>\d\d)-(?<d1>\d\d)(?:(?<t1>{_ISO_TIME})(?:Z|[+-]\d\d:\d\d)?)?"
    rf"|(?<m2>0?\d|1[0-2])/(?<d2>\d\d?)/(?<y2>{_YEAR})(?<t2> \d\d?:\d\d(?::\d\d)?)?"
    rf"|(?<d3>\d\d)/(?<m3>\d\d?)/(?<y3>{_YEAR})"
    rf"|(?<y4>{_YEAR})(?<m4>\d\d)(?<d4>\d\d)"
)
_ISO_REPLACEMENT = (
    "${y1}${y2}${y3}${y4}-${m1}${m2}${m3}${m4}-${d1}${d2}${d3}${d4}${t1}${t2}"
)


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` with the first format that yields a valid timestamp, or return null.

    Supports ISO 8601 (any UTC offset is dropped without conversion), ``M/d/yyyy`` with an
    optional time, ``d/M/yyyy``, ``yyyyMMdd`` and ``MMM d, yyyy``. For example, ``05/04/2025`` is
    4 May and ``13/04/2025`` is 13 April. The two most common formats have fast paths.
    """
    month_first_iso = concat_ws(
        "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
    )
    iso_text = (
        when(text.rlike(_PLAIN_ISO), text)
        .when(text.rlike(_PLAIN_MONTH_FIRST), month_first_iso)
        .when(text.rlike(_NUMERIC), regexp_replace(text, _NUMERIC, _ISO_REPLACEMENT))
        .when(text.rlike(_MONTH_NAME), _month_name_to_iso(strip(text)))
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_stored_timestamp(text: Column) -> Column:
    """Parse a CSV snapshot timestamp (``yyyy-MM-dd``, optional ``HH:mm:ss``), or return null."""
    matches_format = text.rlike(full_match_pattern(rf"{_ISO_DATE}(?: \d\d:\d\d:\d\d)?"))
    return when(matches_format, strip(text)).try_cast("timestamp_ntz")


def parse_stored_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null."""
    return when(text.rlike(full_match_pattern(_ISO_DATE)), strip(text)).try_cast("date")


def _month_name_to_iso(text: Column) -> Column:
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(MONTHS)))
    day = substring_index(substring(text, 5, 2), ",", 1)
    return concat_ws("-", substring(text, -4, 4), month.cast("string"), day)
