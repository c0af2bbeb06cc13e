"""Unicode-aware whitespace trimming. Spark's built-in ``trim`` only removes U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, substring, when

# Characters with the Unicode White_Space property, which excludes zero-width characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column) -> Column:
    """Remove leading and trailing whitespace, returning null if the result is empty.

    Nearly all values begin and end with a printable ASCII character. Checking those two bytes
    first is several times cheaper than trimming every value.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(nullif(strip(text), lit("")))


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match an entire string, allowing surrounding whitespace."""
    return rf"^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"
