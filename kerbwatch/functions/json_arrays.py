"""Strict and lossless parsing of texts that should be one JSON array of objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from kerbwatch.schemas import KEY, RAW_TICKET, TEXT, build_schema

FIELD_MAP = MapType(TEXT, TEXT)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The marker is random, so a payload cannot spoof the envelope, the sentinel or a quoted number.
_NUMBER_MARKER = f"m{secrets.token_hex(16)}"

# A JSON number with a fraction or an exponent, followed by a value delimiter.
_FLOAT_LITERAL = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
)
# The tokens that can appear between float literals: strings, punctuation, keywords and integers.
_OTHER_TOKENS = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+'


def parse_objects(
    text: Column, element_type: DataType = RAW_TICKET, quote: bool = True
) -> Column:
    """Parse a JSON array of objects, or return null if ``text`` is anything else.

    ``element_type`` is a struct of string fields or :data:`FIELD_MAP`. Read its values with
    :func:`restore_number_literals`. On its own, ``from_json`` parses a top-level error object as
    one all-null record, ignores trailing content, and skips some malformed fields. Wrapping the
    text in an envelope with a trailing sentinel and a corrupt record column detects all three
    cases in a single pass.

    ``quote`` applies :func:`quote_float_literals` first. Disable it if the literals are already
    quoted or no values are read.
    """
    prefix = lit(f'{{"{_NUMBER_MARKER}":[')
    suffix = lit(f',[{{"{KEY}":"{_NUMBER_MARKER}"}}]]}}')
    wrapped = concat(prefix, quote_float_literals(text) if quote else text, suffix)
    envelope_schema = build_schema(
        **{_NUMBER_MARKER: ArrayType(ArrayType(element_type))}, corrupt=TEXT
    )
    parsed = from_json(
        wrapped,
        envelope_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"},
    )

    def extract_payload(envelope: Column) -> Column:
        parts = envelope[_NUMBER_MARKER]
        objects = get(parts, 0)
        sentinel = get(get(parts, 1), 0)
        is_valid = (
            envelope["corrupt"].isNull()
            & (size(parts) == 2)
            & (sentinel[KEY] == _NUMBER_MARKER)
        )
        return when(is_valid & forall(objects, isnotnull), objects)

    # Bind the result to a lambda variable so the JSON is parsed only once for all the checks.
    return get(transform(array(parsed), extract_payload), 0)


def count_objects(text: Column) -> Column:
    """Count the objects :func:`parse_objects` finds in ``text``, or return null if it is invalid.

    Quoting only affects the count when a float literal is too long for the parser, so it is used
    as a fallback when the unquoted parse fails.
    """
    return array_size(coalesce(parse_objects(text, quote=False), parse_objects(text)))


def extract_raw_elements(text: Column, quote: bool = True) -> Column:
    """Return each array element as raw JSON, to be read with :func:`restore_number_literals`.

    See :func:`parse_objects` for ``quote``.
    """
    return from_json(
        quote_float_literals(text) if quote else text,
        ArrayType(TEXT),
        _STRICT_JSON_OPTIONS,
    )


def restore_number_literals(value: Column) -> Column:
    """Restore the marked numbers in a parsed value to their original literals."""
    restored = regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def quote_float_literals(text: Column) -> Column:
    """Wrap float literals in marked strings so the parser does not convert them to doubles.

    Scanning for them costs about as much as parsing the text, even when there are none.
    """
    quoted = regexp_replace(
        text, rf"\G({_OTHER_TOKENS})({_FLOAT_LITERAL})", f'$1"{_NUMBER_MARKER}$2"'
    )
    return when(text.rlike(rf"[:,\[]\s*+{_FLOAT_LITERAL}"), quoted).otherwise(text)
