"""Parsing raw message text into the typed envelope.

A message is valid when it is a JSON object whose known fields have their
declared kinds.  ``from_json`` in PERMISSIVE mode with a corrupt-record
field gives exactly that test: a wrong kind anywhere (a quoted or
fractional number, an integer that does not fit, an object where a list is
expected, truncated text, a top-level value that is not an object) fills the
corrupt-record field.  Unknown fields are ignored and JSON null reads as null.

The reader stops at the end of the first value and would overlook what
follows it.  So the text is read as the only element of a list: text after the
object, a second message or none at all gives no list of one object.

It also takes an object or a list in a text field as its JSON text.  A text that
begins like one is rare, so only then is the message read again, with the
text fields as variants, which remember their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import CORRUPT_FIELD, DECODE_SCHEMA

# Strict JSON: single-quoted strings and NaN, which Spark's reader accepts by default, are invalid.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _with_variants(kind: T.DataType) -> T.DataType:
    """A type with its text fields as variants."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([f if f.name == CORRUPT_FIELD else T.StructField(f.name, _with_variants(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


_VARIANT_SCHEMA = _with_variants(DECODE_SCHEMA)


def parse_envelope(text: Column) -> Column:
    """Struct ``<messages, _corrupt_record>`` parsed from JSON text."""
    listed = F.concat(F.lit('{"messages":['), text, F.lit("]}"))

    def checked(parsed: Column) -> Column:
        doubtful = _any_text(parsed, lambda value: value.startswith("{") | value.startswith("["))
        nested = doubtful & _once(
            F.from_json(listed, _VARIANT_SCHEMA, _PARSE_OPTIONS),
            lambda again: _any_text(again, lambda value: F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)<")),
        )
        return F.struct(parsed["messages"].alias("messages"), F.when(nested, text).otherwise(parsed[CORRUPT_FIELD]).alias(CORRUPT_FIELD))

    return _once(F.from_json(listed, DECODE_SCHEMA, _PARSE_OPTIONS), checked)


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function looks at it."""
    return F.transform(F.array(value), function)[0]


def _any_text(parsed: Column, test: Callable[[Column], Column]) -> Column:
    """Whether ``test`` holds for any text field of a message."""
    message = F.get(parsed["messages"], F.lit(0))
    x = message["x"]

    def in_leg(leg: Column) -> Column:
        return test(leg["addr"]) | test(leg["script"]) | test(leg["spent"])

    # A missing field gives null, which hides no field that passes.
    flat = test(message["op"]) | test(x["hash"]) | test(x["relayed_by"])
    inputs = F.exists(x["inputs"], lambda leg: test(leg["script"]) | in_leg(leg["prev_out"]))
    return F.coalesce(flat | inputs | F.exists(x["out"], in_leg), F.lit(False))


def is_valid_envelope(parsed: Column) -> Column:
    """True for a parsed struct that came from a valid message."""
    messages = parsed["messages"]
    return parsed[CORRUPT_FIELD].isNull() & (F.size(messages) == 1) & F.get(messages, F.lit(0)).isNotNull()
