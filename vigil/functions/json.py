"""Typing of JSON text with Spark's VARIANT functions, all inside the JVM.

``try_parse_json`` gives NULL for text that is not JSON, and
``schema_of_variant`` names the JSON type of a value: an integer literal is
``BIGINT``, a number with a fraction or exponent is ``DECIMAL``/``DOUBLE``,
JSON null is ``VOID``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# An ISO-8601 UTC time: date, 'T', time with optional seconds and fraction, and 'Z' or a zero offset.
ISO_UTC_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00(:?00)?)\z"


def parse(col: Column | str) -> Column:
    """The VARIANT of a text that is one JSON value, else NULL.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the text must also parse within an array, as its only element, and within
    an object: no trailing text or bracket passes both.
    """
    c = F.col(col) if isinstance(col, str) else col
    array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    single = array.isNotNull() & member.isNotNull() & F.variant_get(array, "$[1]", "variant").isNull()
    return F.when(single, F.try_parse_json(c))


def type_of(variant: Column) -> Column:
    return F.schema_of_variant(variant)


def field(variant: Column, name: str) -> Column:
    return F.variant_get(variant, f"$.{name}", "variant")


def is_object(variant: Column) -> Column:
    return type_of(variant).startswith("OBJECT")


def is_absent(value: Column) -> Column:
    """True when an object field is missing or holds JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_integer(value: Column) -> Column:
    return type_of(value).isin(*INTEGER_TYPES)


def is_number(value: Column) -> Column:
    t = type_of(value)
    return t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return type_of(value) == F.lit("STRING")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def iso_utc_time(text: Column) -> Column:
    """Parse an ISO-8601 UTC time string to a TIMESTAMP, NULL when it is not one."""
    local = F.regexp_replace(text, r"(Z|[+-]00(:?00)?)\z", "")
    local = F.regexp_replace(local, r"(T\d{2}:\d{2})\z", "$1:00")
    return F.when(text.rlike(ISO_UTC_PATTERN), F.concat(local, F.lit("Z")).try_cast("timestamp"))
