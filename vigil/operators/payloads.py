"""Validation of landed JSON payloads.

Each payload is parsed once with ``try_parse_json`` and classed in a fixed
order: the first failing rule names the class. Parsing and typing run in the
JVM with whole-stage code generation; no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J

OK = "ok"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
HTTP_ERROR = "http_error"
CLASSES = [OK, MALFORMED, MISSING_FIELD, WRONG_TYPE, HTTP_ERROR]

# Field kinds a payload schema may declare.
INTEGER, NUMBER, STRING, ISO_TIME = "integer", "number", "string", "iso_time"

# The orders API: each response must be an object with these fields.
ORDER_FIELDS: dict[str, str] = {
    "order_id": INTEGER,
    "item_id": INTEGER,
    "quantity": INTEGER,
    "unit_price": NUMBER,
    "currency": STRING,
    "placed_at": ISO_TIME,
}

_SQL_TYPES = {INTEGER: "bigint", NUMBER: "double", STRING: "string", ISO_TIME: "timestamp"}


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(is the value of this kind, the value as a Spark column)."""
    if kind == INTEGER:
        return J.is_integer(value), J.as_long(value)
    if kind == NUMBER:
        return J.is_number(value), J.as_double(value)
    if kind == STRING:
        return J.is_string(value), J.as_string(value)
    if kind == ISO_TIME:
        parsed = J.iso_utc_time(J.as_string(value))
        return J.is_string(value) & parsed.isNotNull(), parsed
    raise ValueError(f"unknown field kind {kind}")


def classify_json(df: DataFrame, column: str, fields: Mapping[str, str],
                  status_ok: Column | None = None, class_col: str = "class") -> DataFrame:
    """Add ``class_col`` and one typed column per field (NULL unless the class is ok).

    Order of rules: ``http_error`` when ``status_ok`` is false; ``malformed``
    for NULL, empty, invalid JSON or a non-object; ``missing_field`` when a
    field is absent or JSON null; ``wrong_type`` when a field has another
    type; else ``ok``. Other fields are ignored.
    """
    v = J.parse(F.col(column))
    d = df.withColumn("_v", v)
    vcol = F.col("_v")
    absent = F.lit(False)
    wrong = F.lit(False)
    values = {}
    for name, kind in fields.items():
        fv = J.field(vcol, name)
        absent = absent | J.is_absent(fv)
        ok, typed = _typed(fv, kind)
        wrong = wrong | ~F.coalesce(ok, F.lit(False))
        values[name] = typed
    malformed = vcol.isNull() | ~F.coalesce(J.is_object(vcol), F.lit(False))
    cls = F.when(malformed, F.lit(MALFORMED)).when(absent, F.lit(MISSING_FIELD)).when(
        wrong, F.lit(WRONG_TYPE)
    ).otherwise(F.lit(OK))
    if status_ok is not None:
        cls = F.when(~F.coalesce(status_ok, F.lit(False)), F.lit(HTTP_ERROR)).otherwise(cls)
    d = d.withColumn(class_col, cls)
    for name, kind in fields.items():
        d = d.withColumn(
            name,
            F.when(F.col(class_col) == OK, values[name]).otherwise(
                F.lit(None).cast(_SQL_TYPES[kind])
            ),
        )
    return d.drop("_v")


def classify_orders(payloads: DataFrame) -> DataFrame:
    """Class and parsed fields of every orders API response (status 200 required)."""
    return classify_json(payloads, "body", ORDER_FIELDS, status_ok=F.col("status_code") == 200)
