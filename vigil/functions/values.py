"""Column expressions about single values: missingness, formats and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A syntactically valid e-mail address: local part, '@', dot-separated domain
# labels and a top-level domain of at least two letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$"


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column | str, dtype: DataType | None = None) -> Column:
    """True when a value is missing: NULL, or NaN for floating-point columns.

    An empty string is a value, not a missing one.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def whole_string_pattern(pattern: str) -> str:
    """Anchor a pattern to the whole string.

    Java's ``$`` also matches before a final line break, so ``^...$`` would accept
    ``"a@b.com\\n"``. ``\\A`` and ``\\z`` anchor to the true start and end.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return r"\A(?:" + body + r")\z"


def matches_whole(col: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; NULL for NULL input."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(whole_string_pattern(pattern))


def normalize_text(col: Column | str) -> Column:
    """Lower-case with full Unicode case mapping and strip white space at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"(?U)\A\s+|\s+\z", "")
