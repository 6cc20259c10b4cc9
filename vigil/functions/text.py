"""Text excerpts measured in UTF-8 bytes, computed inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_lines(col: Column | str, n_lines: int) -> Column:
    """Drop the first ``n_lines`` lines (split on ``\\n``); fewer lines leave ''.

    Uses ``substring_index`` on the count of line breaks instead of building an
    array of lines, so a long document is scanned, not copied line by line.
    NULL input gives ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    if n_lines <= 0:
        return F.coalesce(c, F.lit(""))
    n_breaks = F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))
    keep = n_breaks - F.lit(n_lines - 1)
    return F.when(c.isNull() | (n_breaks < n_lines), F.lit("")).otherwise(
        F.call_function("substring_index", c, F.lit("\n"), -keep)
    )


def utf8_length(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def utf8_prefix(col: Column | str, max_bytes: int) -> Column:
    """Longest prefix of at most ``max_bytes`` UTF-8 bytes that ends on a character boundary.

    The byte string is cut at ``max_bytes``; a cut through a multi-byte character
    leaves up to three dangling bytes, so the cut is retried up to three bytes
    shorter and the first valid one kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = F.encode(c, "UTF-8")
    attempts = [
        F.try_validate_utf8(F.substring(raw, 1, max(max_bytes - k, 0)).cast("string"))
        for k in range(4)
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*attempts))


def strip_trailing_newlines(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\n+\z", "")
