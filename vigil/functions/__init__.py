"""Column expressions used by the checks and jobs; all run inside the JVM."""

from vigil.functions.geo import EARTH_RADIUS_M, haversine_m, valid_position
from vigil.functions.text import drop_lines, strip_trailing_newlines, utf8_length, utf8_prefix
from vigil.functions.times import micros, ntz_as_utc, utc_date, utc_literal
from vigil.functions.values import (
    EMAIL_PATTERN,
    is_missing,
    matches_whole,
    normalize_text,
)

__all__ = [
    "EARTH_RADIUS_M",
    "EMAIL_PATTERN",
    "drop_lines",
    "haversine_m",
    "is_missing",
    "matches_whole",
    "micros",
    "normalize_text",
    "ntz_as_utc",
    "strip_trailing_newlines",
    "utc_date",
    "utc_literal",
    "utf8_length",
    "utf8_prefix",
    "valid_position",
]
