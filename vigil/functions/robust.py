"""Robust statistics over small arrays (median, median absolute deviation).

Intermediate values are bound once with ``let``: a one-element ``transform``
evaluates an expression a single time and passes it to a lambda. Without it,
the optimiser inlines the median into the MAD's per-element lambda and sorts
the history again for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale that makes the MAD a consistent estimator of the standard deviation
# for normal data (Leys et al. 2013).
MAD_SCALE = 1.4826


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and return ``body(value)``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sorted_median(s: Column) -> Column:
    n = F.size(s)
    odd = F.element_at(s, ((n + 1) / 2).cast("int")).cast("double")
    lo = F.element_at(s, F.greatest((n / 2).cast("int"), F.lit(1))).cast("double")
    hi = F.element_at(s, (n / 2).cast("int") + 1).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise((lo + hi) / 2.0)


def array_median(arr: Column) -> Column:
    """Median of a numeric array; the mean of the two middle values for even sizes."""
    return let(F.array_sort(arr), _sorted_median)


def array_mad(arr: Column, center: Column) -> Column:
    """Median absolute deviation of ``arr`` around ``center``."""
    return let(center, lambda c: array_median(F.transform(arr, lambda x: F.abs(x.cast("double") - c))))


def median_and_mad(arr: Column) -> Column:
    """A struct ``(m, mad)``: the median of ``arr`` and its median absolute deviation."""
    return let(array_median(arr), lambda m: F.struct(
        m.alias("m"),
        array_median(F.transform(arr, lambda x: F.abs(x.cast("double") - m))).alias("mad"),
    ))
