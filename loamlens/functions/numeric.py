"""Rounding and exact-mean helpers.

Soil readings are decimals with two places. Means are computed from exact
integer sums of hundredths, so no intermediate rounding leaks into a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(c: Column | str) -> Column:
    """A decimal reading with at most two places as an exact count of hundredths."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * F.lit(100)).cast("bigint")


def mean_2dp(sum_hundredths: Column | str, count: Column | str) -> Column:
    """Exact mean of values given as a sum of hundredths, rounded half away from zero
    to two decimals, as decimal(12,2). NULL when count is 0 or NULL.

    The quotient decimal(20,0) / decimal(18,0) keeps 18 fractional digits, so a
    true half is exact and any other value is at least 1/count away from it:
    rounding that quotient to a whole number of hundredths is exact.
    """
    s = F.col(sum_hundredths) if isinstance(sum_hundredths, str) else sum_hundredths
    n = F.col(count) if isinstance(count, str) else count
    q = F.try_divide(s.cast("decimal(20,0)"), F.nullif(n, F.lit(0)).cast("decimal(18,0)"))
    return (F.round(q, 0).cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")


def mean_double(sum_hundredths: Column | str, count: Column | str) -> Column:
    """Unrounded mean as a double: one division of exact integers. NULL when count is 0."""
    s = F.col(sum_hundredths) if isinstance(sum_hundredths, str) else sum_hundredths
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(s.cast("double"), (F.nullif(n, F.lit(0)) * F.lit(100)).cast("double"))


def round_half_up(x: Column, places: int) -> Column:
    """Half-up rounding of a double after scaling, as Java's Math.round does:
    floor(x * 10^places + 0.5) / 10^places."""
    scale = float(10**places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def exact_avg(c: Column | str) -> Column:
    """Mean of exact decimals as one double division of their exact sum by their
    count (an aggregate). Independent of summation order; NULL when no values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
