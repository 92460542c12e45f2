"""Exact numeric helpers built from Spark SQL expressions.

Ratios are rounded half up from the exact quotient of two whole numbers, using
integer arithmetic on ``decimal(38,0)``: ``(2 * n * 10^p + d) div (2 * d)``.
Rounding a binary double instead would send 0.285 one way and 0.28499... the
other.  Everything here stays JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _integral_div(a: Column, b: Column) -> Column:
    """Exact integral division of non-negative whole decimals."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals.

    Both inputs are whole numbers.  A null input or a zero denominator gives null.
    """
    scale = 10 ** places
    n, d = _dec(num), _dec(F.nullif(den, F.lit(0)))
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    q = _integral_div(_dec(an * F.lit(2 * scale) + ad), _dec(ad * F.lit(2)))
    return (sign * q.cast("double")) / F.lit(float(scale))


def whole_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to a whole number, as bigint."""
    return ratio_half_up(num, den, 0).cast("bigint")


def to_whole(text: Column) -> Column:
    """Text to bigint when it is a whole number, else null (never raises)."""
    return text.try_cast("bigint")


def human_size(value: Column) -> Column:
    """Readable size: the largest of T, G, M, K (powers of 1024) not above the
    value, with the quotient rounded half to even to a whole number; below
    1024 the number and ``b``.  262144 gives ``256K``."""
    v = value.cast("double")
    units = [("T", 1024.0 ** 4), ("G", 1024.0 ** 3), ("M", 1024.0 ** 2), ("K", 1024.0)]
    expr = None
    for letter, size in units:
        rendered = F.concat(F.bround(v / F.lit(size), 0).cast("bigint").cast("string"), F.lit(letter))
        expr = F.when(v >= F.lit(size), rendered) if expr is None else expr.when(v >= F.lit(size), rendered)
    return expr.otherwise(F.concat(F.bround(v, 0).cast("bigint").cast("string"), F.lit("b")))
