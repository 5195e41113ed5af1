"""Exact half-up rounding of ratios.

Rates are computed from integer sums so that every engine agrees to the last place:
for non-negative ``num / den`` to ``s`` places the result is
``((2 * num * 10^s + den) div (2 * den)) / 10^s``. A zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals; null when ``den`` is 0 or null."""
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    a = n * (2 * scale) + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b  # exact integer quotient
    return F.when(d > 0, (q / F.lit(scale)).cast("double"))


def round_half_up(value: Column, places: int) -> Column:
    """Half-up rounding of a double on its shortest decimal form (Spark's ``round``)."""
    return F.round(value, places)


def whole_units(n: Column, unit: int) -> Column:
    """How many whole ``unit`` go into a whole number, rounded down, exact for large ones too."""
    return ((n - F.pmod(n, F.lit(unit))) / unit).cast("long")
