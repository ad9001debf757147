"""Rounding and safe arithmetic used by the planning formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round1_half_even(col: Column) -> Column:
    """Round to one decimal, half to even, the way NumPy does it.

    The value is scaled by ten first and then rounded to the nearest even
    integer, so 0.25 gives 0.2 and 0.35 gives 0.4 (the scaled values 2.5 and
    3.5 are exact in binary).  ``bround`` would round the binary value of the
    unscaled number instead and differ on such ties.
    """
    return F.rint(col * F.lit(10.0)) / F.lit(10.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL on a zero denominator, also with ANSI mode on."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
