"""Laying a table out so that lookups by any of several columns skip most of its files.

Sorting by one column after another serves lookups by the first ones only.
Here each column's values are dealt into ranges of about equal row counts, and
the bits of the range numbers are interleaved: the first bit of each column,
then the second of each, and so on.  Rows close on this space-filling curve
are close in every column, so each file holds a small part of every column's
values, and Parquet's minima and maxima let a scan skip the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType


def order_number(df: DataFrame, name: str) -> Column:
    """A number that never falls as the values of a column rise; texts count by their first six bytes."""
    column, kind = df[name], df.schema[name].dataType
    if isinstance(kind, StringType):
        return F.conv(F.rpad(F.hex(column), 12, "0"), 16, 10).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, TimestampType | TimestampNTZType):
        return F.unix_micros(column.cast("timestamp")).cast("double")
    return column.cast("double")


def curve_bits(files: int, columns: int) -> int:
    """Bits of each column for a curve with a few cells per file."""
    return max(1, math.ceil((math.log2(max(files, 1)) + 2) / columns))


def with_curve(df: DataFrame, columns: Sequence[str], files: int, name: str = "_cell") -> DataFrame:
    """Add each row's place on the curve over ``columns``, fine enough for so many ``files``.

    The limits of the ranges come from one aggregation over all rows, whose
    memory does not depend on their number.  A value that fills several ranges
    lies in the middle one.  NULL comes before all values.
    """
    bits = curve_bits(files, len(columns))
    numbers = [order_number(df, c) for c in columns]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = df.agg(*[F.percentile_approx(n, shares).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    ranges = []
    for number, found in zip(numbers, limits, strict=True):
        halves = [(number > limit).cast("long") + (number >= limit).cast("long") for limit in found or []]
        ranges.append(F.coalesce(F.shiftright(sum(halves, F.lit(0).cast("long")), 1), F.lit(0).cast("long")))
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for i in range(len(columns)):
            place = place * 2 + F.shiftright(F.col(f"_range{i}"), bit).bitwiseAND(F.lit(1).cast("long"))
    return df.select("*", *[r.alias(f"_range{i}") for i, r in enumerate(ranges)]).select(*df.columns, place.alias(name))
