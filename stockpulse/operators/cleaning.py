"""Cleaning of the raw order-line feed into typed "clean lines".

Cleaning is one narrow projection: no shuffle, no row is dropped or added, and
Catalyst prunes the expressions of columns a later query does not read, so a
query that needs three columns only reads and cleans those three.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schema
from stockpulse.functions.text import (
    decimal_text_to_double,
    nan_to_null,
    parse_decimal,
    parse_leading_mdy,
    strip_text,
)


def clean_lines(
    df: DataFrame,
    *,
    text_columns: Iterable[str] = schema.TEXT_COLUMNS,
    numeric_columns: Iterable[str] = schema.NUMERIC_COLUMNS,
    date_text_column: str = "order_date_dateorders",
    date_column: str = "order_date",
) -> DataFrame:
    """Clean every listed column that is present; other columns pass unchanged.

    - Text: surrounding whitespace (tabs, newlines, no-break spaces) removed,
      the exact text ``nan`` becomes NULL; case, accents and inner spaces stay.
    - Numbers: plain decimal text becomes a double, anything else NULL; the row
      stays.
    - ``order_date``: the day of a leading ``M/d/yyyy`` in the date text, added
      right after the text column, which is kept.  A typed ``order_date``
      column that is already present is kept as it is.

    Two stacked projections: the first strips each text column once, the
    second reads values from the stripped text.  Catalyst keeps them apart
    because a stripped value is used more than once, so no column is stripped
    twice and the generated code stays small.
    """
    text_columns = set(text_columns)
    numeric_columns = set(numeric_columns)
    has_date = date_column in df.columns
    kinds = {f.name: f.dataType for f in df.schema.fields}
    cleaned_names = [c for c in df.columns if c in text_columns or c in numeric_columns]
    stripped = df.select(
        *[
            strip_text(c).alias(c) if c in cleaned_names and isinstance(kinds[c], T.StringType) else F.col(c)
            for c in df.columns
        ]
    )
    out: list[Column] = []
    for name in df.columns:
        is_text = isinstance(kinds[name], T.StringType)
        if name in numeric_columns:
            if is_text:
                out.append(parse_decimal(name).alias(name))
            elif isinstance(kinds[name], T.NumericType):
                out.append(F.col(name).cast("double").alias(name))
            else:
                out.append(decimal_text_to_double(F.col(name).cast("string")).alias(name))
        elif name in text_columns and is_text:
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
        if name == date_text_column and not has_date:
            out.append(parse_leading_mdy(name).alias(date_column))
    return stripped.select(*out)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """The clean fact table: the raw feed cleaned, in fact-table column order."""
    cleaned = clean_lines(raw)
    present = [c for c in schema.FACT_COLUMNS if c in cleaned.columns]
    extra = [c for c in cleaned.columns if c not in schema.FACT_COLUMNS]
    return cleaned.select(*present, *extra)


def clean_order_export(raw: DataFrame) -> DataFrame:
    """The later delivery cleaned with the same rules, in its own column order."""
    cleaned = clean_lines(raw)
    present = [c for c in schema.EXPORT_COLUMNS if c in cleaned.columns]
    extra = [c for c in cleaned.columns if c not in schema.EXPORT_COLUMNS]
    return cleaned.select(*present, *extra)
