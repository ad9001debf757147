"""Reusable column expressions: text cleaning, rounding and column names."""

from stockpulse.functions.names import clean_column_name, normalize_names
from stockpulse.functions.rounding import round1_half_even, safe_divide
from stockpulse.functions.text import (
    clean_text,
    decimal_text_to_double,
    leading_mdy_date,
    strip_text,
)

__all__ = [
    "clean_column_name",
    "clean_text",
    "decimal_text_to_double",
    "leading_mdy_date",
    "normalize_names",
    "round1_half_even",
    "safe_divide",
    "strip_text",
]
