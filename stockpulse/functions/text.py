"""Column expressions that turn raw feed text into typed values.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as surrounding whitespace: the characters for which
# Python's str.isspace() is true (ASCII whitespace, the information separators
# 0x1C-0x1F, NEL, no-break space and the Unicode space separators).  Written
# with \x{...} escapes so that Java regexes and RE2 read the class the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The same characters as a plain set, for ``btrim``: the characters for which
# Python's str.isspace() is true.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits, optional fractional part.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A leading month/day/year date with one- or two-digit month and day and a
# four-digit year that is not followed by another digit.
LEADING_MDY = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([^0-9]|$)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces.

    Inner spaces stay; NULL stays NULL.  A character-set trim, no regex.
    """
    return F.btrim(_col(col), F.lit(WHITESPACE_CHARS))


def nan_to_null(stripped: Column | str) -> Column:
    """The literal text ``nan`` as NULL; other text unchanged."""
    return F.nullif(_col(stripped), F.lit("nan"))


def clean_text(col: Column | str) -> Column:
    """Strip surrounding whitespace and turn the literal text ``nan`` into NULL."""
    return nan_to_null(strip_text(col))


def parse_decimal(stripped: Column | str) -> Column:
    """Read already stripped text as a double when it is a plain decimal number, else NULL.

    Anything that is not an optional sign, digits and an optional decimal part
    (``bad_value``, ``N/A``, ``NaN``, ``1O``, the empty string) becomes NULL.
    The regex guard keeps Java-isms such as ``1d``, ``0x1p3`` or ``Infinity``
    from being read as numbers.
    """
    c = _col(stripped)
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def decimal_text_to_double(col: Column | str) -> Column:
    """Strip the text, then read it as ``parse_decimal`` does."""
    return parse_decimal(strip_text(col))


def parse_leading_mdy(stripped: Column | str) -> Column:
    """Calendar day of a leading ``M/d/yyyy`` in already stripped text, else NULL.

    ``1/5/2016 7:04`` and ``1/5/2016 7:04:00`` give 2016-01-05; ISO text,
    ``junk``, ``TBD`` and impossible dates such as ``00/00/0000`` give NULL.
    """
    head = F.regexp_extract(_col(stripped), LEADING_MDY, 1)
    return F.try_to_date(head, "M/d/yyyy")


def leading_mdy_date(col: Column | str) -> Column:
    """Strip the text, then read its leading date as ``parse_leading_mdy`` does."""
    return parse_leading_mdy(strip_text(col))
