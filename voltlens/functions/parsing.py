"""Lenient parsing of raw text into typed values.

Every parser is a built-in Spark expression (no Python UDF), returns NULL instead of
raising on bad input, and therefore behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year with one- or two-digit month and day.
_MDY_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"


# Characters ignored around a number.
_WHITE_SPACE = " \t\n\r\f\v"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: str | Column) -> Column:
    """Text with every comma removed (thousands separators and stray commas alike)."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def _to_double(text: Column) -> Column:
    """Decimal text as a double; 'NaN' is read too.

    The cast ignores white space around the number. Alone it would also read '12d', '0x1p3'
    and 'Infinity', which no meter reports; all of these contain one of the letters d, f and
    x, which decimal numbers lack.
    """
    return F.when(~text.rlike("[dfxDFX]"), text.try_cast("double"))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def parse_number(c: str | Column) -> Column:
    """Text as a double: commas removed, surrounding white space ignored.

    Empty or unparseable text ('N/A', '--', 'n/a') gives NULL.
    """
    return _to_double(strip_commas(c))


def parse_rate(c: str | Column) -> Column:
    """Rate text as a double, surrounding white space ignored; bad text gives NULL."""
    return _to_double(_col(c))


def is_unparseable_number(c: str | Column) -> Column:
    """True when the text is non-empty after comma and white space cleanup yet is no number."""
    return (F.length(_trimmed(strip_commas(c))) > 0) & parse_number(c).isNull()


def parse_mdy_date(c: str | Column) -> Column:
    """'MM/dd/yyyy' or 'M/d/yyyy' text as a date; other shapes and impossible dates give NULL."""
    text = _col(c)
    return F.when(text.rlike(_MDY_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def month_label(date: str | Column) -> Column:
    """'MM/yyyy' label of a date."""
    return F.date_format(_col(date), "MM/yyyy")


def token(c: str | Column, index: int) -> Column:
    """The ``index``-th (from 0) space-separated token of a text, NULL when absent."""
    return F.get(F.split(_col(c), " "), index)


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so that means and comparisons skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def flag(condition: Column) -> Column:
    """1 where the condition holds, otherwise 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
