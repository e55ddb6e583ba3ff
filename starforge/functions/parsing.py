"""Parsers for scraped prices, price changes, dates and gearbox words.

Each parser returns null when its input cannot be read; pipelines compare
that null with the raw value to tell a missing field from a broken one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._util import as_col
from starforge.functions.text import (
    WHITESPACE_CLASS,
    classify_keywords,
    first_token,
    remove_patterns,
    strip_unicode,
)

# Text that the feeds use for "no value"; it reads as null, never as an error.
MISSING_TEXT = "N/A"

# A signed decimal number with an optional exponent, as Python's float() reads it.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_WS = WHITESPACE_CLASS
# The first token, captured only when it is a number (or integer); otherwise no match.
_FIRST_NUMBER = r"(?U)^" + _WS + r"*(" + _NUMBER + r")(?:" + _WS + r"|$)"
_FIRST_INTEGER = r"(?U)^" + _WS + r"*(" + _INTEGER + r")(?:" + _WS + r"|$)"
_SECOND_NUMBER = r"(?U)^" + _WS + r"*[^\s\x1c-\x1f]+" + _WS + r"+(" + _NUMBER + r")(?:" + _WS + r"|$)"
_WHOLE_NUMBER = r"(?U)^" + _WS + r"*(" + _NUMBER + r")" + _WS + r"*$"
_WHOLE_INTEGER = r"^(" + _INTEGER + r")$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{1,2}$"

# Gearbox keywords of new-price titles, tested in this order; the first hit decides.
GEARBOX_RULES = [
    ("A/T", "Automatic"),
    ("Automatic", "Automatic"),
    ("Automtic", "Automatic"),
    ("AT", "Automatic"),
    ("Manual\u200f", "Manual"),
    ("manual\u200f", "Manual"),
    ("Manual", "Manual"),
    ("M/T", "Manual"),
]
GEARBOX_DEFAULT = "Unknown"

# Gearbox words deleted from new-price model names, as one alternation in this order.
MODEL_NOISE = [
    " A/T",
    " M/T",
    "Automatic",
    "Automtic",
    "MT\u200f",
    "Manual\u200f",
    "manual\u200f",
    "Manual",
    "/",
]


def is_missing(c) -> Column:
    """Null or the feed's missing-value text."""
    col = as_col(c)
    return col.isNull() | (col == F.lit(MISSING_TEXT))


def _extract(c: Column, pattern: str) -> Column:
    """The pattern's first group, or '' (which casts to null) when it does not match."""
    return F.regexp_extract(c, pattern, 1)


def _no_commas(c: Column) -> Column:
    return F.replace(c, F.lit(","), F.lit(""))


def parse_amount(c, dtype: str = "decimal(18,2)") -> Column:
    """Drop thousands commas and read the first whitespace token as a signed number.

    The unit after the number is ignored: ``'178,000 CUR'`` gives 178000.
    Null, ``'N/A'`` and unreadable text all give null.
    """
    col = as_col(c)
    return F.when(~is_missing(col), _extract(_no_commas(col), _FIRST_NUMBER).try_cast(dtype))


def parse_int_token(text: Column) -> Column:
    """Read a whole token as an integer (sign allowed, no fraction)."""
    return _extract(text, _WHOLE_INTEGER).try_cast("int")


def parse_first_int(c) -> Column:
    """Drop commas and read the first whitespace token as an integer (``'28,500 km'`` -> 28500)."""
    return _extract(_no_commas(as_col(c)), _FIRST_INTEGER).try_cast("int")


def parse_number(c, dtype: str = "double") -> Column:
    """Read text with optional edge whitespace as a number."""
    return _extract(as_col(c), _WHOLE_NUMBER).try_cast(dtype)


def price_change_direction(c) -> Column:
    """First token of a price change, verbatim (``'down'``)."""
    col = as_col(c)
    return F.when(~is_missing(col), first_token(col))


def price_change_amount(c, dtype: str = "decimal(10,2)") -> Column:
    """Size of a price change: the second token without commas or sign (``'-3,000'`` -> 3000)."""
    col = as_col(c)
    return F.when(~is_missing(col), F.abs(_extract(_no_commas(col), _SECOND_NUMBER).try_cast(dtype)))


def parse_dmy_date(c) -> Column:
    """Parse ``d/M/yyyy`` with one- or two-digit day and month; anything else is null."""
    col = as_col(c)
    return F.when(col.rlike(_DAY_MONTH_YEAR), F.try_to_date(col, "d/M/yyyy"))


def parse_year_month(c) -> Column:
    """Parse ``yyyy-M`` or ``yyyy-MM`` as the first day of that month; anything else is null."""
    col = as_col(c)
    return F.when(col.rlike(_YEAR_MONTH), F.try_to_date(F.concat(col, F.lit("-1")), "yyyy-M-d"))


def format_iso_date(c) -> Column:
    return F.date_format(as_col(c), "yyyy-MM-dd")


def day_name_padded(c) -> Column:
    """English weekday name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(as_col(c), "EEEE"), 9, " ")


def month_name_padded(c) -> Column:
    """English month name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(as_col(c), "MMMM"), 9, " ")


def classify_gearbox(c) -> Column:
    """Automatic, Manual or Unknown by ordered, case-sensitive keyword tests on a raw title."""
    return classify_keywords(c, GEARBOX_RULES, GEARBOX_DEFAULT)


def clean_model_name(c) -> Column:
    """Delete gearbox words and slashes from a model name, then strip its edges."""
    return strip_unicode(remove_patterns(c, MODEL_NOISE))
