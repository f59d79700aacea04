"""Parsing of the text columns of the extracts.

All parsers return NULL for text they do not accept instead of failing, so a
few dirty rows never abort a job; validation jobs report those rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  Words such as NaN or Infinity and Java
# type suffixes such as '5d' are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An ISO calendar date written yyyy-mm-dd; there is no year 0.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A day/month/year date with one- or two-digit day and month.
DMY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """Text to double after trimming spaces; NULL unless it is a plain number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_number(text) -> Column:
    """True for non-null text that does not parse as a number."""
    return _col(text).isNotNull() & parse_number(text).isNull()


def _calendar_day(year: Column, month: Column, day: Column) -> Column:
    """The date for integer parts, or NULL when they name no real day.

    Validation is arithmetic (month range, year >= 1, day within the month's
    length), so no date formatter runs per row and nothing raises.
    """
    month_ok = (year >= 1) & (month >= 1) & (month <= 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when((day >= 1) & (day <= month_len),
                                   F.make_date(year, month, day)))


def parse_iso_date(text) -> Column:
    """yyyy-mm-dd text (surrounding spaces allowed) naming a real day, else NULL.

    The pattern settles the form, so one cast can do the rest; every invoice
    row passes here, and building the day from its parts took over twice as long.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def is_bad_iso_date(text) -> Column:
    """True for non-null text that is not a valid ISO day."""
    return _col(text).isNotNull() & parse_iso_date(text).isNull()


def parse_dmy_date(text) -> Column:
    """d/m/yyyy or dd/mm/yyyy text naming a real day, else NULL (no trimming)."""
    t = _col(text)
    parts = F.split(t, "/")
    day, month, year = (parts[i].cast("int") for i in range(3))
    return F.when(t.rlike(DMY_DATE_PATTERN), _calendar_day(year, month, day))
