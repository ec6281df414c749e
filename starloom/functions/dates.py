"""Strict date parsing. Invalid input returns null instead of raising, with or without ANSI mode."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column

ISO_FORMAT = "yyyy-MM-dd"


def normalize_iso_date(text: ColumnOrName, date_format: str) -> Column:
    """Reformat a date string from a Spark datetime pattern to ``yyyy-MM-dd``. Unparseable text is unchanged."""
    return F.coalesce(F.try_to_date(text, date_format).cast("string"), text)


def is_iso_date_format(text: ColumnOrName) -> Column:
    """Check whether untrimmed text exactly matches the ``yyyy-MM-dd`` digit pattern."""
    return column(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date in the years 0001 to 9999."""
    text = column(text)
    return F.when(
        is_iso_date_format(text) & ~text.startswith("0000"), text.try_cast("date")
    )


def is_compact_date_format(number: ColumnOrName) -> Column:
    """Check whether an integer has exactly eight digits."""
    return column(number).between(10_000_000, 99_999_999)


def compact_date(number: ColumnOrName) -> Column:
    """Parse a YYYYMMDD integer as a date.

    This runs three times for every sales line, so it uses arithmetic instead of string formatting and parsing.
    """
    number = column(number)
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    month_start = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    is_valid_day = (day >= 1) & (
        (day <= 28) | (day <= F.dayofmonth(F.last_day(month_start)))
    )
    is_valid_date = is_compact_date_format(number) & month.between(1, 12) & is_valid_day
    return F.when(is_valid_date, F.date_add(month_start, day - 1))


def null_if_after(date_col: ColumnOrName, max_date: date) -> Column:
    """Replace dates after ``max_date`` with null."""
    date_col = column(date_col)
    return F.when(date_col <= date_literal(max_date), date_col)


def date_literal(value: date) -> Column:
    """Build a date literal with no time zone conversion."""
    return F.expr(f"DATE '{value.isoformat()}'")


def age_in_years(birth_date: ColumnOrName, on: ColumnOrName) -> Column:
    """Compute age in completed years as of the date ``on``."""
    before_birthday = F.month(on) * 100 + F.dayofmonth(on) < F.month(
        birth_date
    ) * 100 + F.dayofmonth(birth_date)
    return F.year(on) - F.year(birth_date) - before_birthday.cast("int")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, for time-zone-independent arithmetic with ``unix_micros``."""
    return duration // timedelta(microseconds=1)
