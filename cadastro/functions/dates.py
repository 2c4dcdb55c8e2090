"""Mixed-format, day-first birth dates as native column expressions.

Accepted shape, ignoring outer whitespace: two-digit day, an optional ``-``
or ``/``, a two-digit month or a run of ASCII letters, an optional ``-`` or
``/``, then a four- or two-digit year (two digits mean 19yy).  Letter months
are read from their first three letters, upper-cased, in Portuguese.  The
day must be 1 to 30 (the 31st is rejected, as the original load did), the
month 1 to 12 and the year below ``as_of_year``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]

# Three tokens: day, month, year.  What kind of month and year they are is
# decided afterwards.  The second alternative matches anything else and leaves
# all tokens empty, so one replacement both tests and splits the value.
_DATE_TOKENS = r"^\s*+(\d{2})[-/]?(\d{2}|[A-Za-z]+)[-/]?(\d{4}|\d{2})\s*\z|^[\s\S]*+\z"


def default_as_of_year() -> int:
    """The current calendar year, the default upper bound (exclusive)."""
    return datetime.date.today().year


def date_tokens(raw: Column) -> Column:
    """``[day, month, year]`` of a raw date as texts, all ``''`` when it does
    not have the accepted shape; NULL for NULL."""
    return F.split(F.regexp_replace(raw, _DATE_TOKENS, "$1 $2 $3"), " ")


def _number(token: Column) -> Column:
    # A cast of '' would raise and catch an error for every such row.
    return F.nullif(token, F.lit("")).try_cast("int")


def _month_number(token: Column) -> Column:
    """1 to 12 for a month's name, the number itself for digits, else NULL."""
    name = F.upper(F.substring(token, 1, 3))
    # Each name takes four characters of the list, and letters match only a whole name there.
    position = F.instr(F.lit(" ".join(MONTH_ABBREVIATIONS)), name)
    named = F.when((F.length(name) == 3) & (position > 0), F.shiftright(position + 3, 2))
    # Digits sort before the colon, letters after it.
    return F.when(token < ":", _number(token)).otherwise(named)


def numbers_from_tokens(tokens: Column) -> tuple[Column, Column, Column]:
    """Day, month and year as numbers from :func:`date_tokens`; the day is NULL without the accepted shape."""
    century = F.when(F.length(F.get(tokens, 2)) == 2, 1900).otherwise(0)
    return _number(F.get(tokens, 0)), _month_number(F.get(tokens, 1)), _number(F.get(tokens, 2)) + century


def _in_range(day: Column, month: Column, year: Column, as_of_year: int | None, allow_day_31: bool) -> Column:
    before = default_as_of_year() if as_of_year is None else as_of_year
    return day.between(1, 31 if allow_day_31 else 30) & month.between(1, 12) & (year < before)


def parts_from_tokens(tokens: Column, as_of_year: int | None = None, allow_day_31: bool = False) -> Column:
    """``[day, month, year]`` as numbers from :func:`date_tokens`."""
    day, month, year = numbers_from_tokens(tokens)
    valid = _in_range(day, month, year, as_of_year, allow_day_31)
    nothing = F.array().cast("array<int>")
    return F.when(day.isNotNull(), F.when(valid, F.array(day, month, year)).otherwise(nothing))


def birth_date_parts(raw: Column, as_of_year: int | None = None, allow_day_31: bool = False) -> Column:
    """``[day, month, year]`` of a raw birth date.

    NULL when the value does not have the accepted shape (or is NULL);
    ``[]`` when it has the shape but a part is out of range.
    """
    split_once = F.transform(F.array(date_tokens(raw)), lambda t: parts_from_tokens(t, as_of_year, allow_day_31))
    return F.get(split_once, 0)


def _calendar_date(day: Column, month: Column, year: Column, allowed: Column) -> Column:
    """The date where it is ``allowed`` and real, else NULL.

    The day is checked against the month's length in the proleptic Gregorian
    calendar, so ``make_date`` only ever sees real dates."""
    leap = ((year % 4) == 0) & (((year % 100) != 0) | ((year % 400) == 0))
    month_length = (
        F.when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(leap, 29).otherwise(28))
        .otherwise(31)
    )
    real = allowed & (year >= 100) & (day >= 1) & (day <= month_length) & month.between(1, 12)
    return F.when(real, F.make_date(year, month, day))


def date_from_parts(parts: Column) -> Column:
    """Calendar date of ``[day, month, year]``; NULL for NULL or empty parts,
    impossible days such as 29 February 1963, and years below 100."""
    return _calendar_date(F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.size(parts) == 3)


def date_from_numbers(
    day: Column, month: Column, year: Column, as_of_year: int | None = None, allow_day_31: bool = False
) -> Column:
    """Birth date of :func:`numbers_from_tokens`; NULL where a number is out of range or the day does not exist."""
    return _calendar_date(day, month, year, _in_range(day, month, year, as_of_year, allow_day_31))


def birth_date(raw: Column, as_of_year: int | None = None, allow_day_31: bool = False) -> Column:
    """Normalized birth date of a raw value; never fails."""
    parts = birth_date_parts(raw, as_of_year, allow_day_31)
    return F.get(F.transform(F.array(parts), date_from_parts), 0)
