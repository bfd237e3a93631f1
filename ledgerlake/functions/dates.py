"""Date and time expressions.

Timestamps are instants shown in the session time zone, which the library
pins to UTC, so calendar days, hours and years are UTC ones.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_col(ts))


def weekday_names() -> list[str]:
    """English weekday names, Monday first."""
    return list(calendar.day_name)


def month_names() -> list[str]:
    """English month names, January first."""
    return list(calendar.month_name)[1:]


def hour_slot(hour: Column) -> Column:
    """Time slot of an hour: 0-5 Midnight, 6-11 Morning, 12-17 Afternoon, 18-23 Evening."""
    return (F.when(hour.between(0, 5), "Midnight").when(hour.between(6, 11), "Morning")
            .when(hour.between(12, 17), "Afternoon").when(hour.between(18, 23), "Evening"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (rounded down)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from numeric parts; NULL when a part is NULL, fractional or impossible."""
    whole = (year == F.floor(year)) & (month == F.floor(month)) & (day == F.floor(day))
    built = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(whole, F.to_date(built))


def parse_short_us_date(text: Column, pivot: int = 70) -> Column:
    """``M/D/YY`` text as a date; two-digit years >= pivot are 19xx, else 20xx.

    NULL when the text does not have that shape or names no real date.
    """
    parts = F.regexp_extract_all(text, F.lit(r"^(\d{1,2})/(\d{1,2})/(\d{2})$"), 0)
    m = F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", 1)
    d = F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", 2)
    y = F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", 3)
    yy = y.try_cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    built = F.try_make_timestamp_ntz(year, m.try_cast("int"), d.try_cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.size(parts) > 0, F.to_date(built))


def parse_month_name_date(text: Column) -> Column:
    """``Mon d, yyyy`` text (English three-letter month) as a date, else NULL."""
    return F.try_to_date(text, "MMM d, yyyy")
