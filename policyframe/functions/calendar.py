"""Calendar expressions: year and month parts, month starts, ages and bands.

All are built-in Spark expressions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Insured age bands, lowest first: (label, lowest age, highest age or None).
AGE_BANDS = [
    ("0-19", None, 19),
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60+", 60, None),
]


def as_date(value) -> Column:
    """A date column from a date, an ISO string, a Column, or None for today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def as_timestamp(value) -> Column:
    """A timestamp-without-zone column from a value, or None for now."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a date; NULL stays NULL."""
    return F.year(c)


def calendar_month(c: Column | str) -> Column:
    """Calendar month (1-12) of a date; NULL stays NULL."""
    return F.month(c)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a calendar month; NULL when the year or month is NULL."""
    return F.make_date(F.col(year) if isinstance(year, str) else year,
                       F.col(month) if isinstance(month, str) else month,
                       F.lit(1))


def previous_day(c: Column | str) -> Column:
    """The day before a date; NULL stays NULL."""
    return F.date_sub(F.col(c) if isinstance(c, str) else c, 1)


def calendar_age(birth_date: Column | str, as_of=None) -> Column:
    """Number of calendar-year boundaries between birth and ``as_of``.

    This is ``year(as_of) - year(birth_date)``, not completed years: someone
    born on 31 December counts a year older the next day.
    """
    birth = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    return F.year(as_date(as_of)) - F.year(birth)


def age_band(age: Column) -> Column:
    """Age band label; ages below 20 (negative ones too) are '0-19', NULL stays NULL."""
    expr = None
    for label, low, high in AGE_BANDS:
        if low is None:
            cond = age <= high
        elif high is None:
            cond = age >= low
        else:
            cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
