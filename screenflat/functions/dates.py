"""Date helpers shared by the flat table and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: dt.datetime | dt.date) -> Column:
    """A naive time as a literal.  It goes through text, because a Python
    datetime literal is shifted from this process's zone to the session's."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end`` (dates), signed.

    A month counts once the day of month is reached, so 2000-02-29 to
    2001-02-28 is 11 months.  When ``start`` is after ``end`` the result is
    minus the whole months from ``end`` to ``start``.
    """

    def forward(a: Column, b: Column) -> Column:
        months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
        return months - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)

    return F.when(start <= end, forward(start, end)).otherwise(-forward(end, start))


def age_on(birthdate: Column, as_of: dt.date) -> Column:
    """Age on ``as_of`` as the flat table reports it.

    Whole years when at least one; otherwise the whole months divided by 12,
    rounded to two decimals and then to an integer, halves away from zero
    (5 months gives 0, 6 months gives 1).  NULL birthdate gives NULL.
    """
    months = whole_months_between(birthdate, F.lit(as_of))
    years = (months / 12).cast("int")  # truncates toward zero
    fraction = F.round(F.round(months.cast("decimal(12,0)") / 12, 2), 0)
    return F.when(birthdate.isNull(), F.lit(None).cast("int")).when(
        years > 0, years
    ).otherwise(fraction.cast("int"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from one timestamp to a later one, rounded down."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / 86400).cast("int")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from the day of ``start`` to the day of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))
