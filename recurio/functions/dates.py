"""Column expressions for calendar arithmetic.

Closed forms replace day-by-day series: each rule is one projection, so a
schedule table never grows or shuffles to get its due dates.  Weekdays are
ISO numbers, Monday = 1 ... Sunday = 7 (Spark's ``weekday`` is Monday = 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(d: Column) -> Column:
    """ISO weekday of a date, Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + F.lit(1)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "MM").cast("date")


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def make_valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, or NULL when a part is NULL or the day does not exist.

    Built from the first of the month plus an offset so that no parse or
    ``make_date`` can raise on an impossible day such as 31 February.
    """
    valid_ym = (year.between(1, 9999)) & (month.between(1, 12))
    first = F.make_date(F.when(valid_ym, year), F.when(valid_ym, month), F.lit(1))
    return F.when(day.between(1, 31) & (day <= days_in_month(first)),
                  F.date_add(first, day - F.lit(1)))


def clamp_day(month_of: Column, n: Column) -> Column:
    """Day min(n, month length) of the month holding ``month_of``; NULL if n is NULL or below 1."""
    return F.when(n >= 1, F.date_add(month_start(month_of),
                                     F.least(n, days_in_month(month_of)) - F.lit(1)))


def next_monthly_day(e: Column, n: Column) -> Column:
    """Day n of e's month if that is on or after e, else day n of the next month.

    Both candidates are clamped from the original n, so day 30 after 31 January
    gives the last day of February; December rolls into January.
    """
    same = clamp_day(e, n)
    return F.when(same >= e, same).otherwise(clamp_day(F.add_months(month_start(e), 1), n))


def on_or_after(d: Column, dow: Column) -> Column:
    """Earliest date >= d whose ISO weekday is ``dow`` (0 to 6 days ahead)."""
    return F.date_add(d, F.pmod(dow - F.lit(1) - F.weekday(d), F.lit(7)))


def fortnight_inclusive(d: Column, dow: Column) -> Column:
    """First weekday ``dow`` on or after d, plus 14 days (14 to 20 days ahead)."""
    return F.date_add(on_or_after(d, dow), 14)


def fortnight_strict(d: Column, dow: Column) -> Column:
    """First weekday ``dow`` strictly after d + 14 days (15 to 21 days ahead)."""
    return F.date_add(d, F.lit(15) + F.pmod(dow - F.lit(2) - F.weekday(d), F.lit(7)))


def ddmmyyyy(d: Column) -> Column:
    """A date rendered dd-MM-yyyy; NULL stays NULL."""
    return F.date_format(d, "dd-MM-yyyy")
