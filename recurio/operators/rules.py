"""Due-date rules: one operator per kind of recurrence.

Pure date rules (monthly, fortnightly, daily) are projections.  Business-day
rules join a :class:`~recurio.operators.calendar.BusinessCalendar` lookup on an
equality key, which plans as a broadcast hash join when the calendar passed its
size check.  Operators that merge identical schedules (``keys`` + date) do so
with ``distinct`` *after* the lookup, so unmatched rows are dropped before the
one shuffle and identical rows are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.operators.calendar import BusinessCalendar


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- monthly "day N of every month" ----------------------------------------------

def monthly_day_in_month(df: DataFrame, date: str = "effective_date", day: str = "day_num") -> DataFrame:
    """``derived_date``: day N of the date's own month, cut to its length; ``needs_next_month`` if before the date."""
    derived = dx.clamp_day(F.col(date), F.col(day))
    return (df.withColumn("derived_date", derived)
            .withColumn("needs_next_month", F.col("derived_date") < F.col(date)))


def next_monthly_day(df: DataFrame, date: str = "effective_date", day: str = "day_num",
                     out: str = "derived_date") -> DataFrame:
    """``derived_date``: next day N on or after the date, clamped per month, rolling months and years."""
    return df.withColumn(out, dx.next_monthly_day(F.col(date), F.col(day)))


# -- fortnightly -------------------------------------------------------------------

def biweekly_first_occurrence(df: DataFrame, date: str = "effective_date", dow: str = "target_dow",
                              keys: Sequence[str] = ("recurrence_text",)) -> DataFrame:
    """First weekday ``dow`` on or after the date, one row per distinct keys + date."""
    return (df.where(F.col(date).isNotNull() & F.col(dow).isNotNull())
            .select(*keys, date, dx.on_or_after(F.col(date), F.col(dow)).alias("derived_date"))
            .distinct())


def biweekly_date_series(df: DataFrame, date: str = "effective_date", dow: str = "target_dow",
                         horizon_days: int = 365, keys: Sequence[str] = ("rule_id",)) -> DataFrame:
    """One row per fortnightly date on weekday ``dow`` within [date, date + horizon_days]."""
    first = dx.on_or_after(F.col(date), F.col(dow))
    last = F.date_add(F.col(date), horizon_days)
    series = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 14 DAYS")))
    return df.select(*keys, F.explode(series).alias("occurrence_date"))


def biweekly_next_inclusive(df: DataFrame, date: str = "start_date", dow: str = "target_dow",
                            out: str = "next_occurrence_date") -> DataFrame:
    """First weekday ``dow`` on or after the date, plus 14 days (14 to 20 days ahead)."""
    return df.withColumn(out, dx.fortnight_inclusive(F.col(date), F.col(dow)))


def biweekly_next_strict(df: DataFrame, date: str = "start_date", dow: str = "target_dow",
                         out: str = "next_occurrence_date") -> DataFrame:
    """First weekday ``dow`` strictly after date + 14 days (15 to 21 days ahead)."""
    return df.withColumn(out, dx.fortnight_strict(F.col(date), F.col(dow)))


# -- daily ---------------------------------------------------------------------------

def daily_first_occurrence(df: DataFrame, date: str = "effective_date") -> DataFrame:
    """``derived_date`` is the date itself, weekends included."""
    return df.withColumn("derived_date", F.col(date))


def roll_to_business_day(df: DataFrame, cal: BusinessCalendar, date: str = "start_date") -> DataFrame:
    """Forward as-of join: the earliest business day on or after the date.

    Dates before the calendar map to its first day; rows with a NULL date or
    past the last business day are dropped; duplicate rows stay.
    """
    key = F.when(F.col(date) < cal.lo_lit, cal.lo_lit).otherwise(F.col(date))
    look = cal.small(cal.day_lookup().select(F.col("day").alias("_roll_day"),
                                             F.col("next_business_date").alias("derived_date")))
    return (df.where(F.col(date).isNotNull())
            .join(look, key == F.col("_roll_day"), "inner")
            .where(F.col("derived_date").isNotNull())
            .drop("_roll_day"))


def first_business_day_on_or_after(df: DataFrame, cal: BusinessCalendar, date: str = "effective_date",
                                   keys: Sequence[str] = ("recurrence_text",)) -> DataFrame:
    """The every-business-day rule: the rolled date, one row per distinct keys + date."""
    rolled = roll_to_business_day(df.select(*keys, date), cal, date)
    return rolled.select(*keys, date, "derived_date").distinct()


# -- business days of a month ------------------------------------------------------

def _month_bound(df: DataFrame, cal: BusinessCalendar, date: str, keys: Sequence[str],
                 bound: str) -> DataFrame:
    months = cal.small(cal.month_index().select(F.col("month_start").alias("_month"),
                                                F.col(bound).alias("derived_date")))
    return (df.where(F.col(date).isNotNull())
            .join(months, dx.month_start(F.col(date)) == F.col("_month"), "inner")
            .select(*keys, date, "derived_date")
            .distinct())


def first_business_day_of_month(df: DataFrame, cal: BusinessCalendar, date: str = "effective_date",
                                keys: Sequence[str] = ("recurrence_text",)) -> DataFrame:
    """Earliest business day of the date's month (may precede the date); months without one drop out."""
    return _month_bound(df, cal, date, keys, "first_business_date")


def last_business_day_of_month(df: DataFrame, cal: BusinessCalendar, date: str = "effective_date",
                               keys: Sequence[str] = ("recurrence_text",)) -> DataFrame:
    """Latest business day of the date's month (may precede the date); months without one drop out."""
    return _month_bound(df, cal, date, keys, "last_business_date")


def next_first_business_day(df: DataFrame, cal: BusinessCalendar, date: str = "effective_date",
                            out: str = "final_derived_date") -> DataFrame:
    """This month's first business day if the date is on or before it, else next month's.

    A month with no business day falls through to the next; nothing looks
    more than one month ahead.  Keeps every input row, duplicates included.
    """
    months = cal.month_index().select("month_start", "first_business_date")
    this = cal.small(months.select(F.col("month_start").alias("_this"),
                                   F.col("first_business_date").alias("_this_first")))
    nxt = cal.small(months.select(F.col("month_start").alias("_next"),
                                  F.col("first_business_date").alias("_next_first")))
    m = dx.month_start(F.col(date))
    joined = (df.join(this, m == F.col("_this"), "left")
              .join(nxt, F.add_months(m, 1) == F.col("_next"), "left"))
    derived = (F.when(F.col("_this_first").isNotNull() & (F.col(date) <= F.col("_this_first")),
                      F.col("_this_first"))
               .otherwise(F.col("_next_first")))
    return joined.withColumn(out, derived).drop("_this", "_this_first", "_next", "_next_first")
