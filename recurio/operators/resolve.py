"""Resolve every schedule rule to its pattern type, effective date and first due date.

One pass over the rules: the text is classified and parsed in a projection,
one left join against the calendar's day lookup supplies every business-day
value the rules need (next business day, first and last business day of the
month), and a single ``CASE`` picks the rule for each pattern type.  Every
input row comes out once, unresolved ones with a NULL date, and the schedule
side is never shuffled when the lookup is broadcast.

Rules by text pattern type, with E the effective date:

* ``daily``: E itself, weekends included;
* ``daily_business``: earliest business day >= E;
* ``biweekly``: earliest date >= E on the named weekday;
* ``first_business`` / ``last_business``: earliest / latest business day of
  E's month, even when that is before E;
* ``monthly_fixed``: next day N on or after E (N from 'day N of every');
* ``monthly_first``: the same with N = 1;
* ``unknown``: NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.operators.calendar import BusinessCalendar
from recurio.operators.extract import parse_text

RESOLVED_COLUMNS = ("rule_id", "pattern_type", "effective_date", "derived_date", "derived_date_text")


def derived_date_expr(cal: BusinessCalendar, ptype: Column, e: Column, day_num: Column,
                      dow: Column, next_bd: Column, month_first: Column, month_last: Column) -> Column:
    """The first due date of a rule from its parsed parts and looked-up calendar values."""
    return (F.when(ptype == "daily", e)
            .when(ptype == "daily_business", cal.next_business_day(e, next_bd))
            .when(ptype == "biweekly", dx.on_or_after(e, dow))
            .when(ptype == "first_business", month_first)
            .when(ptype == "last_business", month_last)
            .when(ptype == "monthly_fixed", dx.next_monthly_day(e, day_num))
            .when(ptype == "monthly_first", dx.next_monthly_day(e, F.lit(1))))


def resolve_schedules(df: DataFrame, cal: BusinessCalendar, text: str = "recurrence_text",
                      keep: Sequence[str] = ("rule_id",), with_parts: bool = False) -> DataFrame:
    """Resolve each row of ``df``: ``pattern_type, effective_date, derived_date, derived_date_text``.

    ``keep`` names the input columns carried through (the key first).  With
    ``with_parts`` the parsed ``day_num`` and ``target_dow`` are kept too, for
    reports that explain why a rule did not resolve.
    """
    parsed = parse_text(df.select(*dict.fromkeys([*keep, text])),
                        "pattern_type", "effective_date", "day_num", "target_dow", text=text)
    out = with_due_date(parsed, cal).withColumn("derived_date_text", dx.ddmmyyyy(F.col("derived_date")))
    parts = ["day_num", "target_dow"] if with_parts else []
    return out.select(*keep, "pattern_type", "effective_date", "derived_date", "derived_date_text", *parts)


def with_due_date(parsed: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """Add ``derived_date`` to rows with ``pattern_type, effective_date, day_num, target_dow``."""
    joined = cal.join_day(parsed, F.col("effective_date"), "_cal_",
                          columns=("next_business_date", "month_first_business_date",
                                   "month_last_business_date"))
    derived = derived_date_expr(cal, F.col("pattern_type"), F.col("effective_date"),
                                F.col("day_num"), F.col("target_dow"),
                                F.col("_cal_next_business_date"),
                                F.col("_cal_month_first_business_date"),
                                F.col("_cal_month_last_business_date"))
    return joined.withColumn("derived_date", derived).select(*parsed.columns, "derived_date")


def format_derived_date(df: DataFrame, date: str = "derived_date", out: str = "derived_date_text") -> DataFrame:
    """Render ``date`` as dd-MM-yyyy text; NULL stays NULL."""
    return df.withColumn(out, dx.ddmmyyyy(F.col(date)))
