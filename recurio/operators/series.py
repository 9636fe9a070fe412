"""Whole due-date series in closed form: how many dates lie before a day, and those in a window.

A rule's series starts on its effective date and may run for decades.  None of these operators
lists it from the start: the number of dates before a day follows from the rule's step by
division, so a window's dates are computed directly, and an occurrence count is compared with a
number.  The only lookups are the calendar's, whose size depends on its span alone.

Series follow the whole text: long and short effective dates, the interval of weeks or months, and
one end condition (a date that exists, or else, without any date, a count).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.functions import text as tx
from recurio.operators.calendar import BusinessCalendar
from recurio.operators.extract import parse_text

PART_RULES = 100_000    # rules whose dates one task lists, if a caller wants each rule's dates together
MONTH_INTERVAL_RE = r"every (\d+) months"


def _month_number(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _steps(distance: Column, step: Column) -> Column:
    """How many of 0, step, 2 * step, ... are below ``distance``."""
    return F.when(distance > 0, F.floor((distance - 1) / step) + 1).otherwise(0)


class SeriesTable:
    """Rules with what their series follow from; ``rows`` has the input columns and some that start with ``_``.

    ``rules`` has ``recurrence_text``; its other columns are kept.  Every row stays, also those
    without a series.
    """

    def __init__(self, rules: DataFrame, calendar: BusinessCalendar):
        self.rules, self.columns = rules, rules.columns
        self.calendar = calendar
        # One row for each month of the calendar.
        self.months = calendar.month_index().select("month_start", "first_business_date", "last_business_date").collect()
        fields = ("pattern_type", "effective_date", "long_effective_date", "week_interval", "day_num", "target_dow",
                  "end_condition", "until_date")
        parsed = parse_text(rules.select(F.struct(*rules.columns).alias("_rule"), "recurrence_text"), *fields)
        month_digits = tx.extract(tx.lowered("recurrence_text"), MONTH_INTERVAL_RE)
        ptype = F.col("pattern_type")
        by_weeks = (ptype == "biweekly") | (ptype == "unknown") & F.col("week_interval").isNotNull()
        typed = parsed.select(
            "_rule", "end_condition", F.col("until_date").alias("_until"), "pattern_type",
            F.when(by_weeks, "weeks").otherwise(ptype).alias("_kind"),
            F.coalesce("effective_date", "long_effective_date").alias("_start"),
            F.when(by_weeks, 7 * F.col("week_interval").cast("long"))
            .when(ptype.isin("daily", "daily_business"), 1)
            .otherwise(F.when(month_digits == "", 1).otherwise(month_digits.try_cast("int"))).cast("long").alias("_step"),
            F.when(ptype == "monthly_first", 1).otherwise(F.col("day_num")).alias("_day"),
            F.col("target_dow").alias("_weekday"))
        # Digits beyond a long are more dates than any series has.
        ends_by_count = F.col("end_condition").rlike(r"^\d+$")
        typed = typed.withColumn("_count", F.when(ends_by_count, F.coalesce(
            F.col("end_condition").try_cast("long"), F.lit((1 << 63) - 1))))

        kind, start = F.col("_kind"), F.col("_start")
        looked_up = calendar.join_day(typed, start, "_s_", columns=("business_days_before", "month_first_business_date",
                                                                    "month_last_business_date"))
        own_date = (F.when(kind == "first_business", F.col("_s_month_first_business_date"))
                    .when(kind == "last_business", F.col("_s_month_last_business_date"))
                    .otherwise(dx.clamp_day(start, F.col("_day"))))
        self.kind = kind
        self.by_month = kind.isin("monthly_fixed", "monthly_first")
        self.by_business_month = kind.isin("first_business", "last_business")
        exists = (start.isNotNull() & (F.col("_step") >= 1)
                  & F.when(kind == "weeks", F.col("_weekday").isNotNull())
                  .when(self.by_month, F.col("_day") >= 1)
                  .otherwise(kind.isin("daily", "daily_business", "first_business", "last_business")))
        self.rows = looked_up.select(
            "_rule", "pattern_type", "end_condition", "_until", "_count", "_kind", "_start", "_step", "_day",
            F.coalesce(exists, F.lit(False)).alias("_exists"),
            F.when(kind == "weeks", dx.on_or_after(start, F.col("_weekday"))).otherwise(start).alias("_first"),
            calendar.business_days_before(start, F.col("_s_business_days_before")).alias("_before_start"),
            # The series' first month: the next one if this month's date is missing or before the start.
            (_month_number(start) + F.when(own_date >= start, 0).otherwise(1)).alias("_month"))

    def _business_months(self, kept) -> Column:
        """The rule's own ones of the calendar's months for whose date ``kept`` holds, as an array of their dates."""
        def dates(column: str) -> Column:
            rows = [F.struct(F.lit(m["month_start"].year * 12 + m["month_start"].month - 1).alias("month"), F.lit(m[column]).alias("date"))
                    for m in sorted(self.months) if kept(m[column])]
            if not rows:
                return F.array().cast("array<date>")
            own = F.filter(F.array(*rows), lambda m: (m["month"] >= F.col("_month")) & ((m["month"] - F.col("_month")) % F.col("_step") == 0))
            return F.transform(own, lambda m: m["date"])

        return F.when(self.kind == "first_business", dates("first_business_date")).otherwise(dates("last_business_date"))

    def dates_before(self, day: dt.date) -> Column:
        """The number of the series' dates before ``day``, ignoring the end condition; NULL without a series."""
        limit = F.lit(day)
        business_days = self.calendar.dates.where(F.col("business_date") < limit).count()
        months = F.lit(day.year * 12 + day.month - 1) - F.col("_month")
        this_month = (months >= 0) & (months % F.col("_step") == 0) & (dx.clamp_day(limit, F.col("_day")) < limit)
        return F.when(F.col("_exists"), (
            F.when(self.kind == "daily_business", F.greatest(F.lit(business_days) - F.col("_before_start"), F.lit(0)))
            .when(self.by_business_month, F.size(self._business_months(lambda date: date < day)))
            .when(self.by_month, _steps(months, F.col("_step")) + this_month.cast("int"))
            .otherwise(_steps(F.datediff(limit, F.col("_first")), F.col("_step")))).cast("long"))

    def between(self, first: dt.date, last: dt.date, together: str | None = None) -> DataFrame:
        """The input columns with ``occurrence_date``: one row for each date from ``first`` to ``last``, both included.

        Rows that are equal in the input column ``together`` get their dates in one task, which has about
        :data:`PART_RULES` rows: what a caller then gathers by that column needs no more memory for more rules.
        """
        days = [r[0] for r in self.calendar.dates.where(F.col("business_date").between(F.lit(first), F.lit(last)))
                .orderBy("business_date").collect()]
        after = last + dt.timedelta(days=1)
        found = self.rows.select(
            "*", self.dates_before(first).alias("_passed"), self.dates_before(after).alias("_until_last"),
            F.when(self.by_business_month, self._business_months(lambda date: first <= date <= last)).alias("_dates"))
        if together:
            found = found.repartition(1 + self.rules.count() // PART_RULES, F.col(f"_rule.{together}"))
        stop = F.least("_until_last", F.coalesce("_count", "_until_last"))
        place = F.col("_place")
        places = F.when(stop > F.col("_passed"), F.sequence(F.lit(0), (stop - F.col("_passed") - 1).cast("int")))
        # A filter before this step would be pushed into the scan, and parse each text several times there.
        rows = found.select("*", F.explode_outer(places).alias("_place")).where("_place IS NOT NULL")
        number = F.col("_passed") + place
        month = (F.col("_month") + number * F.col("_step") - (first.year * 12 + first.month - 1)).cast("int")
        # The last dates of the window are those of a series that starts within it.
        business_day = F.lit(len(days)) - (F.col("_until_last") - F.col("_passed")) + place + 1
        date = (F.when(self.kind == "daily_business", F.try_element_at(F.lit(days) if days else F.array().cast("array<date>"), business_day.cast("int")))
                .when(self.by_business_month, F.try_element_at("_dates", place + 1))
                .when(self.by_month, dx.clamp_day(F.add_months(F.lit(first.replace(day=1)), month), F.col("_day")))
                .otherwise(F.date_add("_first", (number * F.col("_step")).cast("int"))))
        dated = rows.select("_rule", "_until", date.alias("occurrence_date"))
        return (dated.where(F.col("_until").isNull() | (F.col("occurrence_date") <= F.col("_until")))
                .select(*[F.col(f"_rule.{c}") for c in self.columns], "occurrence_date"))


def end_conditions(rules: DataFrame, calendar: BusinessCalendar, as_of: dt.date) -> DataFrame:
    """Per ``pattern_type``: how many rules end by date, by count or never, and how many had ended before ``as_of``."""
    table = SeriesTable(rules, calendar)
    by_date, by_count = F.col("_until").isNotNull(), F.col("_count").isNotNull()
    # A count of zero has been reached by any series that has dates at all.
    business = table.kind.isin("daily_business", "first_business", "last_business")
    calendar_end = (calendar.hi or as_of) + dt.timedelta(days=1)
    has_dates = F.col("_exists") & (~business | (table.dates_before(calendar_end) > 0))
    reached = (table.dates_before(as_of) >= F.col("_count")) & has_dates
    ended = F.when(by_date, F.col("_until") < F.lit(as_of)).when(by_count, reached)
    return table.rows.groupBy("pattern_type").agg(
        F.count_if(by_date).alias("ends_by_date"), F.count_if(by_count).alias("ends_by_count"),
        F.count_if(~by_date & ~by_count).alias("never_ends"), F.count_if(ended).alias("already_ended"))
