"""Business-day calendars and the lookups that replace range joins.

A business day is any date present in the calendar table: weekends can be
business days and weekdays can be missing.  Lookups against it are turned
into equi-joins on small, bounded tables:

* the month index, one row per calendar month with business days;
* the day lookup, one row per day from the first calendar month to the last,
  giving the earliest business day on or after it (a forward as-of join
  becomes a hash lookup) and how many business days precede it;
* the ordinal table, business day number k -> date.

Their sizes are fixed by the calendar's span, not by the schedules joined to
them.  :class:`BusinessCalendar` measures the span once (one tiny aggregate)
and broadcasts the lookups only when the span is under a limit; beyond it the
same joins run as ordinary shuffled joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurio.functions.dates import month_start

# Largest calendar span (in days) whose lookup tables are broadcast: about
# 550 years, a few megabytes per lookup.
DEFAULT_BROADCAST_LIMIT_DAYS = 200_000


def weekday_calendar(spark: SparkSession, start: dt.date, end: dt.date | None = None,
                     name: str = "business_date") -> DataFrame:
    """Every Monday-to-Friday date from ``start`` to ``end`` (default start + 365), both included."""
    if end is None:
        end = start + dt.timedelta(days=365)
    days = (end - start).days
    if days < 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    return (spark.range(days + 1)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
            .where(F.weekday(F.col(name)) < 5))


class BusinessCalendar:
    """The distinct business days of a calendar table and its lookup tables."""

    def __init__(self, calendar: DataFrame, date_col: str = "trade_date",
                 broadcast_limit_days: int = DEFAULT_BROADCAST_LIMIT_DAYS):
        self.spark = calendar.sparkSession
        self.dates = (calendar.select(F.col(date_col).alias("business_date"))
                      .where(F.col("business_date").isNotNull())
                      .distinct())
        stats = self.dates.agg(F.min("business_date").alias("lo"),
                               F.max("business_date").alias("hi"),
                               F.count(F.lit(1)).alias("n")).first()
        self.lo: dt.date | None = stats["lo"]
        self.hi: dt.date | None = stats["hi"]
        self.count: int = stats["n"]
        self.span_days = (self.hi - self.lo).days + 1 if self.count else 0
        # Months are padded to whole months at both ends: at most 61 extra days.
        self.broadcastable = self.span_days + 62 <= broadcast_limit_days
        self._month_index = None
        self._day_lookup = None
        self._ordinals = None

    # -- literals ---------------------------------------------------------------
    @property
    def lo_lit(self) -> Column:
        return F.lit(self.lo).cast("date")

    @property
    def hi_lit(self) -> Column:
        return F.lit(self.hi).cast("date")

    def small(self, df: DataFrame) -> DataFrame:
        """Mark a lookup for broadcast when the calendar's span passed the size check."""
        return F.broadcast(df) if self.broadcastable else df

    def fingerprint(self) -> int:
        """A hash of the set of business days: equal for equal calendars, whatever their order or repeats."""
        return self.dates.agg(F.bit_xor(F.xxhash64("business_date"))).first()[0] or 0

    # -- lookup tables ------------------------------------------------------------
    def ordinals(self) -> DataFrame:
        """business_ord (1 ... n in date order) -> business_date, plus the previous business day."""
        if self._ordinals is None:
            w = Window.orderBy("business_date")
            self._ordinals = (self.dates
                              .withColumn("business_ord", F.row_number().over(w).cast("int"))
                              .withColumn("prev_business_date", F.lag("business_date").over(w)))
        return self._ordinals

    def month_index(self) -> DataFrame:
        """One row per month with business days: bounds, count and the month's ordinal."""
        if self._month_index is None:
            months = (self.dates.groupBy(month_start(F.col("business_date")).alias("month_start"))
                      .agg(F.min("business_date").alias("first_business_date"),
                           F.max("business_date").alias("last_business_date"),
                           F.count(F.lit(1)).alias("business_days")))
            self._month_index = (months
                                 .withColumn("year", F.year("month_start"))
                                 .withColumn("month", F.month("month_start"))
                                 .withColumn("month_ord",
                                             F.row_number().over(Window.orderBy("month_start")).cast("int")))
        return self._month_index

    def day_lookup(self) -> DataFrame:
        """One row per day from the first calendar month's start to the last month's end.

        Columns: ``day``, ``next_business_date`` (earliest business day >= day,
        NULL after the last one), ``business_days_before`` (business days < day),
        ``month_first_business_date`` and ``month_last_business_date`` of the day's month,
        and ``next_month_ord``, the ordinal (among months with business days) of
        the month holding ``next_business_date``.
        """
        if self._day_lookup is None:
            ords = self.ordinals()
            first_day = month_start(self.lo_lit)
            covered = ords.select(
                F.explode(F.sequence(F.coalesce(F.date_add("prev_business_date", 1), first_day),
                                     F.col("business_date"))).alias("day"),
                F.col("business_date").alias("next_business_date"),
                (F.col("business_ord") - 1).alias("business_days_before"))
            tail = (self.spark.range(1)
                    .select(F.explode(F.sequence(F.date_add(self.hi_lit, 1),
                                                 F.last_day(self.hi_lit))).alias("day"))
                    .where(F.col("day").isNotNull() & (F.col("day") > self.hi_lit))
                    .select("day", F.lit(None).cast("date").alias("next_business_date"),
                            F.lit(self.count).cast("int").alias("business_days_before")))
            months = self.small(self.month_index().select(
                "month_start",
                F.col("first_business_date").alias("month_first_business_date"),
                F.col("last_business_date").alias("month_last_business_date")))
            month_ords = self.small(self.month_index().select(F.col("month_start").alias("_next_month"),
                                                              F.col("month_ord").alias("next_month_ord")))
            days = covered.unionByName(tail) if self.count else covered
            self._day_lookup = (days.withColumn("month_start", month_start(F.col("day")))
                                .join(months, "month_start", "left")
                                .drop("month_start")
                                .join(month_ords,
                                      month_start(F.col("next_business_date")) == F.col("_next_month"), "left")
                                .drop("_next_month"))
        return self._day_lookup

    # -- column helpers after a join to day_lookup --------------------------------
    def next_business_day(self, d: Column, looked_up_next: Column) -> Column:
        """Earliest business day >= d: the calendar's first day before it starts, NULL after it ends."""
        return F.when(d < self.lo_lit, self.lo_lit).otherwise(looked_up_next)

    def business_days_before(self, d: Column, looked_up: Column) -> Column:
        """Number of business days strictly before d, for any date d."""
        return (F.when(d.isNull(), F.lit(None).cast("int"))
                .when(d < self.lo_lit, F.lit(0))
                .when(d > self.hi_lit, F.lit(self.count))
                .otherwise(looked_up))

    def join_day(self, df: DataFrame, key: Column, prefix: str,
                 columns: tuple[str, ...] = ("next_business_date", "business_days_before",
                                             "month_first_business_date",
                                             "month_last_business_date")) -> DataFrame:
        """Left-join the day lookup on ``key``, adding ``prefix + column`` for each column; keeps every row."""
        look = self.small(self.day_lookup().select(
            F.col("day").alias(f"{prefix}day"), *[F.col(c).alias(prefix + c) for c in columns]))
        return df.join(look, key == F.col(f"{prefix}day"), "left").drop(f"{prefix}day")


def month_first_business_day(cal: BusinessCalendar) -> DataFrame:
    """Index the calendar by month: the first business day of every month that has one."""
    return cal.month_index().select("year", "month", "first_business_date")


def month_business_day_bounds(cal: BusinessCalendar) -> DataFrame:
    """Per month with business days: first and last business day and how many there are."""
    return cal.month_index().select("year", "month", "first_business_date",
                                    "last_business_date", "business_days")


def clean_calendar(cal: BusinessCalendar) -> DataFrame:
    """Distinct business days, each with the next one (NULL for the last)."""
    return cal.ordinals().select(
        F.col("business_date").alias("trade_date"),
        F.lead("business_date").over(Window.orderBy("business_date")).alias("next_trade_date"))


def missing_weekdays(cal: BusinessCalendar) -> DataFrame:
    """Monday-to-Friday dates inside the calendar's own span that it lacks: holidays and gaps."""
    if not cal.count:
        return cal.dates.select(F.col("business_date").alias("missing_date")).limit(0)
    weekdays = weekday_calendar(cal.spark, cal.lo, cal.hi, name="missing_date")
    return weekdays.join(cal.small(cal.dates), F.col("missing_date") == F.col("business_date"),
                         "left_anti")


def calendar_span_position(cal: BusinessCalendar, d: Column) -> Column:
    """'before' or 'after' when d lies outside the calendar's first and last day, else NULL."""
    return F.when(d < cal.lo_lit, F.lit("before")).when(d > cal.hi_lit, F.lit("after"))
