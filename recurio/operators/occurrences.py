"""Occurrence series: every due date of a rule within a horizon, or its next n dates.

Each rule explodes an integer offset array whose length is the number of
candidate dates (days, fortnights, months or business-day ordinals), and each
offset becomes a date by arithmetic or by an equality lookup in the calendar's
month index or business-day ordinal table.  Both lookups are bounded by the
calendar's span and broadcast after its size check, so the exploded rows are
never shuffled; the output is exactly as large as the series asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.functions import vocab
from recurio.functions.text import (frequency_pattern_type, frequency_pattern_value, lookup_position, lowered,
                                    short_date)
from recurio.operators.calendar import BusinessCalendar
from recurio.operators.extract import parse_text

_MONTH_TYPES = ("first_business", "last_business", "monthly_fixed", "monthly_first")


def _month_n(ptype: Column, day_num: Column) -> Column:
    return F.when(ptype == "monthly_first", F.lit(1)).otherwise(day_num)


def _lookup_months(df: DataFrame, cal: BusinessCalendar, key: Column, on: str) -> DataFrame:
    """Left-join the month index on ``key`` = its ``on`` column, adding ``_m_first``, ``_m_last``, ``_m_ord``."""
    months = cal.small(cal.month_index().select(F.col(on).alias("_m_key"),
                                                F.col("first_business_date").alias("_m_first"),
                                                F.col("last_business_date").alias("_m_last"),
                                                F.col("month_ord").alias("_m_ord")))
    return df.join(months, key == F.col("_m_key"), "left").drop("_m_key")


def _lookup_ordinal(df: DataFrame, cal: BusinessCalendar, key: Column) -> DataFrame:
    """Left-join the ordinal table on ``key``, adding ``_bd`` (the key-th business day)."""
    ords = cal.small(cal.ordinals().select(F.col("business_ord").alias("_o_key"),
                                           F.col("business_date").alias("_bd")))
    return df.join(ords, key == F.col("_o_key"), "left").drop("_o_key")


def expand_occurrences(df: DataFrame, cal: BusinessCalendar, horizon_days: int = 365,
                       keep: Sequence[str] = ("rule_id",), until: str | None = None,
                       limit: str | None = None) -> DataFrame:
    """Every occurrence date o with E <= o <= E + horizon_days of each rule, numbered 1, 2, ...

    Input columns: ``pattern_type``, ``effective_date`` (E), ``day_num``,
    ``target_dow`` and the ``keep`` columns.  Rules with NULL E, unknown
    pattern or a missing parameter have no rows.  Output: ``keep`` columns,
    ``occurrence_date`` and ``seq``, the occurrence's number within its rule
    in date order.  ``seq`` follows from the candidate's offset: days,
    fortnights and business-day ordinals are consecutive; monthly series may
    skip the first month (day N already passed); business-month series count
    months by their ordinal among months with business days.

    ``until`` names a date column that ends a rule's series and ``limit`` an
    integer column with its number of occurrences (NULL: no such end).  A rule
    with an end runs up to it, within the horizon or beyond, but never past the
    calendar (business-day rules) or the year 9999.
    """
    h = horizon_days
    ptype, e = F.col("pattern_type"), F.col("effective_date")
    horizon_end = F.date_add(e, h)
    series_end = horizon_end
    if limit:
        # Days that hold so many occurrences for certain; the count itself is cut below.  Any number of days
        # may hold no business day, so business-day series run to the calendar's end.
        days = F.col(limit).cast("long") * F.when(ptype == "daily", 1).when(ptype == "biweekly", 14).otherwise(31) + 31
        last = F.lit("9999-12-30").cast("date")
        series_end = (F.when(F.col(limit).isNull(), series_end)
                      .when(ptype.isin("daily_business", "first_business", "last_business"), F.greatest(cal.hi_lit, e))
                      .otherwise(F.date_add(e, F.least(days, F.datediff(last, e).cast("long")).cast("int"))))
    if until:
        series_end = F.coalesce(F.col(until), series_end)
    rules = df.withColumn("_end", series_end)
    end = F.col("_end")
    rules = cal.join_day(rules, e, "_s_", columns=("business_days_before", "month_first_business_date",
                                                   "month_last_business_date"))
    rules = cal.join_day(rules, F.date_add(end, 1), "_t_", columns=("business_days_before",))
    rules = cal.join_day(rules, dx.month_start(e), "_u_", columns=("next_month_ord",))
    first_ord = cal.business_days_before(e, F.col("_s_business_days_before")) + F.lit(1)
    last_ord = cal.business_days_before(F.date_add(end, 1), F.col("_t_business_days_before"))
    fortnight = dx.on_or_after(e, F.col("target_dow"))
    months = F.months_between(dx.month_start(end), dx.month_start(e)).cast("int") + F.lit(1)
    count = (F.when(ptype == "daily", F.datediff(end, e) + F.lit(1))
             .when(ptype == "daily_business", F.greatest(last_ord - first_ord + F.lit(1), F.lit(0)))
             .when(ptype == "biweekly",
                   F.greatest(F.floor(F.datediff(end, fortnight) / 14).cast("int") + F.lit(1), F.lit(0)))
             .when(ptype.isin(*_MONTH_TYPES), months)
             .otherwise(F.lit(0)))
    n = _month_n(ptype, F.col("day_num"))
    own_bound = F.when(ptype == "first_business", F.col("_s_month_first_business_date")) \
        .otherwise(F.col("_s_month_last_business_date"))
    # Months skipped at the start: day N (or the month's bound) already before E.
    first_month_passed = (F.when(ptype.isin("monthly_fixed", "monthly_first"), dx.clamp_day(e, n) < e)
                          .otherwise(F.coalesce(own_bound < e, F.lit(False))))
    first_month_ord = (F.when(dx.month_start(e) < dx.month_start(cal.lo_lit), F.lit(1))
                       .otherwise(F.col("_u_next_month_ord")))
    count = F.coalesce(count, F.lit(0))
    if limit:
        # Day, fortnight and business-day series number their candidates 1, 2, ...;
        # a monthly series may skip its first candidate; business-month series can
        # skip months with no business day, so they are only cut by the filter below.
        cap = (F.when(ptype.isin("daily", "biweekly", "daily_business"), F.col(limit))
               .when(ptype.isin("monthly_fixed", "monthly_first"), F.col(limit).cast("long") + F.lit(1)))
        count = F.greatest(F.least(count, F.coalesce(cap, count)), F.lit(0)).cast("int")
    exploded = (rules.withColumns({"_first_ord": first_ord, "_fortnight": fortnight,
                                   "_count": count,
                                   "_skip": first_month_passed.cast("int"),
                                   "_first_month_ord": first_month_ord})
                .select(*keep, "pattern_type", "effective_date", "day_num", "_first_ord", "_fortnight",
                        "_skip", "_first_month_ord", "_end",
                        F.explode(F.when(F.col("_count") > 0, F.sequence(F.lit(0), F.col("_count") - 1)))
                        .alias("_k")))
    k = F.col("_k")
    month_k = F.add_months(dx.month_start(e), k)
    exploded = _lookup_months(exploded, cal,
                              F.when(ptype.isin("first_business", "last_business"), month_k),
                              "month_start")
    exploded = _lookup_ordinal(exploded, cal,
                               F.when(ptype == "daily_business", F.col("_first_ord") + k))
    occ = (F.when(ptype == "daily", F.date_add(e, k))
           .when(ptype == "biweekly", F.date_add(F.col("_fortnight"), k * 14))
           .when(ptype.isin("monthly_fixed", "monthly_first"), dx.clamp_day(month_k, n))
           .when(ptype == "first_business", F.col("_m_first"))
           .when(ptype == "last_business", F.col("_m_last"))
           .when(ptype == "daily_business", F.col("_bd")))
    seq = (F.when(ptype.isin("monthly_fixed", "monthly_first"), k + 1 - F.col("_skip"))
           .when(ptype.isin("first_business", "last_business"),
                 F.col("_m_ord") - F.col("_first_month_ord") + 1 - F.col("_skip"))
           .otherwise(k + 1))
    out = (exploded.withColumn("occurrence_date", occ).withColumn("seq", seq.cast("int"))
           .where(F.col("occurrence_date").between(e, end)))
    if limit:
        out = out.where(F.col(limit).isNull() | (F.col("seq") <= F.col(limit)))
    return out.select(*keep, "occurrence_date", "seq")


def next_occurrences(df: DataFrame, cal: BusinessCalendar, n: int = 12,
                     keep: Sequence[str] = ("rule_id",)) -> DataFrame:
    """The first ``n`` due dates of each resolved rule, each following the one before by the rule's step.

    Input columns: ``pattern_type``, ``derived_date`` (the first date),
    ``day_num`` and the ``keep`` columns.  Output: ``keep``, ``seq`` (1 ... n)
    and ``occurrence_date``; a series ends early when the calendar runs out.
    """
    ptype, o1 = F.col("pattern_type"), F.col("derived_date")
    rules = cal.join_day(df, o1, "_s_", columns=("business_days_before",))
    months = cal.small(cal.month_index().select(F.col("month_start").alias("_ms"),
                                                F.col("month_ord").alias("_month_ord")))
    rules = rules.join(months, dx.month_start(o1) == F.col("_ms"), "left").drop("_ms")
    exploded = rules.select(
        *keep, "pattern_type", "derived_date", "day_num", "_month_ord",
        (cal.business_days_before(o1, F.col("_s_business_days_before")) + F.lit(1)).alias("_ord"),
        F.explode(F.when(o1.isNotNull(), F.sequence(F.lit(0), F.lit(n - 1)))).alias("_k"))
    k = F.col("_k")
    exploded = _lookup_months(exploded, cal,
                              F.when(ptype.isin("first_business", "last_business"), F.col("_month_ord") + k),
                              "month_ord")
    exploded = _lookup_ordinal(exploded, cal, F.when(ptype == "daily_business", F.col("_ord") + k))
    occ = (F.when(ptype == "daily", F.date_add(o1, k))
           .when(ptype == "biweekly", F.date_add(o1, k * 14))
           .when(ptype.isin("monthly_fixed", "monthly_first"),
                 dx.clamp_day(F.add_months(dx.month_start(o1), k), _month_n(ptype, F.col("day_num"))))
           .when(ptype == "first_business", F.col("_m_first"))
           .when(ptype == "last_business", F.col("_m_last"))
           .when(ptype == "daily_business", F.col("_bd")))
    return (exploded.withColumn("occurrence_date", occ)
            .where(F.col("occurrence_date").isNotNull())
            .select(*keep, (k + 1).cast("int").alias("seq"), "occurrence_date"))


def apply_end_conditions(occurrences: DataFrame) -> DataFrame:
    """Cut each rule's numbered occurrences at its 'until' date and after its 'for N occurrences' count.

    Input columns: ``occurrence_date``, ``seq``, ``until_date`` and
    ``occurrence_count`` (either may be NULL, meaning no such limit).  A
    filter on each row: no shuffle.
    """
    keep = ((F.col("until_date").isNull() | (F.col("occurrence_date") <= F.col("until_date")))
            & (F.col("occurrence_count").isNull() | (F.col("seq") <= F.col("occurrence_count"))))
    return occurrences.where(keep)


# Months between due dates for the label-based periodic types.
PERIOD_MONTHS = (("quarterly", 3), ("half_yearly", 6), ("annual", 12))


def periodic_due_dates(rules: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """First due dates of quarterly, half-yearly, annual and one-time rules, and the trade date they roll to.

    The type comes from the upstream label.  The anchor is the effective
    date in the text, else the start date.  Periodic rules fall on day N
    ('day N of every M months', clamped to the month) or on the first or last
    business day of the month, in the anchor's month when not before the
    anchor, else M months later (M from the text, else 3, 6 or 12).  'Every
    <month>' rules fall on the anchor if it is in that month, else on the
    first of the next such month.  One-time rules fall on their 'once on' date,
    else the anchor.  ``business_due_date`` rolls the due date forward to the
    next trade date.  Input columns: ``rule_id, frequency, recurrence_text, start_date``.
    """
    lt = lowered("recurrence_text")
    typed = (rules.withColumn("pattern_type", frequency_pattern_type(F.col("frequency"), lt))
             .where(F.col("pattern_type").isin("quarterly", "half_yearly", "annual", "one_time"))
             .withColumn("day_value", F.coalesce(
                 frequency_pattern_value(F.col("pattern_type"), lt).try_cast("int"), F.when(lt.contains("first of"), 1)))
             .withColumn("_months", F.regexp_extract(lt, r"every (\d+) months", 1).try_cast("int"))
             .withColumn("_named_month", F.regexp_extract(lt, r"every ([a-z]+)", 1))
             .withColumn("_once_date", short_date(F.regexp_extract(lt, r"once on (\d{2}-[a-z]{3}-\d{2})", 1)))
             .withColumn("_business", F.when(lt.contains("first business day"), "first")
                         .when(lt.contains("last business day"), "last")))
    parsed = parse_text(typed, "effective_date")
    default_step = F.lit(None).cast("int")
    for ptype, months in PERIOD_MONTHS:
        default_step = F.when(F.col("pattern_type") == ptype, F.lit(months)).otherwise(default_step)
    anchor = F.coalesce(F.col("effective_date"), F.col("start_date"))
    step = F.coalesce(F.when(F.col("_months") >= 1, F.col("_months")), default_step)
    named = lookup_position(F.col("_named_month"), vocab.MONTH_NAMES)
    rows = parsed.withColumns({"anchor": anchor, "step_months": step, "_named": named})
    a, s = F.col("anchor"), F.col("step_months")
    # NULL when the step leads past the year 9999, the last valid one.
    later = F.add_months(dx.month_start(a), F.when(s <= 12 * (F.lit(9999) - F.year(a)), s))
    months = cal.small(cal.month_index().select("month_start", "first_business_date", "last_business_date"))
    this_m = months.select(F.col("month_start").alias("_ms0"), F.col("first_business_date").alias("_f0"),
                           F.col("last_business_date").alias("_l0"))
    next_m = months.select(F.col("month_start").alias("_ms1"), F.col("first_business_date").alias("_f1"),
                           F.col("last_business_date").alias("_l1"))
    rows = (rows.join(this_m, dx.month_start(a) == F.col("_ms0"), "left")
            .join(next_m, later == F.col("_ms1"), "left"))
    by_day = F.when(dx.clamp_day(a, F.col("day_value")) >= a, dx.clamp_day(a, F.col("day_value"))) \
        .otherwise(dx.clamp_day(later, F.col("day_value")))
    first_bd = F.when(F.col("_f0") >= a, F.col("_f0")).otherwise(F.col("_f1"))
    last_bd = F.when(F.col("_l0") >= a, F.col("_l0")).otherwise(F.col("_l1"))
    month_gap = F.pmod(F.col("_named") - F.month(a), F.lit(12))
    by_name = F.when(month_gap == 0, a).otherwise(F.add_months(dx.month_start(a), month_gap))
    due = (F.when(F.col("pattern_type") == "one_time", F.coalesce(F.col("_once_date"), a))
           .when(F.col("_business") == "first", first_bd)
           .when(F.col("_business") == "last", last_bd)
           .when(F.col("day_value").isNotNull(), by_day)
           .when(F.col("_named").isNotNull(), by_name))
    dated = rows.withColumn("due_date", due)
    rolled = cal.join_day(dated, F.col("due_date"), "_r_", columns=("next_business_date",))
    return rolled.select(
        "rule_id", "pattern_type", F.col("anchor").alias("anchor_date"), "step_months", "due_date",
        cal.next_business_day(F.col("due_date"), F.col("_r_next_business_date")).alias("business_due_date"))
