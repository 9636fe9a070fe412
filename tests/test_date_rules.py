"""Due-date rules on hand-written samples and exhaustively against day-by-day stepping."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.operators import calendar as cl
from recurio.operators import rules as ru
from recurio.operators.resolve import resolve_schedules

D = dt.date


def _calendar(spark, days):
    return cl.BusinessCalendar(spark.createDataFrame([(d,) for d in days], "trade_date date"))


def _weekdays(start, end, skip=()):
    out, d = [], start
    while d <= end:
        if d.weekday() < 5 and d not in skip:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


# -- fortnightly samples --------------------------------------------------------------

FORTNIGHTLY = [
    # start, target weekday (ISO), first on/after, inclusive +14, strict after +14
    (D(2022, 11, 29), 4, D(2022, 12, 1), D(2022, 12, 15), D(2022, 12, 15)),
    (D(2022, 12, 1), 1, D(2022, 12, 5), D(2022, 12, 19), D(2022, 12, 19)),
    (D(2025, 6, 5), 1, D(2025, 6, 9), D(2025, 6, 23), D(2025, 6, 23)),
    (D(2025, 6, 10), 5, D(2025, 6, 13), D(2025, 6, 27), D(2025, 6, 27)),
    (D(2025, 6, 2), 1, D(2025, 6, 2), D(2025, 6, 16), D(2025, 6, 23)),
]


@pytest.mark.parametrize("start,dow,first,inclusive,strict", FORTNIGHTLY)
def test_fortnightly_samples(spark, start, dow, first, inclusive, strict):
    df = spark.createDataFrame([(start, dow)], "start_date date, target_dow int")
    row = df.select(dx.on_or_after(F.col("start_date"), F.col("target_dow")).alias("f"),
                    dx.fortnight_inclusive(F.col("start_date"), F.col("target_dow")).alias("i"),
                    dx.fortnight_strict(F.col("start_date"), F.col("target_dow")).alias("s")).first()
    assert (row.f, row.i, row.s) == (first, inclusive, strict)


def test_fortnightly_rules_exhaustively(spark):
    """Every start date of 2023-2026 and every weekday against stepping one day at a time."""
    start = D(2023, 1, 1)
    days = (D(2026, 12, 31) - start).days + 1
    df = (spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
          .crossJoin(spark.range(1, 8).select(F.col("id").cast("int").alias("w"))))
    got = df.select("d", "w", dx.on_or_after(F.col("d"), F.col("w")).alias("f"),
                    dx.fortnight_inclusive(F.col("d"), F.col("w")).alias("i"),
                    dx.fortnight_strict(F.col("d"), F.col("w")).alias("s")).collect()
    assert len(got) == days * 7
    for r in got:
        f = next(r.d + dt.timedelta(days=k) for k in range(7)
                 if (r.d + dt.timedelta(days=k)).isoweekday() == r.w)
        s = next(r.d + dt.timedelta(days=k) for k in range(15, 22)
                 if (r.d + dt.timedelta(days=k)).isoweekday() == r.w)
        assert (r.f, r.i, r.s) == (f, f + dt.timedelta(days=14), s)


def test_biweekly_series_sample(spark):
    df = spark.createDataFrame([(7, D(2025, 6, 5), 1)], "rule_id long, effective_date date, target_dow int")
    dates = [r.occurrence_date for r in ru.biweekly_date_series(df).orderBy("occurrence_date").collect()]
    assert dates[:3] == [D(2025, 6, 9), D(2025, 6, 23), D(2025, 7, 7)]
    assert len(dates) == 26
    assert ru.biweekly_date_series(df, horizon_days=3).count() == 0


# -- monthly -----------------------------------------------------------------------------

MONTHLY = [
    # N, effective date, day N in its own month, next on or after
    (15, D(2025, 6, 10), D(2025, 6, 15), D(2025, 6, 15)),
    (15, D(2025, 6, 15), D(2025, 6, 15), D(2025, 6, 15)),
    (5, D(2025, 12, 20), D(2025, 12, 5), D(2026, 1, 5)),
    (31, D(2025, 2, 10), D(2025, 2, 28), D(2025, 2, 28)),
    (30, D(2025, 1, 31), D(2025, 1, 30), D(2025, 2, 28)),
    (30, D(2024, 1, 31), D(2024, 1, 30), D(2024, 2, 29)),
    (45, D(2025, 4, 10), D(2025, 4, 30), D(2025, 4, 30)),
    (0, D(2025, 4, 10), None, None),
    (None, D(2025, 4, 10), None, None),
    (15, None, None, None),
]


@pytest.mark.parametrize("n,e,same,nxt", MONTHLY)
def test_monthly_samples(spark, n, e, same, nxt):
    df = spark.createDataFrame([(e, n)], "effective_date date, day_num int")
    r1 = ru.monthly_day_in_month(df).first()
    r2 = ru.next_monthly_day(df).first()
    assert r1.derived_date == same
    assert r1.needs_next_month == (None if same is None else same < e)
    assert r2.derived_date == nxt


def _clamp(year, month, n):
    return D(year, month, min(n, calendar.monthrange(year, month)[1]))


def test_next_monthly_day_exhaustively(spark):
    """Every day of 2023-2026 and N in 1..33 against the calendar definition."""
    start = D(2023, 1, 1)
    days = (D(2026, 12, 31) - start).days + 1
    df = (spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("effective_date"))
          .crossJoin(spark.range(1, 34).select(F.col("id").cast("int").alias("day_num"))))
    got = ru.next_monthly_day(df).collect()
    assert len(got) == days * 33
    for r in got:
        e, n = r.effective_date, r.day_num
        same = _clamp(e.year, e.month, n)
        nxt_y, nxt_m = (e.year + 1, 1) if e.month == 12 else (e.year, e.month + 1)
        expected = same if same >= e else _clamp(nxt_y, nxt_m, n)
        assert r.derived_date == expected


# -- business days -----------------------------------------------------------------------

ROLL_CALENDAR = [D(2024, 6, 19), D(2024, 6, 20), D(2024, 6, 24)]


def test_roll_to_business_day(spark):
    cal = _calendar(spark, ROLL_CALENDAR)
    rows = [(1, D(2024, 6, 19)), (2, D(2024, 6, 22)), (3, D(2024, 6, 25)), (4, D(2024, 6, 21)),
            (5, D(2024, 1, 1)), (6, None), (7, D(2024, 6, 22))]
    df = spark.createDataFrame(rows, "rule_id long, start_date date")
    got = {r.rule_id: r.derived_date for r in ru.roll_to_business_day(df, cal).collect()}
    assert got == {1: D(2024, 6, 19), 2: D(2024, 6, 24), 4: D(2024, 6, 24), 5: D(2024, 6, 19),
                   7: D(2024, 6, 24)}


MONTH_CAL = _weekdays(D(2024, 6, 1), D(2025, 1, 31), skip={D(2025, 1, 1)})
MONTH_CASES = [
    # date, first of month, last of month, first not yet passed (else next month's)
    (D(2024, 6, 1), D(2024, 6, 3), D(2024, 6, 28), D(2024, 6, 3)),
    (D(2024, 6, 3), D(2024, 6, 3), D(2024, 6, 28), D(2024, 6, 3)),
    (D(2024, 6, 29), D(2024, 6, 3), D(2024, 6, 28), D(2024, 7, 1)),
    (D(2024, 12, 15), D(2024, 12, 2), D(2024, 12, 31), D(2025, 1, 2)),
    (D(2025, 1, 15), D(2025, 1, 2), D(2025, 1, 31), None),
    (D(2024, 5, 15), None, None, D(2024, 6, 3)),
    (D(2024, 4, 15), None, None, None),
]


@pytest.mark.parametrize("e,first,last,due", MONTH_CASES)
def test_business_days_of_month(spark, e, first, last, due):
    cal = _calendar(spark, MONTH_CAL)
    df = spark.createDataFrame([("r", e)], "recurrence_text string, effective_date date")
    f = ru.first_business_day_of_month(df, cal).collect()
    lst = ru.last_business_day_of_month(df, cal).collect()
    assert [r.derived_date for r in f] == ([first] if first else [])
    assert [r.derived_date for r in lst] == ([last] if last else [])
    assert ru.next_first_business_day(df, cal).first().final_derived_date == due


def test_repeated_rows(spark):
    """Identical rows stay apart in row-keeping rules and merge in the grouping ones."""
    cal = _calendar(spark, MONTH_CAL)
    text = "Occurs every business day effective 15-Jun-24"
    rows = [(1, text, D(2024, 6, 15)), (2, text, D(2024, 6, 15))]
    df = spark.createDataFrame(rows, "rule_id long, recurrence_text string, effective_date date")
    assert ru.next_first_business_day(df, cal).count() == 2
    assert ru.roll_to_business_day(df, cal, "effective_date").count() == 2
    assert ru.first_business_day_of_month(df, cal).count() == 1
    assert ru.last_business_day_of_month(df, cal).count() == 1
    assert ru.first_business_day_on_or_after(df, cal).count() == 1
    parsed = df.withColumn("target_dow", F.lit(1))
    assert ru.biweekly_first_occurrence(parsed).count() == 1
    assert resolve_schedules(df, cal).count() == 2


@pytest.mark.parametrize("start,rows", [(D(2024, 1, 1), 262), (D(2024, 1, 5), 261), (D(2024, 1, 6), 260)])
def test_weekday_calendar_size(spark, start, rows):
    assert cl.weekday_calendar(spark, start).count() == rows


def test_calendar_without_broadcast_gives_same_lookups(spark):
    """Past the size limit the lookups run as shuffled joins with the same answers."""
    days = MONTH_CAL
    small = _calendar(spark, days)
    big = cl.BusinessCalendar(spark.createDataFrame([(d,) for d in days], "trade_date date"),
                              broadcast_limit_days=0)
    assert small.broadcastable and not big.broadcastable
    df = spark.createDataFrame([(e,) for e, *_ in MONTH_CASES] + [(D(2024, 6, 22),)], "effective_date date")
    a = sorted(ru.next_first_business_day(df, small).collect())
    b = sorted(ru.next_first_business_day(df, big).collect())
    assert a == b
    plan = ru.next_first_business_day(df, big)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_flagship_keeps_every_row(spark):
    cal = _calendar(spark, MONTH_CAL)
    texts = ["Occurs every day effective 15-Jun-24", "Occurs every business day effective 15-Jun-24",
             "Occurs every 2 weeks on Monday effective 15-Jun-24", "Occurs the first business day "
             "of every month effective 15-Jun-24", "Occurs the last business day of every month "
             "effective 15-Jun-24", "Occurs day 31 of every month effective 15-Jun-24",
             "Occurs the first of every month effective 15-Jun-24", "Occurs once", None,
             "Occurs every day", "Occurs every business day effective 15-Mar-25"]
    df = spark.createDataFrame(list(enumerate(texts)), "rule_id long, recurrence_text string")
    got = {r.rule_id: (r.pattern_type, r.derived_date, r.derived_date_text)
           for r in resolve_schedules(df, cal).collect()}
    assert got == {
        0: ("daily", D(2024, 6, 15), "15-06-2024"),
        1: ("daily_business", D(2024, 6, 17), "17-06-2024"),
        2: ("biweekly", D(2024, 6, 17), "17-06-2024"),
        3: ("first_business", D(2024, 6, 3), "03-06-2024"),
        4: ("last_business", D(2024, 6, 28), "28-06-2024"),
        5: ("monthly_fixed", D(2024, 6, 30), "30-06-2024"),
        6: ("monthly_first", D(2024, 7, 1), "01-07-2024"),
        7: ("unknown", None, None),
        8: ("unknown", None, None),
        9: ("daily", None, None),
        10: ("daily_business", None, None),
    }
