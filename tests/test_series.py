"""Occurrence series, end conditions and periodic due dates on hand-written rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recurio.operators import calendar as cl
from recurio.operators import occurrences as oc
from recurio.operators import series
from recurio.operators.extract import parse_text
from recurio.operators.series import SeriesTable, end_conditions
from recurio.plans import series_queries

D = dt.date


def _weekday_calendar(spark):
    days, d = [], D(2021, 1, 4)
    while d <= D(2030, 12, 31):
        if d.weekday() < 5:
            days.append((d,))
        d += dt.timedelta(days=1)
    return cl.BusinessCalendar(spark.createDataFrame(days, "trade_date date"))


PERIODIC = [
    ("Quarterly", "Occurs day 13 of every 3 months effective 02-Oct-28", None, D(2028, 10, 13)),
    ("Every 6 Months", "Occurs day 25 of every 6 months effective 26-Feb-24", None, D(2024, 8, 25)),
    ("Annually", "Occurs every July effective 25-May-29", None, D(2029, 7, 1)),
    ("Annually", "OCCURS EVERY JULY EFFECTIVE 15-JUL-22", None, D(2022, 7, 15)),
    ("One-Time", "Occurs once on 16-Mar-22", None, D(2022, 3, 16)),
    ("One-Time", "Occurs once effective 05-Jun-26", None, D(2026, 6, 5)),
    ("Quarterly", "Occurs the last business day of every 3 months effective 02-Jan-24", None, D(2024, 1, 31)),
    ("Quarterly", "Occurs the first business day of every 3 months effective 02-Jan-24", None, D(2024, 4, 1)),
    ("Quarterly", "Occurs day 31 of every 3 months", D(2025, 4, 10), D(2025, 4, 30)),
    ("Every 6 Months", "Occurs day 26 of every 6 months effective 31 August 2029", D(2029, 8, 31),
     D(2030, 2, 26)),
]


def test_periodic_due_dates(spark):
    cal = _weekday_calendar(spark)
    rows = [(i, f, t, s) for i, (f, t, s, _) in enumerate(PERIODIC)]
    rows.append((99, "Monthly", "Occurs day 5 of every month effective 01-Jan-25", None))
    df = spark.createDataFrame(rows, "rule_id long, frequency string, recurrence_text string, start_date date")
    got = {r.rule_id: r for r in oc.periodic_due_dates(df, cal).collect()}
    assert 99 not in got
    for i, (_, _, _, due) in enumerate(PERIODIC):
        assert got[i].due_date == due, PERIODIC[i]
        rolled = due
        while rolled.weekday() >= 5:
            rolled += dt.timedelta(days=1)
        assert got[i].business_due_date == rolled


END_CASES = [
    ("Occurs every day effective 01-Jun-25 until 05-Jun-25",
     [D(2025, 6, d) for d in range(1, 6)]),
    ("Occurs every day effective 01-Jun-25 for 3 occurrences", [D(2025, 6, 1), D(2025, 6, 2), D(2025, 6, 3)]),
    ("Occurs day 15 of every month effective 20-Jun-25 for 2 occurrences", [D(2025, 7, 15), D(2025, 8, 15)]),
    ("Occurs every business day effective 06-Jun-25 for 2 occurrences", [D(2025, 6, 6), D(2025, 6, 9)]),
    ("Occurs the first business day of every month effective 15-Jun-25 until 02-Sep-25",
     [D(2025, 7, 1), D(2025, 8, 1), D(2025, 9, 1)]),
    ("Occurs every 2 weeks on Friday effective 01-Jun-25 until 30-Jun-25 for 9 occurrences",
     [D(2025, 6, 6), D(2025, 6, 20)]),
    ("Occurs every day effective 01-Jun-25 until 31-Feb-25", None),
]


@pytest.mark.parametrize("text,expected", END_CASES)
def test_end_conditions(spark, text, expected):
    cal = _weekday_calendar(spark)
    df = spark.createDataFrame([(1, text)], "rule_id long, recurrence_text string")
    parsed = parse_text(df, "pattern_type", "effective_date", "day_num", "target_dow", "end_condition",
                        "until_date", "occurrence_count")
    occ = oc.expand_occurrences(parsed, cal, keep=("rule_id", "until_date", "occurrence_count"),
                                until="until_date", limit="occurrence_count")
    got = oc.apply_end_conditions(occ).orderBy("seq").collect()
    if expected is None:
        assert len(got) == 366
    else:
        assert [r.occurrence_date for r in got] == expected
        assert [r.seq for r in got] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("text,expected", [
    ("Occurs every business day effective 01-Jun-21 for 3 occurrences", [D(2022, 1, 3), D(2022, 1, 4), D(2022, 1, 5)]),
    ("Occurs the first business day of every month effective 16-Jan-21 for 3 occurrences",
     [D(2022, 1, 3), D(2022, 2, 1), D(2022, 4, 1)]),
    ("Occurs every business day effective 28-Feb-22 for 2 occurrences", [D(2022, 2, 28), D(2022, 4, 1)]),
    ("Occurs the last business day of every month effective 01-Mar-22 for 1 occurrences", [D(2022, 4, 29)]),
])
def test_counted_series_wait_for_the_calendar(spark, text, expected):
    """The calendar begins after some rules do, and has no business day in March 2022."""
    days = [(D(2022, 1, 3) + dt.timedelta(days=n),) for n in range(140)]
    cal = cl.BusinessCalendar(spark.createDataFrame(
        [d for d in days if d[0].weekday() < 5 and d[0].month != 3], "trade_date date"))
    rules = parse_text(spark.createDataFrame([(1, text)], "rule_id long, recurrence_text string"), "pattern_type",
                       "effective_date", "day_num", "target_dow", "until_date", "occurrence_count")
    got = oc.expand_occurrences(rules, cal, keep=("rule_id", "occurrence_count"), until="until_date", limit="occurrence_count")
    assert [r.occurrence_date for r in got.orderBy("seq").collect()] == expected


def test_cut_series_equal_filtered_full_series(spark, odd_dir):
    """Within the horizon, series that run to their own end are the full series filtered afterwards."""
    from recurio.plans.calendar_queries import load_calendar
    from recurio.sources import tables
    cal = load_calendar(spark, odd_dir)
    rules = parse_text(tables.schedule_rules(spark, odd_dir).select("rule_id", "recurrence_text"),
                       "pattern_type", "effective_date", "day_num", "target_dow", "until_date",
                       "occurrence_count")
    keep = ("rule_id", "until_date", "occurrence_count")
    full = oc.apply_end_conditions(oc.expand_occurrences(rules, cal, keep=keep))
    cut = (oc.expand_occurrences(rules, cal, keep=keep, until="until_date", limit="occurrence_count")
           .join(rules.select("rule_id", "effective_date"), "rule_id")
           .where("occurrence_date <= date_add(effective_date, 365)"))
    cols = ["rule_id", "occurrence_date", "seq"]
    assert full.select(cols).subtract(cut.select(cols)).count() == 0
    assert cut.select(cols).subtract(full.select(cols)).count() == 0
    assert full.count() == cut.count()


@pytest.mark.parametrize("text,count,last", [
    ("Occurs day 20 of every month effective 10-Feb-25 for 18 occurrences", 18, "2026-07-20"),
    ("Occurs every day effective 10-Feb-25 until 12-Feb-27", 733, "2027-02-12"),
    ("Occurs day 31 of every month effective 10-Feb-25 for 2147483647 occurrences", 95698, "9999-11-30"),
])
def test_rules_run_to_their_own_end(spark, text, count, last):
    rules = parse_text(spark.createDataFrame([(1, text)], "rule_id long, recurrence_text string"), "pattern_type",
                       "effective_date", "day_num", "target_dow", "until_date", "occurrence_count")
    dates = oc.expand_occurrences(rules, _weekday_calendar(spark), keep=("rule_id", "occurrence_count"),
                                  until="until_date", limit="occurrence_count")
    assert dates.selectExpr("count(*)", "string(max(occurrence_date))").first()[:] == (count, last)


WINDOW_CASES = [
    ("Occurs every day effective 03-Mar-01", [D(2026, 1, d) for d in range(1, 11)]),
    ("Occurs every 3 weeks on Friday effective 5 January 2001", [D(2026, 1, 9)]),
    ("Occurs every other week on Friday effective 02-Jan-26 for 1 occurrences", [D(2026, 1, 2)]),
    ("Occurs every day effective 01-Jan-26 for 2 occurrences", [D(2026, 1, 1), D(2026, 1, 2)]),
    ("Occurs every day effective 31-Dec-25 for 0 occurrences", []),
    ("Occurs every day effective 31-Dec-25 for 99999999999999999999 occurrences", [D(2026, 1, d) for d in range(1, 11)]),
    ("Occurs every day effective 31-Dec-25 until 02-Jan-26", [D(2026, 1, 1), D(2026, 1, 2)]),
    ("Occurs day 10 of every 5 months effective 11-Jul-25", [D(2026, 1, 10)]),
    ("Occurs day 10 of every 0 months effective 11-Jul-25", []),
    ("Occurs the first business day of every 3 months effective 03-Jun-25", [D(2026, 1, 1)]),
    ("Occurs every business day effective 09-Jan-26", [D(2026, 1, 9)]),
    (None, []),
]


def test_window_of_long_series(spark):
    rules = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(WINDOW_CASES)], "rule_id long, recurrence_text string")
    found = SeriesTable(rules, _weekday_calendar(spark)).between(D(2026, 1, 1), D(2026, 1, 10)).orderBy("occurrence_date").collect()
    for i, (text, expected) in enumerate(WINDOW_CASES):
        own = [r.occurrence_date for r in found if r.rule_id == i]
        assert own == expected, text


def test_ended_rules(spark):
    texts = ["Occurs every day effective 01-Jan-26 for 9 occurrences", "Occurs every day effective 01-Jan-26 for 10 occurrences",
             "Occurs every day effective 01-Jan-30 for 0 occurrences", "Occurs every day for 0 occurrences",
             "Occurs every day until 09-Jan-26", "Occurs every day until 10-Jan-26", "Occurs every day until 31-Feb-20"]
    rules = spark.createDataFrame([(t,) for t in texts], "recurrence_text string")
    assert end_conditions(rules, _weekday_calendar(spark), D(2026, 1, 10)).first()[:] == ("daily", 2, 4, 1, 3)


def test_weekly_load_counts_few_rules_in_each_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(series, "PART_RULES", 100, raising=False)
    between, made = SeriesTable.between, []

    def watched(*args, **options):
        made.append(between(*args, **options))
        return made[-1]

    monkeypatch.setattr(SeriesTable, "between", watched)
    rules = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS rule_id", "'A' AS account_code", "'Daily' AS frequency", "'Occurs every day effective 01-Jan-25' AS recurrence_text",
        "DATE '2025-01-01' AS start_date", "TIMESTAMP '2025-01-01 00:00:00' AS created_at")
    # One rule comes twice: it counts once, with the dates of both rows.
    rules.union(rules.where("rule_id = 7")).coalesce(1).write.parquet(f"{tmp_path}/schedule_rules.parquet")
    spark.sql("SELECT DATE '2026-01-02' AS trade_date").write.parquet(f"{tmp_path}/trade_dates.parquet")
    load = series_queries.weekly_due_load(spark, str(tmp_path), dt.date(2026, 1, 5), dt.date(2026, 1, 11)).collect()
    assert [tuple(r) for r in load] == [("A", 2026, 2, 2000, 7 * 2001)]
    parts = made[0].groupBy(F.spark_partition_id()).agg(F.countDistinct("rule_id").alias("rules")).collect()
    assert sum(p.rules for p in parts) == 2000 and max(p.rules for p in parts) < 200
