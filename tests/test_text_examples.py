"""Text parsing and classification on hand-written rules, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from recurio.operators import extract as ex

D = dt.date


def _one(spark, fn, text, *cols, frequency=None):
    df = spark.createDataFrame([(1, frequency, text)], "rule_id long, frequency string, recurrence_text string")
    row = fn(df).first()
    return tuple(row[c] for c in cols)


@pytest.mark.parametrize("text,expected", [
    ("Occurs every business day", "daily_business"),
    ("Occurs daily", "unknown"),
    ("Occurs every day", "daily"),
    ("Occurs every two weeks on Monday", "unknown"),
    ("every 3 weeks on friday", "biweekly"),
    ("Occurs the last business day of every month", "last_business"),
    ("the last business day of every 3 months", "last_business"),
    ("Occurs the first of every month", "monthly_first"),
    ("Occurs day 5 of every 3 months", "monthly_fixed"),
    ("OCCURS DAY 9 OF EVERY MONTH", "monthly_fixed"),
    ("Occurs every\tday", "unknown"),
    ("Occurs every  day", "unknown"),
    ("Occurs every\u00a0day", "unknown"),
    ("Occurs day ５ of every month", "unknown"),
    (None, "unknown"),
])
def test_classify_by_text(spark, text, expected):
    assert _one(spark, ex.classify_by_text, text, "pattern_type") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("Occurs day 5 of every 3 months", 5),
    ("Occurs the first of every month", None),
    ("DAY 9 OF EVERY MONTH", 9),
    ("day 05 of every month", 5),
    ("day 310 of every month", 310),
    ("day 0 of every month", 0),
    ("day 99999999999 of every month", None),
    (None, None),
])
def test_extract_day_of_month(spark, text, expected):
    assert _one(spark, ex.extract_day_of_month, text, "day_num") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("Occurs day 31 of every month effective 10-Feb-25", D(2025, 2, 10)),
    ("effective 31-Feb-25", None),
    ("effective 29-Feb-25", None),
    ("effective 29-FEB-24", D(2024, 2, 29)),
    ("effective 05-Jun-2025", D(2020, 6, 5)),
    ("effective 07-Mar-95", D(2095, 3, 7)),
    ("effective 5 June 2025", None),
    ("effective 10-Xyz-25", None),
    ("effective 10-Mär-25", None),
    ("effective 00-Jan-25", None),
    (None, None),
])
def test_extract_effective_date(spark, text, expected):
    assert _one(spark, ex.extract_effective_date, text, "effective_date") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("effective 31-feb-25", (31, 2, 2025)),
    ("effective 10-xyz-25", (10, None, 2025)),
    ("effective 05-jun-2025", (5, 6, 2020)),
    ("no date here", (None, None, None)),
    (None, (None, None, None)),
])
def test_extract_effective_parts(spark, text, expected):
    assert _one(spark, ex.extract_effective_parts, text, "eff_day", "eff_month_num", "eff_year") == expected


@pytest.mark.parametrize("text,expected", [
    ("until 31-Dec-25 for 3 occurrences", "31-dec-25"),
    ("FOR 3 OCCURRENCES", "3"),
    ("until 31-feb-25", "31-feb-25"),
    ("every day", None),
    (None, None),
])
def test_extract_end_condition(spark, text, expected):
    assert _one(spark, ex.extract_end_condition, text, "end_condition") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("every 2 weeks on Monday", ("monday", 1)),
    ("on monday,", ("monday", 1)),
    ("on thursday's", ("thursday", 4)),
    ("on mon", ("mon", None)),
    ("on the 5th of each month", ("the", None)),
    ("on wensday", ("wensday", None)),
    ("every day", ("", None)),
    (None, (None, None)),
])
def test_extract_weekday(spark, text, expected):
    assert _one(spark, ex.extract_weekday, text, "weekday_text", "target_dow") == expected


@pytest.mark.parametrize("text,expected", [
    ("every 2 weeks on monday", 2),
    ("EVERY 3 WEEKS ON FRIDAY", 3),
    ("every two weeks on sunday", 2),
    ("every other week", 2),
    ("every day", None),
    ("every 99999999999 weeks", None),
    (None, None),
])
def test_extract_week_interval(spark, text, expected):
    assert _one(spark, ex.extract_week_interval, text, "week_interval") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("effective 5 June 2025", D(2025, 6, 5)),
    ("effective 05-jun-25", None),
    ("effective 31 april 2026", None),
    ("effective 5 jun 2025", None),
    ("effective 5 juni 2025", None),
    (None, None),
])
def test_extract_long_effective_date(spark, text, expected):
    assert _one(spark, ex.extract_long_effective_date, text, "long_effective_date") == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("day 15 of every month effective 31-feb-25", False),
    ("day 15 of every month effective 10-xyz-25", True),
    ("the first of every month effective 10-feb-25", True),
    ("day 0 of every month effective 10-feb-25", False),
    (None, True),
])
def test_flag_invalid_monthly(spark, text, expected):
    assert _one(spark, ex.flag_invalid_monthly, text, "is_invalid") == (expected,)


@pytest.mark.parametrize("frequency,text,ptype,value", [
    ("Daily", "Occurs every business day", "business_day", "every"),
    ("Daily", "Occurs daily", None, None),
    ("daily", "Occurs every day", None, None),
    ("Every other Week", "Occurs every two weeks on Monday", "bi_weekly", "monday"),
    ("Monthly", "Occurs the last business day of every month", "business_day", "last"),
    ("Monthly", "Occurs the first of every month", "monthly", "1"),
    ("Monthly", None, "monthly", None),
    ("Quarterly", "Occurs day 5 of every 3 months", "quarterly", "5"),
    ("Annually", "Occurs every June", "annual", ""),
    ("One-Time", "Occurs once", "one_time", None),
    (" Monthly", "Occurs day 5 of every month", None, None),
    (None, "Occurs day 5 of every month", None, None),
])
def test_label_frequency_patterns(spark, frequency, text, ptype, value):
    got = _one(spark, ex.extract_pattern_value, text, "pattern_type", "pattern_value", frequency=frequency)
    assert got == (ptype, value)
