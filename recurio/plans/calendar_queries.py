"""Jobs over the trade-date calendar: month indexes, the cleaned calendar, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.operators import calendar as cl
from recurio.operators.extract import parse_text
from recurio.plans.sqlparts import PARSED_RULES_CTE
from recurio.sources import sinks, tables


def load_calendar(spark: SparkSession, data_dir: str) -> cl.BusinessCalendar:
    """The business calendar of ``{data_dir}/trade_dates.parquet``."""
    return cl.BusinessCalendar(tables.trade_dates(spark, data_dir), "trade_date")


CALENDAR_CTE = """
cal AS (SELECT DISTINCT trade_date AS b FROM trade_dates WHERE trade_date IS NOT NULL)"""


def month_first_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first business day of every calendar month that has one."""
    return cl.month_first_business_day(load_calendar(spark, data_dir))


MONTH_FIRST_BUSINESS_DAY_SQL = f"""WITH {CALENDAR_CTE}
SELECT CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month, min(b) AS first_business_date
FROM cal GROUP BY 1, 2"""


def month_business_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last business day and the business-day count of every month."""
    return cl.month_business_day_bounds(load_calendar(spark, data_dir))


MONTH_BUSINESS_DAY_BOUNDS_SQL = f"""WITH {CALENDAR_CTE}
SELECT CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month,
       min(b) AS first_business_date, max(b) AS last_business_date, count(*) AS business_days
FROM cal GROUP BY 1, 2"""


def clean_trade_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned calendar (distinct dates, each with the next business day) and return it."""
    out = out_dir or sinks.job_dir(spark, "clean_trade_calendar", data_dir)
    cleaned = cl.clean_calendar(load_calendar(spark, data_dir))
    return sinks.write_and_read(spark, cleaned.coalesce(1), out)


CLEAN_TRADE_CALENDAR_SQL = f"""WITH {CALENDAR_CTE}
SELECT b AS trade_date, lead(b) OVER (ORDER BY b) AS next_trade_date FROM cal"""


def calendar_missing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Friday dates within the calendar's span that it lacks."""
    return cl.missing_weekdays(load_calendar(spark, data_dir))


CALENDAR_MISSING_WEEKDAYS_SQL = f"""WITH {CALENDAR_CTE},
span AS (SELECT min(b) AS lo, max(b) AS hi FROM cal),
days AS (SELECT CAST(lo + CAST(k AS INTEGER) AS DATE) AS d FROM span, range(0, 4000000) r(k) WHERE k <= hi - lo)
SELECT d AS missing_date FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT b FROM cal)"""


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Monday-to-Friday calendar over the trade calendar's own span, generated on the cluster."""
    cal = load_calendar(spark, data_dir)
    if not cal.count:
        return cal.dates.limit(0)
    return cl.weekday_calendar(spark, cal.lo, cal.hi)


BUSINESS_CALENDAR_SQL = f"""WITH {CALENDAR_CTE},
span AS (SELECT min(b) AS lo, max(b) AS hi FROM cal)
SELECT CAST(lo + CAST(k AS INTEGER) AS DATE) AS business_date
FROM span, range(0, 4000000) r(k) WHERE k <= hi - lo AND isodow(CAST(lo + CAST(k AS INTEGER) AS DATE)) <= 5"""


def schedules_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose effective date lies before the calendar's first day or after its last."""
    cal = load_calendar(spark, data_dir)
    rules = parse_text(tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text"),
                       "effective_date")
    pos = cl.calendar_span_position(cal, F.col("effective_date"))
    return (rules.withColumn("position", pos).where(F.col("position").isNotNull())
            .select("rule_id", "effective_date", "position"))


SCHEDULES_OUTSIDE_CALENDAR_SQL = f"""WITH {PARSED_RULES_CTE}, {CALENDAR_CTE},
span AS (SELECT min(b) AS lo, max(b) AS hi FROM cal)
SELECT rule_id, effective_date, CASE WHEN effective_date < lo THEN 'before' ELSE 'after' END AS position
FROM parsed, span WHERE effective_date < lo OR effective_date > hi"""
