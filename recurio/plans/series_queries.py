"""Jobs over whole due-date series: a window's dates, the load per week, and which rules have ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.functions import vocab
from recurio.operators.series import SeriesTable, end_conditions
from recurio.plans import text_queries
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans.sqlparts import PARSED_RULES_CTE, case_position, valid_date
from recurio.sources import tables

QUARTER = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def occurrences_in_window(spark: SparkSession, data_dir: str, first: dt.date = QUARTER[0], last: dt.date = QUARTER[1]) -> DataFrame:
    """Every due date from ``first`` to ``last`` of every rule, whenever the rule began."""
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text")
    return SeriesTable(rules, load_calendar(spark, data_dir)).between(first, last).select("rule_id", "occurrence_date")


_UNTIL = "regexp_extract(end_condition, '^(\\d{2})-([a-z]{3})-(\\d{2})$', %d)"
# Every date of every series up to a day, listed from the series' start and numbered.
SERIES_CTE = f"""{PARSED_RULES_CTE}, {CALENDAR_CTE},
long_dates AS ({text_queries.EXTRACT_LONG_EFFECTIVE_DATE_SQL}), weeks AS ({text_queries.EXTRACT_WEEK_INTERVAL_SQL}),
ends AS ({text_queries.EXTRACT_END_CONDITION_SQL}),
months AS (SELECT date_trunc('month', b) AS m, min(b) AS f, max(b) AS l FROM cal GROUP BY 1),
wide AS (
  SELECT p.rule_id, p.pattern_type, p.day_num, p.target_dow, w.week_interval, e.end_condition,
         coalesce(p.effective_date, l.long_effective_date) AS e,
         CASE WHEN regexp_matches(lt, 'every \\d+ months')
              THEN try_cast(regexp_extract(lt, 'every (\\d+) months', 1) AS INTEGER) ELSE 1 END AS month_interval,
         {valid_date(f"try_cast(nullif({_UNTIL % 3}, '') AS INTEGER) + 2000",
                     case_position(f"nullif({_UNTIL % 2}, '')", vocab.MONTH_ABBREVIATIONS),
                     f"try_cast(nullif({_UNTIL % 1}, '') AS INTEGER)")} AS until_date,
         CASE WHEN regexp_matches(e.end_condition, '^\\d+$') THEN coalesce(try_cast(e.end_condition AS BIGINT), 9e18::BIGINT) END AS n
  FROM parsed p JOIN long_dates l USING (rule_id) JOIN weeks w USING (rule_id) JOIN ends e USING (rule_id)
), days AS (
  SELECT r.*, CAST(d AS DATE) AS d FROM wide r, range(r.e, DATE '2026-04-01', INTERVAL 1 DAY) t(d)
  WHERE r.e < DATE '2026-04-01'
), dated AS (
  SELECT days.*, year(d) * 12 + month(d) AS mo, min(CASE WHEN isodow(d) = target_dow THEN d END) OVER (PARTITION BY rule_id) AS f0,
    CASE pattern_type WHEN 'first_business' THEN d = f WHEN 'last_business' THEN d = l WHEN 'monthly_first' THEN day(d) = 1
         WHEN 'monthly_fixed' THEN day_num >= 1 AND day(d) = least(day_num, day(last_day(d))) END AS in_month
  FROM days LEFT JOIN months ON m = date_trunc('month', d)
), begun AS (
  SELECT *, CASE WHEN max(CASE WHEN in_month AND mo = year(e) * 12 + month(e) THEN 1 ELSE 0 END) OVER (PARTITION BY rule_id) = 1
                 THEN year(e) * 12 + month(e) ELSE year(e) * 12 + month(e) + 1 END AS mo0
  FROM dated
), series AS (
  SELECT rule_id, pattern_type, until_date, n, d, row_number() OVER (PARTITION BY rule_id ORDER BY d) AS seq FROM begun
  WHERE pattern_type = 'daily' OR (pattern_type = 'daily_business' AND d IN (SELECT b FROM cal))
     OR ((pattern_type = 'biweekly' OR pattern_type = 'unknown') AND week_interval >= 1 AND isodow(d) = target_dow
         AND (d - f0) % (7 * CAST(week_interval AS BIGINT)) = 0)
     OR (in_month AND month_interval >= 1 AND mo >= mo0 AND (mo - mo0) % month_interval = 0)
)"""

OCCURRENCES_IN_WINDOW_SQL = f"""WITH {SERIES_CTE}
SELECT rule_id, d AS occurrence_date FROM series
WHERE d >= DATE '2026-01-01' AND (until_date IS NULL OR d <= until_date) AND (n IS NULL OR seq <= n)"""


def weekly_due_load(spark: SparkSession, data_dir: str, first: dt.date = QUARTER[0], last: dt.date = QUARTER[1]) -> DataFrame:
    """Rules due and due dates per account and ISO week from ``first`` to ``last``, for capacity planning.

    Dates are first counted per rule and week, where they are made, so a hot account costs its
    weeks, not its due dates.  All dates of a rule are made in one task, so these counts are not
    sent on, and a task holds those of a bounded number of rules.
    """
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "account_code", "recurrence_text")
    due = SeriesTable(rules, load_calendar(spark, data_dir)).between(first, last, together="rule_id")
    week = {"iso_year": F.extract(F.lit("YEAROFWEEK"), "occurrence_date"), "iso_week": F.weekofyear("occurrence_date")}
    per_rule = due.withColumns(week).groupBy("rule_id", "account_code", *week).agg(F.count(F.lit(1)).alias("dates"))
    return per_rule.groupBy("account_code", *week).agg(F.count(F.lit(1)).alias("rules"), F.sum("dates").alias("occurrences"))


WEEKLY_DUE_LOAD_SQL = f"""SELECT account_code, CAST(isoyear(occurrence_date) AS INTEGER) AS iso_year,
  CAST(week(occurrence_date) AS INTEGER) AS iso_week, count(DISTINCT rule_id) AS rules, count(*) AS occurrences
FROM ({OCCURRENCES_IN_WINDOW_SQL}) JOIN schedule_rules USING (rule_id) GROUP BY 1, 2, 3"""


def end_condition_summary(spark: SparkSession, data_dir: str, as_of: dt.date = QUARTER[0]) -> DataFrame:
    """Per pattern type, how many rules end by date, by count or never, and how many had ended before ``as_of``."""
    rules = tables.schedule_rules(spark, data_dir).select("recurrence_text")
    return end_conditions(rules, load_calendar(spark, data_dir), as_of)


END_CONDITION_SUMMARY_SQL = f"""WITH {SERIES_CTE},
passed AS (SELECT rule_id, count(*) FILTER (d < DATE '2026-01-01') AS dates, true AS listed FROM series GROUP BY 1)
SELECT pattern_type, count(until_date) AS ends_by_date, count(n) AS ends_by_count,
       count(*) FILTER (until_date IS NULL AND n IS NULL) AS never_ends,
       count(*) FILTER (until_date < DATE '2026-01-01' OR dates >= n OR (n = 0 AND listed)) AS already_ended
FROM wide LEFT JOIN passed USING (rule_id) GROUP BY 1"""
