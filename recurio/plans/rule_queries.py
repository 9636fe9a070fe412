"""Jobs that apply one due-date rule to the schedules of its kind.

Date-only rules are projections of the rules scan.  Business-day rules add a
lookup join against the calendar (broadcast after the size check).  Rules
that merge identical (text, date) schedules end with one ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.functions import dates as dx
from recurio.operators import numbering
from recurio.operators import rules as ru
from recurio.operators.extract import parse_text
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans.sqlparts import PARSED_RULES_CTE
from recurio.sources import tables


def parsed_rules(spark: SparkSession, data_dir: str, *fields: str,
                 cols: tuple[str, ...] = ("rule_id", "recurrence_text")) -> DataFrame:
    """The rules' ``cols`` with the named text fields parsed."""
    return parse_text(tables.schedule_rules(spark, data_dir).select(*cols), *fields)


def _of_type(df: DataFrame, pattern_type: str) -> DataFrame:
    return df.where(F.col("pattern_type") == pattern_type)


# Clamp of day n into the month of date m, and the monthly due date, the DuckDB way.
def _clamp_sql(m: str, n: str) -> str:
    return (f"(CASE WHEN {n} >= 1 THEN CAST(date_trunc('month', {m}) AS DATE) "
            f"+ CAST(least({n}, day(last_day({m}))) - 1 AS INTEGER) END)")


_NEXT_MONTH = "CAST(date_trunc('month', effective_date) + INTERVAL 1 MONTH AS DATE)"
_NEXT_MONTHLY_SQL = (f"(CASE WHEN {_clamp_sql('effective_date', 'day_num')} >= effective_date "
                     f"THEN {_clamp_sql('effective_date', 'day_num')} "
                     f"ELSE {_clamp_sql(_NEXT_MONTH, 'day_num')} END)")


def monthly_day_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day N of the effective date's own month, and whether it falls before that date."""
    rules = parsed_rules(spark, data_dir, "effective_date", "day_num")
    return ru.monthly_day_in_month(rules).select("rule_id", "derived_date", "needs_next_month")


MONTHLY_DAY_IN_MONTH_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, {_clamp_sql('effective_date', 'day_num')} AS derived_date,
       {_clamp_sql('effective_date', 'day_num')} < effective_date AS needs_next_month
FROM parsed"""


def next_monthly_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 'day N of every month' due date on or after the effective date."""
    rules = parsed_rules(spark, data_dir, "effective_date", "day_num")
    return ru.next_monthly_day(rules).select("rule_id", "derived_date")


NEXT_MONTHLY_DAY_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, {_NEXT_MONTHLY_SQL} AS derived_date FROM parsed"""


def monthly_next_due_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next monthly due date rendered dd-MM-yyyy; every row kept, invalid ones NULL."""
    rules = parsed_rules(spark, data_dir, "effective_date", "day_num")
    return (ru.next_monthly_day(rules)
            .select("rule_id", "recurrence_text",
                    dx.ddmmyyyy(F.col("derived_date")).alias("derived_date_text")))


MONTHLY_NEXT_DUE_TEXT_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, recurrence_text, strftime({_NEXT_MONTHLY_SQL}, '%d-%m-%Y') AS derived_date_text
FROM parsed"""


def first_business_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First business day of the effective date's month for first-business-day rules."""
    cal = load_calendar(spark, data_dir)
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date"), "first_business")
    return ru.first_business_day_of_month(rules, cal)


def _month_bound_sql(ptype: str, agg: str) -> str:
    return f"""WITH {PARSED_RULES_CTE}, {CALENDAR_CTE}
SELECT p.recurrence_text, p.effective_date, {agg}(c.b) AS derived_date
FROM parsed p JOIN cal c ON year(c.b) = year(p.effective_date) AND month(c.b) = month(p.effective_date)
WHERE p.pattern_type = '{ptype}'
GROUP BY p.recurrence_text, p.effective_date"""


FIRST_BUSINESS_DAY_OF_MONTH_SQL = _month_bound_sql("first_business", "min")


def last_business_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last business day of the effective date's month for last-business-day rules."""
    cal = load_calendar(spark, data_dir)
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date"), "last_business")
    return ru.last_business_day_of_month(rules, cal)


LAST_BUSINESS_DAY_OF_MONTH_SQL = _month_bound_sql("last_business", "max")


def first_business_day_on_or_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """First business day on or after the effective date for every-business-day rules."""
    cal = load_calendar(spark, data_dir)
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date"), "daily_business")
    return ru.first_business_day_on_or_after(rules, cal)


FIRST_BUSINESS_DAY_ON_OR_AFTER_SQL = f"""WITH {PARSED_RULES_CTE}, {CALENDAR_CTE}
SELECT p.recurrence_text, p.effective_date, min(c.b) AS derived_date
FROM parsed p JOIN cal c ON c.b >= p.effective_date
WHERE p.pattern_type = 'daily_business'
GROUP BY p.recurrence_text, p.effective_date"""


def daily_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First occurrence of every-day rules: the effective date itself."""
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date"), "daily")
    return ru.daily_first_occurrence(rules).select("rule_id", "effective_date", "derived_date")


DAILY_FIRST_OCCURRENCE_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, effective_date, effective_date AS derived_date FROM parsed WHERE pattern_type = 'daily'"""


def biweekly_date_series(spark: SparkSession, data_dir: str, horizon_days: int = 365) -> DataFrame:
    """Every fortnightly occurrence of each biweekly rule within the horizon."""
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date", "target_dow"),
                     "biweekly")
    return ru.biweekly_date_series(rules, horizon_days=horizon_days)


BIWEEKLY_DATE_SERIES_SQL = f"""WITH {PARSED_RULES_CTE},
days AS (
  SELECT rule_id, CAST(effective_date + CAST(k AS INTEGER) AS DATE) AS d, target_dow
  FROM parsed, range(0, 366) r(k)
  WHERE pattern_type = 'biweekly' AND effective_date IS NOT NULL AND target_dow IS NOT NULL
), hits AS (
  SELECT rule_id, d, min(d) OVER (PARTITION BY rule_id) AS first_d FROM days WHERE isodow(d) = target_dow
)
SELECT rule_id, d AS occurrence_date FROM hits WHERE (d - first_d) % 14 = 0"""


def biweekly_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First target weekday on or after the effective date for biweekly rules."""
    rules = _of_type(parsed_rules(spark, data_dir, "pattern_type", "effective_date", "target_dow"),
                     "biweekly")
    return ru.biweekly_first_occurrence(rules)


BIWEEKLY_FIRST_OCCURRENCE_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT recurrence_text, effective_date, min(CAST(effective_date + CAST(k AS INTEGER) AS DATE)) AS derived_date
FROM parsed, range(0, 7) r(k)
WHERE pattern_type = 'biweekly' AND effective_date IS NOT NULL AND target_dow IS NOT NULL
  AND isodow(CAST(effective_date + CAST(k AS INTEGER) AS DATE)) = target_dow
GROUP BY recurrence_text, effective_date"""


def fortnightly_next_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fortnightly date from the start date: first target weekday on or after it, plus 14."""
    rules = parsed_rules(spark, data_dir, "target_dow", cols=("rule_id", "start_date", "recurrence_text"))
    return ru.biweekly_next_inclusive(rules).select(
        "rule_id", "start_date", "recurrence_text", "next_occurrence_date")


def _fortnight_sql(lo: int, hi: int, plus: int) -> str:
    return f"""WITH {PARSED_RULES_CTE},
hit AS (
  SELECT rule_id, min(CAST(start_date + CAST(k AS INTEGER) AS DATE)) AS d
  FROM parsed, range({lo}, {hi}) r(k)
  WHERE isodow(CAST(start_date + CAST(k AS INTEGER) AS DATE)) = target_dow
  GROUP BY rule_id
)
SELECT p.rule_id, p.start_date, p.recurrence_text, CAST(h.d + {plus} AS DATE) AS next_occurrence_date
FROM parsed p LEFT JOIN hit h USING (rule_id)"""


FORTNIGHTLY_NEXT_INCLUSIVE_SQL = _fortnight_sql(0, 7, 14)


def fortnightly_next_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fortnightly date: first target weekday strictly after start date + 14."""
    rules = parsed_rules(spark, data_dir, "target_dow", cols=("rule_id", "start_date", "recurrence_text"))
    return ru.biweekly_next_strict(rules).select(
        "rule_id", "start_date", "recurrence_text", "next_occurrence_date")


FORTNIGHTLY_NEXT_STRICT_SQL = _fortnight_sql(15, 22, 0)


def first_business_day_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """For keyed effective dates: this month's first business day if not passed, else next month's."""
    cal = load_calendar(spark, data_dir)
    return ru.next_first_business_day(tables.effective_dates(spark, data_dir), cal).select(
        "id", "effective_date", "final_derived_date")


FIRST_BUSINESS_DAY_DUE_SQL = f"""WITH {CALENDAR_CTE},
firsts AS (SELECT year(b) AS y, month(b) AS m, min(b) AS f FROM cal GROUP BY 1, 2)
SELECT e.id, e.effective_date,
  CASE WHEN t.f IS NOT NULL AND e.effective_date <= t.f THEN t.f ELSE n.f END AS final_derived_date
FROM effective_dates e
LEFT JOIN firsts t ON t.y = year(e.effective_date) AND t.m = month(e.effective_date)
LEFT JOIN firsts n ON n.y = year(e.effective_date + INTERVAL 1 MONTH)
                  AND n.m = month(e.effective_date + INTERVAL 1 MONTH)"""


def daily_roll_to_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start dates of 'Daily'-labelled schedules rolled forward to the next trade date."""
    cal = load_calendar(spark, data_dir)
    rules = (tables.schedule_rules(spark, data_dir).select("rule_id", "frequency", "start_date")
             .where(F.col("frequency") == "Daily"))
    return ru.roll_to_business_day(rules, cal, "start_date").select("rule_id", "start_date", "derived_date")


DAILY_ROLL_TO_TRADE_DATE_SQL = f"""WITH {CALENDAR_CTE}
SELECT r.rule_id, r.start_date, min(c.b) AS derived_date
FROM schedule_rules r JOIN cal c ON c.b >= r.start_date
WHERE r.frequency = 'Daily'
GROUP BY r.rule_id, r.start_date"""


def number_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rules 1 ... n by start date (NULLs first), ties by rule id."""
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "start_date")
    return numbering.number_rows(rules, order_by=("start_date", "rule_id")).select(
        "rule_id", "start_date", "row_id")


NUMBER_SCHEDULES_SQL = """
SELECT rule_id, start_date, row_number() OVER (ORDER BY start_date ASC NULLS FIRST, rule_id) AS row_id
FROM schedule_rules"""


def roll_to_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule's start date rolled forward to the earliest trade date on or after it.

    Rules with no start date, or starting after the calendar's last day, are
    dropped; a start before the calendar maps to its first day.
    """
    cal = load_calendar(spark, data_dir)
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "start_date")
    return ru.roll_to_business_day(rules, cal, "start_date").select("rule_id", "start_date", "derived_date")


ROLL_TO_BUSINESS_DAY_SQL = f"""WITH {CALENDAR_CTE}
SELECT r.rule_id, r.start_date, min(c.b) AS derived_date
FROM schedule_rules r JOIN cal c ON c.b >= r.start_date
GROUP BY r.rule_id, r.start_date"""
