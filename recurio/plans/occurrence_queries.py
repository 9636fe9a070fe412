"""Jobs that expand rules into series of occurrence dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurio.operators import occurrences as oc
from recurio.operators.extract import parse_text
from recurio.operators.resolve import resolve_schedules
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans.resolve_queries import RESOLVED_CTE
from recurio.plans.sqlparts import PARSED_RULES_CTE
from recurio.sources import tables


def expand_occurrences_within_horizon(spark: SparkSession, data_dir: str,
                                      horizon_days: int = 365) -> DataFrame:
    """Every occurrence date of each resolvable rule within ``horizon_days`` after its effective date."""
    cal = load_calendar(spark, data_dir)
    rules = parse_text(tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text"),
                       "pattern_type", "effective_date", "day_num", "target_dow")
    return oc.expand_occurrences(rules, cal, horizon_days).select("rule_id", "occurrence_date")


EXPAND_OCCURRENCES_WITHIN_HORIZON_SQL = f"""WITH {PARSED_RULES_CTE}, {CALENDAR_CTE},
months AS (SELECT date_trunc('month', b) AS m, min(b) AS f, max(b) AS l FROM cal GROUP BY 1),
days AS (
  SELECT p.rule_id, p.pattern_type, p.day_num, p.target_dow, p.effective_date,
         CAST(p.effective_date + CAST(k AS INTEGER) AS DATE) AS d
  FROM parsed p, range(0, 366) r(k)
  WHERE p.effective_date IS NOT NULL AND p.pattern_type <> 'unknown'
), firsts AS (
  SELECT rule_id, min(d) AS f FROM days
  WHERE pattern_type = 'biweekly' AND isodow(d) = target_dow GROUP BY 1
)
SELECT d.rule_id, d.d AS occurrence_date
FROM days d
LEFT JOIN months mo ON mo.m = date_trunc('month', d.d)
LEFT JOIN firsts fi ON fi.rule_id = d.rule_id
WHERE (d.pattern_type = 'daily')
   OR (d.pattern_type = 'daily_business' AND d.d IN (SELECT b FROM cal))
   OR (d.pattern_type = 'biweekly' AND isodow(d.d) = d.target_dow AND (d.d - fi.f) % 14 = 0)
   OR (d.pattern_type = 'first_business' AND d.d = mo.f)
   OR (d.pattern_type = 'last_business' AND d.d = mo.l)
   OR (d.pattern_type = 'monthly_fixed' AND d.day_num >= 1 AND day(d.d) = least(d.day_num, day(last_day(d.d))))
   OR (d.pattern_type = 'monthly_first' AND day(d.d) = 1)"""


def next_n_occurrences(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The first ``n`` due dates of each resolved rule, each derived from the one before."""
    cal = load_calendar(spark, data_dir)
    resolved = resolve_schedules(tables.schedule_rules(spark, data_dir), cal, with_parts=True)
    return oc.next_occurrences(resolved, cal, n).select("rule_id", "seq", "occurrence_date")


def _clamp(m: str, n: str) -> str:
    return (f"CAST(date_trunc('month', {m}) AS DATE) + CAST(least({n}, day(last_day({m}))) - 1 AS INTEGER)")


NEXT_N_OCCURRENCES_SQL = f"""WITH {RESOLVED_CTE},
r AS (SELECT * FROM resolved WHERE derived_date IS NOT NULL),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 12) t(k)),
months AS (
  SELECT date_trunc('month', b) AS m, min(b) AS f, max(b) AS l FROM cal GROUP BY 1
), plain AS (
  SELECT r.rule_id, ks.k + 1 AS seq,
    CASE r.pattern_type
      WHEN 'daily' THEN CAST(r.derived_date + ks.k AS DATE)
      WHEN 'biweekly' THEN CAST(r.derived_date + 14 * ks.k AS DATE)
      WHEN 'monthly_fixed' THEN {_clamp("CAST(date_trunc('month', r.derived_date) + to_months(ks.k) AS DATE)", 'r.day_num')}
      WHEN 'monthly_first' THEN CAST(date_trunc('month', r.derived_date) + to_months(ks.k) AS DATE)
    END AS occurrence_date
  FROM r, ks WHERE r.pattern_type IN ('daily', 'biweekly', 'monthly_fixed', 'monthly_first')
), business AS (
  SELECT r.rule_id, CAST(row_number() OVER (PARTITION BY r.rule_id ORDER BY c.b) AS INTEGER) AS seq,
         c.b AS occurrence_date
  FROM r JOIN cal c ON c.b >= r.derived_date WHERE r.pattern_type = 'daily_business'
), by_month AS (
  SELECT r.rule_id, CAST(row_number() OVER (PARTITION BY r.rule_id ORDER BY mo.m) AS INTEGER) AS seq,
         CASE WHEN r.pattern_type = 'first_business' THEN mo.f ELSE mo.l END AS occurrence_date
  FROM r JOIN months mo ON mo.m >= date_trunc('month', r.derived_date)
  WHERE r.pattern_type IN ('first_business', 'last_business')
)
SELECT rule_id, CAST(seq AS INTEGER) AS seq, occurrence_date FROM plain
UNION ALL SELECT * FROM business WHERE seq <= 12
UNION ALL SELECT * FROM by_month WHERE seq <= 12"""


def apply_end_conditions(spark: SparkSession, data_dir: str, horizon_days: int = 365) -> DataFrame:
    """Each rule's occurrences up to its 'until' date or for its 'for N occurrences' count.

    Output: ``rule_id, seq, occurrence_date, end_condition``; rules without an
    end condition are listed for ``horizon_days``.
    """
    cal = load_calendar(spark, data_dir)
    rules = parse_text(tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text"),
                       "pattern_type", "effective_date", "day_num", "target_dow", "end_condition",
                       "until_date", "occurrence_count")
    occ = oc.expand_occurrences(rules, cal, horizon_days,
                                keep=("rule_id", "end_condition", "until_date", "occurrence_count"),
                                until="until_date", limit="occurrence_count")
    return oc.apply_end_conditions(occ).select("rule_id", "seq", "occurrence_date", "end_condition")


def next_periodic_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First due dates of quarterly, half-yearly, annual and one-time rules, and the trade date they roll to.

    See :func:`recurio.operators.occurrences.periodic_due_dates` for the rules.
    """
    cal = load_calendar(spark, data_dir)
    rules = tables.schedule_rules(spark, data_dir).select("rule_id", "frequency", "recurrence_text", "start_date")
    return oc.periodic_due_dates(rules, cal)
