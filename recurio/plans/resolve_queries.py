"""The flagship resolve job and the reports built on its result.

``resolve_recurrence_dates`` scans the rules once and joins the calendar's
day lookup once (broadcast after the size check), so the rules are never
shuffled.  Reports aggregate the resolved rows with partial (map-side)
aggregation, which keeps a hot account or a hot date to one row per task
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurio.functions import dates as dx
from recurio.operators.calendar import BusinessCalendar, weekday_calendar
from recurio.operators.extract import parse_text
from recurio.operators.repair import with_repaired_text
from recurio.operators.resolve import resolve_schedules, with_due_date
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans import text_queries
from recurio.plans.rule_queries import _clamp_sql
from recurio.plans.sqlparts import parsed_cte
from recurio.sources import sinks, tables

RESOLVED_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("pattern_type", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("derived_date", T.DateType()),
    T.StructField("derived_date_text", T.StringType()),
])


def resolved_rules(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("rule_id",),
                   with_parts: bool = False) -> DataFrame:
    """Every rule resolved against the calendar (not written); ``keep`` columns carried along."""
    cal = load_calendar(spark, data_dir)
    rules = tables.schedule_rules(spark, data_dir)
    return resolve_schedules(rules, cal, keep=keep, with_parts=with_parts)


def resolve_recurrence_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: resolve every rule to its pattern type, effective date and first due date.

    Reads ``schedule_rules`` and ``trade_dates`` with declared schemas, keeps
    every input row (unresolved ones with NULL dates), writes the resolved
    table keyed by ``rule_id`` and returns the table as written.
    """
    out = out_dir or sinks.job_dir(spark, "resolved_recurrence_dates", data_dir)
    sinks.overwrite_parquet(resolved_rules(spark, data_dir), out)
    return spark.read.schema(RESOLVED_SCHEMA).parquet(out)


_NEXT_MONTH = "CAST(date_trunc('month', p.effective_date) + INTERVAL 1 MONTH AS DATE)"


def _next_monthly(n: str) -> str:
    same = _clamp_sql("p.effective_date", n)
    return f"(CASE WHEN {same} >= p.effective_date THEN {same} ELSE {_clamp_sql(_NEXT_MONTH, n)} END)"


def resolved_body(source: str = "schedule_rules", prefix: str = "") -> str:
    """CTEs ending in ``{prefix}resolved``: every rule of ``source`` with its due date.

    Stated with range joins and day series; needs the ``cal`` CTE before it.
    """
    return f"{parsed_cte(source, prefix)}, {due_dates_cte(f'{prefix}parsed', f'{prefix}resolved')}"


def due_dates_cte(parsed: str, name: str) -> str:
    """The CTE ``name``: the rows of ``parsed`` with their due dates."""
    return f"""{name} AS (
  SELECT p.rule_id, p.account_code, p.recurrence_text, p.pattern_type, p.effective_date,
         p.day_num, p.target_dow,
    CASE p.pattern_type
      WHEN 'daily' THEN p.effective_date
      WHEN 'daily_business' THEN (SELECT min(c.b) FROM cal c WHERE c.b >= p.effective_date)
      WHEN 'biweekly' THEN (SELECT min(CAST(p.effective_date + CAST(k AS INTEGER) AS DATE))
                            FROM range(0, 7) r(k)
                            WHERE isodow(CAST(p.effective_date + CAST(k AS INTEGER) AS DATE)) = p.target_dow)
      WHEN 'first_business' THEN (SELECT min(c.b) FROM cal c WHERE year(c.b) = year(p.effective_date)
                                    AND month(c.b) = month(p.effective_date))
      WHEN 'last_business' THEN (SELECT max(c.b) FROM cal c WHERE year(c.b) = year(p.effective_date)
                                   AND month(c.b) = month(p.effective_date))
      WHEN 'monthly_fixed' THEN {_next_monthly('p.day_num')}
      WHEN 'monthly_first' THEN {_next_monthly('1')}
    END AS derived_date
  FROM {parsed} p
)"""


# Every schedule rule with its due date.
RESOLVED_CTE = f"{CALENDAR_CTE}, {resolved_body()}"

RESOLVE_RECURRENCE_DATES_SQL = f"""WITH {RESOLVED_CTE}
SELECT rule_id, pattern_type, effective_date, derived_date, strftime(derived_date, '%d-%m-%Y') AS derived_date_text
FROM resolved"""


def due_counts_by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules falling due per account and due month."""
    r = resolved_rules(spark, data_dir, keep=("rule_id", "account_code"))
    return (r.where(F.col("derived_date").isNotNull())
            .groupBy("account_code", F.date_format("derived_date", "yyyy-MM").alias("due_month"))
            .agg(F.count(F.lit(1)).alias("rules")))


DUE_COUNTS_BY_ACCOUNT_MONTH_SQL = f"""WITH {RESOLVED_CTE}
SELECT account_code, strftime(derived_date, '%Y-%m') AS due_month, count(*) AS rules
FROM resolved WHERE derived_date IS NOT NULL GROUP BY 1, 2"""


def due_weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First due dates per pattern type and ISO weekday."""
    r = resolved_rules(spark, data_dir)
    return (r.where(F.col("derived_date").isNotNull())
            .groupBy("pattern_type", dx.iso_weekday(F.col("derived_date")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("rules")))


DUE_WEEKDAY_DISTRIBUTION_SQL = f"""WITH {RESOLVED_CTE}
SELECT pattern_type, CAST(isodow(derived_date) AS INTEGER) AS weekday, count(*) AS rules
FROM resolved WHERE derived_date IS NOT NULL GROUP BY 1, 2"""


def rules_due_in_window(spark: SparkSession, data_dir: str,
                        window_start: dt.date = dt.date(2026, 1, 1),
                        window_end: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Rules whose first due date falls inside [window_start, window_end]."""
    r = resolved_rules(spark, data_dir, keep=("rule_id", "account_code"))
    return (r.where(F.col("derived_date").between(F.lit(window_start), F.lit(window_end)))
            .select("rule_id", "account_code", "pattern_type", "derived_date"))


RULES_DUE_IN_WINDOW_SQL = f"""WITH {RESOLVED_CTE}
SELECT rule_id, account_code, pattern_type, derived_date FROM resolved
WHERE derived_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'"""


def next_due_per_account(spark: SparkSession, data_dir: str,
                         as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per account, the earliest due date on or after ``as_of``, how many rules share it, and the first."""
    r = resolved_rules(spark, data_dir, keep=("rule_id", "account_code"))
    per_day = (r.where(F.col("derived_date") >= F.lit(as_of))
               .groupBy("account_code", "derived_date")
               .agg(F.count(F.lit(1)).alias("rules_due"), F.min("rule_id").alias("first_rule_id")))
    best = (per_day.groupBy("account_code")
            .agg(F.min(F.struct("derived_date", "rules_due", "first_rule_id")).alias("b")))
    return best.select("account_code", F.col("b.derived_date").alias("next_due_date"),
                       F.col("b.rules_due").alias("rules_due"), F.col("b.first_rule_id").alias("first_rule_id"))


NEXT_DUE_PER_ACCOUNT_SQL = f"""WITH {RESOLVED_CTE},
due AS (SELECT * FROM resolved WHERE derived_date >= DATE '2026-01-01'),
nxt AS (SELECT account_code, min(derived_date) AS next_due_date FROM due GROUP BY 1)
SELECT n.account_code, n.next_due_date, count(*) AS rules_due, min(d.rule_id) AS first_rule_id
FROM nxt n JOIN due d ON d.account_code = n.account_code AND d.derived_date = n.next_due_date
GROUP BY 1, 2"""


def busiest_due_days(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` dates on which the most rules first fall due, ties ranked by the earlier date."""
    r = resolved_rules(spark, data_dir)
    counts = (r.where(F.col("derived_date").isNotNull())
              .groupBy("derived_date").agg(F.count(F.lit(1)).alias("rules")))
    order = [F.col("rules").desc(), F.col("derived_date").asc()]
    top_days = counts.orderBy(*order).limit(top)
    return top_days.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


BUSIEST_DUE_DAYS_SQL = f"""WITH {RESOLVED_CTE},
c AS (SELECT derived_date, count(*) AS rules FROM resolved WHERE derived_date IS NOT NULL GROUP BY 1)
SELECT derived_date, rules, CAST(row_number() OVER (ORDER BY rules DESC, derived_date) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10"""


def unresolved_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule left without a due date, with the first reason it could not be resolved."""
    r = resolved_rules(spark, data_dir, keep=("rule_id", "recurrence_text"), with_parts=True)
    reason = (F.when(F.col("recurrence_text").isNull(), "no_text")
              .when(F.col("pattern_type") == "unknown", "unknown_pattern")
              .when(F.col("effective_date").isNull(), "no_effective_date")
              .when((F.col("pattern_type") == "monthly_fixed")
                    & (F.col("day_num").isNull() | (F.col("day_num") < 1)), "bad_day")
              .when((F.col("pattern_type") == "biweekly") & F.col("target_dow").isNull(), "bad_weekday")
              .otherwise("outside_calendar"))
    return (r.where(F.col("derived_date").isNull())
            .select("rule_id", "pattern_type", reason.alias("reason")))


UNRESOLVED_RULES_REPORT_SQL = f"""WITH {RESOLVED_CTE}
SELECT rule_id, pattern_type,
  CASE WHEN recurrence_text IS NULL THEN 'no_text'
       WHEN pattern_type = 'unknown' THEN 'unknown_pattern'
       WHEN effective_date IS NULL THEN 'no_effective_date'
       WHEN pattern_type = 'monthly_fixed' AND (day_num IS NULL OR day_num < 1) THEN 'bad_day'
       WHEN pattern_type = 'biweekly' AND target_dow IS NULL THEN 'bad_weekday'
       ELSE 'outside_calendar' END AS reason
FROM resolved WHERE derived_date IS NULL"""


EXPORT_SCHEMA = T.StructType([*RESOLVED_SCHEMA.fields, T.StructField("due_month", T.StringType())])


def export_due_dates_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write resolved rules into one folder per due month and report the rule count per folder.

    The write replaces the whole export, so a rerun never appends a second
    copy.  A rebalance before the write lets adaptive execution split a
    crowded month over several tasks instead of one, and keeps the file count
    per folder small.  Rules without a due date land in the default (NULL)
    partition.
    """
    out = out_dir or sinks.job_dir(spark, "due_dates_by_month", data_dir)
    rows = (resolved_rules(spark, data_dir)
            .withColumn("due_month", F.date_format("derived_date", "yyyy-MM"))
            .hint("rebalance", "due_month"))
    sinks.overwrite_parquet(rows, out, partition_by=["due_month"])
    written = spark.read.schema(EXPORT_SCHEMA).parquet(out)
    return written.groupBy("due_month").agg(F.count(F.lit(1)).alias("rules"))


EXPORT_DUE_DATES_BY_MONTH_SQL = f"""WITH {RESOLVED_CTE}
SELECT strftime(derived_date, '%Y-%m') AS due_month, count(*) AS rules FROM resolved GROUP BY 1"""


def approx_lead_days_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days from effective to first due date, per type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregates are small whatever the group size; ``accuracy`` bounds the
    rank error to 1/accuracy of the group.
    """
    r = resolved_rules(spark, data_dir)
    lead = F.datediff("derived_date", "effective_date")
    q = F.percentile_approx(lead, [0.5, 0.9], accuracy)
    # A due date always comes from an effective date, so one test covers both.
    return (r.where(F.col("derived_date").isNotNull())
            .groupBy("pattern_type")
            .agg(F.count(F.lit(1)).alias("rules"), q.alias("q"))
            .select("pattern_type", "rules", F.col("q")[0].cast("int").alias("p50_lead_days"),
                    F.col("q")[1].cast("int").alias("p90_lead_days")))


def business_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule's first due date rolled forward to the next trade date (the 'following' convention).

    A second lookup in the same broadcast day table; rules whose due date is
    NULL or after the calendar's last day get a NULL business date.
    """
    cal = load_calendar(spark, data_dir)
    resolved = resolve_schedules(tables.schedule_rules(spark, data_dir), cal)
    rolled = cal.join_day(resolved, F.col("derived_date"), "_b_", columns=("next_business_date",))
    return rolled.select("rule_id", "pattern_type", "derived_date",
                         cal.next_business_day(F.col("derived_date"), F.col("_b_next_business_date"))
                         .alias("business_due_date"))


BUSINESS_DUE_DATES_SQL = f"""WITH {RESOLVED_CTE}
SELECT r.rule_id, r.pattern_type, r.derived_date,
       (SELECT min(c.b) FROM cal c WHERE c.b >= r.derived_date) AS business_due_date
FROM resolved r"""


def holiday_due_date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose due date holidays move: against a calendar of all Mondays to Fridays in the same span.

    ``shift_days`` is negative where the trade calendar gives the earlier date, and NULL
    where one of the two dates is missing.  Both calendars are looked up in one pass over
    the rules.
    """
    cal = load_calendar(spark, data_dir)
    plain = cal if cal.lo is None else BusinessCalendar(weekday_calendar(spark, cal.lo, cal.hi), "business_date")
    parsed = parse_text(tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text"),
                        "pattern_type", "effective_date", "day_num", "target_dow")
    parsed = parsed.where(F.col("pattern_type").isin("daily_business", "first_business", "last_business"))
    both = with_due_date(with_due_date(parsed, plain).withColumnRenamed("derived_date", "plain_date"), cal)
    return (both.where(~F.col("plain_date").eqNullSafe(F.col("derived_date")))
            .select("rule_id", "pattern_type", "plain_date", "derived_date",
                    F.datediff("derived_date", "plain_date").alias("shift_days")))


HOLIDAY_DUE_DATE_SHIFTS_SQL = f"""WITH {RESOLVED_CTE}, plain_cal AS (
  SELECT CAST(d AS DATE) AS b
  FROM generate_series((SELECT min(b) FROM cal)::TIMESTAMP, (SELECT max(b) FROM cal)::TIMESTAMP, INTERVAL 1 DAY) s(d)
  WHERE isodow(d) < 6
), {due_dates_cte('parsed', 'plain').replace('FROM cal c', 'FROM plain_cal c')}
SELECT r.rule_id, r.pattern_type, p.derived_date AS plain_date, r.derived_date,
       CAST(r.derived_date - p.derived_date AS INTEGER) AS shift_days
FROM resolved r JOIN plain p USING (rule_id) WHERE r.derived_date IS DISTINCT FROM p.derived_date"""


def resolve_open_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date the rules that :func:`resolve_recurrence_dates` leaves open, by reading their texts more widely.

    A missing short effective date is replaced by a long one ('5 June 2025'), and a text
    of no known pattern that names an interval of weeks counts as ``biweekly``.  For those
    rules ``next_date`` follows ``derived_date`` by the interval in the text.
    """
    parsed = parse_text(tables.schedule_rules(spark, data_dir).select("rule_id", "recurrence_text"), "pattern_type",
                        "effective_date", "long_effective_date", "week_interval", "day_num", "target_dow")
    by_weeks = (F.col("pattern_type") == "unknown") & F.col("week_interval").isNotNull()
    # Only rules that the wider reading changes can gain a date.
    wider = (parsed.where(by_weeks | F.col("effective_date").isNull())
             .withColumn("pattern_type", F.when(by_weeks, "biweekly").otherwise(F.col("pattern_type")))
             .withColumn("effective_date", F.coalesce("effective_date", "long_effective_date")))
    dated = with_due_date(wider, load_calendar(spark, data_dir)).where(F.col("derived_date").isNotNull())
    days = 7 * F.col("week_interval").cast("long")
    in_range = days.between(7, F.datediff(F.lit("9999-12-31").cast("date"), "derived_date"))
    next_date = F.when((F.col("pattern_type") == "biweekly") & in_range, F.date_add("derived_date", days.cast("int")))
    return dated.select("rule_id", "pattern_type", "effective_date", "derived_date", next_date.alias("next_date"))


RESOLVE_OPEN_RULES_SQL = f"""WITH {RESOLVED_CTE},
long_dates AS ({text_queries.EXTRACT_LONG_EFFECTIVE_DATE_SQL}), weeks AS ({text_queries.EXTRACT_WEEK_INTERVAL_SQL}),
wider AS (
  SELECT p.* REPLACE (
    CASE WHEN p.pattern_type = 'unknown' AND w.week_interval IS NOT NULL THEN 'biweekly' ELSE p.pattern_type END AS pattern_type,
    coalesce(p.effective_date, l.long_effective_date) AS effective_date)
  FROM parsed p JOIN long_dates l USING (rule_id) JOIN weeks w USING (rule_id)
), {due_dates_cte('wider', 'dated')}
SELECT d.rule_id, d.pattern_type, d.effective_date, d.derived_date,
       CASE WHEN d.pattern_type = 'biweekly' AND w.week_interval >= 1
                 AND 7 * CAST(w.week_interval AS BIGINT) <= DATE '9999-12-31' - d.derived_date
            THEN d.derived_date + 7 * w.week_interval END AS next_date
FROM dated d JOIN resolved r USING (rule_id) JOIN weeks w USING (rule_id)
WHERE r.derived_date IS NULL AND d.derived_date IS NOT NULL"""


def repair_rule_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that :func:`resolve_recurrence_dates` leaves open only because of how their text is typed, with their dates."""
    cal = load_calendar(spark, data_dir)
    kept = ("rule_id", "recurrence_text")
    undated = resolved_rules(spark, data_dir, keep=kept).where("derived_date IS NULL AND recurrence_text IS NOT NULL")
    repaired = (with_repaired_text(undated.select(*kept)).where(F.col("repaired_text") != F.lower("recurrence_text"))
                .select("rule_id", F.col("repaired_text").alias("recurrence_text")))
    return (resolve_schedules(repaired, cal, keep=kept).where("derived_date IS NOT NULL")
            .select("rule_id", F.col("recurrence_text").alias("repaired_text"), "pattern_type", "effective_date", "derived_date"))
