"""Jobs that apply the rule change feed: current rules, rules as of a moment, due-date upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurio.operators import changes as ch
from recurio.operators.calendar import BusinessCalendar
from recurio.operators.resolve import resolve_schedules
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans.resolve_queries import resolved_body
from recurio.sources import sinks, tables

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

RULES_SCHEMA = T.StructType([f for f in tables.SCHEDULE_RULES.fields if f.name in ch.RULE_COLUMNS])
# What a stored due date was resolved from: the last change applied (NULL without one), the text and the calendar.
BASIS = ("rule_id", "change_seq", "op", "recurrence_text", "calendar")
DUE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("recurrence_text", T.StringType()),
    T.StructField("calendar", T.LongType()),
    T.StructField("pattern_type", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("derived_date", T.DateType()),
])


def dedupe_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies removed, each change once."""
    feed = tables.rule_changes(spark, data_dir)
    return ch.dedupe_changes(feed).select(
        "change_seq", "rule_id", "op", "account_code", "frequency", "recurrence_text",
        "start_date", "changed_at", "received_at")


DEDUPE_RULE_CHANGES_SQL = """
SELECT change_seq, rule_id, op, account_code, frequency, recurrence_text, start_date, changed_at, received_at
FROM rule_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at) = 1"""


def merged_rules(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The rules after applying the feed (only changes at or before ``as_of`` when given)."""
    rules = tables.schedule_rules(spark, data_dir)
    return ch.merge_changes(rules, tables.rule_changes(spark, data_dir), as_of=as_of)


def merge_rule_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the rules and write the current rules table.

    The merge is a pure function of the rules and the feed, and the write
    replaces the table whole, so a rerun after a stop leaves the same table.
    """
    out = out_dir or sinks.job_dir(spark, "current_rules", data_dir)
    sinks.overwrite_parquet(merged_rules(spark, data_dir), out)
    return spark.read.schema(RULES_SCHEMA).parquet(out)


def _merged_sql(as_of_filter: str = "") -> str:
    return f"""latest AS (
  SELECT * FROM rule_changes {as_of_filter}
  QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY change_seq DESC) = 1
), merged_rules AS (
  SELECT rule_id, account_code, frequency, recurrence_text, start_date FROM schedule_rules
  WHERE rule_id NOT IN (SELECT rule_id FROM latest)
  UNION ALL
  SELECT rule_id, account_code, frequency, recurrence_text, start_date FROM latest WHERE op <> 'delete'
)"""


MERGE_RULE_CHANGES_SQL = f"WITH {_merged_sql()} SELECT * FROM merged_rules"


def rules_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The rules as they stood at ``as_of``, replaying only changes whose event time is at or before it."""
    return merged_rules(spark, data_dir, as_of=as_of)


_AS_OF_FILTER = "WHERE changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'"
RULES_AS_OF_SQL = f"WITH {_merged_sql(_AS_OF_FILTER)} SELECT * FROM merged_rules"


def _resolve_due(df: DataFrame, cal: BusinessCalendar) -> DataFrame:
    return resolve_schedules(df, cal).select("rule_id", "pattern_type", "effective_date", "derived_date")


def upsert_due_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     changes: DataFrame | None = None) -> DataFrame:
    """Keep the due-date table current with the rules, the feed and the trade calendar.

    The result always equals a full resolution of the current rules: ``schedule_rules`` with
    the feed applied.  Each stored due date comes with what it was resolved from, so a later
    run finds by one join on the rule which ones are new, edited or gone, resolves only those,
    and writes nothing when there are none.  A changed calendar can move any date, so then
    every rule is resolved again.

    ``changes`` gives a batch of the feed instead of the whole: changes applied by earlier runs
    into ``out_dir`` then stay in force, deletes included, so batches may overlap or come in any
    order.  A table stored without its texts cannot be continued; start a new ``out_dir`` for it.
    """
    cal = load_calendar(spark, data_dir)
    table = sinks.VersionedTable(spark, out_dir or sinks.job_dir(spark, "due_dates_with_basis", data_dir), DUE_SCHEMA)
    stored = table.read()
    feed = tables.rule_changes(spark, data_dir) if changes is None else changes
    if changes is not None and stored is not None:
        applied = stored.where("change_seq IS NOT NULL").select("rule_id", "change_seq", "op", "recurrence_text")
        feed = feed.unionByName(applied, allowMissingColumns=True)
    rules = tables.schedule_rules(spark, data_dir).select(
        "rule_id", F.lit(None).cast("long").alias("change_seq"), F.lit(None).cast("string").alias("op"), "recurrence_text")
    deciding = ch.latest_changes(feed).select(rules.columns)
    current = ch.upsert_keyed(rules, deciding, deciding).withColumn("calendar", F.lit(cal.fingerprint()))
    resolved = lambda df: resolve_schedules(df, cal, keep=BASIS).select(DUE_SCHEMA.names)
    if stored is None:
        stored = table.replace(resolved(current))
    else:
        known = stored.select("rule_id", F.struct(*BASIS).alias("old"), "pattern_type", "effective_date", "derived_date")
        both = current.select("rule_id", F.struct(*BASIS).alias("new")).join(known, "rule_id", "full_outer").persist()
        same = F.col("new").eqNullSafe(F.col("old"))
        if not both.where(~same).isEmpty():
            kept = both.where(same).select("old.*", "pattern_type", "effective_date", "derived_date")
            stored = table.replace(kept.union(resolved(both.where(~same & F.col("new").isNotNull()).select("new.*"))))
        both.unpersist()
    return (stored.where(F.coalesce("op", F.lit("")) != "delete")
            .select("rule_id", "pattern_type", "effective_date", "derived_date"))


UPSERT_DUE_DATES_SQL = f"""WITH {_merged_sql()}, {CALENDAR_CTE}, {resolved_body('merged_rules')}
SELECT rule_id, pattern_type, effective_date, derived_date FROM resolved"""


def due_date_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose due date the feed added, removed or moved, with old and new dates.

    Only rules named in the feed can differ, so both sides are restricted to
    them before the comparison: the old side by a semi-join, the new side is
    the resolution of the deciding changes themselves.
    """
    cal = load_calendar(spark, data_dir)
    deciding = ch.latest_changes(tables.rule_changes(spark, data_dir))
    touched = tables.schedule_rules(spark, data_dir).join(deciding.select("rule_id"), "rule_id", "left_semi")
    old = _resolve_due(touched, cal).select("rule_id", F.col("derived_date").alias("old_derived_date"),
                                            F.lit(True).alias("_in_old"))
    new = _resolve_due(deciding.where(F.col("op") != "delete"), cal).select(
        "rule_id", F.col("derived_date").alias("new_derived_date"), F.lit(True).alias("_in_new"))
    both = old.join(new, "rule_id", "full_outer")
    kind = (F.when(F.col("_in_old").isNull(), "added")
            .when(F.col("_in_new").isNull(), "removed")
            .when(~F.col("old_derived_date").eqNullSafe(F.col("new_derived_date")), "changed"))
    return (both.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
            .select("rule_id", "old_derived_date", "new_derived_date", "change_kind"))


DUE_DATE_CHANGES_AFTER_MERGE_SQL = f"""WITH {_merged_sql()}, {CALENDAR_CTE},
{resolved_body('schedule_rules', 'o_')}, {resolved_body('merged_rules', 'n_')}
SELECT coalesce(o.rule_id, n.rule_id) AS rule_id, o.derived_date AS old_derived_date,
       n.derived_date AS new_derived_date,
       CASE WHEN o.rule_id IS NULL THEN 'added' WHEN n.rule_id IS NULL THEN 'removed' ELSE 'changed' END
         AS change_kind
FROM o_resolved o FULL JOIN n_resolved n ON o.rule_id = n.rule_id
WHERE o.rule_id IS NULL OR n.rule_id IS NULL OR o.derived_date IS DISTINCT FROM n.derived_date"""


def _rule_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rules (op ``stored``, no change number) and the changes of the feed, each once, together by rule."""
    stored = tables.schedule_rules(spark, data_dir).select(
        *ch.RULE_COLUMNS, F.lit(None).cast("long").alias("change_seq"), F.lit("stored").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"))
    feed = tables.rule_changes(spark, data_dir).select(stored.columns)
    return stored.union(feed).repartition("rule_id").dropDuplicates(["rule_id", "change_seq"])


def rule_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every rule with the time in which it was valid.

    The stored rule is the first version, valid since before the feed; each insert or
    update starts the next one, and any later change ends it.  Rules and changes are
    shuffled once, by rule, for both the removal of copies and the order of versions.
    """
    events = _rule_events(spark, data_dir)
    in_order = Window.partitionBy("rule_id").orderBy("change_seq")      # NULL, the stored rule, comes first
    return (events.withColumn("valid_to", F.lead("changed_at").over(in_order))
            .withColumn("version", F.count_if(F.col("op") != "delete").over(in_order).cast("int"))
            .where(F.col("op") != "delete")
            .select("rule_id", "version", *ch.CONTENT_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to"))


RULE_VERSION_HISTORY_SQL = """WITH events AS (
  SELECT rule_id, account_code, frequency, recurrence_text, start_date, NULL::BIGINT AS change_seq,
         'stored' AS op, NULL::TIMESTAMPTZ AS changed_at FROM schedule_rules
  UNION ALL
  SELECT rule_id, account_code, frequency, recurrence_text, start_date, change_seq, op, changed_at FROM (
    SELECT * FROM rule_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at) = 1)
), timed AS (
  SELECT *, lead(changed_at) OVER w AS valid_to, count(*) FILTER (WHERE op <> 'delete') OVER w AS version
  FROM events WINDOW w AS (PARTITION BY rule_id ORDER BY change_seq NULLS FIRST)
)
SELECT rule_id, CAST(version AS INTEGER) AS version, account_code, frequency, recurrence_text, start_date,
       changed_at AS valid_from, valid_to
FROM timed WHERE op <> 'delete'"""


def active_rules_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rules each account had in force: one row per day (UTC) on which the number changes.

    A version counts from the day it begins until the day before it ends.  The row without a
    date has the number from before the feed.  Beginnings and ends are summed per account and day first,
    so the running sum reads at most one row per day, however many rules an account has.
    """
    day = lambda c: F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
    versions = rule_version_history(spark, data_dir).select(
        "account_code", day("valid_from").alias("begins"), day("valid_to").alias("ends"))
    steps = (versions.where("begins IS NULL OR ends IS NULL OR begins < ends")
             .select("account_code", F.inline(F.array(F.struct(F.col("begins").alias("from_date"), F.lit(1).alias("step")),
                                                      F.struct(F.col("ends").alias("from_date"), F.lit(-1).alias("step")))))
             # A version that has not ended has no second step.
             .where("from_date IS NOT NULL OR step = 1")
             .groupBy("account_code", "from_date").agg(F.sum("step").alias("step")).where("step <> 0"))
    until_then = Window.partitionBy("account_code").orderBy("from_date").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("account_code", "from_date", F.sum("step").over(until_then).alias("active_rules"))


ACTIVE_RULES_OVER_TIME_SQL = f"""WITH history AS ({RULE_VERSION_HISTORY_SQL}
), days AS (
  SELECT CAST(unnest(generate_series(min(changed_at)::DATE - 1, max(changed_at)::DATE + 1, INTERVAL 1 DAY)) AS DATE) AS d
  FROM rule_changes
), in_force AS (
  SELECT account_code, d, count(*) AS n FROM history JOIN days
    ON (valid_from IS NULL OR valid_from < (d + 1)::TIMESTAMPTZ) AND (valid_to IS NULL OR valid_to >= (d + 1)::TIMESTAMPTZ)
  GROUP BY ALL
), curve AS (
  SELECT a.account_code, days.d, coalesce(n, 0) AS n,
         lag(coalesce(n, 0)) OVER (PARTITION BY a.account_code ORDER BY days.d) AS before
  FROM (SELECT DISTINCT account_code FROM history) a CROSS JOIN days
  LEFT JOIN in_force i ON i.account_code IS NOT DISTINCT FROM a.account_code AND i.d = days.d
)
SELECT account_code, d AS from_date, n AS active_rules FROM curve WHERE n <> before
UNION ALL
SELECT account_code, NULL, count(*) FROM history WHERE valid_from IS NULL GROUP BY account_code"""


def rule_change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that don't fit the state of their rule: inserts of existing rules, updates and deletes of missing ones.

    Every change counts for the state after it, whether it fitted or not.
    """
    in_order = Window.partitionBy("rule_id").orderBy("change_seq")      # NULL, the stored rule, comes first
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.lag("op").over(in_order) != "delete", F.lit(False))
    existed = F.coalesce(F.max(F.col("op") != "delete").over(before), F.lit(False))
    conflict = (F.when(F.col("op") == "insert", F.when(exists, "already_exists"))
                .when(~exists, F.when(existed, "deleted").otherwise("unknown_rule")))
    return (_rule_events(spark, data_dir)
            .select("change_seq", "rule_id", "op", conflict.alias("conflict"), F.lag("change_seq").over(in_order).alias("previous_seq"))
            .where("op <> 'stored' AND conflict IS NOT NULL"))


RULE_CHANGE_CONFLICTS_SQL = """WITH feed AS (SELECT DISTINCT change_seq, rule_id, op FROM rule_changes),
earlier AS (
  SELECT c.change_seq, c.rule_id, c.op, max(e.change_seq) AS previous_seq, arg_max(e.op, e.change_seq) AS previous_op,
         coalesce(bool_or(e.op <> 'delete'), false) AS changed_before, c.rule_id IN (SELECT rule_id FROM schedule_rules) AS stored
  FROM feed c LEFT JOIN feed e ON e.rule_id = c.rule_id AND e.change_seq < c.change_seq GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN previous_op IS NULL THEN stored ELSE previous_op <> 'delete' END AS present FROM earlier
)
SELECT change_seq, rule_id, op,
       CASE WHEN op = 'insert' THEN 'already_exists' WHEN stored OR changed_before THEN 'deleted' ELSE 'unknown_rule' END AS conflict,
       previous_seq
FROM judged WHERE (op = 'insert') = present"""
