"""The whole refresh: inbound lines and the change feed together bring rules and due dates up to date."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.operators import changes as ch
from recurio.operators import intake as it
from recurio.operators.resolve import resolve_schedules
from recurio.plans.calendar_queries import CALENDAR_CTE, load_calendar
from recurio.plans.intake_queries import VALIDATED_INTAKE_CTE, validated_intake
from recurio.plans.resolve_queries import resolved_body
from recurio.sources import sinks, tables


def refresh_rules_and_due_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine, the current rules and their due dates; return the due dates as written.

    Per rule, its last change in the feed and its last good inbound line compete: the later
    one decides, at equal times the change.  ``source`` says what a rule's content comes
    from: ``feed``, ``intake`` or the stored ``rules``.  All three tables are replaced whole
    by results that depend on the input alone, so a rerun leaves the same tables.
    """
    out = out_dir or sinks.job_dir(spark, "refresh_rules_and_due_dates", data_dir)
    validated = validated_intake(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.overwrite_parquet(it.quarantined_lines(validated), os.path.join(out, "quarantine"))
        changes = ch.latest_changes(tables.rule_changes(spark, data_dir)).select(
            "rule_id", F.struct(F.col("changed_at").alias("at"), F.lit(1).alias("priority"), "op",
                                F.lit("feed").alias("source"), *ch.CONTENT_COLUMNS).alias("entry"))
        lines = it.latest_line_per_rule(validated.where(F.col("reason").isNull())).select(
            "rule_id", F.struct(F.col("loaded_at").alias("at"), F.lit(0).alias("priority"), F.lit("line").alias("op"),
                                F.lit("intake").alias("source"), *ch.CONTENT_COLUMNS).alias("entry"))
        deciding = changes.union(lines).groupBy("rule_id").agg(F.max("entry").alias("entry")).select("rule_id", "entry.*")
        stored = tables.schedule_rules(spark, data_dir).select(*ch.RULE_COLUMNS, F.lit("rules").alias("source"))
        current = ch.upsert_keyed(stored, deciding, deciding.where(F.col("op") != "delete").select(stored.columns))
        rules = sinks.write_and_read(spark, current, os.path.join(out, "rules"))
    finally:
        validated.unpersist()
    due = resolve_schedules(rules, load_calendar(spark, data_dir), keep=("rule_id", "account_code", "source"))
    return sinks.write_and_read(spark, due.drop("derived_date_text"), os.path.join(out, "due_dates"))


REFRESH_RULES_AND_DUE_DATES_SQL = f"""WITH {VALIDATED_INTAKE_CTE}, entries AS (
  (SELECT rule_id, changed_at AS decided_at, 1 AS priority, op, 'feed' AS source, account_code, frequency, recurrence_text, start_date
   FROM rule_changes QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY change_seq DESC) = 1)
  UNION ALL
  (SELECT rid, loaded_at, 0, 'line', 'intake', account_code, frequency, recurrence_text, sdate
   FROM validated WHERE reason IS NULL
   QUALIFY row_number() OVER (PARTITION BY rid ORDER BY loaded_at DESC, intake_id DESC) = 1)
), deciding AS (
  SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY decided_at DESC, priority DESC) = 1
), current_rules AS (
  SELECT rule_id, account_code, recurrence_text, 'rules' AS source FROM schedule_rules
  WHERE rule_id NOT IN (SELECT rule_id FROM deciding)
  UNION ALL SELECT rule_id, account_code, recurrence_text, source FROM deciding WHERE op <> 'delete'
), {CALENDAR_CTE}, {resolved_body('current_rules')}
SELECT r.rule_id, r.account_code, c.source, r.pattern_type, r.effective_date, r.derived_date
FROM resolved r JOIN current_rules c USING (rule_id)"""
