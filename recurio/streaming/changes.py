"""Streaming jobs over the rule change feed.

The feed is read as a file stream from a landing folder (``rule_changes*.parquet``
files, oldest first).  Event time is ``changed_at``; changes arrive up to five
days late.  The hourly counts keep their state for five days behind the latest
event time seen (plus an hour of slack for micro-batch boundaries) and rely on
files arriving in order of time.  The other jobs keep no state in the stream: copies and
replaced changes meet in the compact log that each of them writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.operators import changes as ch
from recurio.operators.calendar import BusinessCalendar
from recurio.operators.resolve import resolve_schedules
from recurio.plans.calendar_queries import CALENDAR_CTE
from recurio.plans.resolve_queries import resolved_body
from recurio.sources import sinks, tables
from recurio.streaming.log import CompactLog
from recurio.streaming.runner import run_available

# How far behind the latest event time a change may still arrive and count.
LATENESS = "5 days 1 hour"


def _feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return tables.stream_table(spark, source_dir, "rule_changes", max_files_per_trigger)


def _deduped(feed: DataFrame) -> DataFrame:
    """Drop redelivered copies: a copy repeats the change's ``change_seq`` and ``changed_at``."""
    return feed.withWatermark("changed_at", LATENESS).dropDuplicates(["change_seq", "changed_at"])


HOURLY_DDL = "window_start TIMESTAMP, op STRING, changes BIGINT, batch_id BIGINT"


def stream_hourly_change_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Count distinct changes per event-time hour and operation; late changes update past hours.

    Windowed counts run in update mode and each micro-batch upserts the hours
    it touched, so a change arriving days late still lands in its own hour.
    Returns the current counts.
    """
    out = out_dir or sinks.job_dir(spark, "stream_hourly_change_counts", data_dir)
    log = CompactLog(spark, os.path.join(out, "counts"), HOURLY_DDL, keys=("window_start", "op"), order=("batch_id",))
    counts = (_deduped(_feed(spark, data_dir, max_files_per_trigger))
              .groupBy(F.window("changed_at", "1 hour").alias("w"), "op")
              .agg(F.count(F.lit(1)).alias("changes"))
              .select(F.col("w.start").alias("window_start"), "op", "changes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), out)
    return log.read().drop("batch_id")


STREAM_HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_seq) AS changes
FROM rule_changes GROUP BY 1, 2"""


LATE_DDL = "change_seq BIGINT, rule_id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP, delay_seconds BIGINT"


def stream_late_change_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_delay_seconds: int = 3600,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each change that arrived more than ``max_delay_seconds`` after it happened, once.

    A change delivered again, however much later, meets its first copy in the log.
    """
    out = out_dir or sinks.job_dir(spark, "stream_late_change_audit", data_dir)
    log = CompactLog(spark, os.path.join(out, "late_changes"), LATE_DDL, keys=("change_seq",))
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    late = (_feed(spark, data_dir, max_files_per_trigger)
            .where(delay_us > F.lit(max_delay_seconds * 1_000_000))
            .select("change_seq", "rule_id", "changed_at", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds")))
    run_available(late.writeStream.foreachBatch(log.append), out)
    return log.read()


STREAM_LATE_CHANGE_AUDIT_SQL = """
SELECT DISTINCT change_seq, rule_id, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM rule_changes WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000"""


RESOLVED_CHANGE_DDL = ("rule_id BIGINT, change_seq BIGINT, op STRING, pattern_type STRING, "
                       "effective_date DATE, derived_date DATE")


def stream_resolve_rule_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest version of each rule from the feed with its resolved due date.

    Each micro-batch is reduced to the change with the highest ``change_seq`` per rule, which is
    resolved against the static trade calendar and added to the log, deletes included.
    There an older change that arrives late never replaces a newer one.  Texts are not kept.
    Returns the current rules that are not deleted.
    """
    out = out_dir or sinks.job_dir(spark, "stream_resolve_rule_changes", data_dir)
    log = CompactLog(spark, os.path.join(out, "resolved"), RESOLVED_CHANGE_DDL, keys=("rule_id",), order=("change_seq",))
    cal = BusinessCalendar(tables.trade_dates(spark, data_dir), "trade_date")

    def resolve(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_schedules(ch.latest_changes(batch), cal, keep=("rule_id", "change_seq", "op"))
        log.append(resolved.select("rule_id", "change_seq", "op", "pattern_type", "effective_date", "derived_date"), batch_id)

    run_available(_feed(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(resolve), out)
    return (log.read().where(F.col("op") != "delete")
            .select("rule_id", "change_seq", "pattern_type", "effective_date", "derived_date"))


STREAM_RESOLVE_RULE_CHANGES_SQL = f"""WITH deciding AS (
  SELECT * FROM rule_changes QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY change_seq DESC) = 1
), live AS (SELECT * FROM deciding WHERE op <> 'delete'), {CALENDAR_CTE}, {resolved_body('live')}
SELECT r.rule_id, l.change_seq, r.pattern_type, r.effective_date, r.derived_date
FROM resolved r JOIN live l USING (rule_id)"""


def stream_compact_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest change of each rule, deletes included, as a log to read in place of the whole feed.

    Merging the log into the rules gives the same table as merging the feed.
    """
    out = out_dir or sinks.job_dir(spark, "stream_compact_change_log", data_dir)
    log = CompactLog(spark, os.path.join(out, "changes"), tables.RULE_CHANGES, keys=("rule_id",), order=("change_seq",))
    run_available(_feed(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(log.append), out)
    return log.read()


STREAM_COMPACT_CHANGE_LOG_SQL = """
SELECT rule_id, change_seq, op, account_code, frequency, recurrence_text, start_date, changed_at, received_at
FROM rule_changes QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY change_seq DESC) = 1"""
