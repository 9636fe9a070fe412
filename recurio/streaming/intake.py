"""Streaming intake of inbound rule lines as their files land.

Each micro-batch validates its lines and adds them to a log that keeps, for each
(source_file, line_no), the copy with the smallest intake id, so a file loaded again
changes nothing.  At the end of a run every line in the log goes to the clean table or
to the quarantine table, by whether it passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recurio.operators import intake as it
from recurio.plans.intake_queries import CLEAN_SCHEMA, INGEST_RULE_INTAKE_SQL, QUARANTINE_SCHEMA
from recurio.sources import sinks, tables
from recurio.streaming.log import CompactLog
from recurio.streaming.runner import run_available

LINE_DDL = ("source_file STRING, line_no INT, intake_id BIGINT, rule_id BIGINT, account_code STRING, "
            "frequency STRING, recurrence_text STRING, start_date DATE, reason STRING")


def run_stream_intake(spark: SparkSession, data_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Take in the lines that have arrived; write the clean and the quarantine table and return their paths.

    ``out_dir`` also holds the stream's checkpoint, so each folder serves one run at a time.
    """
    log = CompactLog(spark, os.path.join(out_dir, "lines"), LINE_DDL, keys=it.LINE_KEY, order=("intake_id",), pick="min")

    def validate(batch: DataFrame, batch_id: int) -> None:
        log.append(it.validate_lines(batch).select(*it.CLEAN_COLUMNS, "reason"), batch_id)

    stream = tables.stream_table(spark, data_dir, "rule_intake", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(validate), out_dir)
    current = log.read().persist()
    clean_path, quarantine_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    try:
        sinks.overwrite_parquet(it.clean_lines(current), clean_path)
        sinks.overwrite_parquet(it.quarantined_lines(current), quarantine_path)
    finally:
        current.unpersist()
    return clean_path, quarantine_path


def stream_ingest_rule_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arrived inbound lines; return the clean table, one row per (source_file, line_no)."""
    out = out_dir or sinks.job_dir(spark, "stream_ingest_rule_intake", data_dir)
    clean_path, _ = run_stream_intake(spark, data_dir, out, max_files_per_trigger)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)


def stream_quarantine_rule_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arrived inbound lines; return the quarantine table, failed lines with their reason."""
    out = out_dir or sinks.job_dir(spark, "stream_quarantine_rule_intake", data_dir)
    _, quarantine_path = run_stream_intake(spark, data_dir, out, max_files_per_trigger)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


# The streaming intake ends with the same table as the batch intake.
STREAM_INGEST_RULE_INTAKE_SQL = INGEST_RULE_INTAKE_SQL
