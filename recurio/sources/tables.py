"""Declared schemas and readers for the schedule tables.

Every table is read with its schema declared up front, so a job never infers
types from the data and a drifted file fails at the scan instead of deep in a
plan.  Parquet readers prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEDULE_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recurrence_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

RULE_CHANGES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recurrence_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# Inbound lines keep every typed-in value as a string; only the loader's own
# bookkeeping columns (ids, line number, load time) are typed.
RULE_INTAKE = T.StructType([
    T.StructField("intake_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("rule_ref", T.StringType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recurrence_text", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EFFECTIVE_DATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
])

TRADE_DATES = T.StructType([
    T.StructField("trade_date", T.DateType()),
])

SCHEMAS = {
    "schedule_rules": SCHEDULE_RULES,
    "rule_changes": RULE_CHANGES,
    "rule_intake": RULE_INTAKE,
    "effective_dates": EFFECTIVE_DATES,
    "trade_dates": TRADE_DATES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def schedule_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_rules")


def rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_changes")


def rule_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_intake")


def effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "effective_dates")


def trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_dates")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """Read the files of table ``name`` in ``folder`` as a stream, oldest file first.

    The folder is a landing area: everything named ``{name}*.parquet``, single files
    as well as folders of part files, is picked up once as it arrives.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))
