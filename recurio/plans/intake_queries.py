"""Batch intake of inbound rule lines: validate, quarantine, de-duplicate, upsert."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurio.operators import changes as ch
from recurio.operators import intake as it
from recurio.plans.change_queries import RULES_SCHEMA
from recurio.sources import sinks, tables

CLEAN_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("intake_id", T.LongType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recurrence_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("intake_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def validated_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated row per inbound line (its smallest intake id), with ``reason`` NULL when clean."""
    return it.validate_lines(it.representative_lines(tables.rule_intake(spark, data_dir)))


def run_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the clean rules table and, beside it, the quarantine table; return both paths.

    Both tables are whole-table overwrites of a deterministic result, so a
    rerun or a restart after a stop gives the same tables with no duplicates.
    """
    out = out_dir or sinks.job_dir(spark, "rule_intake", data_dir)
    clean_path, quarantine_path = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    validated = validated_intake(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.overwrite_parquet(it.clean_lines(validated), clean_path)
        sinks.overwrite_parquet(it.quarantined_lines(validated), quarantine_path)
    finally:
        validated.unpersist()
    return clean_path, quarantine_path


def ingest_rule_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, validate and de-duplicate inbound rule lines; return the clean rules table as written."""
    clean_path, _ = run_intake(spark, data_dir, out_dir)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)


def quarantine_rule_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The inbound lines that fail validation, each with its first failing check."""
    _, quarantine_path = run_intake(spark, data_dir, out_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_DATE_RE = "(\\d{4})-(\\d{1,2})-(\\d{1,2})([T ].*)?"
VALIDATED_INTAKE_CTE = f"""
lines AS (
  SELECT * FROM rule_intake QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY intake_id) = 1
), trimmed AS (
  SELECT *, {_TRIM.format('rule_ref')} AS ref, {_TRIM.format('start_date')} AS sd FROM lines
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ref, '[0-9]+') THEN try_cast(ref AS BIGINT) END AS rid,
    CASE WHEN regexp_full_match(sd, '{_DATE_RE}') THEN try_cast(printf('%04d-%02d-%02d',
        try_cast(regexp_extract(sd, '{_DATE_RE}', 1) AS INTEGER),
        try_cast(regexp_extract(sd, '{_DATE_RE}', 2) AS INTEGER),
        try_cast(regexp_extract(sd, '{_DATE_RE}', 3) AS INTEGER)) AS DATE) END AS sdate
  FROM trimmed
), validated AS (
  SELECT *, CASE WHEN rid IS NULL THEN 'bad_rule_ref' WHEN sdate IS NULL THEN 'bad_start_date'
                 WHEN recurrence_text IS NULL OR regexp_full_match(recurrence_text, '\\s*') THEN 'missing_text'
            END AS reason
  FROM typed
)"""

INGEST_RULE_INTAKE_SQL = f"""WITH {VALIDATED_INTAKE_CTE}
SELECT source_file, line_no, intake_id, rid AS rule_id, account_code, frequency, recurrence_text,
       sdate AS start_date FROM validated WHERE reason IS NULL"""

QUARANTINE_RULE_INTAKE_SQL = f"""WITH {VALIDATED_INTAKE_CTE}
SELECT source_file, line_no, intake_id, reason FROM validated WHERE reason IS NOT NULL"""


def upsert_intake_into_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert clean inbound lines into the rules: per rule the latest loaded line replaces or creates it.

    Only the lines are aggregated; the rules that they replace leave by an anti-join on
    the id.  The result is written whole, so a rerun gives the same table.
    """
    winners = it.latest_line_per_rule(validated_intake(spark, data_dir).where(F.col("reason").isNull()))
    merged = ch.upsert_keyed(tables.schedule_rules(spark, data_dir).select(*ch.RULE_COLUMNS), winners,
                             winners.select(*ch.RULE_COLUMNS))
    out = out_dir or sinks.job_dir(spark, "rules_with_intake", data_dir)
    sinks.overwrite_parquet(merged, out)
    return spark.read.schema(RULES_SCHEMA).parquet(out)


UPSERT_INTAKE_INTO_RULES_SQL = f"""WITH {VALIDATED_INTAKE_CTE},
winners AS (
  SELECT rid AS rule_id, account_code, frequency, recurrence_text, sdate AS start_date
  FROM validated WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY loaded_at DESC, intake_id DESC) = 1
)
SELECT rule_id, account_code, frequency, recurrence_text, start_date FROM schedule_rules
WHERE rule_id NOT IN (SELECT rule_id FROM winners)
UNION ALL SELECT * FROM winners"""


def reconcile_intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control report per inbound file: lines received, loaded twice, rejected, and what the others would change.

    Each good line is compared with the stored rule of its id: it is new, changed or unchanged.
    """
    received = tables.rule_intake(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("received"))
    lines = validated_intake(spark, data_dir).alias("l")
    rules = tables.schedule_rules(spark, data_dir).select(*ch.RULE_COLUMNS).alias("r")
    good = F.col("reason").isNull()
    known = F.col("r.rule_id").isNotNull()
    same = F.lit(True)
    for column in ch.CONTENT_COLUMNS:
        same = same & F.col(f"l.{column}").eqNullSafe(F.col(f"r.{column}"))
    judged = lines.join(rules, (F.col("l.rule_id") == F.col("r.rule_id")) & good, "left")
    return (judged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~good).alias("rejected"),
                 F.count_if(good & ~known).alias("new_rules"), F.count_if(good & known & ~same).alias("changed"),
                 F.count_if(good & known & same).alias("unchanged"))
            .join(received, "source_file")
            .select("source_file", "lines", (F.col("received") - F.col("lines")).alias("repeated_rows"), "rejected",
                    "new_rules", "changed", "unchanged"))


RECONCILE_INTAKE_FILES_SQL = f"""WITH {VALIDATED_INTAKE_CTE}, judged AS (
  SELECT v.source_file, CASE
      WHEN v.reason IS NOT NULL THEN 'rejected' WHEN r.rule_id IS NULL THEN 'new'
      WHEN v.account_code IS NOT DISTINCT FROM r.account_code AND v.frequency IS NOT DISTINCT FROM r.frequency
       AND v.recurrence_text IS NOT DISTINCT FROM r.recurrence_text AND v.sdate IS NOT DISTINCT FROM r.start_date
      THEN 'unchanged' ELSE 'changed' END AS kind
  FROM validated v LEFT JOIN schedule_rules r ON v.rid = r.rule_id
), received AS (SELECT source_file, count(*) AS n FROM rule_intake GROUP BY 1)
SELECT source_file, count(*) AS lines, any_value(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected, count(*) FILTER (WHERE kind = 'new') AS new_rules,
       count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM judged JOIN received USING (source_file) GROUP BY 1"""
