"""Validating raw inbound rule lines.

A line is identified by (source_file, line_no); a file loaded twice repeats
its lines under new intake ids, and the smallest intake id represents the
line.  Checks run in a fixed order and the first failing one names the
reason; a line passing all of them becomes a typed rule row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions.dates import make_valid_date

LINE_KEY = ("source_file", "line_no")
LINE_VALUES = ("intake_id", "rule_ref", "account_code", "frequency", "recurrence_text",
               "start_date", "loaded_at")

# A start date: four-digit year, one- or two-digit month and day joined by '-',
# optionally followed by 'T' or a space and anything.
START_DATE_RE = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})([T ].*)?$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def representative_lines(intake: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the copy with the smallest intake id."""
    first = F.min(F.struct(*LINE_VALUES)).alias("l")
    return (intake.groupBy(*LINE_KEY).agg(first)
            .select(*LINE_KEY, *[F.col(f"l.{c}").alias(c) for c in LINE_VALUES]))


def parsed_rule_ref(rule_ref: Column) -> Column:
    """The rule id of a reference: only ASCII digits after trimming, within BIGINT, else NULL."""
    ref = trim_space(rule_ref)
    return F.when(ref.rlike(r"^[0-9]+$"), ref.try_cast("long"))


def parsed_start_date(start_date: Column) -> Column:
    """The typed start date, or NULL when it is not a real yyyy-M-d date."""
    s = trim_space(start_date)
    ok = s.rlike(START_DATE_RE)

    def part(g: int) -> Column:
        return F.when(ok, F.regexp_extract(s, START_DATE_RE, g).try_cast("int"))

    return make_valid_date(part(1), part(2), part(3))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``rule_id``, typed ``start_date`` and ``reason`` (NULL when the line is clean).

    The raw ``start_date`` text is kept as ``start_date_text``.
    """
    out = (lines.withColumnRenamed("start_date", "start_date_text")
           .withColumn("rule_id", parsed_rule_ref(F.col("rule_ref")))
           .withColumn("start_date", parsed_start_date(F.col("start_date_text"))))
    missing_text = F.col("recurrence_text").isNull() | F.col("recurrence_text").rlike(r"^\s*$")
    reason = (F.when(F.col("rule_id").isNull(), "bad_rule_ref")
              .when(F.col("start_date").isNull(), "bad_start_date")
              .when(missing_text, "missing_text"))
    return out.withColumn("reason", reason)


CLEAN_COLUMNS = ("source_file", "line_no", "intake_id", "rule_id", "account_code", "frequency",
                 "recurrence_text", "start_date")
QUARANTINE_COLUMNS = ("source_file", "line_no", "intake_id", "reason")


def clean_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def latest_line_per_rule(clean: DataFrame) -> DataFrame:
    """Per rule id, the clean line loaded last (ties: larger intake id), with its ``loaded_at``."""
    best = F.max(F.struct("loaded_at", "intake_id", "account_code", "frequency",
                          "recurrence_text", "start_date")).alias("l")
    return (clean.groupBy("rule_id").agg(best)
            .select("rule_id", *[F.col(f"l.{c}").alias(c)
                                 for c in ("loaded_at", "account_code", "frequency", "recurrence_text", "start_date")]))
