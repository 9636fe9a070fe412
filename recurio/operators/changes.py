"""Applying the rule change feed: de-duplication, upserts, deletes, time travel.

Within a rule the change with the highest ``change_seq`` decides.  The
deciding change is found with ``max(struct(change_seq, ...))`` per rule,
an aggregate that Spark combines map-side, so redelivered copies and a rule
with a huge number of changes cost one row per task before the shuffle.
The rules themselves are never aggregated: those that the feed names are taken
out by an anti-join on the id and replaced, and replaying the same feed twice
gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = ("rule_id", "account_code", "frequency", "recurrence_text", "start_date")
CONTENT_COLUMNS = ("account_code", "frequency", "recurrence_text", "start_date")


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_seq``: copies of one change collapse to one."""
    return changes.dropDuplicates(["change_seq"])


def latest_changes(changes: DataFrame, as_of: dt.datetime | Column | None = None,
                   event_time: str = "changed_at") -> DataFrame:
    """The deciding change per rule: highest ``change_seq``, optionally among changes at or before ``as_of``."""
    if as_of is not None:
        bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
        changes = changes.where(F.col(event_time) <= bound)
    best = F.max(F.struct("change_seq", "op", event_time, *CONTENT_COLUMNS)).alias("c")
    return (changes.groupBy("rule_id").agg(best)
            .select("rule_id", *[F.col(f"c.{c}").alias(c) for c in ("change_seq", "op", event_time, *CONTENT_COLUMNS)]))


def merge_changes(rules: DataFrame, changes: DataFrame, as_of: dt.datetime | Column | None = None,
                  event_time: str = "changed_at") -> DataFrame:
    """Apply the feed to the rules: the deciding change replaces, creates or deletes each rule."""
    deciding = latest_changes(changes, as_of, event_time)
    return upsert_keyed(rules.select(*RULE_COLUMNS), deciding,
                        deciding.where(F.col("op") != "delete").select(*RULE_COLUMNS))


def upsert_keyed(current: DataFrame, deciding: DataFrame, replacement: DataFrame,
                 key: str = "rule_id") -> DataFrame:
    """Rows of ``current`` whose key has no deciding change, plus the ``replacement`` rows.

    ``deciding`` holds one row per changed key (deletes included);
    ``replacement`` holds the new rows for the keys that are not deleted.
    """
    kept = current.join(deciding.select(key), key, "left_anti")
    return kept.unionByName(replacement)
