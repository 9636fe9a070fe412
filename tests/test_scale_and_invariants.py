"""Skewed keys, approximate answers, the label model, plan shapes and the jobs' laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import normalised
from recurio.operators import changes as ch
from recurio.operators import frequency_model
from recurio.operators.numbering import number_rows
from recurio.plans import (change_queries, model_queries, occurrence_queries, resolve_queries,
                           rule_queries, text_queries)
from recurio.plans.calendar_queries import load_calendar
from recurio.sources import tables

D = dt.date


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_with_a_hot_date(spark):
    """A third of the rows share one start date; numbers still form 1..n in order."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            start = D(2025, 1, 1)
        elif i % 97 == 0:
            start = None
        else:
            start = D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(900))
        rows.append((i * 7 + 3, start))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "rule_id long, start_date date")
    got = number_rows(df, ("start_date", "rule_id"), num_partitions=6).collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or D.min, r[0]))
    assert [r.rule_id for r in sorted(got, key=lambda r: r.row_id)] == [r[0] for r in expected]
    assert sorted(r.row_id for r in got) == list(range(1, len(rows) + 1))


def test_number_schedules_is_not_one_task(spark, small_dir):
    numbered = rule_queries.number_schedules(spark, small_dir)
    assert numbered.rdd.getNumPartitions() > 1


def test_approx_distinct_texts_within_five_percent(spark, medium_dir):
    approx = {r.account_code: r.approx_distinct_texts
              for r in text_queries.approx_distinct_texts_per_account(spark, medium_dir).collect()}
    exact = {r.account_code: r.n for r in tables.schedule_rules(spark, medium_dir)
             .groupBy("account_code").agg(F.countDistinct("recurrence_text").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for account, n in exact.items():
        assert abs(approx[account] - n) <= 0.05 * n


def test_lead_quantiles_within_one_percent_of_rank(spark, medium_dir):
    got = {r.pattern_type: r for r in resolve_queries.approx_lead_days_quantiles(spark, medium_dir).collect()}
    leads: dict[str, list[int]] = {}
    for r in resolve_queries.resolved_rules(spark, medium_dir).where("derived_date IS NOT NULL").collect():
        leads.setdefault(r.pattern_type, []).append((r.derived_date - r.effective_date).days)
    assert got.keys() == leads.keys()
    for ptype, values in leads.items():
        values.sort()
        n = len(values)
        assert got[ptype].rules == n
        for q, value in ((0.5, got[ptype].p50_lead_days), (0.9, got[ptype].p90_lead_days)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_frequency_model_accuracy(spark, medium_dir):
    predicted = model_queries.infer_missing_frequency(spark, medium_dir)
    rules = tables.schedule_rules(spark, medium_dir)
    unlabelled = rules.where(F.col("frequency").isNull() | ~F.col("frequency").isin(
        "Daily", "Every other Week", "Monthly", "Quarterly", "Every 6 Months", "Annually", "One-Time"))
    assert predicted.count() == unlabelled.count() == predicted.select("rule_id").distinct().count()
    labels = {r.predicted_frequency for r in predicted.select("predicted_frequency").distinct().collect()}
    assert labels <= {"Daily", "Every other Week", "Monthly", "Quarterly", "Every 6 Months", "Annually",
                      "One-Time"}
    from recurio.sources import sinks
    metrics = spark.read.parquet(sinks.job_dir(spark, "frequency_model", medium_dir) + "/metrics").first()
    assert metrics.holdout_accuracy >= 0.85


def test_model_is_fitted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(frequency_model, "FIT_ROWS", 200, raising=False)
    build, sizes = frequency_model.feature_pipeline, []

    class Watched:
        def __init__(self, *args):
            self.pipeline = build(*args)

        def fit(self, rows):
            sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
            return self.pipeline.fit(rows)

    monkeypatch.setattr(frequency_model, "feature_pipeline", Watched)
    rules = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS rule_id", "if(id % 2 = 0, 'Monthly', 'Daily') AS frequency",
        "if(id % 2 = 0, 'Occurs day 3 of every month', 'Occurs every day') AS recurrence_text")
    fitted = frequency_model.fit_frequency_model(rules, holdout=F.col("rule_id") % 10 < 2)
    assert sum(sizes) == fitted.train_rows == 3200 and max(sizes) < 400
    assert fitted.holdout_accuracy == 1


def test_flagship_plan_has_no_shuffle_of_the_rules(spark, small_dir):
    spark.conf.set("spark.recurio.min.partitions", "1")
    try:
        plan = _plan(resolve_queries.resolved_rules(spark, small_dir))
    finally:
        spark.conf.unset("spark.recurio.min.partitions")
    rules_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange" not in rules_side.replace("BroadcastExchange", "")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = text_queries.classify_by_text(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rule_id:bigint,recurrence_text:string>" in plan or \
        "struct<rule_id:bigint,recurrence_text:string>" in plan


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    rules = tables.schedule_rules(spark, small_dir)
    feed = tables.rule_changes(spark, small_dir)
    once = ch.merge_changes(rules, feed)
    twice = ch.merge_changes(once, feed)
    shuffled = ch.merge_changes(rules, feed.orderBy(F.rand(3)))
    base = sorted(once.collect())
    assert base == sorted(twice.collect()) == sorted(shuffled.collect())
    far = ch.merge_changes(rules, feed, as_of=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(far.collect()) == base


def test_upsert_due_dates_equals_full_resolution(spark, small_dir):
    upserted = change_queries.upsert_due_dates(spark, small_dir)
    from recurio.operators.resolve import resolve_schedules
    from recurio.plans.calendar_queries import load_calendar
    full = resolve_schedules(change_queries.merged_rules(spark, small_dir), load_calendar(spark, small_dir))
    cols = ["rule_id", "pattern_type", "effective_date", "derived_date"]
    assert sorted(upserted.select(cols).collect()) == sorted(full.select(cols).collect())


def test_due_dates_follow_batches_of_changes_in_any_order(spark, small_dir, tmp_path):
    from recurio.sources import tables
    feed = tables.rule_changes(spark, small_dir)
    batch = lambda k: feed.where(f"change_seq % 3 = {k}")
    upsert = lambda changes: change_queries.upsert_due_dates(spark, small_dir, out_dir=str(tmp_path), changes=changes)
    for k in (2, 0, 1):
        last = upsert(batch(k))
    assert sorted(last.collect()) == sorted(change_queries.upsert_due_dates(spark, small_dir).collect())
    versions = spark.read.parquet(str(tmp_path / "versions")).count()
    upsert(feed)        # nothing new: nothing written
    assert spark.read.parquet(str(tmp_path / "versions")).count() == versions == 3


def test_due_dates_follow_edited_rules_and_calendar(spark, small_dir, tmp_path):
    """Rules added, edited or removed outside the feed, and a new holiday, reach the stored due dates."""
    folder, due = str(tmp_path / "tables"), lambda df: {r.rule_id: tuple(r)[1:] for r in df.collect()}
    whole, batch = str(tmp_path / "whole"), str(tmp_path / "batch")
    feed = tables.rule_changes(spark, small_dir).persist()
    rules = tables.schedule_rules(spark, small_dir).join(feed, "rule_id", "left_anti").limit(40).persist()
    days = tables.trade_dates(spark, small_dir)
    ids = sorted(r.rule_id for r in rules.select("rule_id").collect())

    def write(rules, days):
        for name, df in (("schedule_rules", rules), ("rule_changes", feed), ("trade_dates", days)):
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    def check():
        full = due(change_queries._resolve_due(change_queries.merged_rules(spark, folder), load_calendar(spark, folder)))
        assert due(change_queries.upsert_due_dates(spark, folder, out_dir=whole)) == full
        assert due(change_queries.upsert_due_dates(spark, folder, out_dir=batch, changes=feed.limit(0))) == full
        return full

    write(rules, days)
    change_queries.upsert_due_dates(spark, folder, out_dir=batch, changes=feed)
    before = check()
    text = (F.when(F.col("rule_id") == ids[1], "Occurs day 7 of every month effective 01-Jan-26")
            .otherwise(F.col("recurrence_text")))
    added = rules.where(F.col("rule_id") == ids[2]).withColumn("rule_id", F.lit(10**9).cast("long"))
    edited = rules.where(F.col("rule_id") != ids[0]).withColumn("recurrence_text", text).union(added)
    write(edited, days)
    after = check()
    assert ids[0] not in after and after[10**9] == before[ids[2]] and after[ids[1]][-1] == D(2026, 1, 7)
    moved = [d for kind, _, d in after.values() if kind == "daily_business" and d]
    write(edited, days.where(~F.col("trade_date").isin(moved)))
    assert check() != after


def test_failed_write_leaves_the_last_version(spark, tmp_path):
    from pyspark.sql import functions as F
    from recurio.sources import sinks
    table = sinks.VersionedTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    assert table.read() is None
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(3).select(F.coalesce(F.raise_error(F.lit("broken")).cast("long"), "id").alias("id")))
    assert table.replace(table.read().where("id > 0")).count() == 2


def test_occurrence_laws(spark, small_dir):
    series = occurrence_queries.next_n_occurrences(spark, small_dir).collect()
    by_rule: dict[int, list] = {}
    for r in series:
        by_rule.setdefault(r.rule_id, []).append((r.seq, r.occurrence_date))
    for seq_dates in by_rule.values():
        seq_dates.sort()
        assert [s for s, _ in seq_dates] == list(range(1, len(seq_dates) + 1))
        dates = [d for _, d in seq_dates]
        assert all(a < b for a, b in zip(dates, dates[1:]))
    resolved = {r.rule_id: r for r in resolve_queries.resolved_rules(spark, small_dir).collect()}
    expanded: dict[int, list] = {}
    for r in occurrence_queries.expand_occurrences_within_horizon(spark, small_dir).collect():
        expanded.setdefault(r.rule_id, []).append(r.occurrence_date)
    for rule_id, dates in expanded.items():
        assert len(dates) == len(set(dates))
        e, first = resolved[rule_id].effective_date, resolved[rule_id].derived_date
        if first is not None and e <= first <= e + dt.timedelta(days=365):
            assert min(dates) == first


@pytest.mark.parametrize("job", [resolve_queries.resolve_recurrence_dates, text_queries.classify_by_text])
def test_rows_out_equal_rows_in(spark, small_dir, job):
    assert job(spark, small_dir).count() == tables.schedule_rules(spark, small_dir).count()


def test_occurrence_numbers_follow_date_order(spark, odd_dir):
    """The arithmetic occurrence numbers equal a per-rule numbering in date order."""
    from pyspark.sql import Window
    from recurio.operators import occurrences as oc
    from recurio.operators.extract import parse_text
    from recurio.plans.calendar_queries import load_calendar
    rules = parse_text(tables.schedule_rules(spark, odd_dir).select("rule_id", "recurrence_text"),
                       "pattern_type", "effective_date", "day_num", "target_dow")
    occ = oc.expand_occurrences(rules, load_calendar(spark, odd_dir))
    by_date = F.row_number().over(Window.partitionBy("rule_id").orderBy("occurrence_date"))
    assert occ.withColumn("expected", by_date).where("seq <> expected").count() == 0


@pytest.mark.parametrize("job", [resolve_queries.resolved_rules, rule_queries.next_monthly_day,
                                 text_queries.extract_effective_parts, text_queries.label_frequency_patterns,
                                 rule_queries.first_business_day_due],
                         ids=lambda f: f.__name__)
def test_same_results_with_ansi_on_and_off(spark, odd_dir, job):
    """Malformed text, impossible dates and overflowing numbers give NULL either way, never an error."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = normalised(job(spark, odd_dir).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = normalised(job(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient


def test_intake_validation_same_with_ansi_off(spark, odd_dir):
    from recurio.plans import intake_queries
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = normalised(intake_queries.validated_intake(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert normalised(intake_queries.validated_intake(spark, odd_dir).collect()) == lenient


def _big_side_exchanges(plan: str) -> list[str]:
    """Exchange lines of the physical plan that are not inside a broadcast's subtree."""
    import re
    found, inside = [], None
    for line in plan.splitlines():
        m = re.match(r"^([\s:|+-]*)(\w+)", line)
        if not m:
            continue
        depth, op = len(m.group(1)), m.group(2)
        if inside is not None and depth <= inside:
            inside = None
        if op == "BroadcastExchange" and inside is None:
            inside = depth
        elif op == "Exchange" and inside is None:
            found.append(line.strip())
    return found


NO_SHUFFLE_JOBS = [
    text_queries.classify_by_text, text_queries.extract_day_of_month, text_queries.extract_effective_date,
    text_queries.extract_effective_parts, text_queries.extract_end_condition, text_queries.extract_weekday,
    text_queries.flag_invalid_monthly, text_queries.label_frequency_patterns,
    text_queries.classifier_disagreement, rule_queries.monthly_day_in_month, rule_queries.next_monthly_day,
    rule_queries.first_business_day_due, rule_queries.daily_roll_to_trade_date,
    rule_queries.daily_first_occurrence, rule_queries.biweekly_date_series,
    rule_queries.fortnightly_next_inclusive, rule_queries.fortnightly_next_strict,
    resolve_queries.resolved_rules, resolve_queries.business_due_dates,
    occurrence_queries.expand_occurrences_within_horizon,
    occurrence_queries.next_n_occurrences, occurrence_queries.apply_end_conditions,
    occurrence_queries.next_periodic_due_date,
]


@pytest.mark.parametrize("job", NO_SHUFFLE_JOBS, ids=lambda f: f.__name__)
def test_rules_are_not_shuffled(spark, small_dir, job):
    """Per-rule jobs are projections plus broadcast lookups: the rules side never shuffles."""
    spark.conf.set("spark.recurio.min.partitions", "1")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.recurio.min.partitions")
    assert _big_side_exchanges(plan) == []
    assert "EvalPython" not in plan


def test_hot_group_of_copies(spark, tmp_path):
    """A third of the rules are copies of one rule; duplicate groups still come out exactly."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    rows = []
    for i in range(1, 1201):
        if i % 3 == 0:
            rows.append((i, "ACHQ000001", "Monthly", "Occurs day 5 of every month effective 01-Jan-26", D(2026, 1, 1)))
        elif i % 7 == 0:
            rows.append((i, "AC00000002", None, None, None))
        else:
            rows.append((i, f"AC{i % 40:08d}", "Daily", f"Occurs every day effective {i % 28 + 1:02d}-Feb-26",
                         D(2026, 2, i % 28 + 1)))
    cols = list(zip(*rows))
    table = pa.table({"rule_id": pa.array(cols[0], pa.int64()), "account_code": cols[1], "frequency": cols[2],
                      "recurrence_text": cols[3], "start_date": pa.array(cols[4], pa.date32()),
                      "created_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, tmp_path / "schedule_rules.parquet")
    pq.write_table(pa.table({"trade_date": pa.array([D(2026, 1, 2) + dt.timedelta(days=k) for k in range(400)],
                                                    pa.date32())}), tmp_path / "trade_dates.parquet")
    got = {r.rule_id: (r.first_rule_id, r.group_size)
           for r in text_queries.duplicate_rules(spark, str(tmp_path)).collect()}
    groups: dict[tuple, list[int]] = {}
    for r in rows:
        groups.setdefault(r[1:], []).append(r[0])
    expected = {i: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids}
    assert got == expected
    assert max(size for _, size in got.values()) == 400
    due = {r.account_code: r for r in resolve_queries.next_due_per_account(spark, str(tmp_path)).collect()}
    assert due["ACHQ000001"].next_due_date == D(2026, 1, 5)
    assert due["ACHQ000001"].rules_due == 400 and due["ACHQ000001"].first_rule_id == 3


def test_reruns_replace_instead_of_append(spark, small_dir, tmp_path):
    """Running a writing job twice leaves the same table, never a second copy."""
    from recurio.plans import intake_queries
    out = str(tmp_path / "export")
    first = normalised(resolve_queries.export_due_dates_by_month(spark, small_dir, out_dir=out).collect())
    second = normalised(resolve_queries.export_due_dates_by_month(spark, small_dir, out_dir=out).collect())
    assert first == second
    assert sum(r[1] for r in second) == tables.schedule_rules(spark, small_dir).count()
    rules_out = str(tmp_path / "rules")
    once = sorted(intake_queries.upsert_intake_into_rules(spark, small_dir, out_dir=rules_out).collect(),
                  key=lambda r: r.rule_id)
    twice = sorted(intake_queries.upsert_intake_into_rules(spark, small_dir, out_dir=rules_out).collect(),
                   key=lambda r: r.rule_id)
    assert once == twice
    assert len(once) >= tables.schedule_rules(spark, small_dir).count()
    assert len({r.rule_id for r in once}) == len(once)


def test_flagship_same_without_broadcast(spark, odd_dir):
    """Over the broadcast limit, and with Spark's own broadcasting off, shuffled joins resolve the same."""
    from recurio.operators.calendar import BusinessCalendar
    from recurio.operators.resolve import resolve_schedules
    rules = tables.schedule_rules(spark, odd_dir)
    expected = normalised(resolve_schedules(rules, BusinessCalendar(tables.trade_dates(spark, odd_dir))).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = BusinessCalendar(tables.trade_dates(spark, odd_dir), broadcast_limit_days=0)
        shuffled = resolve_schedules(rules, big)
        plan = _plan(shuffled)
        assert "BroadcastHashJoin" not in plan and ("SortMergeJoin" in plan or "ShuffledHashJoin" in plan)
        assert normalised(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
