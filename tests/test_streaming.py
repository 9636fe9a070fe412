"""Streaming jobs fed file by file, stopped halfway and restarted, against the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from recurio.operators.changes import merge_changes
from recurio.plans.change_queries import MERGE_RULE_CHANGES_SQL
from recurio.plans.intake_queries import QUARANTINE_RULE_INTAKE_SQL
from recurio.sources import sinks, tables
from recurio.streaming import changes as sc
from recurio.streaming import intake as si
from recurio.streaming.log import CompactLog


def _landing(small_dir: str, table: str, order_by: str, parts: int) -> tuple[str, list]:
    """A landing folder with the calendar, and ``table`` cut into ``parts`` files in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-landing-")
    shutil.copy(os.path.join(small_dir, "trade_dates.parquet"), folder)
    rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(order_by, "ascending")]))
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * size, size) for i in range(parts)]
    return folder, chunks


def _drop(folder: str, table: str, chunks: list, start: int, stop: int) -> None:
    for i in range(start, stop):
        path = os.path.join(folder, f"{table}_{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


JOBS = [
    (sc.stream_hourly_change_counts, sc.STREAM_HOURLY_CHANGE_COUNTS_SQL),
    (sc.stream_late_change_audit, sc.STREAM_LATE_CHANGE_AUDIT_SQL),
    (sc.stream_resolve_rule_changes, sc.STREAM_RESOLVE_RULE_CHANGES_SQL),
    (sc.stream_compact_change_log, sc.STREAM_COMPACT_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_change_stream_restart(spark, small_dir, job, sql):
    folder, chunks = _landing(small_dir, "rule_changes", "received_at", 4)
    out = tempfile.mkdtemp(prefix="run-stream-")
    _drop(folder, "rule_changes", chunks, 0, 2)
    job(spark, folder, out_dir=out, max_files_per_trigger=1).count()
    _drop(folder, "rule_changes", chunks, 2, 4)
    final = job(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(final, sql, small_dir)
    again = job(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(final.collect())


def test_intake_stream_restart(spark, small_dir):
    folder, chunks = _landing(small_dir, "rule_intake", "loaded_at", 3)
    out = tempfile.mkdtemp(prefix="run-stream-")
    _drop(folder, "rule_intake", chunks, 0, 1)
    si.stream_ingest_rule_intake(spark, folder, out_dir=out, max_files_per_trigger=1).count()
    _drop(folder, "rule_intake", chunks, 1, 3)
    clean = si.stream_ingest_rule_intake(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(clean, si.STREAM_INGEST_RULE_INTAKE_SQL, small_dir)
    quarantined = si.stream_quarantine_rule_intake(spark, folder, out_dir=out)
    assert_same_rows(quarantined, QUARANTINE_RULE_INTAKE_SQL, small_dir)


def test_reloaded_file_is_not_written_twice(spark, small_dir):
    """A file landing again under new intake ids leaves the clean table unchanged."""
    folder, chunks = _landing(small_dir, "rule_intake", "loaded_at", 1)
    out = tempfile.mkdtemp(prefix="run-stream-")
    _drop(folder, "rule_intake", chunks, 0, 1)
    first = sorted(si.stream_ingest_rule_intake(spark, folder, out_dir=out).collect())
    again = chunks[0].set_column(0, "intake_id", pc.add(chunks[0].column("intake_id"), 10_000_000))
    pq.write_table(again, os.path.join(folder, "rule_intake_reload.parquet"))
    second = sorted(si.stream_ingest_rule_intake(spark, folder, out_dir=out).collect())
    assert first == second


def test_tables_stored_as_folders_are_read(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    spark.read.parquet(f"{small_dir}/rule_changes.parquet").repartition(3).write.parquet(str(folder / "rule_changes.parquet"))
    got = sc.stream_late_change_audit(spark, str(folder), out_dir=str(tmp_path / "folder"))
    one = sc.stream_late_change_audit(spark, small_dir, out_dir=str(tmp_path / "file"))
    assert got.count() == one.count() > 0
    assert got.exceptAll(one).count() == 0


def test_compact_log_stays_small_and_survives_stops(spark, tmp_path, monkeypatch):
    """70 batches, one of which stops after a merge and is repeated, against a plain dictionary."""
    log = CompactLog(spark, str(tmp_path / "log"), "k INT, seq LONG, v STRING", keys=["k"], order=["seq"])
    assert log.read().count() == 0
    expected: dict[int, tuple[int, str]] = {}
    write = sinks.overwrite_parquet

    def stop_before_manifest(df, path):
        if "manifests" in path:
            raise InterruptedError
        write(df, path)

    for batch in range(70):
        seq = batch if batch % 5 else batch - 7                # now and then an older row arrives late
        rows = [(k, seq, f"{k}-{seq}") for k in (batch % 3, batch % 11, 100 + batch // 2)]
        df = spark.createDataFrame(rows, "k INT, seq LONG, v STRING").coalesce(1)
        if batch == 63:
            before = sorted(log.read().collect())
            monkeypatch.setattr(sinks, "overwrite_parquet", stop_before_manifest)
            with pytest.raises(InterruptedError):
                log.append(df, batch)
            monkeypatch.undo()
            assert sorted(log.read().collect()) == before
        log.append(df, batch)
        log.append(df.withColumn("seq", df.seq + 1000), batch)      # the same batch again changes nothing
        for k, s, v in rows:
            expected[k] = max(expected.get(k, (s, v)), (s, v))
    assert {r.k: (r.seq, r.v) for r in log.read().collect()} == expected
    assert len(log.read().inputFiles()) <= 14
    assert sum(1 for _ in (tmp_path / "log").rglob("run*")) <= 34


def test_rules_merge_alike_from_the_compact_log(spark, odd_dir, tmp_path):
    log = sc.stream_compact_change_log(spark, odd_dir, out_dir=str(tmp_path))
    assert_same_rows(merge_changes(tables.schedule_rules(spark, odd_dir), log), MERGE_RULE_CHANGES_SQL, odd_dir)
