"""A keyed log of streamed rows that stays compact however many micro-batches arrive.

Each micro-batch adds a *run* of rows.  Every eighth run is merged with the seven before it
into one of the next level, where the same happens again, so after ``n`` batches the log
consists of at most ``7 * log8(n)`` runs, and a row is rewritten once per level.  Merging
keeps one row per key, the one that wins by the log's order.

A one-row manifest names the runs that make up the log.  It is written last, so readers see
the log before a batch or after it, and a batch repeated after a failure either finds itself in the
manifest or starts over in folders that no manifest names.

Folders are reused in turn, which is how replaced rows leave the storage.  A folder is
written again at the earliest nine batches after its run has left the log; a reader has that long
to finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurio.sources import sinks

FAN_OUT = 8
MANIFESTS = 4
MANIFEST_DDL = "commits BIGINT, batch_id BIGINT, runs ARRAY<STRUCT<level: INT, folder: STRING>>"


class CompactLog:
    """The log stored under ``path``, with one row per ``keys``.

    Of several rows with one key the one with the largest (``pick="min"``: smallest) ``order``
    columns stays; rows equal in these too are told apart by their other columns, so the result
    never depends on the order of arrival.  There is one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: Sequence[str],
                 order: Sequence[str] = (), pick: str = "max"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order = list(keys), list(order)
        self.best = F.max if pick == "max" else F.min

    def _manifest(self) -> Row | None:
        # The oldest manifest may be replaced while this one reads; the newest never is.
        found = sinks.read_if_written(self.spark, f"{self.path}/manifests", MANIFEST_DDL, ignoreMissingFiles=True)
        return found.orderBy(F.desc("commits")).select("commits", "batch_id", "runs").first()

    def _read(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])
        values = self.order + [c for c in rows.columns if c not in self.keys + self.order]
        return (rows.groupBy(*self.keys).agg(self.best(F.struct(*values)).alias("_row"))
                .select(*[c if c in self.keys else F.col("_row")[c].alias(c) for c in rows.columns]))

    def read(self) -> DataFrame:
        """The current row of every key."""
        manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame([], self.schema)
        return self._read([run.folder for run in manifest.runs])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch; a ``batch_id`` that the log already has changes nothing."""
        manifest = self._manifest()
        if manifest and manifest.batch_id >= batch_id:
            return
        commits = manifest.commits + 1 if manifest else 1
        runs = [(run.level, run.folder) for run in manifest.runs] if manifest else []
        runs.append((0, _folder(0, commits)))
        rows.write.mode("overwrite").parquet(f"{self.path}/{runs[-1][1]}")
        level = 0
        while commits % FAN_OUT ** (level + 1) == 0:
            level += 1
        if level:
            merged = _folder(level, commits)
            sinks.overwrite_parquet(self._read([f for at, f in runs if at < level]), f"{self.path}/{merged}")
            runs = [run for run in runs if run[0] >= level] + [(level, merged)]
        sinks.overwrite_parquet(self.spark.createDataFrame([(commits, batch_id, runs)], MANIFEST_DDL).coalesce(1),
                                f"{self.path}/manifests/slot={commits % MANIFESTS}")


def _folder(level: int, commits: int) -> str:
    """Where the run goes that ``commits`` completes on ``level``: two rounds of folders take turns."""
    return f"level{level}/run{commits // FAN_OUT ** level % (2 * FAN_OUT)}"
