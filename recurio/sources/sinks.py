"""Where jobs write, and how.

Outputs go under a shared folder that every executor can reach.  By default
that is a ``recurio`` folder inside the cluster's ``spark.checkpoint.dir``;
only when the session names none (a laptop or a unit test) is a fresh local
folder created and registered as the checkpoint folder.

Writes are whole-table overwrites or per-epoch overwrites, so rerunning a job,
or a micro-batch after a restart, replaces what it wrote instead of appending
a second copy.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurio import __version__


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the configured ``spark.checkpoint.dir``.

    When the session names none (a laptop or a unit test), a fresh local
    folder is created and registered as the checkpoint folder; on a cluster,
    where executors could not share it, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="recurio-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder for ``DataFrame.checkpoint``, set up if needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: ``<spark.recurio.output.dir or spark.checkpoint.dir/recurio>/<parts>``."""
    base = spark.conf.get("spark.recurio.output.dir", None)
    if not base:
        base = os.path.join(shared_dir(spark), "recurio")
    return os.path.join(base, *parts)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The default output folder of ``job`` run over the tables in ``data_dir``.

    Stable across reruns (a streaming job resumes from its checkpoint there),
    distinct per input folder and per library version, so a changed output
    or state layout never resumes from an older one.
    """
    folder = data_dir if "://" in data_dir or data_dir.startswith("file:") else os.path.abspath(data_dir)
    key = f"{folder}|{__version__}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:10]
    return work_dir(spark, job, tag)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as written."""
    overwrite_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | T.StructType, **options: bool) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing has been written there."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A table that is replaced whole, from its own rows if need be, without ever being unreadable.

    Each version is written to a new folder under ``path``.  Only when it is complete does a
    one-row file in ``path/versions`` name it as the current one, so a write that fails leaves
    the version before it in place.  There is one writer at a time.  Folders of older
    versions stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _current(self) -> tuple[int, str] | None:
        versions = read_if_written(self.spark, f"{self.path}/versions", "version LONG, folder STRING")
        return versions.agg(F.max(F.struct("version", "folder"))).first()[0]

    def read(self) -> DataFrame | None:
        """The current version, or None before the first one."""
        current = self._current()
        return current and self.spark.read.schema(self.schema).parquet(f"{self.path}/{current[1]}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may come from the current version, the new one; return it as written."""
        current = self._current()
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        number = current[0] + 1 if current else 1
        (self.spark.range(0, 1, 1, 1).select(F.lit(number).cast("long").alias("version"), F.lit(folder).alias("folder"))
         .write.mode("append").parquet(f"{self.path}/versions"))
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
