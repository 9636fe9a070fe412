"""Reading corpus tables, and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import functools
import gc
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import recurio
from recurio.sources import sinks

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \\t\\n\\x0B\\f\\r"
SLICE_ROWS = 256


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (``documents``, ``labels``, ``pages`` or ``conversations``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and return that table.

    Cuts the lineage at a point that survives lost executors, and keeps costly
    columns from being computed again by each of their readers.
    """
    path = f"{sinks.shared_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that are no longer in use.

    Spark does so when the driver collects garbage, and holds on to the last query until
    another one has run.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@functools.cache
def _ship_library(application_id: str) -> None:
    """Send this package to the application's Python workers, once."""
    folder = os.path.dirname(os.path.abspath(recurio.__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="recurio-"), "recurio"), "zip",
                                  os.path.dirname(folder), os.path.basename(folder))
    SparkSession.active().sparkContext.addPyFile(archive)


def in_python(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              columns: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with this library at hand in the workers.

    Spark keeps workers for later tasks.  At the end of each task they return the memory of its
    batches, so that it doesn't add up with what other stages need.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(run, columns)


def by_slices(rows: Callable[[pa.RecordBatch], Iterable[tuple]], schema: pa.Schema):
    """A ``mapInArrow`` function: ``rows`` turns a small slice of input rows into output tuples.

    Slices hold at most :data:`SLICE_ROWS` rows, so very long texts are never all
    decoded at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                out = list(rows(batch.slice(at, SLICE_ROWS)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run
