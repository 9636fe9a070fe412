"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by digest.
A new batch is first reduced to its own distinct digests, which meet the index in a
sort-merge anti-join that reads the index in place; only texts that the index does not
know are appended.  Each batch is a partition of its own, so running a batch again
after a failure replaces what it had written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.llm.corpus import stored, text_of

BUCKET_ROWS = 2_000_000     # digests in one bucket, about 100 MB
ENTRY = "digest binary, keep_id long, group_size long, batch string"


def buckets_for(documents: DataFrame) -> int:
    """How many buckets suit an index of ``documents``: at least 64, and more as the table grows."""
    return max(64, documents.count() // BUCKET_ROWS)


class DigestIndex:
    """The digests of all texts seen so far, stored under ``path``.

    ``path`` must be reachable by every executor.  ``buckets`` is fixed when the index
    is made: choose it so that a bucket of the finished index fits a task, as :func:`buckets_for`
    does for the documents of a first batch.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        # Makes the folder if it is new; an existing index stays as it is.
        spark.createDataFrame([], ENTRY).write.mode("append").partitionBy("batch").parquet(path)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({ENTRY}) USING parquet "
                  f"PARTITIONED BY (batch) CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {self.table}")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Append the new texts of ``documents`` to the index and judge every document.

        ``documents`` has ``doc_id`` and ``text`` (NULL counts as empty); other columns
        are ignored.  Texts are equal when all their bytes are.  Of equal texts the
        document with the largest id stays, unless an earlier batch already kept one:
        then all copies go.  Returns one row per document: ``doc_id``, ``keep_id`` (the
        document that stays), ``group_size`` (copies in the batch that brought the
        text), ``kept``, ``text_sha256``.
        """
        digests = documents.select("doc_id", F.unhex(F.sha2(text_of("text"), 256)).alias("digest"))
        own = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size")))
        known = self.entries().where(F.col("batch") != batch).drop("batch")
        # Dealt as the buckets are, so that each bucket is written by one task, as one file.
        fresh = stored(own.join(known.hint("merge"), "digest", "left_anti"))
        dealt = fresh.repartition(self.buckets, "digest")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = :batch) "
                       "SELECT digest, keep_id, group_size FROM {dealt}", {"batch": batch}, dealt=dealt)
        # Copies of one text may be a large share of the batch.  The verdicts have one row for
        # them, so adaptive execution can split the other side of this join.
        verdicts = fresh.union(known.join(own.select("digest"), "digest"))
        return (digests.join(verdicts, "digest")
                .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))
