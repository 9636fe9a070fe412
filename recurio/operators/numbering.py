"""Number rows 1 ... n in a total order without funnelling them through one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition sends every
row to a single task.  Instead the rows are range-partitioned on the order
key (a hot key value is split across partitions because the tie-break column
is part of the key), sorted inside each partition, and tagged with their
position in it.  The tagged rows are checkpointed so that the layout is fixed;
one row per partition then gives each partition's offset, a table whose size
is the partition count, and the final number is offset + position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurio.sources.sinks import checkpoint_dir


def number_rows(df: DataFrame, order_by: Sequence[str], out: str = "row_id",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 ... n over all rows ordered by ``order_by`` ascending, NULLs first.

    The order must be total (end with a unique column) for the numbers to be
    repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + position + F.lit(1))
            .drop("_part", "_mono", "_offset"))
