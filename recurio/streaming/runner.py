"""Running a streaming query over what has arrived, and the keyed upsert log it writes.

Queries run with ``trigger(availableNow=True)``: every file present when the
query starts is processed, in as many micro-batches as the source limits
allow, then the query stops.  Progress and operator state live in the
checkpoint folder, so running the same job again later picks up only the
files that arrived since, and a job killed mid-batch replays that batch.

Keyed results go to a :class:`~recurio.streaming.log.CompactLog`.
"""

from __future__ import annotations

import os

from pyspark.sql.streaming import DataStreamWriter


def checkpoint_location(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")


def run_available(writer: DataStreamWriter, out_dir: str, name: str | None = None) -> None:
    """Start ``writer`` with its checkpoint under ``out_dir``, process all available input, and stop."""
    writer = writer.option("checkpointLocation", checkpoint_location(out_dir)).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
