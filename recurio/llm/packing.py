"""Packing documents into training sequences by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the counts
per length (at most ``capacity`` of them, however many documents there are) and the
plan is then dealt out to the pieces in parallel.  The plan is the one that best-fit
decreasing gives document by document: longest first, each into the tightest open
sequence that still has room, found by a segment tree over remaining capacities.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurio.llm.corpus import by_slices, in_python, stored, text_of
from recurio.llm.tokens import word_tokenizer

SHARD_ROWS = 20_000
SEPARATOR = bytes(4)

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text and cut what is longer than ``capacity``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and a NULL
    or empty text is its separator alone.  A document's ids are those of its text
    followed by the separator id 0.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, and with ``with_ids`` the ids as little-endian 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = PIECES.append(pa.field("ids", pa.binary())) if with_ids else PIECES

    def rows(batch):
        tokenizer = word_tokenizer(definition)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = tokenizer.encode(text) + SEPARATOR
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                yield (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), *([own] if with_ids else []))

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return in_python(documents.select("doc_id", text_of("text").alias("text")), by_slices(rows, schema), columns)


class TightestFit:
    """A segment tree over remaining capacities 0 to ``capacity``: which of them have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.open: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` have ``room`` left."""
        self.open.setdefault(room, []).append((first, count))
        node = self.size + room
        while node and not self.used[node]:
            self.used[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of the tightest sequences with room for ``length``."""
        node = self.size + length
        while not self.used[node]:
            while node & 1:     # a right child: nothing larger below the same parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        first, count = self.open[room].pop()
        if not self.open[room]:
            self.used[node] = False
            while node > 1 and not (self.used[node] or self.used[node ^ 1]):
                node //= 2
                self.used[node] = False
        return room, first, count


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts`` pieces per length.

    Returns rows (length, first rank, first sequence, offset), sorted: the pieces of
    that length from that rank on lie at that offset of consecutive sequences.
    """
    tree, runs, sequences = TightestFit(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = tree.take(length)
            if fit is None:
                fit = (capacity, sequences, -(-left // (capacity // length)))
                sequences += fit[2]
            room, first, count = fit
            # The tightest sequence stays the tightest until it is full, so sequences fill one
            # after another: first those that take as many pieces as fit, then a last one.
            fits = room // length
            full = min(count, left // fits)
            rest = left - full * fits if full < count else 0
            for taken, start, each in ((full, first, fits), (1, first + full, rest)):
                if not taken or not each:
                    continue
                for k in range(each):
                    runs.append((length, rank, start, capacity - room + k * length))
                    rank += taken
                left -= taken * each
                tree.add(room - each * length, start, taken)
            opened = full + (rest > 0)
            if opened < count:
                tree.add(room, first + opened, count - opened)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Assign every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` between 1 and ``capacity``; ``keys`` name the columns
    that identify a row.  Returns the input's columns with ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other from offset 0 without gaps.
    An empty table gives an empty table.

    Pieces are ranked within their length over shards of about ``SHARD_ROWS`` rows, so
    a length shared by many pieces is ranked by many tasks.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    too_long = [length for length in counts if not 0 < length <= capacity]
    if too_long:
        raise ValueError(f"lengths outside 1 to {capacity}: {sorted(too_long)[:5]}")
    runs = plan(counts, capacity)
    width = max(counts.values(), default=0) + 1
    starts = runs[:, 0] * width + runs[:, 1]
    shards = 1 + sum(counts.values()) // SHARD_ROWS

    sharded = pieces.withColumn("__shard", F.pmod(F.xxhash64(*keys), F.lit(shards)))
    before = (sharded.groupBy("length", "__shard").count()
              .select("length", "__shard", (F.sum("count").over(
                  Window.partitionBy("length").orderBy("__shard")) - F.col("count")).alias("__before")))
    ranked = (sharded.withColumn("__rank", F.row_number().over(
                  Window.partitionBy("length", "__shard").orderBy(*keys)) - 1)
              .join(before, ["length", "__shard"])
              .withColumn("__rank", F.col("__rank") + F.col("__before")))
    columns = pieces.columns
    schema = ranked.select(*columns, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "__rank"))
            run = runs[np.searchsorted(starts, length * width + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                names=[*columns, "sequence_id", "offset"])

    return in_python(ranked.select(*columns, "__rank"), place, schema)
