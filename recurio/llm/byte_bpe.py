"""Byte-level BPE encoding with a bitmap rank queue, and decoding.

Merging one pre-token keeps its parts in a linked list and its possible merges in a
queue with one bucket of list positions per merge rank.  A bitmap of two levels marks
the buckets in use, so the lowest rank is found by two find-first-set steps however
long the pre-token is.  Merges that a neighbour has made impossible stay in their
bucket and are skipped when they come up.  A pre-token of n bytes takes O(n log n)
steps instead of the O(n^2) of rescanning all pairs after each merge.
"""

from __future__ import annotations

import base64
import functools
import re
import sys
from array import array
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from recurio.llm.corpus import by_slices, in_python, text_of
from recurio.llm.tokens import Remembered, pack_ids

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always merge the adjacent pair of lowest rank, the leftmost on ties."""
    rank = ranks.get(piece)
    if rank is not None:
        return [rank]
    rank_of = ranks.get
    n = len(piece)
    ends = list(range(1, n + 1))    # where the part that starts here ends
    before = list(range(-1, n))     # start of the part to its left
    offered = [-1] * (n + 1)        # rank of its merge with the part to its right; -1 for none
    buckets: dict[int, list[int]] = {}
    groups, used = 0, {}            # the bitmap: groups of 256 ranks in use, and the ranks in use in each
    # The parts whose merge with the right neighbour must be looked up next; at first all of them.
    changed = range(n - 1)
    while True:
        for start in changed:
            middle = ends[start]
            rank = rank_of(piece[start:ends[middle]]) if middle < n else None
            if rank is None:
                offered[start] = -1
                continue
            offered[start] = rank
            if rank in buckets:
                heappush(buckets[rank], start)
            else:
                buckets[rank] = [start]
                group = rank >> 8
                groups |= 1 << group
                used[group] = used.get(group, 0) | 1 << (rank & 255)
        while groups:
            group = (groups & -groups).bit_length() - 1
            ranks_used = used[group]
            rank = (group << 8) + (ranks_used & -ranks_used).bit_length() - 1
            bucket = buckets[rank]
            start = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                del buckets[rank]
                ranks_used &= ranks_used - 1
                used[group] = ranks_used
                if not ranks_used:
                    groups &= groups - 1
            if offered[start] == rank:
                break
        else:
            break
        middle = ends[start]
        end = ends[start] = ends[middle]
        offered[middle] = -1
        before[end] = start
        changed = (before[start], start) if start else (start,)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class ByteTokenizer:
    """Encodes texts by a rank file and decodes ids back to bytes."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pattern = regex.compile(PATTERN)
        self.pieces = Remembered(lambda piece: pack_ids(merge(piece.encode("utf-8", "replace"), self.ranks)))
        self.spaced = Remembered(lambda rest: self._stretch(" " + rest))

    # One space before something other than white space always begins a pre-token.
    BREAK = re.compile(r" (?=\S)")
    UNEVEN = re.compile(r" (?:\s|\Z)")

    def _stretch(self, stretch: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(stretch)))

    def encode(self, text: str) -> bytes:
        cut = self.BREAK.split(text) if self.UNEVEN.search(text) else text.split(" ")
        return self._stretch(cut[0]) + b"".join(map(self.spaced.__getitem__, cut[1:]))

    def decode(self, ids: bytes) -> bytes:
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return b"".join(map(self.tokens.__getitem__, numbers))


@functools.lru_cache(maxsize=2)
def byte_tokenizer(rank_file: bytes) -> ByteTokenizer:
    """One tokenizer per worker process and vocabulary, so that tasks share what it remembers."""
    return ByteTokenizer(rank_file)


def encode(documents: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and a NULL or
    empty text has no ids.  With ``decoded`` the ids are also turned back into bytes, in
    a column of that name, to check the round trip.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    fields = [("doc_id", pa.int64()), ("ids", pa.binary())] + [("decoded", pa.binary())] * decoded

    def rows(batch):
        tokenizer = byte_tokenizer(ranks)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = tokenizer.encode(text)
            yield (doc_id, ids, tokenizer.decode(ids)) if decoded else (doc_id, ids)

    return in_python(documents.select("doc_id", text_of("text").alias("text")), by_slices(rows, pa.schema(fields)),
                     "doc_id long, ids binary" + ", decoded binary" * decoded)
