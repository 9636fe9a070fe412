"""How two tokenizers cut the same texts: aligned groups of tokens, and how often each pair of ids is linked.

A token of one tokenizer is linked with every token of the other whose bytes it overlaps.  Places
where tokens of both end cut a text into groups.

1. All documents are encoded and aligned once, which gives each task's linked pairs of ids.
2. A minimal perfect hash function over the distinct pairs numbers them.  With it, counts are
   plain vectors without keys: tasks make partial vectors, which are summed in a tree.
3. All documents are aligned again, and every link looks up its pair's count by its number.  The
   pair stored under that number must be the same.

Pairs grow with the corpus, so they are dealt into buckets, and counts are looked up for :data:`PART`
buckets at a time: what a worker holds stays below a fixed size.  Each further part is one more
pass over the documents.

Both tokenizers always cut before a space that follows a visible character, so neither tokens nor
links cross from one such segment of a text to the next.  Each distinct segment is aligned
once for all texts in hand.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.byte_bpe import PATTERN
from recurio.llm.corpus import in_python, stored, text_of
from recurio.llm.perfect_hash import PerfectHash, build

BUCKET = 1 << 16        # pairs of ids in one bucket of the hash function, about
PART = 32               # buckets whose counts are looked up in one pass: 32 MB
FAN = 8                 # partial vectors summed by one task at the first level of the tree
SLICE_BYTES = 1 << 22   # text aligned at a time, or one text if that is longer
FIELDS = ("n_a", "n_b", "n_groups", "n_links")
HELD = 1 << 20          # pairs that a task counts before it sends them on

CUT = re.compile(r"(?<=\S)(?= )")
SPACES_MEET = re.compile(r"\s ")


def segments(text: str) -> list[str]:
    """The segments of a space and ``text``, each without the space that it starts with."""
    if text[0] != " " and not SPACES_MEET.search(text):
        return text.split(" ")
    return [segment[1:] for segment in CUT.split(" " + text)]


def visible_bytes() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: its own if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokenizer(definition: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, whose ids must follow the order of its merges."""
    model, written = json.loads(definition)["model"], visible_bytes()
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    known = set(merged)
    ranks = {bytes(map(written.__getitem__, entry)): i for entry, i in model["vocab"].items() if i in known or len(entry) == 1}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@dataclass(frozen=True)
class Aligned:
    """The tokens of distinct segments, and the segments that make up each text."""

    sizes: np.ndarray           # for each segment, the numbers named in FIELDS
    links: np.ndarray           # of all segments, end to end; one id above the other's 32 bits
    written: np.ndarray         # positions in ``Aligner.written``, likewise
    uses: np.ndarray            # the texts, end to end, as positions of segments
    stops: np.ndarray           # segments up to the end of each text

    def times_linked(self) -> np.ndarray:
        """How often the texts hold each of the links."""
        return np.repeat(np.bincount(self.uses, minlength=len(self.sizes)), self.sizes[:, 3])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of the rows of ``values``, which has one for each segment."""
        sums = np.cumsum(np.vstack([np.zeros((1, values.shape[1]), np.int64), values[self.uses]]), axis=0)
        return np.diff(sums[self.stops], axis=0, prepend=0)


class Aligner:
    """Aligns the tokens of a byte-level and a piece vocabulary."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.bytewise = byte_tokenizer(byte_definition)
        self.pieces = p = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        bytes_a = {i: token for token, i in self.bytewise._mergeable_ranks.items()}
        self.bytes_b = [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
                        else b"" if p.is_control(i) or p.is_unknown(i)
                        else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.vocab_size())]
        self.size_a = max(bytes_a) + 1
        self.lengths_a = np.array([len(bytes_a.get(i, b"")) for i in range(self.size_a)])
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        # How an id is written within a group, and as the last of its tokenizer in the group.
        self.written = [f"{i}{end}" for size, last in ((self.size_a, "|"), (len(self.bytes_b), ";"))
                        for i in range(size) for end in (",", last)]

    def _cut(self, texts: list[str]) -> tuple[list[list[str]], dict[str, list[int]]]:
        """The segments of each text, and the piece ids of each segment.

        A text has no segments if it is empty or the piece tokenizer loses some of it.
        """
        cut = [segments(text) if text else [] for text in texts]
        distinct = list(dict.fromkeys(itertools.chain.from_iterable(cut)))
        ids = dict(zip(distinct, self.pieces.encode(distinct, num_threads=1)))
        if "" in ids:       # The piece tokenizer puts a space before every text but the empty one.
            ids[""] = [self.pieces.piece_to_id("▁")]
        lost = {segment for segment, own in ids.items()
                if b"".join(map(self.bytes_b.__getitem__, own)) != (" " + segment).encode("utf-8", "replace")}
        if lost:
            cut = [own if lost.isdisjoint(own) else [] for own in cut]
            ids = {segment: ids[segment] for segment in itertools.chain.from_iterable(cut)}
        return cut, ids

    def align(self, texts: list[str]) -> Aligned:
        """Align each text by itself, all in the same few steps."""
        cut, ids_b = self._cut(texts)
        # Segments that end in white space, as the last one of a text may, can't have others behind them.
        last = [segment for segment in ids_b if not segment or segment[-1].isspace()]
        order = [*(ids_b.keys() - last if last else ids_b), *last]
        ids_a = self.bytewise.encode_ordinary(" ".join(["", *order[:len(order) - len(last)]]))
        for segment in last:
            ids_a += self.bytewise.encode_ordinary(" " + segment)
        a = np.array(ids_a, np.int64)
        pieces = list(map(ids_b.__getitem__, order))
        b = np.fromiter(itertools.chain.from_iterable(pieces), np.int64)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        segment_ends = ends_b[np.cumsum(list(map(len, pieces)), dtype=np.int64) - 1]
        # From one end of a token to the next, one token of each tokenizer goes on: a link.
        ends = np.sort(np.concatenate([ends_a, ends_b]))
        twice = np.diff(ends, append=-1) == 0
        common = ends[twice]
        ends = ends[~twice]
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        # In each group, the tokens of a come before those of b.
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        code_a, code_b = 2 * a, 2 * (self.size_a + b)
        code_a[last_a] += 1
        code_b[last_b] += 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = code_a
        written[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = code_b
        sizes = [np.diff(np.searchsorted(own, segment_ends, "right"), prepend=0) for own in (ends_a, ends_b, common, ends)]
        number = dict(zip(order, range(len(order))))
        uses = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(cut)), np.int64)
        return Aligned(np.stack(sizes, axis=1), a[at_a] << 32 | b[at_b], written, uses, np.cumsum(list(map(len, cut)), dtype=np.int64))

    def digests(self, aligned: Aligned) -> list[str]:
        """For each text, the digest of its groups as text; empty for texts without tokens."""
        words = list(map(self.written.__getitem__, aligned.written.tolist()))
        ends = np.cumsum(aligned.sizes[:, 0] + aligned.sizes[:, 1]).tolist()
        groups = ["".join(words[start:end]) for start, end in zip([0, *ends], ends)]
        uses, stops = aligned.uses.tolist(), aligned.stops.tolist()
        return [hashlib.sha256("".join(map(groups.__getitem__, uses[start:stop]))[:-1].encode()).hexdigest() if stop > start else ""
                for start, stop in zip([0, *stops], stops)]


@functools.lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process and vocabularies."""
    return Aligner(byte_definition, piece_model)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about :data:`SLICE_BYTES` of text each."""
    start = held = 0
    for row, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def grouped_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def linked_pairs(texts: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """``pair`` (one id above the other's 32 bits) and ``links``, once or more for every pair of linked ids."""
    def run(batches):
        aligner = _aligner(*vocabularies)
        pairs = counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                aligned = aligner.align(part["text"].to_pylist())
                pairs, counts = grouped_sums(np.concatenate([pairs, aligned.links]), np.concatenate([counts, aligned.times_linked()]))
                if len(pairs) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])
                    pairs = counts = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    return in_python(texts.select("text"), run, "pair long, links long")


def bucket_of(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that each pair is dealt to."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets


def _hash_functions(batches):
    """For pairs sorted by bucket: each bucket's function, and its keys in the order of their numbers."""
    waiting = []

    def settle():
        keys = np.concatenate([b["pair"].to_numpy() for b in waiting])
        levels = build(keys.view(np.uint64))
        ordered = np.empty_like(keys)
        ordered[PerfectHash([levels])(keys.view(np.uint64), np.zeros(len(keys), np.int64))] = keys
        return pa.RecordBatch.from_arrays([waiting[0]["bucket"][:1], pa.array([levels], pa.list_(pa.binary())),
                                           pa.array([ordered.tobytes()], pa.binary())], names=["bucket", "levels", "keys"])

    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(buckets)]):
            if waiting and waiting[0]["bucket"][0].as_py() != buckets[start]:
                yield settle()
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield settle()


def load_function(functions: DataFrame, part: int) -> PerfectHash:
    """The hash function over the buckets of ``part``."""
    levels = {r["bucket"]: list(map(bytes, r["levels"])) for r in _of_part(functions, part).select("bucket", "levels").collect()}
    return PerfectHash([levels.get(part * PART + i, []) for i in range(PART)])


def _of_part(table: DataFrame, part: int) -> DataFrame:
    return table.where(F.col("bucket").between(part * PART, (part + 1) * PART - 1))


def partial_counts(pairs: DataFrame, part: int, function: PerfectHash) -> DataFrame:
    """Each task's count vectors, one for each bucket of ``part``: ``bucket``, ``counts``."""
    def run(batches):
        counts = np.zeros(function.starts[-1], np.int64)
        for batch in batches:
            number = function(batch["pair"].to_numpy().view(np.uint64), batch["bucket"].to_numpy() - part * PART)
            np.add.at(counts, number, batch["links"].to_numpy())
        for bucket, own in enumerate(np.split(counts, function.starts[1:-1])):
            if own.any():
                yield _vector(part * PART + bucket, own)

    return in_python(_of_part(pairs, part), run, "bucket long, counts binary")


def _vector(bucket: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([counts.tobytes()], pa.binary())],
                                      names=["bucket", "counts"])


def _vector_sums(batches):
    """Sums of the vectors of each bucket, from rows sorted by bucket."""
    bucket, total = None, None
    for batch in batches:
        for key, data in zip(batch["bucket"].to_pylist(), batch["counts"].to_pylist()):
            if key == bucket:
                total += np.frombuffer(data, np.int64)
                continue
            if total is not None:
                yield _vector(bucket, total)
            bucket, total = key, np.frombuffer(data, np.int64).copy()
    if total is not None:
        yield _vector(bucket, total)


def tree_sum(vectors: DataFrame) -> DataFrame:
    """Sum partial vectors in two levels, so that no task reads all partial vectors of a bucket."""
    schema = "bucket long, counts binary"
    branch = F.floor(F.spark_partition_id() / FAN).alias("branch")
    some = vectors.select("bucket", "counts", branch).repartition("bucket", "branch").sortWithinPartitions("bucket")
    some = in_python(some.select("bucket", "counts"), _vector_sums, schema)
    return in_python(some.repartition("bucket").sortWithinPartitions("bucket"), _vector_sums, schema)


def _highest_counts(batches):
    """The highest count of each second id, from rows of keys beside their counts."""
    for batch in batches:
        for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
            ids = np.frombuffer(keys, np.int64) & 0xFFFFFFFF
            highest = np.zeros(int(ids.max()) + 1, np.int64)
            np.maximum.at(highest, ids, np.frombuffer(counts, np.int64))
            seen = np.flatnonzero(highest)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(highest[seen])], names=["id", "highest"])


def _looked_up(texts: DataFrame, vocabularies: tuple[str, bytes], part: int, buckets: int, tables: tuple) -> DataFrame:
    """One row per document, with the sums over those of its links whose pairs are in ``part``."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches):
        aligner = _aligner(*vocabularies)
        function, keys, counts, best = shared.value
        for batch in batches:
            for rows in slices(batch):
                aligned = aligner.align(rows["text"].to_pylist())
                bucket = bucket_of(aligned.links, buckets) - part * PART
                own = np.flatnonzero((bucket >= 0) & (bucket < PART))
                links = aligned.links[own]
                number = function(links.view(np.uint64), bucket[own])
                if not np.array_equal(keys[number], links):
                    raise ValueError("the documents have changed since their pairs were counted")
                sums = np.zeros((len(aligned.links) + 1, 2), np.int64)
                sums[own + 1] = np.stack([counts[number] == best[links & 0xFFFFFFFF], counts[number]], axis=1)
                sums = np.diff(np.cumsum(sums, axis=0)[np.cumsum(aligned.sizes[:, 3])], axis=0, prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *map(pa.array, aligned.per_text(np.hstack([aligned.sizes, sums])).T),
                     pa.array(aligner.digests(aligned), pa.string())],
                    names=["doc_id", *FIELDS, "n_best", "count_sum", "groups_sha256"])

    return in_python(texts, run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                 "groups_sha256 string")


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) with those of a piece vocabulary (b) in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Both tokenizers read a
    space and the text; the strings of special tokens are ordinary text.  Returns one row per
    document: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best``
    (links whose pair no other pair of the same b id surpasses in the corpus), ``count_sum`` (the
    corpus-wide counts of the links' pairs) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2``.  Texts that are NULL or empty, or that a tokenizer doesn't
    give back byte for byte, have no tokens: zeros and an empty digest.  Rows that come twice count
    twice and are returned twice; different texts must have different ids.
    """
    with open(byte_file, encoding="utf-8") as file, open(piece_file, "rb") as model:
        vocabularies = file.read(), model.read()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    found = stored(linked_pairs(texts, vocabularies))
    buckets = max(1, -(-found.select("pair").distinct().count() // BUCKET))
    parts = range(-(-buckets // PART))

    def dealt(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(bucket_of(batch["pair"].to_numpy(), buckets)), *batch.columns],
                                             names=["bucket", *batch.schema.names])

    found = in_python(found, dealt, "bucket long, pair long, links long")
    distinct = found.select("bucket", "pair").distinct().repartition("bucket").sortWithinPartitions("bucket")
    functions = stored(in_python(distinct, _hash_functions, "bucket long, levels array<binary>, keys binary"))
    vectors = [partial_counts(found, part, load_function(functions, part)) for part in parts]
    tables = stored(tree_sum(functools.reduce(DataFrame.union, vectors)).join(functions.select("bucket", "keys"), "bucket"))
    # One row for each id of the piece vocabulary, at most.
    highest = (in_python(tables.select("keys", "counts"), _highest_counts, "id long, highest long")
               .groupBy("id").agg(F.max("highest").alias("highest")).toArrow())
    best = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1]).vocab_size(), np.int64)
    best[highest["id"].to_numpy()] = highest["highest"].to_numpy()

    result = None
    for part in parts:
        own = _of_part(tables, part).orderBy("bucket").select("keys", "counts").toArrow()
        # A pair without a number would meet the last entry, which is no pair.
        keys, counts = (np.frombuffer(b"".join(own[c].to_pylist()) + end.tobytes(), np.int64)
                        for c, end in (("keys", np.int64(-1)), ("counts", np.int64(0))))
        rows = _looked_up(texts, vocabularies, part, buckets, (load_function(functions, part), keys, counts, best))
        if result is None:
            result = rows
        else:
            more = rows.select("doc_id", "groups_sha256", F.col("n_best").alias("best"), F.col("count_sum").alias("sum"))
            result = result.join(more.dropDuplicates(["doc_id", "groups_sha256"]), ["doc_id", "groups_sha256"]).select(
                "doc_id", *FIELDS, (F.col("n_best") + F.col("best")).alias("n_best"),
                (F.col("count_sum") + F.col("sum")).alias("count_sum"), "groups_sha256")
    return result
