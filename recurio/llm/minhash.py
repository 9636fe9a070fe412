"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard verification.

Every shingle gets a place on a circle of 2^32 places (the first permutation).  Each coordinate
of a signature turns the circle by one more place, applies the second permutation and keeps the
smallest result, so two permutations make all coordinates.  Texts that agree in all coordinates
of a band are candidates, and links are confirmed on full shingle sets.

Large groups of near copies never make all their pairs.  In each band value, all texts are first
compared with the smallest id only; where that leaves several components, the rest are found by
an exact similarity join: of two similar sets in one common order, the first few elements of
both must share one.  The order puts rare shingles first, so that texts that have only common
phrases in common do not meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import SLICE_ROWS, in_python, stored, text_of
from recurio.llm.graph import connected_components
from recurio.llm.tokens import Remembered

BANDS = 25
WIDTH = 5               # coordinates in a band: of pairs with similarity 0.85, one in two million shares none
BLOCK = 256             # shingles hashed at a time: their coordinates fit a core's cache
SLOTS = 1 << 18         # counters that estimate how common a shingle is


def word_hashes() -> Callable[[bytes], bytes]:
    """The 64-bit hash of a word, as bytes; words seen lately are remembered."""
    return Remembered(xxhash.xxh64_digest).__getitem__


def shingle_hashes(text: str, size: int, word_hash: Callable[[bytes], bytes]) -> np.ndarray:
    """The distinct shingles of ``size`` words, as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared without regard to the case of A to Z.
    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.frombuffer(b"".join(map(word_hash, words)), np.uint64)
    count = len(words) - size + 1
    if count > 0:
        mixed = np.zeros(count, np.uint64)
        for place in range(size):
            mixed += hashes[place:place + count] * PLACE[place % len(PLACE)]
            mixed ^= mixed >> np.uint64(29)
        mixed.sort()
        return mixed[np.diff(mixed, prepend=~mixed[:1]) != 0]
    return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)


# Odd multipliers that tell the places of a word in its shingle apart.
PLACE = np.array([xxhash.xxh64_intdigest(str(place)) | 1 for place in range(16)], np.uint64)


def second_permutation(places: np.ndarray) -> np.ndarray:
    """Scatter the places of the circle, in place: every step can be undone, so none are merged."""
    for multiplier in (0x7FEB352D, 0x846CA68B):
        places ^= places >> np.uint32(16)
        places *= np.uint32(multiplier)
    places ^= places >> np.uint32(16)
    return places


def signature(shingles: np.ndarray, coordinates: int = BANDS * WIDTH) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes."""
    circle = (shingles * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(circle), BLOCK):
        np.minimum(least, second_permutation(circle[at:at + BLOCK] + turns).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature; equal bands of different texts have equal keys."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, WIDTH).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def sets_and_bands(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the whole set) and ``bands`` of every text."""
    def run(batches):
        word_hash = word_hashes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = (shingle_hashes(text, shingle, word_hash) for text in part["text"].to_pylist())
                rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(signature(s))) for s in sets]
                sizes, contents, bands = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(np.concatenate(bands)))],
                    names=["doc_id", "n_shingles", "content", "bands"])

    return in_python(documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text")), run,
                     "doc_id long, n_shingles long, content binary, bands array<long>")


def full_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``shingles``, all distinct ones, of every text."""
    def run(batches):
        word_hash = word_hashes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = [shingle_hashes(text, shingle, word_hash) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["doc_id", "shingles"])

    return in_python(documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text")), run,
                     "doc_id long, shingles array<long>")


def _enough(shared: Column, one: Column, other: Column, percent: int) -> Column:
    """Whether sets of sizes ``one`` and ``other`` with ``shared`` common elements are similar enough."""
    return 100 * shared >= percent * (one + other - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``, two documents) whose full shingle sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("own"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    own, other = F.size("own"), F.size("other")
    return (pairs.join(first, "a").join(second, "b")
            .where(_enough(F.least(own, other), own, other, percent))
            .where(_enough(F.size(F.array_intersect("own", "other")), own, other, percent))
            .select(*pairs.columns))


def similar_across(labelled: DataFrame, percent: int) -> DataFrame:
    """Candidates for all similar pairs of documents with different labels: ``a``, ``b`` and their labels.

    ``labelled`` has ``doc_id``, ``label`` and ``shingles``.  No similar pair is missed, whatever the
    counters say: they only choose the common order of the shingles.
    """
    slot = F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot")
    counts = labelled.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[counts["slot"].to_numpy()] = counts["count"].to_numpy()

    def first_ones(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out = []
                for doc_id, label, shingles in zip(part["doc_id"].to_pylist(), part["label"].to_pylist(), part["shingles"]):
                    own = shingles.values.to_numpy()
                    size = len(own)
                    chosen = size - -(-percent * size // 100) + 1
                    order = np.lexsort((own, common[own % SLOTS]))[:chosen]
                    out.append((own[order], np.full(chosen, doc_id), np.full(chosen, label), np.arange(chosen), np.full(chosen, size)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                                                     names=["shingle", "doc_id", "label", "place", "size"])

    firsts = stored(in_python(labelled.select("doc_id", "label", "shingles"), first_ones,
                              "shingle long, doc_id long, label long, place long, size long"))
    per_label = firsts.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("rows"))
    # Each shingle's most frequent label needs no comparison within itself; all others meet everything.
    mixed = per_label.groupBy("shingle").agg(F.max_by("label", "rows").alias("main"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    some = firsts.join(mixed, "shingle").where("label <> main").select(
        "shingle", F.col("doc_id").alias("a"), F.col("label").alias("label_a"), F.col("place").alias("place_a"), F.col("size").alias("size_a"))
    every = firsts.select("shingle", F.col("doc_id").alias("b"), F.col("label").alias("label_b"),
                          F.col("place").alias("place_b"), F.col("size").alias("size_b"))
    # The first common shingle of a similar pair leaves room for enough others after it.
    room = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (some.join(every, "shingle").where(F.col("label_a") != F.col("label_b"))
            .where(_enough(room, F.col("size_a"), F.col("size_b"), percent))
            .select("a", "b", "label_a", "label_b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or over others, by Jaccard similarity of at least ``percent`` hundredths.

    ``documents`` has ``doc_id`` and ``text`` (NULL counts as empty); other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    of the group, a document's own if it is alone.  Texts without words are linked with nothing.
    Rows that come twice are returned twice; different texts must have different ids.
    """
    described = stored(sets_and_bands(documents, shingle))
    worded = described.where("n_shingles > 0")
    # Texts with equal sets, which may be a large share of all, are represented by the smallest id.
    first = stored(worded.groupBy("content").agg(F.min("doc_id").alias("first_id")))
    apart = worded.join(first.select("content", F.col("first_id").alias("doc_id")), ["content", "doc_id"]).dropDuplicates(["doc_id"])
    banded = apart.select("doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = stored(banded.join(shared.select("key", "hub"), "key"))
    candidates = members.select("doc_id").distinct()
    sets = stored(full_sets(documents.join(candidates, "doc_id", "left_semi"), shingle).dropDuplicates(["doc_id"]))

    links = confirmed(members.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent)
    near_hubs = stored(connected_components(links))
    labelled = stored(members.select("key", "doc_id").join(near_hubs, F.col("doc_id") == F.col("node"), "left")
                      .select("key", "doc_id", F.coalesce("component", "doc_id").alias("label")))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = labelled.join(mixed.select("key"), "key").select("doc_id", "label").distinct()
    across = confirmed(similar_across(stored(unsettled.join(sets, "doc_id")), percent), sets, percent)
    merged = connected_components(across.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))

    groups = (first.select("content", "first_id").join(near_hubs, F.col("first_id") == F.col("node"), "left")
              .select("content", F.coalesce("component", "first_id").alias("label"))
              .join(merged, F.col("label") == F.col("node"), "left")
              .select("content", F.coalesce("component", "label").alias("component_id")))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    # Many documents may share their set; this side has one row for it.
    return worded.join(groups, "content").select("doc_id", "n_shingles", "component_id").union(alone)
