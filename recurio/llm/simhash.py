"""Near-duplicate texts by SimHash fingerprints and Golay-code hashing.

Two 64-bit fingerprints that differ in at most four bits must meet without comparing
all pairs.  The fingerprint is cut into six blocks.  Four errors leave two blocks
untouched, and for some such pair of blocks two given other blocks hold at most two of
the errors.  So a key is the exact value of two blocks and, for two more, the index of
a codeword of the perfect binary Golay code near to them: vectors at most two bits apart
always share a codeword within distance four, and a vector has one or six of those.
That makes about 80 keys of some 33 significant bits for each fingerprint, few enough
by chance in common that candidates stay in proportion to the input.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import by_slices, in_python, stored, text_of
from recurio.llm.graph import connected_components

MAX_DISTANCE = 4
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of ``text`` over shingles of ``shingle`` words, as a signed 64-bit integer.

    Words are separated by ASCII white space and compared without regard to the case of
    A to Z.  A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[-count:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text (NULL counts as empty)."""
    def rows(batch):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            yield doc_id, fingerprint(text, shingle)

    return in_python(documents.select("doc_id", text_of("text").alias("text")),
                     by_slices(rows, pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])),
                     "doc_id long, fingerprint long")


# Generator polynomial of the binary Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]


def block_choices() -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """For each two blocks taken as they are, the two blocks that are decoded."""
    choices = []
    for exact in combinations(range(6), 2):
        others = sorted(set(range(6)) - set(exact), key=lambda block: (block - exact[1]) % 6)
        choices.append((exact, (others[0], others[1])))
    return choices


def syndrome(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit vectors divided by the generator polynomial."""
    vectors = vectors.copy()
    for bit in range(22, 10, -1):
        vectors ^= np.where(vectors >> bit & 1, GENERATOR << bit - 11, 0)
    return vectors


def error_table() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that give it: one or six, padded with -1."""
    table = np.full((2048, 6), -1, np.int64)
    found = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, remainder in zip(patterns.tolist(), syndrome(patterns).tolist()):
            table[remainder, found[remainder]] = pattern
            found[remainder] += 1
    return table


def golay_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the position of each key's fingerprint in ``prints``."""
    blocks = [prints >> start & (1 << width) - 1 for start, width in BLOCKS]
    keys, owners = [], []
    for number, ((a, b), (c, d)) in enumerate(block_choices()):
        vector = blocks[c] << 11 | blocks[d]
        patterns = errors[syndrome(vector)]
        owner, column = np.nonzero(patterns >= 0)
        codeword = vector[owner] ^ patterns[owner, column]
        keys.append((number << 22 | blocks[a][owner] << 11 | blocks[b][owner]) << 12 | codeword >> 11)
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Components of distinct fingerprints linked at up to four differing bits: ``node``, ``component``.

    In each group of fingerprints with a common key, all are first compared with the
    smallest one only.  What that connects needs no further comparison, so the rest of
    the work is left to groups that still hold several components, and there to pairs
    from different ones: a large cluster of near copies never makes all its pairs.

    Keys of near copies are stored in a small part of the bytes that they take in memory, so
    Spark would take large tables of them for small ones and broadcast them.  All joins here
    are merge joins instead, and the driver holds no part of the corpus.
    """
    errors = error_table()

    def keyed(batches):
        for batch in batches:
            column = batch["fingerprint"].to_numpy()
            for at in range(0, len(column), 4096):
                keys, owners = golay_keys(column[at:at + 4096], errors)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(column[at:at + 4096][owners])],
                                                 names=["key", "fp"])

    keys = in_python(prints.select("fingerprint"), keyed, "key long, fp long")
    groups = keys.groupBy("key").agg(F.min("fp").alias("hub"), F.max("fp").alias("last")).where("hub < last")
    members = stored(keys.join(groups.select("key", "hub").hint("merge"), "key"))
    near = members.where((F.col("fp") != F.col("hub")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= MAX_DISTANCE))
    first = stored(connected_components(near.select(F.col("fp").alias("a"), F.col("hub").alias("b"))))

    labelled = (members.select("key", "fp").join(first.hint("merge"), F.col("fp") == F.col("node"), "left")
                .select("key", "fp", F.coalesce("component", "fp").alias("label")))
    labelled = stored(labelled)
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    # Of two different labels at least one is not the highest: those rows are compared with all.
    some = (labelled.join(mixed.hint("merge"), "key").where("label < high")
            .select("key", F.col("fp").alias("fp_a"), F.col("label").alias("a")))
    every = labelled.select(F.col("key").alias("key_b"), F.col("fp").alias("fp_b"), F.col("label").alias("b"))
    across = some.join(every.hint("merge"), (F.col("key") == F.col("key_b")) & (F.col("a") != F.col("b"))
                       & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= MAX_DISTANCE)).select("a", "b")
    second = connected_components(across)
    merged = second.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    joined = (first.join(merged.hint("merge"), "component", "left")
              .select("node", F.coalesce("merged", "component").alias("component")))
    return joined.union(second.join(first.hint("merge"), "node", "left_anti"))


def near_duplicates(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, at up to four bits.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest id of the group, a document's own if it is alone.
    """
    prints = stored(fingerprints(documents, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = link_fingerprints(distinct).select(F.col("node").alias("fingerprint"), "component")
    grouped = stored(distinct.join(components.hint("merge"), "fingerprint", "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Many documents may share a fingerprint; this side has one row for it.
    found = grouped.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(found.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
