"""Removing passages that an earlier document already has, by longest-previous-factor arrays.

A byte goes when it lies in a string of ``WINDOW`` bytes that also starts in a document
with a smaller id.  One suffix array over a whole corpus fits no machine, so the suffixes
are dealt out such that equal ones always meet:

1. Every window of ``WINDOW`` bytes has an anchor: the 16 bytes in it with the smallest
   hash, the leftmost on ties.  Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a text has about one anchor for 18 bytes.  Anchors found in one
   document only are set aside.
2. For the other anchors, the stretch of text that their windows cover is sent to the task
   that the anchor names.  There, a suffix array over the stretches, in the order of
   document ids, gives each suffix the nearest earlier one on either side (previous and next
   smaller position in suffix order).  A common prefix of ``WINDOW`` bytes with one of them
   makes the suffix a later copy.
3. The removed ranges return to their documents, and the texts are cut.

Anchors that very many documents have are dealt by more of their surroundings, and copies
of a stretch within one task's documents are settled before anything is sent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import SLICE_ROWS, by_slices, in_python, release_shuffles, stored, text_of

WINDOW = 50
GRAM = 16
GRAMS = WINDOW - GRAM + 1
BLOCK = 1 << 23         # windows handled at a time; positions in a block take 24 bits
COMMON = 10_000         # anchors in more places than this are dealt by their surroundings
PART = 8                # windows of such an anchor that travel together
REMEMBERED = 200_000    # stretches that a task remembers having sent
TASK_BYTES = 8 << 20    # text in one suffix array


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor position, anchor hash."""
    found = []
    for base in range(0, len(raw) - WINDOW + 1, BLOCK):
        block = raw[base:base + BLOCK + WINDOW - 1]
        n = len(block) - GRAM + 1
        words = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
        hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes ^= words[8:8 + n]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        least = hashes & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.arange(n, dtype=np.uint64)
        span = 1
        while 2 * span <= GRAMS:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (GRAMS - span)], least[GRAMS - span:])
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        found.append((first + base, np.diff(first, append=len(at)), at[first] + base, hashes[at[first]].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each position the nearest one before it with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(found >= 0)
    while len(open_):
        open_ = open_[values[found[open_]] >= values[open_]]
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def later_copies(pieces: list[bytes], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also start in a piece of a smaller document id: piece, first window, number of windows.

    Suffixes are ordered by their first ``WINDOW`` bytes, 8 bytes at a time; one that differs from all
    others has no earlier match and leaves the order at once.  In that order, the nearest suffixes of
    smaller documents before and after each one are its best earlier matches.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = b"".join(pieces)
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    windows = lengths - WINDOW + 1
    first = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(pieces)), windows)
    number = np.arange(len(owner)) - first[owner]
    place = (np.cumsum(lengths) - lengths)[owner] + number
    left, rank = np.arange(len(owner)), np.zeros(len(owner), np.uint64)
    for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        following = np.unique(words[place[left] + step].astype(np.uint64), return_inverse=True)[1].astype(np.uint64)
        rank, count = np.unique(rank << np.uint64(32) | following, return_inverse=True, return_counts=True)[1:]
        several = count[rank] > 1
        left, rank = left[several], rank[several].astype(np.uint64)
    order = np.argsort(rank, kind="stable")
    suffixes, ranks = left[order], rank[order]
    ids = documents[owner[suffixes]]
    before = previous_smaller(ids)
    after = len(ids) - 1 - previous_smaller(ids[::-1])[::-1]
    copied = (before >= 0) & (ranks[before] == ranks)
    copied |= (after < len(ids)) & (ranks[np.minimum(after, len(ids) - 1)] == ranks)
    marked = np.sort(suffixes[copied])
    starts = np.flatnonzero((np.diff(marked, prepend=-2) != 1) | (number[marked] == 0))
    return owner[marked[starts]], number[marked[starts]], np.diff(starts, append=len(marked))


def _anchor_rows(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            found = [np.unique(anchors(t.encode("utf-8", "replace"))[3]) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.repeat(part["doc_id"].to_numpy(), list(map(len, found))))],
                names=["anchor", "doc_id"])


def _stretch_rows(batches):
    """The stretches of shared anchors; those that a smaller document of this task has come without text.

    Documents must come in the order of their ids: then a task that runs again sends the same rows.
    """
    sent: dict[tuple[int, bytes], int] = {}
    unpack = zstandard.ZstdDecompressor().decompress

    def rows(batch):
        for doc_id, packed, shared, common in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "shared", "common"))):
            if shared is None:
                continue
            raw = unpack(packed)
            first, count, position, value = anchors(raw)
            chosen = np.isin(value, np.array(shared, np.int64))
            common = set(common)
            for lo, n, p, anchor in zip(*(x[chosen].tolist() for x in (first, count, position, value))):
                parts = [(anchor, lo, n)]
                if anchor in common:
                    parts = []
                    while n:
                        part = (p - lo) // PART
                        size = min(n, p - lo - part * PART + 1)
                        core = raw[p - part * PART:p - part * PART + WINDOW + 1 - PART]
                        parts.append((xxhash.xxh64_intdigest(core, part) - (1 << 63), lo, size))
                        lo, n = lo + size, n - size
                for deal, start, size in parts:
                    piece = raw[start:start + size + WINDOW - 1]
                    key = (deal, piece)
                    known = sent.get(key)
                    if known is not None and known < doc_id:
                        yield hash(doc_id), doc_id, start, size, None
                        continue
                    if len(sent) >= REMEMBERED:
                        sent.clear()
                    sent[key] = doc_id
                    yield deal, doc_id, start, size, piece

    yield from by_slices(rows, pa.schema([("deal", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                                          ("size", pa.int64()), ("piece", pa.binary())]))(batches)


def _copied_ranges(batches):
    """Ranges of first bytes of later copies, from stretches sorted by the number that dealt them."""
    def settle(table: pa.Table):
        pieces = table["piece"].combine_chunks().dictionary_encode()
        pieces = pieces.combine_chunks() if isinstance(pieces, pa.ChunkedArray) else pieces
        deal, doc_id, start, size = (table[c].to_numpy() for c in ("deal", "doc_id", "start", "size"))
        code = pieces.indices.to_numpy(zero_copy_only=False)
        order = np.lexsort((doc_id, code, deal))
        deal, doc_id, start, size, code = (x[order] for x in (deal, doc_id, start, size, code))
        new_deal = np.diff(deal, prepend=deal[0] - 1) != 0
        new_piece = new_deal | (np.diff(code, prepend=-1) != 0)
        group = np.cumsum(new_piece) - 1
        smallest = doc_id[new_piece]
        whole = doc_id > smallest[group]
        out = [(doc_id[whole], start[whole], size[whole])]
        # Different stretches with one anchor may still share some of their windows.
        per_deal = np.cumsum(new_deal) - 1
        mixed = np.bincount(per_deal[new_piece])[per_deal] > 1
        rows = np.flatnonzero(new_piece & mixed)
        if len(rows):
            piece, first, count = later_copies(pieces.dictionary.take(pa.array(code[rows])).to_pylist(), doc_id[rows])
            # Rows of the smallest document: the first one, and any repeats of the stretch within it.
            position = np.zeros(len(smallest), np.int64)
            position[group[rows]] = np.arange(len(rows))
            own = np.flatnonzero(~whole & mixed)
            runs = np.bincount(piece, minlength=len(rows))
            each = runs[position[group[own]]]
            run = np.repeat((np.cumsum(runs) - runs)[position[group[own]]] - np.cumsum(each) + each, each) + np.arange(each.sum())
            own = np.repeat(own, each)
            out.append((doc_id[own], start[own] + first[run], count[run]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["doc_id", "start", "size"])

    waiting, held = [], 0
    for batch in batches:
        settled = batch["piece"].is_null()
        if settled.true_count:
            yield batch.filter(settled).select(["doc_id", "start", "size"])
            batch = batch.filter(batch["piece"].is_valid())
        waiting.append(batch)
        held += batch.nbytes
        if held < TASK_BYTES or not batch.num_rows:
            continue
        table = pa.Table.from_batches(waiting)
        deals = table["deal"].to_numpy()
        end = int(np.searchsorted(deals, deals[-1]))    # the last group may go on in the next batch
        if end:
            yield settle(table.slice(0, end))
        waiting = table.slice(end).combine_chunks().to_batches()
        held = sum(b.nbytes for b in waiting)
    if sum(b.num_rows for b in waiting):
        yield settle(pa.Table.from_batches(waiting))


def remove_repeats(documents: DataFrame, whole_characters: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Cut from each text what a document with a smaller id already has.

    ``documents`` has ``doc_id`` and ``text`` (NULL counts as empty); other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes.  With
    ``whole_characters`` a character stays unless all its bytes go, so that ``kept`` is
    valid UTF-8.  Texts shorter than ``WINDOW`` bytes stay as they are.  The input columns named
    in ``carry`` come along in a struct of that name, ``carried``.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    texts = documents.select("doc_id", text_of("text").alias("text"))
    found = in_python(texts, _anchor_rows, "anchor long, doc_id long")
    shared = (found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.count(F.lit(1)).alias("places"))
              .where("low < high").select("anchor", "places"))
    per_document = stored(found.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("shared"),
        F.collect_list(F.when(F.col("places") > COMMON, F.col("anchor"))).alias("common")))
    # The anchors' shuffle files are as large as the input; let Spark remove them now.
    del found, shared
    release_shuffles(documents.sparkSession)

    def packed(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            column = pa.array([pack(text.as_py().encode("utf-8", "replace")) for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([column, *batch.columns[1:]], names=["packed", *batch.schema.names[1:]])

    whole = documents.select(text_of("text").cast("string").alias("text"), "doc_id", *carried)
    layout = whole.select(F.lit(b"").alias("packed"), *whole.columns[1:]).schema
    texts = in_python(whole, packed, layout)
    # The texts are joined here just as they are below, so that Spark packs and shuffles them once.
    stretches = in_python(texts.join(per_document, "doc_id", "left").sortWithinPartitions("doc_id"), _stretch_rows,
                          "deal long, doc_id long, start long, size long, piece binary")
    ranges = in_python(stretches.repartition("deal").sortWithinPartitions("deal"), _copied_ranges,
                       "doc_id long, start long, size long")
    per_text = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))

    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress

        def rest(data: bytes, own: list[dict] | None):
            raw = unpack(data)
            change = np.zeros(len(raw) + 1, np.int32)
            if own:
                start, size = (np.array([r[c] for r in own]) for c in ("start", "size"))
                np.add.at(change, start, 1)
                np.add.at(change, start + size + WINDOW - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            text = np.frombuffer(raw, np.uint8)
            if whole_characters and len(raw):
                heads = np.flatnonzero(text & 0xC0 != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(heads, append=len(raw)))
            return len(raw), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), text[~gone].tobytes()

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                counts = zip(*(rest(d.as_py(), r.as_py()) for d, r in zip(part["packed"], part["ranges"])))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t) for c, t in zip(counts, [pa.int64()] * 3 + [pa.binary()])),
                     *(part[c] for c in part.schema.names if c == "carried")], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"] + ["carried"] * bool(carry))

    number = F.lit(0).cast("long")
    result = texts.select("doc_id", number.alias("n_bytes"), number.alias("n_removed"), number.alias("n_spans"),
                          F.lit(b"").alias("kept"), *["carried"] * bool(carry)).schema
    return in_python(texts.join(per_text, "doc_id", "left"), cut, result)
