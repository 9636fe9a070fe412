"""Web archives: writing pages as WARC files, and one ordered index over all of them.

Every archive file is written sorted by URL key and capture time, so the index of a file is
a sorted run.  The runs are dealt out by key ranges, and each task merges its pieces of
them with a loser tree.  The result lists the captures of every address in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.llm.corpus import by_slices, in_python, stored, text_of

LEAST_REVISIT = 100         # payloads below this many bytes are always written out
RECORDS_PER_FILE = 20_000
BREAK = "\r\n"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

ENTRY = pa.schema([("url", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                   ("offset", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
ENTRY_COLUMNS = ("url string, captured_at string, page_id long, file string, offset long, record_type string, "
                 "refers_to long, payload_bytes long, payload_digest string")


def url_key(url: Column) -> Column:
    """A sort key that keeps a site together: the host's labels from the last to the first, then the rest."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write every page as a WARC record into new gzip files under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  NULL counts as empty,
    and control characters are left out of addresses.  ``captured_at`` is a timestamp column;
    without one, captures have no known time.  Of equal payloads of at least ``LEAST_REVISIT`` bytes
    the one with the smallest ``page_id`` is a ``response`` record; the others refer to it as
    ``revisit`` records without payload.
    """
    when = F.lit(UNKNOWN_TIME) if captured_at is None else F.coalesce(
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME))
    captures = pages.select(
        "page_id", F.regexp_replace(text_of("url"), r"[\x00-\x1F\x7F]", "").alias("url"), when.alias("captured_at"),
        text_of("html").alias("html"), F.sha2(text_of("html"), 256).alias("digest"))
    first = (captures.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisit = F.col("first_id") < F.col("page_id")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"), "html")
    block = F.when(revisit, "").otherwise(http)
    lines = [("WARC/1.1", None), ("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
             ("WARC-Record-ID: <urn:page:", F.concat("page_id", F.lit(">"))), ("WARC-Date: ", F.col("captured_at")),
             ("WARC-Target-URI: ", F.col("url")), ("WARC-Payload-Digest: sha256:", F.col("digest")),
             ("Payload-Length: ", F.octet_length("html")), ("Content-Type: application/http; msgtype=response", None)]
    header = [F.concat(F.lit(name), value, F.lit(BREAK)) if value is not None else F.lit(name + BREAK) for name, value in lines]
    refers = F.when(revisit, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + BREAK),
        F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">" + BREAK))).otherwise("")
    record = F.concat(*header, refers, F.lit("Content-Length: "), F.octet_length(block), F.lit(BREAK + BREAK), block)
    (captures.join(first, "digest", "left").sortWithinPartitions(url_key(F.col("url")), "captured_at", "page_id")
     .select(record.alias("record")).write.option("lineSep", BREAK + BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked file, header fields and block of each record of one archive file."""
    with gzip.open(io.BytesIO(content)) as file:
        offset = 0
        while line := file.readline():
            size, fields = len(line), {}
            while (line := file.readline()) not in (b"\r\n", b""):
                size += len(line)
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            length = int(fields["content-length"])
            block = file.read(length)
            if len(block) < length or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"incomplete record at {offset}")
            yield offset, fields, block
            offset += size + 2 + length + 4


def _entries(batch: pa.RecordBatch):
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">"))
    for path, content in zip(batch["path"].to_pylist(), batch["content"]):
        for offset, fields, block in records(content.as_py()):
            digest, size, refers_to = fields["warc-payload-digest"].removeprefix("sha256:"), int(fields["payload-length"]), None
            if fields["warc-type"] == "revisit":
                refers_to = number(fields["warc-refers-to"])
            else:
                payload = block.partition(b"\r\n\r\n")[2]
                if (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                    raise ValueError(f"payload of the record at {offset} of {path} does not match its digest")
            yield (fields["warc-target-uri"], fields["warc-date"], number(fields["warc-record-id"]), path, offset,
                   fields["warc-type"], refers_to, size, digest)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step replays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.k = runs, max(1, len(runs))
        self.heads = [next(run, None) for run in runs] or [None]
        self.losers = [-1] * self.k
        for run in range(self.k):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or x < y)

    def _play(self, winner: int) -> None:
        node = (winner + self.k) // 2
        while node:
            other = self.losers[node]
            if other < 0:       # while the tree is built: wait here for the other side
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs in one key range; rows of a run arrive in any order and are in order by offset."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table:
        return
    table = table.sort_by([("file", "ascending"), ("offset", "ascending")]).combine_chunks()
    runs: dict[str, list[int]] = {}
    for row, file in enumerate(table["file"].to_pylist()):
        runs.setdefault(file, []).append(row)
    keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured_at", "page_id")), range(len(table))))
    merged = LoserTree([iter([keys[row] for row in run]) for run in runs.values()])
    yield from table.take(pa.array([key[-1] for key in merged], pa.int64())).to_batches()


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archive files under ``path``, ordered by URL key, time and page.

    Reads every record, checks response payloads against their digests, and returns one row
    per record: ``url_key``, ``url``, ``captured_at``, ``page_id``, ``file``, ``offset`` (in the unpacked
    file), ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.  Partitions follow each
    other in order; one address with very many captures spreads over several.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    entries = stored(in_python(files, by_slices(_entries, ENTRY), ENTRY_COLUMNS)
                     .withColumn("url_key", url_key(F.col("url"))))
    return in_python(entries.repartitionByRange("url_key", "captured_at", "page_id"), _merge, entries.schema)
