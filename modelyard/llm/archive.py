"""Web archives in WARC form, written and read in chunks of bounded size."""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.shared import stored

CHUNK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
SHARED_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([("record", pa.string()), ("segment", pa.int32()), ("piece", pa.int32()), ("parted", pa.bool_()),
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("digest", pa.string()), ("chunk", pa.binary())])


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of about BATCH_BYTES, counted by the last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _address(url: str | None) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank"


def _page_records(page: dict, date: str) -> Iterator[bytes]:
    """The WARC records of one page, without the two line ends that close each."""
    payload = memoryview(page["html"])
    size, revisit = len(payload), page["first_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    starts = [0] if revisit else range(0, max(size, 1), CHUNK_BYTES)
    for number, start in enumerate(starts, 1):
        body = b"" if revisit else payload[start: start + CHUNK_BYTES]
        fields = {"WARC-Type": "revisit" if revisit else "response" if number == 1 else "continuation",
                  "WARC-Record-ID": origin if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                  "WARC-Date": date, "WARC-Target-URI": _address(page["url"])}
        if page["page_id"] is not None:
            fields["WARC-Page-ID"] = page["page_id"]
        if number == 1:
            fields |= {"WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
        if revisit:
            fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": _address(page["first_url"]),
                       "WARC-Refers-To-Date": date, "WARC-Refers-To-Page-ID": page["first_id"]}
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = number
            if number > 1:
                fields["WARC-Segment-Origin-ID"] = origin
            if number == len(starts):
                fields["WARC-Segment-Total-Length"] = len(http) + size
        block = http if number == 1 else b""
        fields["Content-Length"] = len(block) + len(body)
        head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        yield b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, body))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write WARC 1.1 records for every row of ``pages`` (page_id, url, html) to
    gzip files under ``path``.

    Of the records with equal payloads of at least SHARED_BYTES, the one with
    the largest page_id is a response and the others revisit it without payload.
    A payload longer than CHUNK_BYTES is written as a response and numbered
    continuation records. A null html is an empty payload, a null url becomes
    about:blank, and a null page_id leaves out its header.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    told = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    firsts = (pages.select("page_id", "url", payload.alias("html"))
              .where((F.octet_length("html") >= SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy(F.sha1("html").alias("digest")).agg(F.max("page_id").alias("first_id"), F.max_by("url", "page_id").alias("first_url")))
    revisit = F.col("page_id") < F.col("first_id")
    rows = told.join(firsts, "digest", "left").select(
        "page_id", "url", "digest", F.when(revisit, F.col("first_id")).alias("first_id"), "first_url",
        F.when(revisit, F.lit(b"")).otherwise(F.col("html")).alias("html"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (dict(zip(batch.schema.names, (v.as_py() if name != "html" else v.as_buffer() for name, v in zip(batch.schema.names, row))))
                 for batch in batches for row in zip(*batch.columns))
        return _in_batches(((record,) for page in found for record in _page_records(page, date)), pa.schema([("value", pa.binary())]))

    records = rows.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class _Lines(io.RawIOBase):
    """The bytes of a file that comes in pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self.rest:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(out), len(self.rest))
        out[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _fields(source: io.BufferedReader) -> dict[str, str]:
    """The named fields of a record, names in lower case; a line that starts
    with white space continues the one before."""
    found, name = {}, ""
    while (line := source.readline().decode("utf-8", "replace").rstrip("\r\n")):
        if line[0] in " \t":
            found[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _chunks(source: io.BufferedReader) -> Iterator[tuple]:
    """Rows of CHUNKS from one archive file, records ending where their
    Content-Length says."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _fields(source)
        left = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while left:
                line = source.readline(left)
                left -= len(line)
                if not line.strip():
                    break
        segment, page, first = (fields.get(f"warc-{name}") for name in ("segment-number", "page-id", "refers-to-page-id"))
        told = (page and int(page), fields.get("warc-target-uri", "").strip("<>") or None, fields["warc-type"],
                first and int(first), fields.get("warc-payload-digest"))
        parted, piece = segment is not None or left > CHUNK_BYTES, 0
        while piece == 0 or left:
            chunk = source.read(min(left, CHUNK_BYTES))
            if left and not chunk:
                raise ValueError(f"record {fields['warc-record-id']} is cut off")
            left -= len(chunk)
            yield fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(segment or 1), piece, parted, *told, chunk
            piece += 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (pair for batch in batches for pair in zip(batch["path"].to_pylist(), batch["value"].to_pylist()))
    files = (_chunks(io.BufferedReader(_Lines(value + b"\n" for _, value in own), 1 << 18))
             for _, own in groupby(lines, itemgetter(0)))
    return _in_batches((row for rows in files for row in rows), CHUNKS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of the gzip WARC files under ``path``, by any writer: (record,
    segment, piece, parted, page_id, url, record_type, refers_to, digest, chunk).

    A payload of up to CHUNK_BYTES is one row; a longer one has ``parted`` set
    and is the chunks of its record in the order of segment and piece. HTTP
    headers are left out; the payload stays as it was sent. page_id and refers_to
    are null in archives that do not number their pages. A record that is cut off
    and an archive that is not compressed, which Spark would split inside
    records, are errors.
    """
    whole = F.when(F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")).otherwise(
        F.raise_error(F.lit("a WARC file must be compressed with gzip")))
    lines = spark.read.option("lineSep", "\n").text(path).select(whole.alias("path"), F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_read, "record string, segment int, piece int, parted boolean, page_id long, url string, "
                                   "record_type string, refers_to long, digest string, chunk binary")


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and SHA-1 of every record whose chunks follow each other, carrying
    the digest from chunk to chunk and from batch to batch."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("record", "page_id", "digest")), batch["chunk"]))

    def sums() -> Iterator[tuple]:
        for _, own in groupby(rows, itemgetter(0)):
            digest, size, page, told = hashlib.sha1(), 0, None, None
            for _, page_id, header, chunk in own:
                data = chunk.as_buffer()
                digest.update(data)
                size += data.size
                page, told = page_id if page is None else page, told or header
            yield page, told, size, digest.hexdigest()

    return _in_batches(sums(), pa.schema([("page_id", pa.int64()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
                                          ("payload_digest", pa.string())]))


def archived_pages(chunks: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per page
    from the chunk rows of an archive, size and digest taken from the payload as
    read. Payloads in several chunks are gathered by record and digested chunk
    after chunk; revisits take both from the response they refer to. Records of
    other types are no pages."""
    nothing = F.lit(None).cast("long")
    single = chunks.where("not parted and record_type in ('response', 'revisit')").select(
        "page_id", "digest", F.octet_length("chunk").cast("long").alias("payload_bytes"),
        F.sha1("chunk").alias("payload_digest"), "record_type", "refers_to")
    parted = (chunks.where("parted and record_type in ('response', 'continuation')")
              .select("record", "segment", "piece", "page_id", "digest", "chunk")
              .repartition("record").sortWithinPartitions("record", "segment", "piece")
              .mapInArrow(_digest_chunks, "page_id long, digest string, payload_bytes long, payload_digest string"))
    pages = stored(single.union(parted.select("*", F.lit("response"), nothing)), "archived")
    responses = pages.where("record_type = 'response'")
    told = responses.dropDuplicates(["page_id", "digest"]).select(
        F.col("page_id").alias("refers_to"), "digest", "payload_bytes", "payload_digest")
    revisits = pages.where("record_type = 'revisit'").select("page_id", "digest", "record_type", "refers_to").join(
        told, ["refers_to", "digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).union(revisits.select(columns))
