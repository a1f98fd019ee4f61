"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is a ``.warc.zst`` file.  Records are grouped into frames that decompress on their own,
and a seek table at the end of the file lists the frames, so any Zstandard tool reads the file
from the start and a reader with the index fetches one frame for one record.  Payloads that
repeat are stored once; later copies become revisit records.

Tasks write to files of their own and the index names only files of tasks that succeeded, so a
retried or speculative task leaves at most an unused file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import pages, stored
from bioevidence.session import run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
READ_BYTES = 32 << 20
RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Zstandard seekable format: a skippable frame that holds the seek table, closed by a footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX = "record_id long, bundle string, frame int, frame_start long, frame_size long, offset long, length long"
RECORDS = "record_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest_of(payload: bytes) -> str:
    """SHA-1 of the payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(record_id: int) -> str:
    """The record's WARC id: a UUID that carries its number."""
    return f"<urn:uuid:{uuid.UUID(int=record_id % (1 << 64))}>"


def record_number(uri: str) -> int:
    """The number in a record's WARC id."""
    n = uuid.UUID(uri[len("<urn:uuid:") : -1]).int
    return n - (1 << 64) if n >> 63 else n


def warc_record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record.  A revisit keeps the HTTP header with the payload's length, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(record_id)}",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_uri(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from the bytes of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("WARC-Refers-To")
    return (
        record_number(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        int(http.rpartition(b": ")[2]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        fields["WARC-Type"],
        None if refers_to is None else record_number(refers_to),
        payload if refers_to is None else None,
    )


class Bundle:
    """A ``.warc.zst`` file being written: records, frames, then the seek table."""

    def __init__(self, store: fs.FileSystem, folder: str, uri: str):
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.out = f"{uri}/{name}", store.open_output_stream(f"{folder}/{name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.start, self.waiting, self.size, self.index = 0, [], 0, []

    def add(self, record_id: int, record: bytes) -> None:
        self.waiting.append((record_id, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        """Compress the waiting records as one frame and note where each lies in it."""
        if not self.waiting:
            return
        packed = self.compressor.compress(b"".join(r for _, r in self.waiting))
        self.out.write(packed)
        offset = 0
        for record_id, record in self.waiting:
            self.index.append((record_id, self.uri, len(self.frames), self.start, len(packed), offset, len(record)))
            offset += len(record)
        self.frames.append((len(packed), self.size))
        self.start, self.waiting, self.size = self.start + len(packed), [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC))
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """(compressed, decompressed) size of every frame, from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    return list(struct.iter_unpack("<II", data[-9 - 8 * n : -9]))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def write_archive(records: DataFrame, uri: str) -> DataFrame:
    """Write rows (record_id, url, payload, refers_to) as bundles under ``uri``; return their index.

    The index (columns of ``INDEX``) maps a record to its bundle, its frame, and the offset of
    the record in the decompressed frame.  It is stored, so the bundles are written once.
    """
    schema = pa.schema([("record_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32())] + [(c, pa.int64()) for c in ("frame_start", "frame_size", "offset", "length")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(uri)
        bundle = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "refers_to"))):
                record_id, url, payload, refers_to = (v.as_py() for v in row)
                if bundle is None:
                    store.create_dir(folder, recursive=True)
                    bundle = Bundle(store, folder, uri)
                bundle.add(record_id, warc_record(record_id, url, payload, digest_of(payload), refers_to))
                if bundle.start >= BUNDLE_BYTES:
                    bundle.close()
                    yield _rows(bundle.index, schema)
                    bundle = None
        if bundle is not None:
            bundle.close()
            yield _rows(bundle.index, schema)

    return stored(records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, INDEX), "warc_index")


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists (columns of ``RECORDS``), each frame fetched and decompressed once.

    ``index`` may be any part of an archive's index.  ``payloads=False`` checks every stored
    payload against its digest but leaves the column null.
    """
    frames = index.groupBy("bundle", "frame_start", "frame_size").agg(F.collect_list(F.struct("offset", "length")).alias("at"))
    # The index is small but each row stands for a frame to fetch, so frames are dealt out by their bytes.
    total = frames.agg(F.sum("frame_size")).first()[0] or 0
    frames = frames.repartition(1 + total // READ_BYTES, "bundle", "frame_start")
    schema = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(frame["bundle"])
                with store.open_input_file(path) as f:
                    packed = f.read_at(frame["frame_size"], frame["frame_start"])
                data, found = zstandard.ZstdDecompressor().decompress(packed), []
                for at in frame["at"]:
                    record = parsed_record(data[at["offset"] : at["offset"] + at["length"]])
                    if record[-1] is not None and digest_of(record[-1]) != record[3]:
                        raise ValueError(f"record {record[0]} in {frame['bundle']} doesn't match its digest")
                    found.append(record if payloads else (*record[:-1], None))
                yield _rows(found, schema)

    return frames.mapInArrow(read, RECORDS)


def with_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest record_id with an equal payload, null for that record itself.

    Payloads are compared by SHA-1.  Only digests that repeat are joined back.
    """
    hashed = records.withColumn("digest", F.unhex(F.sha1("payload")))
    first = hashed.groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    refers_to = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return hashed.join(first.drop("n"), "digest", "left").select(*records.columns, refers_to.alias("refers_to"))


def archive_pages(web: DataFrame, uri: str) -> DataFrame:
    """Write every page (page_id, url, html) to an archive under ``uri`` and return its index.

    The payload is the html in UTF-8, empty for a null.  Equal payloads are stored once, under
    the smallest page_id.  Rows that repeat a page_id are all written; the copies of one page
    are responses.  Rows without page_id can't be addressed and raise an error.  Other columns
    are ignored, whatever their names.
    """
    key = F.coalesce("page_id", F.raise_error(F.lit("a page without page_id can't be archived")).cast("long"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    return write_archive(with_revisits(web.select(key.alias("record_id"), "url", payload.alias("payload"))), uri)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, read the archive back, and report what each record holds."""
    index = archive_pages(pages(spark, folder), run_dir(spark, "warc"))
    return read_archive(index, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
