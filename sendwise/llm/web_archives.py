"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A table of
frame sizes follows in a skippable frame at the end of the file, so that a
reader finds any frame from the footer, and the index gives each record's
frame and its place there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import saved, shared_folder
from sendwise.session import table_path

FRAME_BYTES = 1 << 20
RECORD_DATE = "2024-01-01T00:00:00Z"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_record(record_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One archive record with its HTTP response; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{record_id}>", f"WARC-Date: {RECORD_DATE}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of a decompressed frame: offset, headers and block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield at, headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and then the table of frames."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.frame_bytes = f"{folder}/{name}", frame_bytes
        self._sink = files.open_output_stream(f"{path}/{name}", compression=None)
        self._frame, self._sizes, self._compressor = bytearray(), [], zstandard.ZstdCompressor()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame and its offset in the decompressed frame."""
        if self._frame and len(self._frame) + len(record) > self.frame_bytes:
            self._flush()
        place = len(self._sizes), len(self._frame)
        self._frame += record
        return place

    def _flush(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._sink.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._sink.close()


class Bundle:
    """Random access to the frames of a bundle, by its URI."""

    def __init__(self, path: str):
        files, inner = fs.FileSystem.from_uri(path)
        self._file = files.open_input_file(inner)
        end = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no table of frames")
        table = self._file.read_at(8 * frames, end - 9 - 8 * frames)
        self.sizes = list(struct.iter_unpack("<II", table))
        self._starts = [0]
        for packed, _ in self.sizes:
            self._starts.append(self._starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, self._starts[number]), max_output_size=size)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """Headers and block of the record at a place that the index gives."""
        _, headers, block = next(parse_records(self.frame(frame)[offset:]))
        return headers, block


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each row ``page_id, url, html`` into bundles below the URI ``folder``.

    Among pages of equal payload of at least ``min_bytes`` the smallest id is
    stored whole and the others are revisits of it.  A null page has an empty
    payload.  Rows that share an id keep a record each, and other columns are
    left out.  Returns the index ``page_id, path, frame, offset``; only files of
    finished tasks are in it.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digests = saved(pages.where(F.octet_length(html) >= min_bytes).select(F.col("page_id").alias("id"), F.sha2(html, 256).alias("digest")), "digests")
    shared = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(saved(shared, "payloads"), "digest").where("id <> refers_to").select(F.col("id").alias("page_id"), "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or BundleWriter(folder)
            places = [out.add(archive_record(*row)) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            columns = [pa.array(c, pa.int64()) for c in zip(*places, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([out.path] * len(places)), *columns], ["page_id", "path", "frame", "offset"])
        if out is not None:
            out.close()

    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest")).join(revisits, ["page_id", "digest"], "left")
    rows = rows.select("page_id", "url", "payload", "refers_to")
    return saved(rows.mapInArrow(write, "page_id bigint, path string, frame bigint, offset bigint"), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of the bundles that an index names.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    The payload of a response is checked against its digest.
    """

    def number(headers: dict[str, str], name: str) -> int | None:
        return int(headers[name].strip("<>").removeprefix(_ID)) if name in headers else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for _, headers, block in parse_records(Bundle(path).frame(frame)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                        raise ValueError(f"{path}: {headers['WARC-Record-ID']} is damaged")
                    rows.append((number(headers, "WARC-Record-ID"), size, digest, headers["WARC-Type"], number(headers, "WARC-Refers-To")))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    # The list of frames is tiny, but what they hold is not; a number of parts keeps Spark from joining them.
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("path", "frame").distinct().repartition(parts, "path", "frame").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into archives and return what the archives hold of each."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return read_archives(write_archives(pages, shared_folder(spark, "archives")))
