"""Web archives as seekable Zstandard bundles.

WARC records are grouped into independent Zstandard frames. A bundle ends with a skippable
frame that holds the seek table: the compressed and plain size of each frame. An index maps
each record to its bundle, its frame and its place inside the plain frame, so one record is
read by unpacking one frame.

Each task writes a bundle under a new name and returns its index rows. Only the rows of
tasks that succeeded reach the index, so bundles left by lost executors are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored
from circlestat.session import fresh_work_dir

FRAME_BYTES = 1 << 20
INDEX = "record_id long, bundle string, frame int, at long, length long"

# Constants of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")


class BundleWriter:
    """Writes records into frames of about a megabyte and closes with the seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.filled = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """The frame, the place inside it and the length of the record."""
        place = len(self.frames), self.filled, len(record)
        self.waiting.append(record)
        self.filled += len(record)
        if self.filled >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
        self.stream.write(packed)
        self.frames.append((len(packed), self.filled))
        self.waiting, self.filled = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += _FOOTER.pack(len(self.frames), 0, _SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - _FOOTER.size)
        count, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the bundle")
        source.seek(size - _FOOTER.size - 8 * count)
        self.sizes = np.frombuffer(source.read(8 * count), "<u4").reshape(-1, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0], dtype=np.int64)])

    def frame(self, number: int) -> bytes:
        self.source.seek(int(self.starts[number]))
        packed = self.source.read(int(self.sizes[number, 0]))
        return zstandard.ZstdDecompressor().decompress(packed)


def _name(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """A response record with its payload, or a revisit record that has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
             f"WARC-Record-ID: {_name(record_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if is_revisit:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/"
                  "warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers of the record and of its HTTP block, and the payload."""
    head, rest = record.split(b"\r\n\r\n", 1)
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    return {"warc": headers, "payload": payload,
            "http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html",
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page below ``folder`` and return the index of all records.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    id is stored whole and the others only refer to it. Rows that repeat with its id are
    stored whole as well. A null page is an empty payload; a null id refers to the smallest
    known one, if there is any. ``folder`` is a path or URI that all executors reach.
    """
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"),
                        F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    firsts = (rows.where(F.length("payload") >= min_bytes).groupBy("sha1")
              .agg(F.min("id").alias("first")))
    rows = rows.join(firsts, "sha1", "left").select("id", "url", "payload", "sha1", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    files, base = pa.fs.FileSystem.from_uri(folder)
                    files.create_dir(base)
                    path = f"{base}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(files.open_output_stream(path, compression=None))
                record_id, url, body, sha1, first = row
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                revisit = first is not None and first != record_id
                places.append((record_id, path.rsplit("/", 1)[1], *writer.add(warc_record(
                    record_id, url, body, digest, first, revisit, date))))
            if places:
                yield pa.record_batch(
                    [pa.array(x, t) for x, t in zip(zip(*places), (
                        pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["record_id", "bundle", "frame", "at", "length"])
        if writer:
            writer.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the records in ``index`` say, read from the bundles below ``folder``.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes``,
    ``payload_digest`` (of the full payload) and ``payload`` (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        now, reader, frame = None, None, b""
        for batch in batches:
            out, held = [], 0
            for bundle, number, at, length in zip(*(batch[c].to_pylist() for c in (
                    "bundle", "frame", "at", "length"))):
                if now is None or now[0] != bundle:
                    reader = BundleReader(files.open_input_file(f"{base}/{bundle}"))
                if now != (bundle, number):
                    now, frame = (bundle, number), reader.frame(number)
                record = parse_record(frame[at:at + length])
                warc, payload = record["warc"], record["payload"]
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                revisit = warc["WARC-Type"] == "revisit"
                if not revisit:
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                ids = [warc.get(x, "").removeprefix("<urn:record:").removesuffix(">")
                       for x in ("WARC-Record-ID", "WARC-Refers-To")]
                out.append((int(ids[0]) if ids[0] else None, warc["WARC-Type"],
                            int(ids[1]) if ids[1] else None, warc.get("WARC-Target-URI"),
                            int(record["http"]["Content-Length"]), digest,
                            None if revisit else payload))
                held += len(payload)
                if held > 8 * FRAME_BYTES:
                    yield _record_batch(out)
                    out, held = [], 0
            if out:
                yield _record_batch(out)

    def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(),
                 pa.binary())
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                               ["record_id", "record_type", "refers_to", "url", "payload_bytes",
                                "payload_digest", "payload"])

    together = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "at")
    return together.mapInArrow(
        read, "record_id long, record_type string, refers_to long, url string, "
              "payload_bytes long, payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` in the shared folder and list what is read back."""
    folder = fresh_work_dir(pages.sparkSession, "archives")
    records = read_archives(write_archives(pages, folder, min_bytes), folder)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type", "refers_to")
