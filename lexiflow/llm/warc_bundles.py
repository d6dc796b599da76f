"""WARC archives in seekable Zstandard bundles."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.staging import small_side, staged

# Numbers of the seekable Zstandard format: a skippable frame that holds the seek table, and the table's last word.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FRAME_BYTES = 256 << 10

INDEX = "id long, file string, frame int, offset long, length long"
RECORDS = ("id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    safe_url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {safe_url}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parsed(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The record at ``at``: its headers, its HTTP headers, its payload, and where the next one begins."""
    head = data.index(b"\r\n\r\n", at)
    headers = _headers(data[at:head])
    end = head + 4 + int(headers["Content-Length"])
    body = data.index(b"\r\n\r\n", head + 4)
    return headers, _headers(data[head + 4: body]), data[body + 4: end], end + 4


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


class BundleWriter:
    """Writes records into independent frames and the seek table behind them."""

    def __init__(self, out: BinaryIO, frame_bytes: int = _FRAME_BYTES):
        self._out, self._most = out, frame_bytes
        self._frame, self._sizes = bytearray(), []
        self._packer = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the frame's content."""
        if self._frame and len(self._frame) + len(data) > self._most:
            self._flush()
        place = len(self._sizes), len(self._frame)
        self._frame += data
        return place

    def _flush(self) -> None:
        packed = self._packer.compress(bytes(self._frame))
        self._out.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        table += struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 8 * frames)
        sizes = struct.iter_unpack("<II", file.read(8 * frames))
        self._places, at = [], 0
        for packed, plain in sizes:
            self._places.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self._places[number]
        self._file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self._file.read(packed), max_output_size=plain)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", *, smallest_revisit: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per page below ``folder`` and return the index: id, file, frame, offset, length.

    Each task writes one bundle. The payload is the html in UTF-8 (null: empty).
    Of records with equal payloads of at least ``smallest_revisit`` bytes the
    one with the smallest id is the response and the others are revisits that
    refer to it; rows that repeat that id are responses too. ``folder`` must be
    shared by all executors. A task that is run again writes another file; only
    the finished one is in the index, which is a staged table.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload"))
    digests = rows.where(F.length("payload") >= smallest_revisit).groupBy(F.sha1("payload").alias("digest"))
    shared = small_side(staged(digests.agg(F.min("id").alias("first"), F.count("*").alias("n"))
                               .where("n > 1").drop("n"), "payloads"))
    joined = (rows.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left")
              .select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
                      .alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}.warc.zst"
        schema = pa.schema([("id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                            ("length", pa.int64())])
        writer = out = None
        for batch in batches:
            if out is None:
                system.create_dir(root)
                out = system.open_output_stream(name, compression=None)
                writer = BundleWriter(out)
            places = []
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in range(4)), strict=True):
                data = record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                places.append((page_id.as_py(), name, *writer.add(data), len(data)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, p, strict=True)) for p in places], schema)
        if out is not None:
            writer.close()
            out.close()

    return staged(joined.mapInArrow(run, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str, *, payloads: bool = True, task_bytes: int = 32 << 20) -> DataFrame:
    """Read the records that ``index`` names back from their frames.

    Returns id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload (null for revisits, or for all if ``payloads`` is off). A frame is
    read once for all its records, and each task reads frames of about
    ``task_bytes`` uncompressed bytes. A response whose payload doesn't have its
    digest raises.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        name = file = bundle = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    if file is not None:
                        file.close()
                    name = row["file"]
                    file = system.open_input_file(name)
                    bundle = BundleReader(file, file.size())
                content = bundle.frame(row["frame"])
                records = [_checked(content, offset, payloads) for offset in row["offsets"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*records, strict=True), schema, strict=True)], schema=schema)
        if file is not None:
            file.close()

    # A frame holds a bounded number of bytes, so its records may meet in one row.
    frames = index.groupBy("file", "frame").agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    # The index is far smaller than the archives: split the work by their bytes, in runs of neighbouring frames.
    size = index.agg(F.sum("length")).first()[0] or 0
    return (frames.repartitionByRange(size // task_bytes + 1, "file", "frame").sortWithinPartitions("file", "frame")
            .mapInArrow(run, RECORDS))


def _checked(content: bytes, offset: int, payloads: bool) -> tuple:
    headers, http, payload, _ = parsed(content, offset)
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't have its digest")
    return (_number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind, _number(headers.get("WARC-Refers-To")),
            int(http["Content-Length"]), digest, payload if payloads and kind == "response" else None)
