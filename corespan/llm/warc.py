"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  Each archive
ends with a seek table of its frames, and an index table maps every record to
its archive, frame and place within the frame, so one record can be read
without the rest of the archive.

Archives are written and read through ``pyarrow.fs``, which serves local,
HDFS, S3 and Google Cloud Storage addresses; the folder must be shared by all
executors.  An archive belongs to the task attempt that wrote it: a retried
task writes new ones, and only those of the committed attempt are in the index.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.session import new_folder, write_job_table

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
# Compressed bytes that one task reads back; the index alone is too small to tell.
READ_BYTES = 64 << 20
# Seekable format: the table is a skippable frame that ends in its own magic number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
INDEX = "page_id long, archive string, frame long, frame_bytes long, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer with the compressed and decompressed size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def _header_value(text: str) -> str:
    return "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, block = data.split(b"\r\n\r\n", 1)
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, payload = block[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index table.

    The payload is the html in UTF-8; null counts as empty.  Of records with
    equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id holds the payload and the others are revisits of it.  Rows
    that repeat that id hold it too, and rows without an id always hold their
    own.  Further columns are ignored.
    """
    folder = new_folder(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        compressor = zstandard.ZstdCompressor(level=3)
        out, archive, frames, at = None, "", [], 0
        pending: list[bytes] = []
        places: list[tuple[int | None, int, int]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal out, archive, frames, at, pending, places, size
            if out is None:
                archive, frames, at = f"{uuid.uuid4().hex}.warc.zst", [], 0
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{archive}", compression=None)
            packed = compressor.compress(b"".join(pending))
            out.write(packed)
            rows = pa.RecordBatch.from_pylist(
                [{"page_id": i, "archive": f"{folder}/{archive}", "frame": at, "frame_bytes": len(packed),
                  "offset": offset, "length": length} for i, offset, length in places],
                schema=pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("frame", pa.int64()),
                                  ("frame_bytes", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]))
            frames.append((len(packed), size))
            at += len(packed)
            pending, places, size = [], [], 0
            return rows

        def close() -> None:
            nonlocal out
            if out is not None:
                out.write(seek_table(frames))
                out.close()
                out = None

        for batch in batches:
            for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                refers_to = None if first is None or page_id is None or first == page_id else first
                data = record(page_id, url, html, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, date)
                places.append((page_id, size, len(data)))
                pending.append(data)
                size += len(data)
                if size >= FRAME_BYTES:
                    yield flush()
                    if at >= ARCHIVE_BYTES:
                        close()
        if pending:
            yield flush()
        close()

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    ready = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Copies meet by their digests alone; payloads are then matched by page, so copies do not gather in one task.
    digests = write_job_table(ready.where(F.octet_length("payload") >= least_revisit).select("page_id", "digest"),
                              "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = digests.join(first, "digest").where("page_id > first").distinct()
    rows = ready.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "first")
    return write_job_table(rows.mapInArrow(run, INDEX), "warc-index")


def read_archives(index: DataFrame, html: bool = True) -> DataFrame:
    """The records that ``index``, or any selection of its rows, points to.

    Returns page_id, url, record_type (response or revisit), refers_to,
    payload_digest (SHA-1 in base32), payload_bytes, and html unless told
    otherwise (null for revisits).  Digest and size are those of the full
    payload; a response's are taken from the payload read, and a mismatch with
    its header is an error.  Only the frames that hold the wanted records are read.
    """
    columns = RECORD + (", html string" if html else "")
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, frame = None, b""
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                wanted = place["archive"], place["frame"]
                if wanted != held:
                    files, path = (fs.FileSystem.from_uri(wanted[0]) if "://" in wanted[0]
                                   else (fs.LocalFileSystem(), wanted[0]))
                    with files.open_input_file(path) as file:
                        file.seek(place["frame"])
                        frame = zstandard.ZstdDecompressor().decompress(file.read(place["frame_bytes"]))
                    held = wanted
                warc, http, payload = parse(frame[place["offset"]:place["offset"] + place["length"]])
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                kind, refers_to = warc["WARC-Type"], warc.get("WARC-Refers-To")
                if kind == "response" and base64.b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload in {wanted[0]}, record {warc['WARC-Record-ID']}")
                page_id = warc["WARC-Record-ID"][len("<urn:page:"):-1]
                rows.append((int(page_id) if page_id else None, warc.get("WARC-Target-URI"), kind,
                             int(refers_to[len("<urn:page:"):-1]) if refers_to else None, digest,
                             len(payload) if kind == "response" else int(http["Content-Length"]),
                             payload.decode() if html and kind == "response" else None)[:len(names)])
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows
                                             else [pa.array([], t) for t in types[:len(names)]], names=names)

    stored = index.select("archive", "frame", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-stored // READ_BYTES))
    together = index.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    return together.mapInArrow(run, columns)
