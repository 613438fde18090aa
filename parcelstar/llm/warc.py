"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that each decompress on their own.  A bundle
ends with two skippable frames, which ordinary decompressors pass over: a map
from record identifiers to (frame, offset, length), then a seek table in the
Zstandard seekable format.  A reader finds any record from the end of the file
and decompresses only its frame.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.files import open_file, write_file
from parcelstar.llm.texts import slices
from parcelstar.session import scratch_root, stored

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 64_000_000
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
INDEX = "id string, file string, frame_at bigint, frame_bytes bigint, offset bigint, length bigint"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 in upper case, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(name: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record: an HTTP response, or a revisit that leaves the payload of ``refers_to`` out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:record:{quote(name, safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\s\x00-\x1f]", lambda m: quote(m[0]), uri)),
        ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[2:2] = [("WARC-Refers-To", f"<urn:record:{quote(refers_to, safe='')}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; raises ValueError when a response's payload is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    name = lambda key: unquote(fields[key][len("<urn:record:") : -1]) if key in fields else None
    return {
        "id": name("WARC-Record-ID") or None,
        "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if response else None,
    }


def bundle(records: Iterable[tuple[str, bytes]], frame_bytes: int = FRAME_BYTES) -> Iterator[bytes]:
    """The parts of a bundle file from (identifier, record) pairs."""
    packer = zstandard.ZstdCompressor()
    places: list[tuple[str, int, int, int]] = []
    frames: list[tuple[int, int]] = []
    held = bytearray()

    def frame() -> bytes:
        packed = packer.compress(bytes(held))
        frames.append((len(packed), len(held)))
        held.clear()
        return packed

    for name, record in records:
        places.append((name, len(frames), len(held), len(record)))
        held += record
        if len(held) >= frame_bytes:
            yield frame()
    if held:
        yield frame()
    table = packer.compress(json.dumps(places).encode())
    yield struct.pack("<II", SKIPPABLE, len(table)) + table
    frames.append((8 + len(table), 0))  # a skippable frame counts as one without content
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    yield struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def bundle_index(stream) -> list[tuple[str, int, int, int, int]]:
    """(identifier, frame start, frame size, offset in frame, length) of every record of a bundle."""
    end = stream.size()
    stream.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    stream.seek(end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", stream.read(8 * count))]
    starts = [sum(sizes[:0])]
    for size in sizes:
        starts.append(starts[-1] + size)
    stream.seek(starts[-2] + 8)
    places = json.loads(zstandard.decompress(stream.read(sizes[-1] - 8)))
    return [(name, starts[f], sizes[f], offset, length) for name, f, offset, length in places]


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record for each row; returns the bundles' names (``file``) and how many ``records`` each holds.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest id becomes a response and the others revisits of it; rows that
    repeat that id, or have none, are responses too.  A NULL payload is empty,
    a NULL address is written as ``about:blank``.  A bundle is named after this
    call and the task attempt that wrote it, so it never replaces an earlier
    one in ``folder``; only bundles of finished attempts are returned, so lost
    executors leave no trace in the result.
    """
    folder = folder or scratch_root(pages.sparkSession, "archives")
    call = uuid.uuid4().hex[:12]
    text = F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(uri_col), F.lit("about:blank")).alias("uri"), text)
    rows = rows.withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= least_bytes
    kept = rows.where(long & F.col("id").isNotNull()).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n"))
    rows = rows.join(kept.where("n > 1").drop("n"), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
        "uri",
        "payload",
        F.when(long & (F.col("id") < F.col("kept")), F.col("kept").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        waiting = (r for b in slices(batches, "payload") for r in b.to_pylist())
        for number, first in enumerate(waiting):
            count = 0

            def records() -> Iterator[tuple[str, bytes]]:
                nonlocal count
                size, row = 0, first
                while row:
                    record = record_bytes(row["id"], row["uri"], row["payload"].encode(), row["refers_to"], date)
                    count, size = count + 1, size + len(record)
                    yield row["id"], record
                    row = next(waiting, None) if size < BUNDLE_BYTES else None

            file = f"{folder}/{call}-{attempt:09d}-{number:05d}.warc.zst"
            write_file(file, bundle(records()))
            yield pa.RecordBatch.from_pydict({"file": [file], "records": [count]})

    return stored(rows.mapInArrow(write, "file string, records bigint"), "archive-list")[0]


def index_archives(files: DataFrame) -> DataFrame:
    """Where each record of the bundles named in ``file`` lies, read from the bundles' own tables."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column("file").to_pylist()):
            with open_file(file) as stream:
                found = bundle_index(stream)
            if found:
                names, *places = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([file] * len(names)), *map(pa.array, places)],
                    ["id", "file", "frame_at", "frame_bytes", "offset", "length"],
                )

    # Names are few bytes but stand for large files: a fixed number of tasks keeps Spark from joining them into one.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of ``index_archives`` point to, decompressing only the frames that hold them."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, frame, data = None, None, None, b""
        for batch in batches:
            out: list[dict] = []
            size = 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, frame = row["file"], None
                    stream = open_file(name)
                if row["frame_at"] != frame:
                    frame = row["frame_at"]
                    stream.seek(frame)
                    data = zstandard.decompress(stream.read(row["frame_bytes"]))
                out.append(parse_record(data[row["offset"] : row["offset"] + row["length"]]))
                size += row["length"]
                if size >= FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(out, RECORD_TYPE)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, RECORD_TYPE)

    return index.mapInArrow(read, RECORDS)


RECORD_TYPE = pa.schema(
    [(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
     for n in ("id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")]
)
