"""Web pages as WARC records in seekable Zstandard bundles.

A bundle groups records into independent Zstandard frames and ends with a
seek table, a skippable frame that lists each frame's compressed and plain
size. An index maps every record to its frame and its place inside it, so one
record is read by unpacking one frame. Any Zstandard tool unpacks a bundle to
a plain WARC file.

Payloads seen more than once are stored once: the record with the largest key
is the response, the others are revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.storage import materialise, new_folder, open_input, open_output

FRAME_BYTES = 1 << 20
FRAME_MAGIC, TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = ("path string, frame int, frame_start long, frame_bytes long, "
         "keys array<long>, starts array<long>, lengths array<long>")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the response's headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    def fields(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def mark_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads, the largest other key, where the row's own key is smaller.

    Payloads under ``least_bytes`` bytes, rows without a key and rows that share
    the largest key refer to none. A null payload counts as empty.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    marked = pages.select(F.col(key).cast("long").alias("key"), "url", text.alias("payload"), F.sha2(text, 256).alias("_same"))
    latest = marked.where(F.octet_length("payload") >= least_bytes).groupBy("_same").agg(F.max("key").alias("_latest"))
    return marked.join(latest, "_same", "left") \
        .select("key", "url", "payload", F.when(F.col("key") < F.col("_latest"), F.col("_latest")).alias("refers_to"))


def write_bundles(records: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, level: int = 3) -> DataFrame:
    """Write rows of (key, url, payload, refers_to) as one bundle for each task.

    Returns the index: a row for each frame with its place in the file, and each
    record's key, start and length in the unpacked frame. An empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, stream, at, table = zstandard.ZstdCompressor(level=level), None, 0, []
        parts, keys, starts, size = [], [], [], 0

        def frame() -> pa.RecordBatch:
            nonlocal at, size
            packed = packer.compress(b"".join(parts))
            stream.write(packed)
            row = {"path": address, "frame": len(table), "frame_start": at, "frame_bytes": len(packed), "keys": list(keys),
                   "starts": list(starts), "lengths": [len(part) for part in parts]}
            table.append((len(packed), size))
            at += len(packed)
            size = 0
            parts.clear(), keys.clear(), starts.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("path", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()), ("frame_bytes", pa.int64())]
                           + [(name, pa.list_(pa.int64())) for name in ("keys", "starts", "lengths")])
        for batch in batches:
            for key, url, payload, refers_to in zip(*batch.columns):
                if stream is None:
                    address, stream = open_output(folder, ".warc.zst")
                parts.append(record(key.as_py(), url.as_py(), payload.as_py().encode(), refers_to.as_py()))
                keys.append(key.as_py())
                starts.append(size)
                size += len(parts[-1])
                if size >= frame_bytes:
                    yield frame()
        if parts:
            yield frame()
        if stream is not None:
            entries = b"".join(struct.pack("<II", *sizes) for sizes in table)
            footer = struct.pack("<IBI", len(table), 0, TABLE_MAGIC)
            stream.write(struct.pack("<II", FRAME_MAGIC, len(entries) + len(footer)) + entries + footer)
            stream.close()

    return materialise(records.select("key", "url", "payload", "refers_to").mapInArrow(write, INDEX), "warc-index")


def seek_table(address: str) -> list[tuple[int, int, int]]:
    """Start, packed size and plain size of each frame, from the end of a bundle."""
    stream = open_input(address)
    size = stream.size()
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != TABLE_MAGIC:
        raise ValueError(f"{address} has no seek table")
    stream.seek(size - 9 - 8 * frames)
    out, at = [], 0
    for packed, plain in struct.iter_unpack("<II", stream.read(8 * frames)):
        out.append((at, packed, plain))
        at += packed
    return out


def read_bundles(index: DataFrame) -> DataFrame:
    """Read every indexed record back and describe it.

    ``payload_bytes`` and ``payload_digest`` are computed from a response's
    payload. For a revisit they are those its record states.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(urn: str | None) -> int | None:
            digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        for batch in batches:
            for row in batch.to_pylist():
                stream = open_input(row["path"])
                stream.seek(row["frame_start"])
                data = zstandard.ZstdDecompressor().decompress(stream.read(row["frame_bytes"]))
                stream.close()
                out = []
                for start, length in zip(row["starts"], row["lengths"]):
                    warc, http, payload = parse(data[start:start + length])
                    kind = warc["WARC-Type"]
                    whole = kind == "response"
                    out.append((number(warc["WARC-Record-ID"]), len(payload) if whole else int(http["Content-Length"]),
                                payload_digest(payload) if whole else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                kind, number(warc.get("WARC-Refers-To"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.repartition(F.col("path"), F.col("frame")).mapInArrow(read, schema)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_bundles(write_bundles(mark_revisits(pages), new_folder(spark, "warc")))
