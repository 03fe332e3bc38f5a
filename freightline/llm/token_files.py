"""Token ids on disk: one id array per file, document bounds in Elias-Fano form.

A file holds the ids of a run of documents, one after another, in two or four
bytes each. Behind them stand two non-decreasing sequences, the documents'
keys and their end positions. Each is stored in about two bits a document plus
the low bits that the gaps need, with a select sample every 256 entries, so a
reader finds any document's ids without a table of 64-bit offsets.

Files are written by Spark tasks after a range partitioning by key, so the
files in order of their first key hold all documents in ascending order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.bpe import encode_column, tokenizer_file
from freightline.llm.storage import materialise, new_folder, open_input, open_output

MAGIC = b"IDSEFv1\n"
SAMPLE = 256
_HEAD = "<qQB"
#: Bytes an id takes, documents without a key, lengths of the two sequences, magic.
_TAIL = "<BQQQ8s"
MANIFEST = "path string, first_key long, documents long, ids long"


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, first: int, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.first, self.count, self.low_bits, self.low, self.high = first, count, low_bits, low, high
        ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::SAMPLE] if count else np.zeros(0, np.int64)
        self.samples = ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        gaps = (values - values[0]).view(np.uint64)
        low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((gaps[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(int(values[0]), n, low_bits, low, np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return struct.pack(_HEAD, self.first, self.count, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        first, count, low_bits = struct.unpack_from(_HEAD, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEAD))
        cut = (count * low_bits + 7) // 8
        return cls(first, count, low_bits, body[:cut], body[cut:])

    def _value(self, index: int, one: int) -> int:
        start = index * self.low_bits
        word = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little")
        low = word >> start % 8 & (1 << self.low_bits) - 1
        return self.first + ((one - index) << self.low_bits | low)

    def select(self, index: int) -> int:
        """The entry at ``index``, found from the nearest sample before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        byte, seen = at // 8, -1
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[skip:]) + skip
            if seen + len(ones) >= left:
                return self._value(index, byte * 8 + int(ones[left - seen - 1]))
            seen, byte, skip = seen + len(ones), byte + 64, 0

    def values(self) -> np.ndarray:
        """All entries."""
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        out = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
            for place, column in enumerate(bits.reshape(self.count, self.low_bits).T):
                out |= column.astype(np.uint64) << np.uint64(place)
        return out.view(np.int64) + self.first


@dataclass
class TokenFile:
    """An open file of token ids."""

    stream: object
    width: int
    keyless: int
    keys: EliasFano
    ends: EliasFano

    @classmethod
    def open(cls, address: str) -> TokenFile:
        stream = open_input(address)
        size = stream.size()
        stream.seek(size - struct.calcsize(_TAIL))
        width, keyless, keys, ends, magic = struct.unpack(_TAIL, stream.read(struct.calcsize(_TAIL)))
        if magic != MAGIC:
            raise ValueError(f"{address} is not a token file")
        stream.seek(size - struct.calcsize(_TAIL) - keys - ends)
        return cls(stream, width, keyless, EliasFano.from_bytes(stream.read(keys)), EliasFano.from_bytes(stream.read(ends)))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions ``start`` to ``stop`` of the file."""
        self.stream.seek(start * self.width)
        return np.frombuffer(self.stream.read((stop - start) * self.width), f"<u{self.width}")

    def document(self, index: int) -> np.ndarray:
        """Ids of the document at a position in the file."""
        return self.read(self.ends.select(index - 1) if index else 0, self.ends.select(index))

    def documents(self, ids: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, start and ids of every document, reading about ``ids`` ids at a time."""
        ends = self.ends.values()
        keys = [None] * self.keyless + self.keys.values().tolist()
        at = start = 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, start + ids, "right")))
            block = self.read(start, int(ends[stop - 1]))
            begins = np.concatenate([[start], ends[at:stop - 1]])
            for k, begin, end in zip(range(at, stop), begins.tolist(), ends[at:stop].tolist()):
                yield keys[k], begin, block[begin - start:end - start]
            at, start = stop, int(ends[stop - 1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, key: str = "doc_id",
                      text: str = "text", end_id: int = 0, id_bytes: int = 2) -> DataFrame:
    """Encode every text and write the ids to files in ascending key order.

    Each document's ids are followed by ``end_id``. A null text counts as
    empty; documents without a key come first, documents with equal keys stay
    together in any order; an empty table gives no file. Ids must fit into
    ``id_bytes`` bytes. Returns one row per file: its path, first key, and
    numbers of documents and ids. Other columns are ignored.
    """
    path = tokenizer or tokenizer_file()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, keys, lengths = None, [], []
        for batch in batches:
            if batch.num_rows and stream is None:
                address, stream = open_output(folder, ".ids")
            keys.extend(batch.column(0).to_pylist())
            for ids in encode_column(batch.column(1), path):
                values = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                if id_bytes < 4 and int(values.max()) >> 8 * id_bytes:
                    raise ValueError(f"a token id does not fit into {id_bytes} bytes")
                stream.write(values.astype(f"<u{id_bytes}").tobytes())
                lengths.append(len(values))
        if stream is not None:
            keyless = keys.count(None)
            parts = [EliasFano.of(np.array(keys[keyless:], np.int64)).to_bytes(), EliasFano.of(np.cumsum(lengths)).to_bytes()]
            stream.write(b"".join(parts) + struct.pack(_TAIL, id_bytes, keyless, *map(len, parts), MAGIC))
            stream.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([address]), pa.array([keys[0]], pa.int64()), pa.array([len(keys)]), pa.array([sum(lengths)])],
                ["path", "first_key", "documents", "ids"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key")
    return materialise(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read files back: key, start among the ids of all files, number of ids and their checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    order = Window.orderBy(F.col("first_key").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base"), "ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(key, base + start, len(ids), zlib.crc32(ids.astype("<u4")))
                        for key, start, ids in TokenFile.open(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = placed.select("path", "base").repartition(F.col("path"))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark, folder: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and return each document's place and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, new_folder(spark, "token-files")))
