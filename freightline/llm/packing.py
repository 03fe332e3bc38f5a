"""Pack token sequences of documents into as few training sequences as possible.

Each sequence is first filled greedily, longest fitting piece first. Then its
smallest piece gives way to two unpacked pieces that together fill the gap
more tightly, as long as that improves it.

Only lengths matter to a packing, and there are at most as many lengths as a
sequence has tokens. So Spark counts the pieces of each length, the recipe of
every sequence is worked out once on those counts, however many documents
there are, and Spark deals the pieces out to the recipes' places by their rank
among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.bpe import encode_column, tokenizer_file
from freightline.llm.storage import materialise

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces ranked together in one task, about.
RANKED_TOGETHER = 200_000


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first can be shorter than ``capacity``."""
    head = n_ids % capacity or min(n_ids, capacity)
    return [(0, head)] * (n_ids > 0) + [(start, capacity) for start in range(head, n_ids, capacity)]


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, key: str = "doc_id",
                 text: str = "text", end_id: int = 2) -> DataFrame:
    """Encode texts, end each with ``end_id``, and cut those longer than ``capacity``.

    A null text counts as empty and gives a piece of one id. Other columns are ignored.
    """
    path, end = tokenizer or tokenizer_file(), np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), path)):
                ids += end
                rows += [(doc, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            if rows:
                doc, piece, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in rest)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(pieces, PIECES)


def recipes(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences are made that way.

    A recipe is repeated until one of its lengths runs out: until then, every
    step of the packing would choose the same lengths again.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    while left.any():
        bin_, gap = [], capacity
        while (fits := np.flatnonzero(left[:gap + 1])).size:
            longest = int(fits[-1])
            bin_.append(longest)
            left[longest] -= 1
            gap -= longest
        while gap and (pair := _tighter_pair(left, bin_[-1], gap)):
            left[bin_.pop()] += 1
            for length in pair:
                left[length] -= 1
            gap = capacity - sum(bin_) - sum(pair)
            bin_ = sorted([*bin_, *pair], reverse=True)
        used = np.bincount(bin_, minlength=capacity + 1)
        more = int((left[used > 0] // used[used > 0]).min())
        left -= more * used
        yield bin_, more + 1


def _tighter_pair(left: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """Two unpacked lengths that fill ``smallest`` plus ``gap`` best, if better than ``smallest`` does."""
    room = smallest + gap
    lengths = np.flatnonzero(left[:room])
    if not lengths.size:
        return None
    # For each length as the longer one, the longest other that still fits; 0 stands for none.
    shelf = np.concatenate([[0, 0], lengths])
    at = np.searchsorted(lengths, np.minimum(room - lengths, lengths), "right") + 1
    other = shelf[at - ((shelf[at] == lengths) & (left[lengths] < 2))]
    total = np.where(other > 0, lengths + other, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(other[best])) if total[best] > smallest else None


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` must lie between 1 and ``capacity``. Repeated rows are packed
    each on its own; an empty table stays empty. ``pieces`` is read several
    times, so it should be a stored table.
    """
    by_length = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, first = [], 0
    taken = dict.fromkeys(by_length, 0)
    for lengths, times in recipes(by_length, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], first - taken[length], offset))
            taken[length] += times
            offset += length
        first += times
    slots.sort()
    lengths, ranks, shifts, offsets = np.array(slots or [(0, 0, 0, 0)], np.int64).T
    places = np.rec.fromarrays([lengths, ranks], names="length,rank")

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = np.rec.fromarrays([length.to_numpy(np.int64), rank.to_numpy(np.int64)], names="length,rank")
        order = np.argsort(own)
        at = np.empty(len(own), np.int64)
        at[order] = np.searchsorted(places, own[order], "right") - 1
        return pd.DataFrame({"sequence_id": own["rank"] + shifts[at], "offset": offsets[at]})

    place = F.pandas_udf(place, "sequence_id long, offset long")
    groups = 1 + sum(by_length.values()) // RANKED_TOGETHER
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    within = Window.partitionBy("length", "_group")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n")) \
        .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = dealt.withColumn("_rank", F.row_number().over(within.orderBy("doc_id", "piece")) - 1) \
        .join(starts, ["length", "_group"])
    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))) \
        .select(*pieces.columns, "_place.*")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents, packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Encode, cut and pack documents; one row per piece."""
    return pack(materialise(token_pieces(docs, capacity, tokenizer), "token-pieces"), capacity)
