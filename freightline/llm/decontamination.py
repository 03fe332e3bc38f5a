"""Find benchmark items in training documents, tolerating replaced words.

A seed is a hash of some of the words in a window of eight; a mask says which.
Since every mask ignores other positions, a replaced word leaves seeds next to
it intact. Seeds of documents and of benchmark items are joined. Around each
hit the item's words are laid beside the document's, and the hit counts if
they agree over a long enough stretch, wherever in the item it lies.

Document seeds first pass a Bloom filter made from the benchmark, so the join
handles real hits and hardly anything else. All seeds that pass are joined: a
false one finds no partner there and costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.bloom import bloom_filter, passing
from freightline.llm.storage import materialise
from freightline.llm.words import ALPHANUMERIC, hash_words, mix, text_buffer

MASKS = ("11101101", "11010111", "10111011")
SPAN = 8
#: Texts whose words a task holds at a time.
TEXTS_AT_ONCE = 500
#: Words compared on each side of a hit.
REACH = 28
_SEEDS = "id long, seed long, place long, around binary"


def seeds(hashes: np.ndarray) -> np.ndarray:
    """Seeds of every window of eight words, a row for each mask."""
    count = max(0, len(hashes) - SPAN + 1)
    out = np.zeros((len(MASKS), count), np.uint64)
    for row, mask in enumerate(MASKS):
        for k in range(SPAN if count else 0):
            if mask[k] == "1":
                out[row] = out[row] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
        out[row] += np.uint64(row)
    return mix(out)


def around(hashes: np.ndarray, places: np.ndarray, missing: int) -> list[bytes]:
    """The words near each place, ``missing`` where the text has none."""
    edge = np.full(REACH, missing, np.uint64)
    padded = np.concatenate([edge, hashes, edge])
    return [padded[place:place + 2 * REACH].tobytes() for place in places.tolist()]


def _seed_rows(table: DataFrame, missing: int, known: Broadcast | None) -> DataFrame:
    """Seeds of each text with the words around them; with ``known``, only of those that the filter passes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            words = hash_words(*text_buffer(batch.column(1)), ALPHANUMERIC)
            found = []
            if known is None:
                hits = [(row, seeds(words.of(row))) for row in range(batch.num_rows)]
                found = [(row, s[m], np.arange(s.shape[1])) for row, s in hits for m in range(len(MASKS))]
            elif len(words.hashes):
                for at in range(0, len(words.hashes), 1 << 18):
                    for s in seeds(words.hashes[at:at + (1 << 18) + SPAN - 1]):
                        place = passing(s, known.value)
                        row = np.searchsorted(words.bounds, place + at, "right") - 1
                        inside = place + at + SPAN <= words.bounds[row + 1]
                        place, row = place[inside], row[inside]
                        for r, own in zip(np.unique(row).tolist(), np.split(place, np.flatnonzero(np.diff(row)) + 1)):
                            found.append((r, s[own], own + at - words.bounds[r]))
            for row, seed, place in found:
                if len(seed):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[row].as_py()] * len(seed), pa.int64()), pa.array(seed.view(np.int64)),
                         pa.array(place), pa.array(around(words.of(row), place, missing), pa.binary())],
                        ["id", "seed", "place", "around"])

    return table.mapInArrow(find, _SEEDS)


def longest_stretch(same: np.ndarray, least_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Agreeing words and length of the best stretch around each hit.

    A row of ``same`` says which words near a hit agree. Of the stretches that
    hold the hit's window and agree in ``least_share`` of their words, the one
    with most agreeing words counts, and of equal ones the shortest. Without
    any, both numbers are 0.
    """
    before = np.zeros((len(same), 2 * REACH + 1), np.int64)
    np.cumsum(same, axis=1, out=before[:, 1:])
    ends = np.arange(REACH + SPAN, 2 * REACH + 1)
    best = np.zeros(len(same), np.int64)
    for start in range(REACH + 1):
        matched, length = before[:, ends] - before[:, [start]], ends - start
        rank = np.where(matched >= least_share * length, matched * 64 + 63 - length, 0)
        best = np.maximum(best, rank.max(axis=1))
    return best // 64, np.where(best > 0, 63 - best % 64, 0)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_words: int = 8) -> DataFrame:
    """Rows (doc_id, item_id, place, matched_words, share) for every document that holds an item's words.

    A document holds an item if a stretch of both agrees in ``least_share`` of its
    words, and the agreeing words are at least ``least_words`` and that share of
    the item, or of 28 words if it is longer. ``matched_words`` counts them within
    28 words of a hit, and ``share`` is their part of the stretch. The hit with
    most of them counts, and ``place`` is where its window starts, in words from 0. Words are runs of letters and digits
    without regard to case. Items of fewer than eight words cannot be told from
    ordinary text and match nothing, like null or empty texts. Items without an
    id and documents without one are compared too and keep the null. Repeated
    items are reported each; other columns are ignored.
    """
    own = benchmark.select(F.col("item_id").cast("long"), "text")
    items = materialise(_seed_rows(own, 0, None), "benchmark-seeds")
    known = docs.sparkSession.sparkContext.broadcast(bloom_filter(items, "seed"))
    hits = _seed_rows(docs.select("doc_id", "text"), 1, known)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint64).reshape(-1, 2 * REACH) for k in (3, 4))
            matched, length = longest_stretch(left == right, least_share)
            needed = np.maximum(least_words, least_share * np.minimum(REACH, (right != 0).sum(axis=1)))
            out = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(matched), pa.array(matched / np.maximum(length, 1))],
                                             ["doc_id", "item_id", "place", "matched_words", "share"])
            yield out.filter(pa.array(matched >= needed))

    pairs = hits.select(F.col("id").alias("doc_id"), "seed", "place", F.col("around").alias("ours")) \
        .join(items.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("theirs")), "seed") \
        .select("doc_id", "item_id", "place", "ours", "theirs")
    best = F.max(F.struct("matched_words", "share", (-F.col("place")).alias("back"))).alias("best")
    return pairs.mapInArrow(compare, "doc_id long, item_id long, place long, matched_words long, share double") \
        .groupBy("doc_id", "item_id").agg(best) \
        .select("doc_id", "item_id", (-F.col("best.back")).alias("place"), "best.matched_words", "best.share")


def leaked_documents(spark, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
