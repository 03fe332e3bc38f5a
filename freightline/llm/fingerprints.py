"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. For every
sample, a hash gives each word the same gamma and uniform draws in all texts.
From them and its weight, a word gets a step (how far the weight reaches on a
random grid) and a rank. The word with the lowest rank, with its step, is the
text's sample. Two texts share a sample with the probability of their
generalised Jaccard similarity, the sum of the smaller weights over the sum of
the larger ones. A word costs the same whether it occurs once or a million times.

With r = -ln(u1 u2), a gamma draw, the share of -ln(u1) in it is a uniform draw
independent of r, so it serves as the grid's offset. Then for weight w

    step = floor((ln w - ln u1) / r),  rank = c * u2 * (u1 u2) ** step

where c is a second gamma draw. It is drawn as e + f, the sum of two exponential
draws; e / (e + f) is uniform and independent of that sum, so it serves as u2,
and c * u2 is e. For words that occur once, the step is 0 and the rank is e: its
order is that of the hash itself, and most words need no logarithm.

Spark hashes the words of a text. The draws of all samples are then made on Arrow
batches, many texts at a time, so no row leaves its place and nothing is grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from freightline.llm.storage import materialise

#: Similarities are estimated with a standard error of at most 0.0625.
SAMPLES = 64
#: An odd number of 24 bits; its multiples tell a word's steps apart.
STEP_NAME = 0x9E3779
#: Distinct words whose draws are made together, about; their arrays fit a processor's cache.
TERMS_AT_ONCE = 1 << 14
#: Constants of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_LOW = np.uint64(0xFFFFFF)
#: What names a stored row, whatever its columns hold.
ROW = ["file", "row"]


def word_hashes(text: str) -> Column:
    """The hashes of a text's words, sorted, each as often as it occurs.

    Words are what stands between spaces, compared in small letters. A text without words has the empty word.
    """
    return F.sort_array(F.transform(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), " "), lambda word: F.xxhash64(word)))


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def _finish(h: np.ndarray) -> np.ndarray:
    """The last steps of xxHash, in place."""
    h ^= h >> np.uint64(33)
    h *= _P2
    h ^= h >> np.uint64(29)
    h *= _P3
    h ^= h >> np.uint64(32)
    return h


def _seeds(terms: np.ndarray) -> np.ndarray:
    """What the draws of each term start from: its xxHash, as for the first of two columns."""
    return _finish(_turn((np.uint64(42 + 8) + _P5) ^ (_turn(terms * _P2, 31) * _P1), 27) * _P1 + _P4)


def _draws(seeds: np.ndarray, k: int) -> np.ndarray:
    """Random bits of each term for the number ``k``, its xxHash with ``k`` as the second column."""
    number = np.uint64((k & 0xFFFFFFFF) * int(_P1) & (1 << 64) - 1)
    return _finish(_turn((seeds + (_P5 + np.uint64(4))) ^ number, 23) * _P2 + _P3)


def _uniform(bits: np.ndarray, width: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 from the lowest ``width`` bits."""
    return ((bits & np.uint64((1 << width) - 1)).astype(np.float64) + 0.5) * 2.0 ** -width


def _weighted_bids(terms: np.ndarray, seeds: np.ndarray, log_weights: np.ndarray, k: int) -> np.ndarray:
    """Bids for sample ``k`` of terms of any weight: exp(-rank), so that the lowest rank bids most, and the term's name with its step."""
    more = _draws(seeds, -1 - k)
    e, f = -np.log(_uniform(_draws(seeds, k) >> np.uint64(25), 39)), -np.log(_uniform(more, 32))
    u1 = _uniform(more >> np.uint64(32), 32)
    both = np.log(u1 * e / (e + f))
    step = np.floor((np.log(u1) - log_weights) / both)
    height = (np.exp(-e * np.exp(both * step)) * float((1 << 39) - 1)).astype(np.uint64)
    name = terms ^ (step.astype(np.int64) * STEP_NAME).view(np.uint64)
    return height << np.uint64(24) | name & _LOW


def samples_of(terms: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """The winning names, a row for each text and a column for each sample.

    ``starts`` says where each text's terms begin. A bid is 39 bits of height above 24 bits
    of name. For terms that occur once, the height is the draw itself, which is exp(-e).
    """
    seeds, names = _seeds(terms), terms & _LOW
    often = np.flatnonzero(weights > 1)
    repeated = terms[often], seeds[often], np.log(weights[often])
    out = np.empty((len(starts), samples), np.uint32)
    for k in range(samples):
        bids = _draws(seeds, k)
        bids >>= np.uint64(1)
        bids &= ~_LOW
        bids |= names
        bids[often] = _weighted_bids(*repeated, k)
        out[:, k] = np.maximum.reduceat(bids, starts) & _LOW
    return out


def _prints(hashes: pa.ListArray, samples: int) -> Iterator[str]:
    """The fingerprint of each row of sorted word hashes."""
    words, bounds = hashes.flatten().to_numpy().view(np.uint64), hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
    first = np.ones(len(words), bool)
    first[1:] = words[1:] != words[:-1]
    first[bounds[:-1]] = True
    places = np.flatnonzero(first)
    terms, weights, starts = words[places], np.diff(places, append=len(words)), np.searchsorted(places, bounds)
    at = 0
    while at < len(hashes):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + TERMS_AT_ONCE, "right")) - 1)
        own = slice(starts[at], starts[stop])
        names = samples_of(terms[own], weights[own], starts[at:stop] - starts[at], samples)
        digits = names.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
        yield from (digits[k:k + 6 * samples] for k in range(0, len(digits), 6 * samples))
        at = stop


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``fingerprint`` of each text: six hex digits a sample.

    Null texts count as empty. Columns other than the keys are dropped.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(_prints(part.columns[-1], samples), pa.string())],
                                                 [*keys, "fingerprint"])

    hashed = texts.select(*keys, word_hashes(text).alias("_words"))
    return hashed.mapInArrow(sample, texts.select(*keys).schema.add("fingerprint", StringType()))


def likeness(one: str, other: str, samples: int = SAMPLES) -> Column:
    """Share of the samples that two fingerprint columns have in common."""
    same = [(F.substring(one, 6 * k + 1, 6) == F.substring(other, 6 * k + 1, 6)).cast("int") for k in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))


def stored_rows(spark, path: str) -> DataFrame:
    """A Parquet table with ``file`` and ``row``, which name a row even where ids are null or repeated."""
    return spark.read.parquet(path).select("*", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def followers(docs: DataFrame) -> DataFrame:
    """For each of the ``stored_rows``: ``doc_id``, ``n_chars`` and ``next``, the row that follows by id; the first follows the last.

    A null id comes first. Rows with the same id follow one another as they are stored.
    """
    place = F.struct("doc_id", *ROW)
    sizes = docs.select("doc_id", *ROW, F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    placed = materialise(sizes.repartitionByRange("doc_id", *ROW).withColumn("_range", F.spark_partition_id()), "document-order")
    ranges = Window.orderBy("_range")  # one row for each range
    firsts = placed.groupBy("_range").agg(F.min(place).alias("first")).select(
        "_range", F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges)).alias("_after"))
    inside = F.lead(place).over(Window.partitionBy("_range").orderBy("doc_id", *ROW))
    return placed.withColumn("_next", inside).join(firsts, "_range") \
        .select("doc_id", *ROW, "n_chars", F.coalesce("_next", "_after").alias("next"))


def fingerprinted_edits(spark, folder: str) -> DataFrame:
    """Fingerprint all documents, and each with its last quarter replaced by the start of the next document.

    Every row gives one, also where ids are null or repeated. Null texts count as empty.
    """
    docs = stored_rows(spark, f"{folder}/documents.parquet").select("doc_id", *ROW, F.coalesce("text", F.lit("")).alias("text"))
    order = materialise(followers(docs), "followers")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    heads = docs.select(*ROW, "text").join(order.select(
        F.col("next.file").alias("file"), F.col("next.row").alias("row"), F.struct(*ROW).alias("before"), quarter.alias("cut")), ROW) \
        .select("before.*", F.substring("text", F.lit(1), F.col("cut")).alias("head"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.coalesce("head", F.lit("")))
    versions = docs.select(*ROW, "text").join(order, ROW).join(heads, ROW, "left") \
        .select(*ROW, F.posexplode(F.array("text", edited)).alias("version", "text"))
    versions = versions.withColumn("sha256", F.sha2("text", 256))
    prints = fingerprints(versions, [*ROW, "version", "sha256"])
    own = F.when(F.col("version") == 0, F.col("fingerprint"))
    other = F.when(F.col("version") == 1, F.struct("sha256", "fingerprint"))
    both = materialise(prints.groupBy(*ROW).agg(F.max(own).alias("fingerprint"), F.max(other).alias("edited")), "fingerprints")
    following = both.select(F.struct(*ROW).alias("following"), F.col("fingerprint").alias("next_fingerprint"))
    return both.join(order, ROW).withColumn("following", F.struct("next.file", "next.row")).join(following, "following") \
        .withColumn("edited_fingerprint", F.col("edited.fingerprint")) \
        .select("doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                likeness("fingerprint", "next_fingerprint").alias("near_next"))
