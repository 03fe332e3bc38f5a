"""Quality classifier: a linear support vector machine on naive Bayes features.

Features are indicators of n-grams, of words and of word shapes. A shape says
how a word starts and ends and whether it repeats the one before, so that
unseen words count too. Every indicator is scaled by the log ratio of its
frequencies in the two classes. The hinge loss is minimised by dual coordinate
descent, and a logistic curve fitted on held-back rows turns margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.words import NON_SPACE, hash_words, mix, text_buffer

BUCKETS = 1 << 18
#: Labelled documents of each class that a model is fitted on, about.
SAMPLE_DOCS = 2500
#: Texts whose n-grams a task holds at a time.
TEXTS_AT_ONCE = 250


def _byte_kinds() -> np.ndarray:
    """0 digit, 1 small letter, 2 capital, 3 part of a non-ASCII character; other bytes stand for themselves."""
    kinds = np.arange(256)
    for code in range(256):
        if code >= 128:
            kinds[code] = 3
        elif chr(code).isalnum():
            kinds[code] = 0 if chr(code).isdigit() else 2 if chr(code).isupper() else 1
    return kinds.astype(np.uint64)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of every n-gram that occurs in a text, each pair once; null counts as empty."""
    data, bounds = text_buffer(column)
    words = hash_words(data, bounds, NON_SPACE)
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    kinds, size = _byte_kinds(), words.ends - words.starts
    repeats = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])])
    shape = kinds[data[words.starts]]
    for part in (kinds[data[words.ends - 1]], kinds[data[np.minimum(words.starts + 1, words.ends - 1)]], repeats,
                 np.minimum(size, 24) // 8):
        shape = shape * np.uint64(256) + part.astype(np.uint64)
    shape = mix(shape)
    step = np.uint64(0x9E3779B97F4A7C15)
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    triples = np.flatnonzero(doc[2:] == doc[:-2])
    grams = [(doc, words.hashes), (doc, shape), (doc[pairs], shape[pairs] * step + shape[pairs + 1]),
             (doc[triples], (shape[triples] * step + shape[triples + 1]) * step + shape[triples + 2])]
    keys = np.concatenate([own * BUCKETS + (mix(gram + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int64)
                           for k, (own, gram) in enumerate(grams)])
    keys = np.unique(keys)
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class Model:
    """Weight of each bucket's indicator, and the logistic curve over the mean weight."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, count: int, doc: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        n = np.bincount(doc, minlength=count)
        return np.bincount(doc, self.weights[bucket], minlength=count) / np.sqrt(np.maximum(n, 1))

    def score(self, column: pa.Array) -> np.ndarray:
        margin = self.margins(len(column), *features(column))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's frequency in good rows to that in others, with one added to each count."""
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def descend(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights with the least hinge loss, by dual coordinate descent over the rows in random order."""
    sign, weights = np.where(good, 1.0, -1.0), np.zeros(BUCKETS)
    alpha, norm = np.zeros(len(rows)), np.array([max(float(v @ v), 1e-12) for v in values])
    upper = cost * len(rows) / (2 * np.maximum(np.where(good, good.sum(), (~good).sum()), 1))
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), upper[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    return weights


def _logistic(margin: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the weighted logistic regression on one value, by Newton steps."""
    x = np.stack([margin, np.ones(len(margin))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (weight * (good - p)) - 1e-3 * at)
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on whole texts of about ``sample_docs`` documents of each class, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``; null labels are left out.
    Without rows of both classes, every text gets the good rows' share.
    """
    labels = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    sizes = {row.good: row.n for row in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        share = float(np.clip(sizes.get(True, 0) / max(1, sum(sizes.values())), 0.01, 0.99)) if sizes else 0.5
        return Model(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    share = F.when(F.col("good"), min(1.0, sample_docs / sizes[True])).otherwise(min(1.0, sample_docs / sizes[False]))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1_000_000)) < 1_000_000 * share)
    # The drawn labels are about 2 * sample_docs rows of two values, however large the tables are.
    drawn = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, bucket = features(batch.column(1))
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            packed = [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(packed, pa.binary())],
                                             ["doc_id", "good", "buckets"])

    sample = drawn.mapInArrow(gather, "doc_id long, good boolean, buckets binary").toArrow().sort_by("doc_id")
    own = [np.frombuffer(b.as_buffer(), np.int32) for b in sample["buckets"]]
    good = sample["good"].to_numpy()
    if good.all() or not good.any():
        return Model(np.zeros(BUCKETS), 0.0, float(np.log(sizes[True] / sizes[False])))
    back = np.arange(len(own)) % 5 == 0
    if min(good[~back].sum(), (~good[~back]).sum(), good[back].sum(), (~good[back]).sum()) == 0:
        back[:] = False
    kept = np.flatnonzero(~back)
    ratio = log_count_ratios([own[i] for i in kept], good[kept])
    scaled = [ratio[own[i]] / np.sqrt(max(1, len(own[i]))) for i in kept]
    model = Model(ratio * descend([own[i] for i in kept], scaled, good[kept]), 1.0, 0.0)
    check = np.flatnonzero(back) if back.any() else kept
    margin = model.margins(len(check), np.repeat(np.arange(len(check)), [len(own[i]) for i in check]),
                           np.concatenate([own[i] for i in check]))
    weight = np.where(good[check], sizes[True] / good.sum(), sizes[False] / max(1, (~good).sum()))
    model.slope, model.shift = _logistic(margin, good[check], weight)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every text; null counts as empty, only the text matters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(part.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float = 0.3, text: str = "text") -> DataFrame:
    """Rows of ``docs``, with all columns, whose text scores ``least`` or more. Only texts travel to Python, and none come back."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def is_good(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]) >= least)

    return docs.where(F.arrow_udf(is_good, "boolean")(F.col(text)))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
