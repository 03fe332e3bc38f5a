"""Language identification: known words first, then ever shorter character n-grams.

The model holds each language's log frequency of common words, and of character
n-grams of five letters down to one. A word of the text counts by its own
frequency if the model knows it. Otherwise its longest known n-grams speak for
it. The language with the largest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.words import LETTERS, hash_words, mix, text_buffer

LONGEST = 5
UNKNOWN = "und"
#: Documents of each language that a model is fitted on, about, and features kept for each language and length.
SAMPLE_DOCS, FEATURES = 3000, 40_000
#: Texts whose words a task holds at a time.
TEXTS_AT_ONCE = 500


def grams(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of words in ``^word$`` form, and the word each belongs to."""
    text = "".join(f"^{word.decode(errors='replace')}$" for word in words)
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(letters) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    own = np.cumsum(letters == ord("^")) - 1
    count = len(letters) - length + 1
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + letters[k:k + count]
    inside = own[:count] == own[length - 1:]
    return mix(total[inside]), own[:count][inside]


def _words(column: pa.Array):
    data, bounds = text_buffer(pc.utf8_lower(column))
    return data, hash_words(data, bounds, LETTERS)


def _spelled(data: np.ndarray, words, at: np.ndarray) -> list[bytes]:
    view = data.tobytes()
    return [view[start:end] for start, end in zip(words.starts[at].tolist(), words.ends[at].tolist())]


@dataclass
class Model:
    """Per length (0: whole words), the known hashes and each language's log frequency of them."""

    languages: list[str]
    known: list[np.ndarray]
    weights: list[np.ndarray]

    def _look_up(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.known[length]
        if not len(known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return at, known[at] == hashes

    def word_weights(self, data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words' weights by language, and the distinct word at each place of the text."""
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        out = np.zeros((len(hashes), len(self.languages)))
        at, found = self._look_up(0, hashes)
        out[found] = self.weights[0][at[found]]
        open_ = np.flatnonzero(~found)
        for length in range(LONGEST, 0, -1):
            if not len(open_):
                break
            gram, own = grams(_spelled(data, words, first[open_]), length)
            at, found = self._look_up(length, gram)
            own = own[found]
            count = np.bincount(own, minlength=len(open_))
            for k in range(len(self.languages)):
                total = np.bincount(own, self.weights[length][at[found], k], minlength=len(open_))
                out[open_, k] = total / np.maximum(count, 1)
            open_ = open_[count == 0]
        return out, place

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; ``und`` and 0 for texts without a letter."""
        data, words = _words(column)
        total = np.zeros((len(column), len(self.languages)))
        if len(words.hashes) and self.languages:
            weights, place = self.word_weights(data, words)
            doc = np.repeat(np.arange(len(column)), np.diff(words.bounds))
            for k in range(len(self.languages)):
                total[:, k] = np.bincount(doc, weights[place, k], minlength=len(column))
        lettered = pc.match_substring_regex(pc.fill_null(column, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, share, 0)


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, features: int = FEATURES) -> Model:
    """Fit on whole texts of about ``sample_docs`` documents of each language, chosen by a hash of their id.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null in the
    latter two are left out. Of each length, the ``features`` most frequent of each
    language are kept, so the model's size doesn't depend on the table's.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row.n for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist())
            for lang in sorted(set(labels.tolist())):
                data, words = _words(batch.column(0).filter(pa.array(labels == lang)))
                hashes, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                spelled = _spelled(data, words, first)
                for length in range(LONGEST + 1):
                    if length:
                        gram, own = grams(spelled, length)
                        found, at = np.unique(gram, return_inverse=True)
                        n = np.bincount(at, times[own], minlength=len(found)).astype(np.int64)
                    else:
                        found, n = hashes, times
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), languages.index(lang), np.int32)), pa.array(np.full(len(found), length, np.int32)),
                         pa.array(found.view(np.int64)), pa.array(n)], ["lang", "length", "feature", "n"])

    counts = drawn.select("text", "lang").mapInArrow(count, "lang int, length int, feature long, n long") \
        .groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "feature")
    found = counts.where("n > 1").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= features) \
        .select("lang", "length", "feature", "n").toArrow()
    known, weights = [], []
    for length in range(LONGEST + 1):
        lang, _, feature, n = (column.to_numpy() for column in found.filter(pc.field("length") == length).columns)
        hashes, at = np.unique(feature.view(np.uint64), return_inverse=True)
        table = np.full((len(hashes), len(languages)), 0.5)
        table[at, lang] = n
        known.append(hashes)
        weights.append(np.log(table / table.sum(axis=0)))
    return Model(languages, known, weights)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to (doc_id, text) rows of ``docs``; only the text counts.

    Null texts and texts without a letter are ``und`` with score 0. So is
    everything under a model fitted on no rows. Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                languages, score = shared.value.predict(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, least: float = 0.5, text: str = "text") -> DataFrame:
    """Rows of ``docs``, with all columns, whose text has a language with probability ``least`` or more.

    Only texts travel to Python, and none come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def is_identified(texts: pa.Array) -> pa.Array:
        keep = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            languages, score = shared.value.predict(texts.slice(at, TEXTS_AT_ONCE))
            keep.append((score >= least) & (np.array(languages) != UNKNOWN))
        return pa.array(np.concatenate([np.zeros(0, bool), *keep]))

    return docs.where(F.arrow_udf(is_identified, "boolean")(F.col(text)))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
