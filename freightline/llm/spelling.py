"""Spelling variants: frequent words one edit apart, and the usual form of each.

Comparing all words with one another takes the square of the vocabulary. So
letters are first hashed to a few symbols. Words one edit apart stay at most one
edit apart in that alphabet, where a word has few neighbours: all of them are
generated and looked up among the reduced words. What is found is verified on
the words themselves. Of two neighbours, only one has to look for the other: the
longer one, or the one whose symbol is larger where they differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.storage import materialise
from freightline.llm.words import mix

#: Symbols of the reduced alphabet. More of them give more neighbours, but fewer words that only look alike.
SYMBOLS = 8
#: A run of a-z and the letters from U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")
#: ASCII and the letters above, byte by byte.
_COMMON = bytes(range(128)) + b"\xc3" + bytes(range(0x80, 0xC0))
#: A-Z in small letters, and a space for all that is no letter.
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Distinct words counted in a task before their counts are passed on.
WORDS_AT_ONCE = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters of a text in UTF-8, A-Z taken as a-z."""
    return RUN.findall(text.lower()) if text.translate(None, _COMMON) else text.translate(_SPACED).split()


def word_counts(docs: DataFrame, slip_every: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, A-Z taken as a-z.

    With ``slip_every``, some words lose a letter, as if mistyped: those whose
    hash with the document's id it divides. Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            words = [word for word, n in total.items() if n]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([total[w] for w in words], pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_buffer().to_pybytes() if text.is_valid else b"")
                total.update(words)
                if slip_every:
                    start = crc32(f"{doc}:".encode())
                    slipped = {word for word in set(words) if crc32(word, start) % slip_every == 0}
                    for word in filter(slipped.__contains__, words):
                        letters = word.decode()
                        gone = crc32(word, start) % len(letters)
                        total[word] -= 1
                        total[(letters[:gone] + letters[gone + 1:]).encode()] += 1
                if len(total) >= WORDS_AT_ONCE:
                    yield found()
                    total.clear()
        yield found()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where("word != ''") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: pa.Array, symbols: int = SYMBOLS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in the column, and a row of symbols (from 1) for each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(rows)).to_pylist())
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(rows), length).astype(np.uint64)
        yield rows, mix(letters + np.uint64(11)) % np.uint64(symbols) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count, _BASE)]))


def own_keys(digits: np.ndarray) -> np.ndarray:
    """A key for each row of symbols: they are the digits of a number modulo 2**64."""
    return (digits * _powers(digits.shape[1])[:digits.shape[1]][::-1]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(digits: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all rows that a row turns into by losing a symbol or having one replaced by a smaller one.

    Returns the keys and the row that each belongs to, every pair once.
    """
    count, length = digits.shape
    power = _powers(length)
    heads, tails = np.zeros((2, count, length + 1), np.uint64)
    for k in range(length):
        heads[:, k + 1] = heads[:, k] * _BASE + digits[:, k]
        tails[:, length - k - 1] = tails[:, length - k] + digits[:, length - k - 1] * power[k]
    after = power[:length][::-1]  # for each place, the power of the base that its symbol is multiplied by
    fresh = np.ones(digits.shape, bool)
    fresh[:, 1:] = digits[:, 1:] != digits[:, :-1]
    keys, valid = [heads[:, :-1] * after + tails[:, 1:]], [fresh]
    for symbol in range(1, symbols):
        keys.append(heads[:, :-1] * after * _BASE + np.uint64(symbol) * after + tails[:, 1:])
        valid.append(digits > symbol)
    keys, valid = np.concatenate(keys, axis=1), np.concatenate(valid, axis=1)
    return keys[valid], np.nonzero(valid)[0]


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words (word, n) exactly one inserted, deleted or replaced letter apart."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, digits in reduced(batch.column(0), symbols):
                own = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(own_keys(digits).view(np.int64))], ["near", "near_n", "key"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for rows, digits in reduced(part.column(0), symbols):
                    keys, row = neighbour_keys(digits, symbols)
                    own = part.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    words = words.select("word", "n")
    vocabulary = words.mapInArrow(place, "near string, near_n long, key long")
    around = words.mapInArrow(surround, "word string, n long, key long")
    # Merge joins at every size: the vocabulary grows with the texts, so it is never broadcast.
    apart = around.join(vocabulary.hint("merge"), "key")
    alike = vocabulary.toDF("word", "n", "key").join(vocabulary.hint("merge"), "key").where("word < near")
    pairs = apart.unionByName(alike).where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def usual_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Add to (word, n) the ``form`` usual for each word, ``root``, ``n_near`` and ``form_n``.

    A word's form is the most frequent of its near words, of equals the first in
    code-point order, if it is at least ``times`` as frequent; else null. The root is
    where following forms ends. ``words`` is read several times, so it should be a
    stored table; an empty one gives none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"))
    found = materialise(found, "usual-forms")
    # Each round doubles how far a word has followed its forms. Frequencies grow along the way, so it ends.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialise(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = followed.select("word", "root")
        if followed.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark, folder: str) -> DataFrame:
    """Words of six letters or more that occur five times in all documents, some mistyped on purpose, with their usual forms."""
    counts = word_counts(spark.read.parquet(f"{folder}/documents.parquet"), slip_every=199)
    return usual_forms(materialise(counts.where("n >= 5 and char_length(word) >= 6"), "frequent-words"))
