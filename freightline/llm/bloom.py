"""A Bloom filter over 64-bit hashes, made by Spark and looked up in tasks.

It has at most 32 MiB, however many hashes go in, so every task can hold it.
Hashes that went in always pass. Others pass now and then, and more often once
the table has outgrown the filter, so whoever uses it must be right without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has at least 16 bits a hash, within these powers of two: 2 to 32 MiB.
POWERS = 24, 28
#: Bits set for each hash.
BITS = 4


def bloom_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter over a column of hashes, gathered as words of 64 bits."""
    least, most = POWERS
    size = 1 << min(most, max(least, (16 * hashes.count()).bit_length()))
    first, step = (half.bitwiseAND(F.lit(size - 1)) for half in (F.col(column), F.shiftrightunsigned(column, 32)))
    places = F.array(*[(first + step * k).bitwiseAND(F.lit(size - 1)) for k in range(BITS)])
    words = hashes.select(F.explode(places).alias("bit")) \
        .groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def passing(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the hashes (unsigned) whose bits are all set in the filter."""
    last = np.uint64(64 * len(known) - 1)

    def is_set(bit: np.ndarray) -> np.ndarray:
        bit = bit & last
        return known[(bit >> np.uint64(6)).view(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) != 0

    place = np.flatnonzero(is_set(hashes))
    for k in range(1, BITS):
        left = hashes[place]
        place = place[is_set(left + np.uint64(k) * (left >> np.uint64(32)))]
    return place
