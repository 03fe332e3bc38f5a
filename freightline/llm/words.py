"""Word hashes of whole text columns, computed on Arrow buffers.

Texts reach a task as one buffer of UTF-8 bytes. A word is a maximal run of
bytes of a given class; its hash is a polynomial over per-byte random values,
so whole batches are hashed with a few array operations. The buffer is worked
off in segments cut between words, which keeps memory small for texts of any
length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 16
_STEP = 0x9E3779B97F4A7C15 | 1
_WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words."""

    name: str
    members: bytes


#: Anything but ASCII white space.
NON_SPACE = WordClass("non_space", bytes(b for b in range(256) if b not in _WHITE))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = WordClass("alphanumeric", bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
#: ASCII letters, and every byte of a non-ASCII character.
LETTERS = WordClass("letters", bytes(b for b in range(256) if b >= 128 or chr(b).isalpha()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=None)
def _byte_values(words: WordClass) -> np.ndarray:
    """A random value per byte; 0 outside words; capital letters A-Z count as small ones."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    outside = np.ones(256, bool)
    outside[list(words.members)] = False
    values[outside] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base modulo 2**64, and of its inverse."""
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_STEP), run(pow(_STEP, -1, 1 << 64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's bounds in them; null counts as empty."""
    column = pc.fill_null(column, "")
    if pa.types.is_string(column.type):
        kind = np.int32
    elif pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        return text_buffer(column.cast(pa.large_string()))
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch of texts: hashes, byte positions, and each text's bounds among them."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row]:self.bounds[row + 1]]


def hash_words(data: np.ndarray, bounds: np.ndarray, words: WordClass) -> Words:
    """Hash every word of every text, A-Z taken as a-z. Words never span two texts."""
    values = _byte_values(words)
    hashes, starts, ends = [], [], []
    at, size = 0, len(data)
    while at < size:
        stop = min(at + SEGMENT_BYTES, size)
        if stop < size:
            stop = _cut(data, bounds, values, at, stop)
        piece = values.take(data[at:stop])
        inside = piece != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, stop)] - at
        begins[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        closes[edges] = inside[edges]
        first = np.flatnonzero(begins)
        if len(first):
            power, inverse = _powers(1 << max(17, (stop - at - 1).bit_length()))
            piece *= power[:stop - at]
            hashes.append(mix(np.add.reduceat(piece, first) * inverse[first]))
            starts.append(first + at)
            ends.append(np.flatnonzero(closes) + at + 1)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, bounds))


def _cut(data: np.ndarray, bounds: np.ndarray, values: np.ndarray, at: int, stop: int) -> int:
    """Where to end a segment so that no word is cut: the last gap before ``stop``, else the first one after."""
    gaps = np.flatnonzero(values[data[max(at, stop - 4096):stop]] == 0)
    if len(gaps):
        return max(at, stop - 4096) + int(gaps[-1]) + 1
    edge = bounds[np.searchsorted(bounds, stop, "right") - 1]
    if edge > at:
        return int(edge)
    last = int(bounds[np.searchsorted(bounds, stop)])
    while stop < last:
        gaps = np.flatnonzero(values[data[stop:stop + SEGMENT_BYTES]] == 0)
        if len(gaps):
            return min(last, stop + int(gaps[0]) + 1)
        stop += SEGMENT_BYTES
    return last


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; fewer words count as one run, none as no run."""
    n = len(hashes)
    if n == 0:
        return hashes
    if n < width:
        return mix(_weighted(hashes, n, 1) + np.uint64(n))
    return mix(_weighted(hashes, width, n - width + 1))


def _weighted(hashes: np.ndarray, width: int, count: int) -> np.ndarray:
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + hashes[k:k + count]
    return total
