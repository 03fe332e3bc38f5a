"""Main text of web pages, found by a recurrent labeller of blocks.

A bidirectional LSTM reads a page's blocks in order: their tag paths, words and
a few numbers. So each block is judged by what it is and by all that comes
before and after it on the page. The labeller is trained on invented pages,
which takes some seconds and always gives the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from freightline.llm.page_blocks import FEATURES, block_features, page_blocks
from freightline.llm.practice_pages import MAIN, OTHER, Writer

INPUTS, CELLS = 32, 24
#: Invented pages that the labeller learns from, and how often it sees each.
PAGES, PASSES = 2400, 3
#: Blocks whose features are held at once.
BLOCKS_AT_ONCE = 20_000

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _new_weights(draw: np.random.Generator) -> Weights:
    def table(rows: int, columns: int) -> np.ndarray:
        return (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

    weights = {"in": table(FEATURES, INPUTS) * 4, "in_bias": np.zeros(INPUTS, np.float32),
               "out": table(2 * CELLS + INPUTS, 1), "out_bias": np.zeros(1, np.float32)}
    for way in ("on", "back"):
        bias = np.zeros(4 * CELLS, np.float32)
        bias[CELLS:2 * CELLS] = 1  # at first, cells remember
        weights |= {f"{way}_x": table(INPUTS, 4 * CELLS), f"{way}_h": table(CELLS, 4 * CELLS), f"{way}_bias": bias}
    return weights


def _read(weights: Weights, way: str, x: np.ndarray, there: np.ndarray, keep: bool = False):
    """States of one LSTM along the first axis of ``x`` (steps, pages, inputs); places not ``there`` reset it."""
    steps, pages, _ = x.shape
    fixed = x @ weights[f"{way}_x"] + weights[f"{way}_bias"]
    h = c = np.zeros((pages, CELLS), np.float32)
    states, kept = np.empty((steps, pages, CELLS), np.float32), []
    for t in range(steps):
        gates = fixed[t] + h @ weights[f"{way}_h"]
        i, f, o = (_sigmoid(gates[:, k * CELLS:(k + 1) * CELLS]) for k in range(3))
        g = np.tanh(gates[:, 3 * CELLS:])
        before = c, h
        c = (f * c + i * g) * there[t]
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep:
            kept.append((i, f, o, g, squashed, *before))
    return states, kept


def _learn_back(weights: Weights, way: str, x: np.ndarray, there: np.ndarray, kept: list, d_states: np.ndarray, slopes: Weights) -> np.ndarray:
    """Add the slopes of one LSTM's weights, and return those of its inputs."""
    d_gates = np.empty((*x.shape[:2], 4 * CELLS), np.float32)
    d_h = d_c = np.zeros(d_states.shape[1:], np.float32)
    slope = np.zeros_like(weights[f"{way}_h"])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, squashed, c_before, h_before = kept[t]
        d_h = d_h + d_states[t]
        d_c = (d_c + d_h * o * (1 - squashed**2)) * there[t]
        d_gates[t] = np.concatenate([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
        slope += h_before.T @ d_gates[t]
        d_h, d_c = d_gates[t] @ weights[f"{way}_h"].T, d_c * f
    slopes[f"{way}_h"] = slope
    slopes[f"{way}_x"] = x.reshape(-1, INPUTS).T @ d_gates.reshape(-1, 4 * CELLS)
    slopes[f"{way}_bias"] = d_gates.sum(axis=(0, 1))
    return d_gates @ weights[f"{way}_x"].T


def _slopes(weights: Weights, features: np.ndarray, there: np.ndarray, main: np.ndarray) -> Weights:
    """How each weight changes the log loss of a batch (steps, pages, features)."""
    x = np.tanh(features @ weights["in"] + weights["in_bias"])
    on, kept_on = _read(weights, "on", x, there, keep=True)
    back, kept_back = _read(weights, "back", x[::-1], there[::-1], keep=True)
    seen = np.concatenate([on, back[::-1], x], axis=2)
    chance = _sigmoid(seen @ weights["out"] + weights["out_bias"])
    off = (chance - main) * there / there.sum()
    slopes = {"out": seen.reshape(-1, seen.shape[2]).T @ off.reshape(-1, 1), "out_bias": off.sum(axis=(0, 1))}
    d_seen = off @ weights["out"].T
    d_x = d_seen[:, :, 2 * CELLS:] + _learn_back(weights, "on", x, there, kept_on, d_seen[:, :, :CELLS], slopes) \
        + _learn_back(weights, "back", x[::-1], there[::-1], kept_back, d_seen[::-1, :, CELLS:2 * CELLS], slopes)[::-1]
    d_x *= 1 - x**2
    slopes["in"] = features.reshape(-1, FEATURES).T @ d_x.reshape(-1, INPUTS)
    slopes["in_bias"] = d_x.sum(axis=(0, 1))
    return slopes


def _practice(seed: int, pages: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of the blocks of invented pages."""
    writer, out = Writer(seed), []
    while len(out) < pages:
        blocks = [block for block in page_blocks(writer.page()) if len(block.text) > 1]
        main = np.array([MAIN in block.text for block in blocks], np.float32)
        for block in blocks:
            block.text = block.text.lstrip(MAIN + OTHER)
        if blocks:
            out.append((block_features(blocks), main))
    return out


@lru_cache(maxsize=2)
def fit(pages: int = PAGES, passes: int = PASSES, seed: int = 5) -> Weights:
    """Train the labeller; equal arguments give equal weights."""
    practice, draw = sorted(_practice(seed, pages), key=lambda page: len(page[1])), np.random.default_rng(seed)
    weights = _new_weights(draw)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    batches = [practice[at:at + 24] for at in range(0, len(practice), 24)]
    step, steps = 0, passes * len(batches)
    for _ in range(passes):
        for k in draw.permutation(len(batches)):
            batch, step = batches[k], step + 1
            longest = max(len(main) for _, main in batch)
            features, there, main = (np.zeros((longest, len(batch), n), np.float32) for n in (FEATURES, 1, 1))
            for page, (own, labels) in enumerate(batch):
                features[:len(own), page], there[:len(own), page], main[:len(own), page, 0] = own, 1, labels
            for name, slope in _slopes(weights, features, there, main).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def label_blocks(weights: Weights, pages: list[list]) -> list[np.ndarray]:
    """For every page, the chance of each of its blocks to be main text. Pages of like length are read side by side."""
    blocks = [block for page in pages for block in page]
    x = np.concatenate([np.zeros((0, INPUTS), np.float32)] + [
        np.tanh(block_features(blocks[at:at + BLOCKS_AT_ONCE]) @ weights["in"] + weights["in_bias"]) for at in range(0, len(blocks), BLOCKS_AT_ONCE)])
    sizes = np.array([len(page) for page in pages], np.int64)
    starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")[::-1]
    out, at = [np.zeros(0, np.float32)] * len(pages), 0
    while at < len(order) and sizes[order[at]]:
        longest = int(sizes[order[at]])
        own = order[at:at + max(1, BLOCKS_AT_ONCE // longest)]
        own = own[sizes[own] > 0]
        step = np.arange(longest)[:, None]
        there = step < sizes[own]
        batch = x[np.where(there, starts[own] + step, 0)]
        mask = there[:, :, None].astype(np.float32)
        on, _ = _read(weights, "on", batch, mask)
        back, _ = _read(weights, "back", batch[::-1], mask[::-1])
        chance = _sigmoid(np.concatenate([on, back[::-1], batch], axis=2) @ weights["out"] + weights["out_bias"])[:, :, 0]
        for k, page in enumerate(own.tolist()):
            out[page] = chance[:sizes[page], k]
        at += len(own)
    return out


def main_texts(pages: DataFrame, html: str = "html", weights: Weights | None = None) -> DataFrame:
    """Replace each page's ``html`` by ``text``: its main text, blocks joined by spaces.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms and
    comments. Null and empty pages, and those without main text, give an empty text.
    Other columns stay, repeated rows too; one named ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or fit())
    others = [name for name in pages.columns if name not in (html, "text")]
    rows = pages.select(html, *others)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [page_blocks(page or "") for page in part.column(0).to_pylist()]
                texts = [" ".join(block.text for block, chance in zip(blocks, chances) if chance >= 0.5)
                         for blocks, chances in zip(found, label_blocks(shared.value, found))]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], [*others, "text"])

    return rows.mapInArrow(extract, StructType([*rows.schema.fields[1:], StructField("text", StringType())]))


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every page, with its address and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_texts(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
