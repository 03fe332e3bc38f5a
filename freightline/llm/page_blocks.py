"""Text blocks of a web page, with the features that tell what they are.

A block is the text between two block-level tags. Its tag path is the set of
names, classes and ids of all elements around it. Each element inherits its
parent's set, so deeply nested pages cost no more than flat ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa

from freightline.llm.words import LETTERS, hash_words, text_buffer

PATH_BITS, WORD_BUCKETS, NUMBERS = 512, 128, 6
#: Features of a block: its tag path, its innermost element's tag, its words, and some numbers.
FEATURES = PATH_BITS + 64 + WORD_BUCKETS + NUMBERS

#: Elements whose start or end also ends a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre
section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or item of their own kind.
_CLOSES = {tag: ("p",) for tag in BLOCK_TAGS} | {"li": ("li", "p"), "dt": ("dd", "dt", "p"), "dd": ("dd", "dt", "p"),
                                                 "option": ("option",), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
#: A comment, an element that shows no text of its own, or a tag.
MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)
    |<(?P<hidden>script|style|title|textarea|template|noscript|svg|iframe|math)\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: int       # bits of the tag path
    tag: str        # innermost block-level element
    linked: float   # share of the text inside links


def _bits(tag: str, attributes: str) -> int:
    """Bits of an element's tag name and of the words of its class, id and role."""
    names = {tag}
    if attributes:
        for found in _NAMED.findall(attributes):
            names.update("." + word for word in _NAME_WORD.findall("".join(found).lower()))
    return sum({1 << crc32(name.encode("utf-8", "replace")) % PATH_BITS for name in names})


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space joined. Tags may be unclosed."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, str]] = [("", 0, "")]  # element, its path, and the innermost block-level element
    depth: dict[str, int] = {}                # how many of each element are open
    parts: list[str] = []
    total = linked = at = 0

    def close_block() -> None:
        nonlocal total, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, *open_[-1][1:], linked / max(total, 1)))
        parts.clear()
        total = linked = 0

    def leave(tag: str) -> None:
        while True:
            gone = open_.pop()[0]
            depth[gone] -= 1
            if gone == tag:
                return

    for found in MARKUP.finditer(html, 0, html.rfind(">") + 1):  # without the last one, no tag is looked for in vain
        if found.start() > at:
            parts.append(html[at:found.start()])
            total += found.start() - at
            linked += (found.start() - at) * (depth.get("a", 0) > 0)
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if found["end"]:
            if depth.get(tag):
                leave(tag)
            continue
        for other in _CLOSES.get(tag, ()):
            # Only a neighbour is closed, not one further out around a table or list.
            if open_[-1][0] == other:
                leave(other)
        if tag not in VOID_TAGS:
            _, path, inner = open_[-1]
            open_.append((tag, path | _bits(tag, found["attributes"]), tag if tag in BLOCK_TAGS else inner))
            depth[tag] = depth.get(tag, 0) + 1
    if at < len(html):
        parts.append(html[at:])
        total += len(html) - at
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of features for each block."""
    count = len(blocks)
    out = np.zeros((count, FEATURES), np.float32)
    if not count:
        return out
    path = b"".join(block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks)
    out[:, :PATH_BITS] = np.unpackbits(np.frombuffer(path, np.uint8).reshape(count, -1), axis=1, bitorder="little")
    lines = np.arange(count)
    out[lines, PATH_BITS + np.array([crc32(block.tag.encode()) % 64 for block in blocks])] = 1
    texts = [block.text for block in blocks]
    words = hash_words(*text_buffer(pa.array(texts, pa.large_string())), LETTERS)
    number = np.diff(words.bounds)
    bucket = np.repeat(lines, number) * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bags = np.bincount(bucket, minlength=count * WORD_BUCKETS).reshape(count, WORD_BUCKETS)
    at = PATH_BITS + 64
    out[:, at:at + WORD_BUCKETS] = bags / np.sqrt(np.maximum(number, 1))[:, None]
    size = np.array([len(text) for text in texts])
    marks = np.array([sum(map(text.count, ".,;:!?")) for text in texts])
    out[:, at + WORD_BUCKETS:] = np.stack([
        np.log1p(number) / 4, np.log1p(size) / 6, [block.linked for block in blocks], np.minimum(marks / np.maximum(number, 1), 1),
        [text[-1] in ".!?\"'»”" for text in texts], number < 4], axis=1)
    return out
