"""Token ids of texts, with a bounded cache of words.

Byte-level BPE splits a text before each space that precedes a non-space
character, whatever follows. So the ids of a text are the ids of its
space-separated pieces, one after another, and a piece seen before needs no
second encoding. Texts with white space directly after a space are encoded
whole, and so are those that spell out one of the tokenizer's added tokens.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces that each worker process keeps, about 50 MB. More save few encodings, as frequent words come early,
#: but every worker of an executor holds them, also while it runs other steps.
CACHE_WORDS = 250_000


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, the same that the tokenizer itself gives.

    The mapping itself is the cache: from a piece of text to the ids of a space and that piece, or to
    None where white space follows the space.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = {mark: self.whole([mark])[0] for mark in ".,;:!?\n"}
        # The characters by which the vocabulary writes bytes: their own where printable, else from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _letters(self, text: str) -> bytes:
        """Ids of letters with at most a space before them, which the model takes as one unit."""
        unit = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(unit)]).tobytes()

    def _line_end(self, piece: str) -> bytes | None:
        """Ids of letters with at most one mark after them and a space before them, if ``piece`` is such."""
        if piece.isalpha():
            return self[piece]
        if piece and piece[-1] in self.marks and piece[:-1].isalpha():
            return self[piece[:-1]] + self.marks[piece[-1]]
        return None

    def __missing__(self, piece: str) -> bytes | None:
        if piece.isalpha():
            ids = self._letters(" " + piece)
        elif not piece or piece[0].isspace():
            ids = None
        else:
            ids = self._line_end(piece)
            if ids is None:
                line, gap, word = piece.partition("\n")
                mark = word[-1:] if word[-1:] in self.marks else ""
                stem = word[:-1] if mark else word
                if gap and stem.isalpha() and (before := self._line_end(line)) is not None:
                    ids = before + self.marks[gap] + self._letters(stem) + self.marks.get(mark, b"")
                else:
                    ids = self.whole([" " + piece])[0]
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        split = [text.split(" ") for text in texts]
        heads = self.whole([pieces.pop(0) for pieces in split])
        for text, pieces, head in zip(texts, split, heads):
            if any(token in text for token in self.added):
                yield self.whole([text])[0]
                continue
            try:
                yield head + b"".join(map(self.__getitem__, pieces))
            except TypeError:  # white space follows a space somewhere
                yield self.whole([text])[0]
        while len(self) > CACHE_WORDS:  # the latest go; frequent words came early
            self.popitem()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept between tasks."""
    return Encoder(path)


def encode_column(column, path: str, characters: int = 2_000_000) -> Iterator[bytes]:
    """Ids of each text of an Arrow column; null counts as empty. Works in slices of bounded size."""
    own, texts, size = encoder(path), [], 0
    for value in column:
        text = value.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= characters:
            yield from own.encode(texts)
            texts, size = [], 0
    yield from own.encode(texts)
