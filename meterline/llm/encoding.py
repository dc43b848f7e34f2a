"""Encode whole texts with a ``tokenizers`` file, each distinct piece of text only once.

Byte-pair encoders do most of their work per word, and words repeat. A text is therefore cut
where a space, tab or line break follows something else; tokens never reach over such a place,
so the pieces' ids joined are the text's ids. Pieces seen before come from a table.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_WORD = re.compile(r"[^ \t\n\r]+")


class PieceEncoder:
    """Ids of texts as little-endian bytes, 2 a token if the vocabulary allows it, else 4."""

    def __init__(self, definition: str, max_pieces: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 0xFFFF else "<u4")
        special = next((t for t in json.loads(definition)["added_tokens"] if t["special"]), None)
        self.mark, self.mark_id = (special["content"], special["id"]) if special else (None, -1)
        drops_space = not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        self.pattern = _WORD if drops_space else _PIECE
        self.known: dict[str, bytes | None] = {}
        self.max_pieces = max_pieces

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as the tokenizer gives them; the fast call leaves out places in the text."""
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many in one call with a special token between them."""
        # A piece that ends in a rarer kind of space can share a token with the space after it.
        for p in [p for p in pieces if p[-1].isspace() and p[-1] not in " \t\n\r"]:
            self.known[p] = None
        alone = [p for p in pieces if not self.mark or self.mark in p]
        self.known.update((p, i) for p, i in zip(alone, self._plain(alone)) if p not in self.known)
        rest = [p for p in pieces if p not in self.known]
        for k in range(0, len(rest), 40):
            group = rest[k:k + 40]
            data, = self._plain([self.mark.join(group)])
            ids, size = np.frombuffer(data, self.dtype), self.dtype.itemsize
            ends = [*(np.flatnonzero(ids == self.mark_id) * size).tolist(), len(data)]
            start = 0
            for p, end in zip(group, ends, strict=True):
                self.known[p] = data[start:end]
                start = end + size

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        cut = [self.pattern.findall(t) for t in texts]
        new = list(set().union(*cut).difference(self.known))  # looks up the new pieces, not all known ones
        self._learn(new)
        out = []
        for text, pieces in zip(texts, cut):
            try:
                out.append(b"".join(map(self.known.__getitem__, pieces)))
            except TypeError:
                out += self._plain([text])
        if len(self.known) > self.max_pieces:  # common pieces came early and stay
            for p in new:
                del self.known[p]
        return out


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer."""
    return PieceEncoder(definition)


def slices(texts: list[str | None], most: int = 2_000_000) -> list[slice]:
    """Ranges of a batch with about ``most`` characters each, to bound the memory for their ids."""
    out, start, size = [], 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            out.append(slice(start, k + 1))
            start, size = k + 1, 0
    return [*out, slice(start, len(texts))] if start < len(texts) else out
