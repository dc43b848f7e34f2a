"""64-bit hashes of a text's words and word windows, computed over whole texts at once.

A word is a run of bytes other than space and the control characters tab to carriage return.
Texts are UTF-8 bytes, a missing text counts as empty. Hashes are 64 bits wide, so two different
words or windows are taken for equal with a chance of about 2**-60 per comparison.
"""

from __future__ import annotations

import re

import numpy as np

U = np.uint64
_GOLDEN = U(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

# A word's hash is the sum of a random value per byte times a power that counts the byte's place in
# the word. Running sums over a block give all words; the inverse power moves each to its start.
_VALUES = np.random.default_rng(20).integers(0, 2 ** 64, 256, U)
_VALUES[0x20] = 0
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2 ** 64, U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER, _INVERSE = _powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 2 ** 64), 2 * _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of scrambled values act as set hashes."""
    x = values + _GOLDEN
    x ^= x >> U(30)
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def _block_words(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" %b " % block, np.uint8)
    word = data - np.uint8(9) > 4
    word &= data != 0x20
    edges = np.flatnonzero(word[1:] != word[:-1])  # before each word's first byte, and at its last
    starts, ends = edges[::2], edges[1::2]
    power, inverse = (_POWER, _INVERSE) if len(data) <= len(_POWER) else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2 ** 64), len(data)))
    sums = _VALUES[data]
    sums *= power[:len(data)]
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), ends - starts


def word_hashes(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length in bytes of every word, in order. Long texts are taken in blocks of whole words."""
    text = text or b""
    if len(text) <= _BLOCK:
        return _block_words(text)
    parts, at = [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + _BLOCK)
        end = cut.start() if cut else len(text)
        parts.append(_block_words(text[at:end]))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, U)
    out = hashes[:n].copy()
    for k in range(1, size):
        out += hashes[k:k + n] * _POWER[k]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles, A-Z in lower case.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    hashes, _ = word_hashes((text or b"").lower())
    return distinct(window_hashes(hashes, max(1, min(size, len(hashes)))))
