"""Language of a text by hyperdimensional profiles of its letters.

Every letter has a random vector of +1 and -1. Three letters in a row are bound by shifting the
first by two places and the second by one and multiplying all three; a text is the sum of its
bound trigrams. A language's prototype is the sum over its labelled texts, each weighted to the
same length, and a text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_BITS = np.uint64(21)  # of a code point
_SPACE = 32


class LetterVectors:
    """Random vectors of letters, made when a letter is first seen; the same in every process."""

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.table = np.empty((0, DIMENSIONS), np.int8)

    def of(self, letters: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(letters, return_inverse=True)
        new = [c for c in distinct.tolist() if c not in self.rows]
        if new:
            made = [np.random.default_rng(c).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in new]
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.vstack([self.table, *made])
        return self.table[np.array([self.rows[c] for c in distinct.tolist()], np.int64)[back]]

    def trigrams(self, codes: np.ndarray) -> np.ndarray:
        """Bound vectors of trigram codes."""
        mask = np.uint64(0x1FFFFF)
        first, second, third = codes >> (_BITS * np.uint64(2)), (codes >> _BITS) & mask, codes & mask
        return np.roll(self.of(first), 2, axis=1) * np.roll(self.of(second), 1, axis=1) * self.of(third)


_vectors = LetterVectors()
_letters = np.empty(0, bool)


def trigram_codes(text: str | None) -> np.ndarray:
    """Trigrams of a text's lower-case letters as numbers; runs of anything else count as one space."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    kept = letter | np.concatenate([[False], letter[:-1]])  # letters, and the first of what follows them
    line = np.concatenate([[_SPACE], np.where(letter, points, _SPACE)[kept], [_SPACE]]).astype(np.uint64)
    return (line[:-2] << (_BITS * np.uint64(2))) | (line[1:-1] << _BITS) | line[2:]


def trigram_counts(texts: list[str | None], most: int = 1 << 24) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For ranges of the texts: their distinct trigrams and, per text, how often each occurs.

    A range is halved while its table has over ``most`` cells, so long texts in large alphabets stay
    within bounded memory.
    """
    codes = [trigram_codes(t) for t in texts]
    ranges = [slice(0, len(texts))]
    while ranges:
        part = ranges.pop()
        size = part.stop - part.start
        distinct, back = np.unique(np.concatenate(codes[part]), return_inverse=True)
        if size > 1 and size * len(distinct) > most:
            middle = part.start + size // 2
            ranges += [slice(middle, part.stop), slice(part.start, middle)]
            continue
        owner = np.repeat(np.arange(size), [len(c) for c in codes[part]])
        counts = np.bincount(owner * max(len(distinct), 1) + back, minlength=size * len(distinct))
        yield part, distinct, counts.reshape(size, len(distinct)).astype(np.float32)


def profiles(counts: np.ndarray, distinct: np.ndarray, step: int = 8192) -> np.ndarray:
    """Sums of bound trigrams, one row per row of counts, in steps of bounded memory."""
    out = np.zeros((len(counts), DIMENSIONS), np.float32)
    for k in range(0, len(distinct), step):
        out += counts[:, k:k + step] @ _vectors.trigrams(distinct[k:k + step]).astype(np.float32)
    return out


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes, from every row of ``docs`` with text and ``lang``.

    Tasks return one vector per language, and Spark adds these up, so what reaches the driver
    depends on the number of languages only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for k in range(0, len(batch), 200):
                block = batch.slice(k, 200)
                all_langs = np.array(block.column(0).to_pylist(), object)
                for part, distinct, counts in trigram_counts(block.column(1).to_pylist()):
                    langs = all_langs[part]
                    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
                    present = sorted(set(langs.tolist()))
                    by_lang = np.stack([counts[langs == name].sum(axis=0) for name in present])
                    for name, vector in zip(present, profiles(by_lang, distinct)):
                        sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.tolist() for v in sums.values()])], ["lang", "vector"])

    parts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
             .mapInArrow(run, "lang string, vector array<double>"))
    rows = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())
    vectors = np.array([r.value for r in rows], np.float64).reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return [r.lang for r in rows], (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and the winning cosine as ``score`` (0 to 1) for each row.

    A text that is null or has no letter gets ``und`` and 0, as does every text if no language was
    learned. Of languages with equal cosines the first by name wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                block = batch.slice(k, 200)
                for part, distinct, counts in trigram_counts(block.column(1).to_pylist()):
                    vectors = profiles(counts, distinct)
                    norms = np.linalg.norm(vectors, axis=1)
                    known = (counts.sum(axis=1) > 0) & (len(languages) > 0)
                    cosines = vectors @ prototypes.T / np.where(norms > 0, norms, 1)[:, None] if languages else np.zeros((len(counts), 1))
                    names = [languages[b] if ok else UNKNOWN for b, ok in zip(cosines.argmax(axis=1).tolist(), known.tolist())]
                    score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                    yield pa.RecordBatch.from_arrays([block.column(0).slice(part.start, len(counts)), pa.array(names, pa.string()), pa.array(score)],
                                                     ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
