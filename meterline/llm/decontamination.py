"""Find benchmark passages in documents, also changed ones, by latent semantic search.

Passages are TF-IDF vectors over the benchmark's own words. A randomised singular value
decomposition of all passages gives a small space in which overlapping windows of every
document are compared with every benchmark item by cosine. What is close is then checked word by
word: by the longest common subsequence and by whether the item's answer occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterline.llm.licenses import plain
from meterline.llm.storage import stored, tidy
from meterline.session import fresh_location

#: Window lengths in words, each twice the one before; an item is looked for with the longest that it fills, or else the first.
WINDOWS = (16, 32, 64, 128)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case; punctuation separates them."""
    return plain(text).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one step of whole-number arithmetic per word of ``b`` that ``a`` has."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for place in filter(None, map(places.get, b)):
        hit = row & place
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class Items:
    """Some benchmark items with their words, and the words that belong to their answers."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, rows: list[Row]) -> Items:
        words = [plain_words(r.text) for r in rows]
        kept = [k for k, w in enumerate(words) if len(w) >= 5]
        answers = []
        for k in kept:
            # Items without an answer of their own: their last quarter stands for it.
            given = plain_words(rows[k].answer)
            answers.append(given or words[k][-max(3, len(words[k]) // 4):])
        vocabulary: dict[bytes, int] = {}
        for k in kept:
            for w in words[k]:
                vocabulary.setdefault(w, len(vocabulary))
        return cls([rows[k].item_id for k in kept], [words[k] for k in kept], answers, vocabulary)

    def window(self, k: int) -> int:
        return max((w for w in WINDOWS if w <= len(self.words[k])), default=WINDOWS[0])

    def codes(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary numbers of words; words that no item has get the number after the last."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(len(self.vocabulary))), np.int64, len(words))


def encode(texts: DataFrame, items: Items) -> DataFrame:
    """The vocabulary numbers of every text's words, as packed whole numbers."""
    kind = np.min_scalar_type(len(items.vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [items.codes(plain_words(text)).astype(kind).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary())], ["codes"])

    return texts.mapInArrow(tidy(run), "codes binary")


def document_frequencies(encoded: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many of all documents each vocabulary word occurs, and the number of documents."""
    size = len(items.vocabulary)
    kind = np.min_scalar_type(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for codes in batch.column(0).to_pylist():
                counts[np.unique(np.frombuffer(codes, kind))] += 1
            counts[size + 1] += len(batch)
        word = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(counts[word])], ["word", "n"])

    rows = encoded.mapInArrow(tidy(run), "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(size + 2, np.int64)
    for word, n in rows:
        counts[word] = n
    return counts[:size], int(counts[size + 1])


def fit_space(encoded: DataFrame, items: Items, weights: np.ndarray, rank: int, seed: int = 7) -> np.ndarray:
    """Word vectors of the latent space (vocabulary x rank), from the items and the passages of all texts.

    Tasks multiply their passages with a thin random matrix and return its products per word, which
    Spark adds up. One such pass gives the space (Nystroem's method).
    """
    size = len(items.vocabulary)
    kind = np.min_scalar_type(size)
    width = min(size, rank + 16)
    thin = np.random.default_rng(seed).standard_normal((size, width)).astype(np.float32)

    def vectors_of(codes: np.ndarray, passage: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary words that occur, and one weighted vector of length 1 over them for each passage."""
        inside = codes < size
        pairs, times = np.unique(passage[inside] * size + codes[inside], return_counts=True)
        row, word = np.divmod(pairs, size)
        there = np.zeros(size, bool)
        there[word] = True
        out = np.zeros((count, int(there.sum())), np.float32)
        value = times * weights[word]
        lengths = np.sqrt(np.bincount(row, value ** 2, count))
        out[row, (np.cumsum(there) - 1)[word]] = value / np.maximum(lengths, 1e-9)[row]
        return np.flatnonzero(there), out

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Passages of all texts, a few hundred at a time; a rest of up to half a passage belongs to the one before it."""
        codes, places, count = [], [], 0
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                text = np.frombuffer(packed, kind)
                passages = len(range(0, max(1, len(text) - 32), 64))
                for k in range(0, passages, 256):
                    new = min(256, passages - k)
                    part = text[64 * k:64 * (k + new) if k + new < passages else None]
                    codes.append(part)
                    places.append(count + np.minimum(np.arange(len(part)) // 64, new - 1))
                    count += new
                    if count >= 256:
                        yield np.concatenate(codes), np.concatenate(places), count
                        codes, places, count = [], [], 0
        if count:
            yield np.concatenate(codes), np.concatenate(places), count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width), np.float64)
        count = 0
        for block in blocks(batches):
            words, a = vectors_of(*block)
            total[words] += a.T @ (a @ thin[words])
            count += len(a)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int64()),
                                              pa.array([*total.tolist(), [float(count)] * width])], ["word", "row"])

    parts = encoded.mapInArrow(tidy(run), "word long, row array<double>")
    sums = parts.groupBy("word").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(width)]).alias("row")).collect()
    total = np.zeros((size + 1, width))
    for word, row in sums:
        total[word] = row
    # The items together weigh as much as all passages, so their rare words shape the space too.
    # They hold every word of the vocabulary.
    _, own = vectors_of(np.concatenate([items.codes(w) for w in items.words]),
                        np.repeat(np.arange(len(items.words)), [len(w) for w in items.words]), len(items.words))
    products = total[:size] + own.T @ (own @ thin) * max(1.0, total[size, 0] / len(own))
    inner = thin.T @ products
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    sound = values > values[-1] * 1e-6
    return np.linalg.svd(products @ (turned[:, sound] / np.sqrt(values[sound])), full_matrices=False)[0][:, :rank].astype(np.float32)


def _search(texts: DataFrame, items: Items, rank: int, min_cosine: float, min_share: float,
            min_share_with_answer: float) -> DataFrame:
    encoded = stored(encode(texts, items), fresh_location(texts.sparkSession, "benchmark-words"))
    frequencies, total = document_frequencies(encoded, items)
    weights = np.log((total + 1) / (np.append(frequencies, 0) + 1)).astype(np.float32) + 0.1
    space = fit_space(encoded, items, weights, rank)
    words = np.vstack([space * weights[:-1, None], np.zeros((1, space.shape[1]), np.float32)])
    profiles = np.stack([words[items.codes(w)].sum(axis=0) for w in items.words])
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    members = {w: np.array([k for k in range(len(items.ids)) if items.window(k) == w], np.int64) for w in WINDOWS}
    by_window = {w: (m, np.ascontiguousarray(profiles[m].T)) for w, m in members.items()}
    lengths = np.array([len(w) for w in items.words])
    least = min(min_share, min_share_with_answer)
    shared = texts.sparkSession.sparkContext.broadcast((items, lengths, words, by_window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, lengths, vectors, by_window = shared.value
        outside = len(items.vocabulary)

        def find(text: bytes | None) -> Iterator[tuple]:
            words = plain_words(text)
            codes = items.codes(words)
            known = np.concatenate([[0], np.cumsum(codes < outside)])
            best: dict[int, tuple[float, int, int]] = {}
            padded = np.append(codes, np.full(-len(codes) % (WINDOWS[-1] // 4) + WINDOWS[-1], outside))
            for at in range(0, len(words), 2048):
                part = padded[at:at + 2048 + WINDOWS[-1]]
                # A window's sum is that of its four quarters. Two of them are one of the next longer window's.
                quarters = sum(vectors[part[k::WINDOWS[0] // 4]] for k in range(WINDOWS[0] // 4))
                for width, (members, profiles) in by_window.items():
                    step = width // 4
                    halves = quarters[:-1] + quarters[1:]
                    quarters = halves[::2]
                    starts = np.arange(at, min(at + 2048, max(1, len(words) - width + step)), step)
                    if not len(members) or not len(starts):
                        continue
                    sums = halves[:len(starts)] + halves[2:len(starts) + 2]
                    least_product = min_cosine * np.maximum(np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1e-9)
                    w, m = np.nonzero(sums @ profiles >= least_product[:, None])
                    near, size = members[m], lengths[members[m]]
                    lows, highs = np.maximum(0, starts[w] - size), np.minimum(len(words), starts[w] + width + size)
                    # A common subsequence has no more words than the stretch has from the benchmark.
                    enough = (known[highs] - known[lows]) / size >= least
                    for item, size, low, high in zip(*(x[enough].tolist() for x in (near, size, lows, highs))):
                        if best.get(item, (0, 0, 0))[0] >= 1:
                            continue
                        share = common_subsequence(items.words[item], words[low:high]) / size
                        if share > best.get(item, (0, 0, 0))[0]:
                            best[item] = share, low, high
            for item, (share, low, high) in sorted(best.items()):
                answer = items.answers[item]
                answered = common_subsequence(answer, words[low:high]) == len(answer)
                if share >= min_share or answered and share >= min_share_with_answer:
                    yield items.ids[item], share, answered

        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for hit in find(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                ["doc_id", "item_id", "common_share", "has_answer"])

    return texts.mapInArrow(tidy(run), "doc_id long, item_id long, common_share double, has_answer boolean")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, rank: int = 128, min_cosine: float = 0.6,
                            min_share: float = 0.75, min_share_with_answer: float = 0.6,
                            block_items: int = 4000) -> DataFrame:
    """One row per document and benchmark item whose text it holds.

    ``common_share`` is the longest common subsequence with the item, as a share of its words. An
    item counts as found from ``min_share`` on, or from ``min_share_with_answer`` if its answer
    (column ``answer``, else its last quarter) occurs whole. Word frequencies and the
    space come from all documents, whose encoded words are kept in the session's shared folder. A larger benchmark is searched
    in blocks of about ``block_items``. Null texts and items under five words are never found.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    answer = F.col("answer").cast("binary") if "answer" in benchmark.columns else F.lit(None).cast("binary")
    items = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"), answer.alias("answer"))
    blocks = -(-items.count() // block_items)
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        block = Items.of(rows)
        if block.ids:
            part = _search(texts, block, rank, min_cosine, min_share, min_share_with_answer)
            found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, common_share double, has_answer boolean")
    return found
