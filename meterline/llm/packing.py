"""Pack tokenized documents into sequences of a fixed length with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.encoding import encoder_for, slices
from meterline.llm.storage import tidy

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.tree = bytearray(2 * self.leaves)  # 1 where some capacity below the node has a window
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _mark(self, room: int, there: int) -> None:
        node = room + self.leaves
        self.tree[node] = there
        while node > 1:
            node >>= 1
            now = self.tree[2 * node] | self.tree[2 * node + 1]
            if self.tree[node] == now:
                return
            self.tree[node] = now

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that a window has."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The window that takes a piece and the piece's offset there."""
        room = self.tightest(length)
        if room is None:
            room, window = self.capacity, self.opened
            self.opened += 1
        else:
            window = self.windows[room].pop()
            if not self.windows[room]:
                self._mark(room, 0)
        left = room - length
        if left:
            self.windows[left].append(window)
            if len(self.windows[left]) == 1:
                self._mark(left, 1)
        return window, self.capacity - room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows; the longest pieces go first."""
    open_windows = OpenWindows(capacity)
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        window[k], offset[k] = open_windows.place(int(lengths[k]))
    return window, offset, open_windows.opened


def _placed(rows: list[tuple], window: np.ndarray, offset: np.ndarray, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    """Pieces with their places. Ids take more room at 4 bytes each, so few pieces at a time are put out."""
    for k in range(0, len(rows), 4000):
        doc, start, total, ids = zip(*rows[k:k + 4000])
        wide = [np.frombuffer(i, dtype).astype("<u4").tobytes() for i in ids]
        columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in wide], pa.int64()),
                   pa.array(total, pa.int64()), pa.array(window[k:k + 4000]), pa.array(offset[k:k + 4000]), pa.array(wide, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str | Path, end_id: int = 1, capacity: int = 2048,
                   group_tokens: int = 12_000_000) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ids.

    A document is its tokens and ``end_id``; a null text is empty, so it has one token. A document
    longer than ``capacity`` is cut into full windows and a rest. Each task packs its documents in
    groups of about ``group_tokens`` tokens, by best fit with the longest first: there is no
    shuffle, memory is bounded, and a group leaves at most a few windows partly filled. A task's
    sequence numbers start at its partition's own range, so they are unique and, after a lost
    executor, consistent. ``ids`` are little-endian, 4 bytes each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        size, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            window, offset, count = best_fit_decreasing(np.array([len(row[3]) // size for row in rows], np.int64), capacity)
            yield from _placed(rows, window + first, offset, encoder.dtype)
            first, held = first + count, 0
            rows.clear()

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices(texts):
                for doc, data in zip(ids[part], encoder.encode([t or "" for t in texts[part]])):
                    data += end
                    for at in range(0, len(data), capacity * size):
                        rows.append((doc, at // size, len(data) // size, data[at:at + capacity * size]))
                    held += len(data) // size
                if held >= group_tokens:
                    yield from flush()
        if rows:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(run), PIECES)


def fill_sequences(pieces: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences for training: ``sequence_id``, ``n_tokens`` and ``ids`` padded to ``capacity``.

    A sequence holds at most ``capacity`` tokens, so its group is small however skewed the documents are.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    pad = pad_id.to_bytes(4, "little")
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
            .withColumn("ids", F.rpad("ids", 4 * capacity, F.lit(pad))))
