"""Token ids in binary files: one id array per file and Elias-Fano coded document boundaries.

File layout, all numbers little-endian: the magic, then 64-bit counts (documents, tokens, bytes a
token, documents without id), then three sections, each after its 64-bit length: the ids of all
documents one after another, the documents' ends among them, and the ascending document ids.
Ends and document ids are Elias-Fano coded: about 2 bits plus log2(range / count) for each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.encoding import encoder_for, slices
from meterline.llm.storage import tidy

MAGIC = b"TOKSEF01"
_BLOCK = 512  # bits of the upper part for each entry of the select directory


class EliasFano:
    """A non-decreasing sequence of unsigned numbers with access to any one of them."""

    def __init__(self, count: int, first: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.first, self.low_bits, self.low, self.high = count, first, low_bits, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % (_BLOCK // 8)))).reshape(-1, _BLOCK // 8).sum(axis=1)
        self.ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are whole numbers in non-decreasing order, negative ones included."""
        n = len(values)
        first = int(values[0]) if n else 0
        rest = values.astype(np.uint64) - np.uint64(first % 2 ** 64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        return cls(n, first, low_bits, low, np.packbits(bits))

    def _value(self, i: np.ndarray, at: np.ndarray, lows: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (lows.reshape(len(i), self.low_bits).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        rest = ((at - i).astype(np.uint64) << np.uint64(self.low_bits)) + low
        return (rest + np.uint64(self.first % 2 ** 64)).astype(np.int64)

    def select(self, i: int) -> int:
        """The value at position ``i``, from one block of the upper part and its own lower bits."""
        block = int(np.searchsorted(self.ranks, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * _BLOCK // 8:(block + 1) * _BLOCK // 8])
        at = block * _BLOCK + int(np.flatnonzero(bits)[i - int(self.ranks[block])])
        start = i * self.low_bits
        cut = np.unpackbits(self.low[start // 8:(start + self.low_bits + 7) // 8])
        lows = cut[start % 8:start % 8 + self.low_bits]
        return int(self._value(np.array([i]), np.array([at]), lows)[0])

    def decode(self) -> np.ndarray:
        """All values."""
        lows = np.unpackbits(self.low)[:self.count * self.low_bits]
        at = np.flatnonzero(np.unpackbits(self.high))
        return self._value(np.arange(self.count), at, lows) if self.count else np.empty(0, np.int64)

    def to_bytes(self) -> bytes:
        return struct.pack("<QqQQ", self.count, self.first, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, first, low_bits, n = struct.unpack_from("<QqQQ", data)
        body = np.frombuffer(data, np.uint8, offset=32)
        return cls(count, first, low_bits, body[:n], body[n:])


def pack_file(doc_ids: list[int | None], documents: list[bytes], id_bytes: int) -> bytes:
    """One file's bytes. Documents come in ascending order of their ids, those without id first."""
    ids = np.array([d for d in doc_ids if d is not None], np.int64)
    ends = np.cumsum([len(d) // id_bytes for d in documents], dtype=np.int64)
    sections = [b"".join(documents), EliasFano.encode(ends).to_bytes(), EliasFano.encode(ids).to_bytes()]
    head = MAGIC + struct.pack("<QQQQ", len(documents), int(ends[-1]) if len(ends) else 0, id_bytes, len(documents) - len(ids))
    return head + b"".join(struct.pack("<Q", len(s)) + s for s in sections)


class TokenFile:
    """A file's documents: any one by its position, or all in order."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.count, self.tokens, size, self.without_id = struct.unpack_from("<QQQQ", data, 8)
        at, sections = 40, []
        for _ in range(3):
            n, = struct.unpack_from("<Q", data, at)
            sections.append(memoryview(data)[at + 8:at + 8 + n])
            at += 8 + n
        self.ids = np.frombuffer(sections[0], f"<u{size}")
        self.ends, self.doc_ids = EliasFano.from_bytes(bytes(sections[1])), EliasFano.from_bytes(bytes(sections[2]))

    def document(self, i: int) -> np.ndarray:
        """The ids of the document at position ``i``."""
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, start in this file and ids of every document."""
        ends = self.ends.decode().tolist()
        for doc, start, end in zip([None] * self.without_id + self.doc_ids.decode().tolist(), [0, *ends], ends):
            yield doc, start, self.ids[start:end]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | Path, end_id: int = 0,
                      file_tokens: int = 16_000_000) -> DataFrame:
    """Encode all documents and write them in ascending order of ``doc_id``; returns the file list.

    Null texts are empty; every document ends in ``end_id``. Documents without id come first, equal
    ids in the order of their texts. ``folder`` is a URI that all executors share. Each attempt of a
    task writes files of its own, and the stored list names only those of attempts that succeeded.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = encoder_for(definition.value), TaskContext.get()
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        doc_ids, documents, held, files = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal held, files
            name = f"tokens-{context.partitionId():06d}-{files:04d}-{context.taskAttemptId()}.bin"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack_file(doc_ids, documents, encoder.dtype.itemsize))
            row = pa.RecordBatch.from_pylist([{"part": context.partitionId(), "file": files, "name": name, "n_tokens": held}])
            doc_ids.clear()
            documents.clear()
            held, files = 0, files + 1
            return row

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices(texts):
                new = [data + end for data in encoder.encode([t or "" for t in texts[part]])]
                doc_ids += ids[part]
                documents += new
                held += sum(map(len, new)) // encoder.dtype.itemsize
                if held >= file_tokens:
                    yield flush()
        if documents:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(tidy(run), "part long, file long, name string, n_tokens long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: id, ``start`` among all ids, ``n_tokens`` and the CRC-32 of its ids.

    Only the file list, one row per file, is put in order in one place.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder}/files").select("name", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{root}/{row['name']}") as source:
                    found = TokenFile(source.read())
                docs = [(d, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4")))
                        for d, start, ids in found.documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*docs)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    return spread.mapInArrow(tidy(run), "doc_id long, start long, n_tokens long, ids_crc32 long")
