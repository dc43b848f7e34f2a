"""Compress vectors to a few bytes by product quantisation in exact integer arithmetic.

Components are scaled to integers and vectors cut into equal parts. Each part position has a
codebook; a vector's code names the nearest entry for each of its parts. All sums are whole
numbers, so the same rows give the same codebooks on any cluster, however they are partitioned.

Distances need dot products of integers. These go through float64 matrix products, the fastest
there are, without losing a bit: integers are split into limbs so small that no sum of products
reaches 2**53, and the limbs' products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored

_MOST = 1 << 28  # of a scaled component, so that squared distances fit 64 bits
_ROWS = 4096  # encoded at once


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as float64 digits to the base 2**bits, lowest first; the last one has the sign."""
    out = []
    while len(values) and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        out.append((values & ((1 << bits) - 1)).astype(float))
        values = values >> bits
    return [*out, values.astype(float)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of int64 matrices by float64 products, exact as long as the result fits 64 bits."""
    bits = (52 - x.shape[1].bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            total += (a @ b.T).astype(np.int64) << bits * (i + j)
    return total


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray
    scale: int

    def scaled(self, vectors: pa.Array) -> np.ndarray:
        """The vectors' parts as integers: row, part, position."""
        parts, _, width = self.entries.shape
        whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * self.scale)
        if len(whole) and np.abs(whole).max() >= _MOST:
            raise ValueError(f"vector components must lie within {_MOST // self.scale}")
        return whole.astype(np.int64).reshape(-1, parts, width)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the first of equally near ones, and the squared distance."""
        index = np.empty(x.shape[:2], np.int64)
        error = np.empty(x.shape[:2], np.int64)
        for p, book in enumerate(self.entries):
            distance = (book * book).sum(1) - 2 * exact_products(x[:, p], book)
            index[:, p] = distance.argmin(1)
            error[:, p] = distance[np.arange(len(x)), index[:, p]] + (x[:, p] * x[:, p]).sum(1)
        return index, error

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``entry``, ``place``, ``total`` and ``n``: component sums of the parts nearest to each entry.

    Entries and places within them are numbered through; ``n`` is the number of parts.
    """
    parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in _slices(batches):
            x = books.scaled(batch.column("vector"))
            entry = (books.nearest(x)[0] + np.arange(parts) * size).ravel()
            np.add.at(total, entry, x.reshape(-1, width))
            n += np.bincount(entry, minlength=parts * size)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
                                          pa.array(total[used].ravel()), pa.array(np.repeat(n[used], width))], ["entry", "place", "total", "n"])

    sums = vectors.select("vector").mapInArrow(run, "entry long, place long, total long, n long")
    return sums.groupBy("entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def usable(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be encoded.

    Rows whose vector is missing or empty, holds missing or non-finite components, or can't be cut
    into ``parts`` equal parts are left out.
    """
    v = F.col("embedding")
    number = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "label", v.alias("vector")).where(
        v.isNotNull() & (F.size(v) > 0) & (F.size(v) % parts == 0) & ~number)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Codebooks of ``usable`` vectors; None if there are none.

    They start as the parts of the ``entries`` vectors with the smallest ids (of rows that repeat an
    id, those with the smaller vector first; rows without id last). Each round gives every part to
    its nearest entry and moves entries to the floor of their parts' mean; unused ones stay. Only
    the codebooks, ``entries`` vectors in size, pass through the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow().column(0).combine_chunks()
    if not len(first):
        return None
    width = len(first[0]) // parts
    books = Codebooks(np.zeros((parts, 1, width), np.int64), scale)
    books = Codebooks(books.scaled(first).transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds):
        moved = books.entries.copy().reshape(-1, width)
        for entry, place, total, n in _part_sums(vectors, books).collect():
            moved[entry, place] = int(total) // n
        books = Codebooks(moved.reshape(books.entries.shape), scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits a part) and ``error``, the squared distance, of ``usable`` vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            index, error = books.nearest(books.scaled(batch.column("vector")))
            codes = index.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                                              pa.array(error.sum(1))], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, folder: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code and error of every usable row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``label_error`` adds up the errors of the rows with the same label; those without one count
    together. ``codebooks_sha256`` is the codebooks' checksum. All vectors must have the same
    length. An empty table gives no rows. At most 256 ``entries``. Codes are stored in ``folder``,
    a new URI that all executors share.
    """
    good = usable(vectors, parts)
    books = fit_codebooks(good, parts, entries, rounds)
    if books is None:
        return good.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256").limit(0)
    coded = stored(encode_vectors(good, books), folder)
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
