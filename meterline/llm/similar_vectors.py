"""Link vectors whose cosine reaches a threshold, without comparing all pairs.

Equal vectors are handled once. Every other one goes to the cells of its nearest pivots; vectors as
close as the threshold asks share a cell all but surely. What first meets there are short codes,
not vectors: the signs of a randomly rotated vector, with the factor that makes products with them
unbiased estimates of cosines, and the rotated vector itself at 4 bits a component. An estimate's
error bound tells which pairs may reach the threshold. Only their vectors are then sent to the
cells that they share, and compared exactly.

A cell of many vectors is cut into blocks, and each pair of blocks is a task's work of its own.
Neither step puts out pairs: the first marks vectors, the second adds up each vector's links and
ties it to its block's smallest connected one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.storage import stored


@dataclass(frozen=True)
class Search:
    """Threshold and effort. Defaults find over 99.9 % of the pairs that just reach a cosine of 0.95."""

    cosine: float = 0.95
    cells: int = 8  # of each vector
    sigmas: float = 5.0  # an estimate may be off by so many standard deviations
    per_pivot: int = 128  # vectors
    most_pivots: int = 16_384
    block: int = 2048  # vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision; components may be as large as the type allows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _named(vectors: DataFrame, width: int, kind: str) -> DataFrame:
    """``vec_id``, ``vector`` as bytes and its 64-bit digest ``id``; both null if it links with nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for v in batch.column(1):
                x = np.zeros(width, kind)
                if v.is_valid:
                    x[:len(v)] = v.values.to_numpy(zero_copy_only=False)  # a missing component becomes NaN
                x += 0  # no negative zeros
                rows.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            ids = [r and int.from_bytes(hashlib.blake2b(r, digest_size=8).digest(), "little", signed=True) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, id long, vector binary")


def _pivots(known: DataFrame, count: int, kind: str, search: Search) -> np.ndarray:
    """Pivots for ``count`` vectors: a sample of bounded size, of whose near copies one is kept."""
    size = min(1 + count // search.per_pivot, search.most_pivots)
    sample = unit(_matrix(known.orderBy("id").select("vector").limit(size).toArrow().column(0).combine_chunks(), kind)).astype(np.float32)
    keep = np.ones(len(sample), bool)
    for start in range(0, len(sample), 1024):
        close = sample[start:start + 1024] @ sample.T >= 0.8
        keep[start:start + 1024] = close.argmax(1) >= np.arange(start, start + len(close))
    return sample[keep]


_PLACED = "id long, cells array<int>, signs binary, factor float, digits binary, low float, step float"


def _placed(known: DataFrame, pivots: np.ndarray, width: int, kind: str, search: Search) -> DataFrame:
    """Cells and codes of all distinct vectors."""
    rng = np.random.default_rng(7)
    size = width + width % 2
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0][:width].astype(np.float32)
    most = min(search.cells, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                x = unit(_matrix(part.column(1), kind)).astype(np.float32)
                cells = np.argpartition(-(x @ pivots.T), most - 1, axis=1)[:, :most].astype(np.int32)
                y = x @ rotation
                signs = np.packbits(y > 0, axis=1)
                factor = np.abs(y).sum(1) / np.sqrt(size)
                low, step = y.min(1), np.maximum(np.ptp(y, axis=1), 1e-6) / 15
                # Rounded up or down at random, so that the digits' mean is the component.
                digits = np.floor((y - low[:, None]) / step[:, None] + rng.random(y.shape, np.float32)).clip(0, 15).astype(np.uint8)
                digits = digits[:, ::2] << 4 | digits[:, 1::2]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(np.arange(0, cells.size + 1, most, np.int32), pa.array(cells.ravel())),
                    pa.array([r.tobytes() for r in signs], pa.binary()), pa.array(factor.astype(np.float32)),
                    pa.array([r.tobytes() for r in digits], pa.binary()), pa.array(low), pa.array(step)],
                    ["id", "cells", "signs", "factor", "digits", "low", "step"])

    return known.select("id", "vector").mapInArrow(run, _PLACED)


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Rows once for each pair of blocks ``i`` <= ``j`` of each of their ``cells`` that holds their own ``slot``."""
    each = rows.withColumn("cell", F.explode("cells"))
    # One row a pivot: small enough for every executor.
    sizes = F.broadcast(each.groupBy(F.col("cell").alias("_cell")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    slotted = each.join(sizes, F.col("cell") == F.col("_cell")).withColumn("slot", F.expr("CAST(pmod(xxhash64(id), blocks) AS INT)"))
    return slotted.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns(
        {"i": F.least("slot", "other"), "j": F.greatest("slot", "other")}).drop("_cell", "blocks", "other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that meet; twice the same if a block meets itself."""
    slot, i, j = (table.column(c).to_numpy() for c in ("slot", "i", "j"))
    return np.flatnonzero(slot == i), np.flatnonzero(slot == j)


def _marked(placed: DataFrame, width: int, search: Search) -> DataFrame:
    """``id`` and ``cells`` of vectors that may have a partner in these cells."""
    size = width + width % 2
    spread = np.sqrt(1 - search.cosine ** 2) / np.sqrt(max(size - 1, 1))

    def run(table: pa.Table) -> pa.Table:
        signs = np.unpackbits(_matrix(table.column("signs").combine_chunks(), "u1"), axis=1, count=size).astype(np.float32) * 2 - 1
        packed = _matrix(table.column("digits").combine_chunks(), "u1")
        factor, low, step = (table.column(c).to_numpy() for c in ("factor", "low", "step"))
        digits = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1) * step[:, None] + low[:, None]
        marked = np.zeros(len(packed), bool)
        a, b = _sides(table)
        for x, y in ((a, b), (b, a)):
            estimate = digits[x] @ (signs[y] / (factor[y] * np.sqrt(size))[:, None]).T
            deviation = np.hypot((spread * np.sqrt(np.maximum(1 - factor[y] ** 2, 0)) / factor[y])[None, :], (step[x] / 2)[:, None] / factor[y])
            close = estimate + search.sigmas * deviation >= search.cosine
            close &= x[:, None] != y
            marked[x] |= close.any(1)
            marked[y] |= close.any(0)
        return table.select(["id", "cell"]).filter(pa.array(marked))

    found = _in_blocks(placed, search.block).groupBy("cell", "i", "j").applyInArrow(run, "id long, cell int")
    return found.groupBy("id").agg(F.sort_array(F.collect_set("cell")).alias("cells"))  # at most search.cells


def lowest_connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``count`` numbers is connected with by links between ``a`` and ``b``."""
    low = np.arange(count)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _linked(close: DataFrame, kind: str, search: Search) -> DataFrame:
    """``id``, its ``links`` in one pair of blocks, and ``low``, a vector that it is connected with there."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x = unit(_matrix(table.column("vector").combine_chunks(), kind))
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        lists = table.column("cells").to_pylist()
        cells = np.full((len(lists), search.cells), -1)
        for k, own in enumerate(lists):
            cells[k, :len(own)] = own
        here, apart = table.column("cell")[0].as_py(), table.column("i")[0] != table.column("j")[0]
        a, b = _sides(table)
        links, tied = np.zeros(len(ids), np.int64), []
        for start in range(0, len(a), 256):
            rows = a[start:start + 256]
            p, q = np.nonzero(x[rows] @ x[b].T >= search.cosine)
            p, q = rows[p], b[q]
            # A pair that shares several cells counts in the first of them.
            earlier = np.zeros(len(p), bool)
            for c in range(search.cells):
                own = cells[p, c]
                earlier |= (own >= 0) & (own < here) & (cells[q] == own[:, None]).any(1)
            new = ~earlier & (p != q)
            p, q = p[new], q[new]
            np.add.at(links, p, copies[q])
            if apart:
                np.add.at(links, q, copies[p])
            low = lowest_connected(len(ids), p, q)
            tied.append((np.flatnonzero(low < np.arange(len(ids))), low[low < np.arange(len(ids))]))
        low = lowest_connected(len(ids), *(np.concatenate(c) for c in zip(*tied))) if tied else np.arange(len(ids))
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "low": ids[low][some]})

    return _in_blocks(close, search.block).groupBy("cell", "i", "j").applyInArrow(run, "id long, links long, low long")


def similar_vectors(vectors: DataFrame, folder: str, search: Search | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Rows are linked if their cosine is ``search.cosine`` or more, equal vectors always; ``n_links``
    counts the other rows linked to a row, and ``component_id`` is the smallest ``vec_id`` that links
    reach. A row is kept if that is its own. Vectors that are missing or zero, or hold missing or
    non-finite components, are linked with nothing. Shorter vectors count as if filled up with
    zeros. Rows that repeat an id or have none count as vectors of their own. Steps are stored in ``folder``, a new URI that all executors share.
    """
    search = search or Search()
    width = vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    kind = "<f8" if "double" in dict(vectors.dtypes)["embedding"] else "<f4"
    rows = _named(vectors, max(width, 1), kind)
    known = stored(rows.where("id IS NOT NULL").groupBy("id").agg(
        F.min("vec_id").alias("smallest"), F.count("*").alias("copies"), F.first("vector").alias("vector")), f"{folder}/distinct")
    count = known.count()
    if count:
        placed = stored(_placed(known, _pivots(known, count, kind, search), width, kind, search), f"{folder}/placed")
        marked = stored(_marked(placed, width, search), f"{folder}/marked")
        found = _linked(marked.join(known.select("id", "copies", "vector"), "id"), kind, search)
    else:
        found = known.selectExpr("id", "0L AS links", "id AS low")
    found = stored(found, f"{folder}/links")
    parts = stored(connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")), f"{folder}/components"), f"{folder}/parts")
    groups = known.select("id", "smallest", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        parts.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 OR links > 0").select(
        "id", "smallest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("part"))
    groups = stored(groups, f"{folder}/groups")
    first = groups.groupBy("part").agg(F.min("smallest").alias("component_id"))
    of = groups.join(first, "part").select("id", "n", "component_id")
    return rows.select("vec_id", "id").join(of, "id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
