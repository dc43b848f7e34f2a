"""Group documents whose word-shingle sets are similar, exactly and without comparing all pairs.

Two sets of sizes a and b with Jaccard similarity t or more differ in at most
(a + b)(1 - t)/(1 + t) shingles. Sizes are cut into bands such that partners lie in the same or in
neighbouring bands, and for each such pair of bands all possible shingles are dealt into more
segments than partners can differ in. Some of a set's segments are then the same in its partner,
so a hash of each segment's shingles is an index key that similar sets share.

How many keys a pair must share follows from each side's own count of filled segments. A set that
has too few of them, as small ones may, also gets keys with one shingle left out of each segment,
which doubles what a segment can bear. Keys that many sets have (widely copied passages, large
groups of near copies) are not compared pair by pair: such sets are first tried with a few leaders
of their keys, and only those that stay unconnected meet the rest, within their rarest common keys.
Every pair is verified on the full sets before it counts. Sets are known by 63-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.storage import broadcast_if_small, stored, tidy
from meterline.llm.words import U, mix, shingle_set

_HELD_KEYS = 1_000_000  # in a worker, before they are sent
_FILTER_BITS = 23
_BROADCAST_BYTES = 32 << 20
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least ``percent`` / 100, with the size bands that follow from it."""

    percent: int = 75
    spare: float = 1.2  # filled segments over those needed, so that some may be common

    def most_different(self, a: int, b: int) -> int:
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    @lru_cache(maxsize=None)
    def band(self, size: int) -> int:
        band, top = 0, 1
        while size > top:
            band, top = band + 1, (top + 1) * 100 // self.percent
        return band

    @lru_cache(maxsize=None)
    def largest(self, band: int) -> int:
        top = 1
        for _ in range(band):
            top = (top + 1) * 100 // self.percent
        return top

    @lru_cache(maxsize=None)
    def segments(self, band: int) -> int:
        """Segments for pairs whose smaller set lies in ``band``: the fewest of which enough are filled."""
        top = self.largest(band)
        needed = self.most_different(top, top * 100 // self.percent) + 1
        count = needed
        while count < top and count * -math.expm1(-top / count) < self.spare * needed:
            count += 1
        return count


def digest(scrambled: np.ndarray) -> int:
    """A set's name, from its mixed shingles: even, and equal for equal sets."""
    total = (int(scrambled.sum(dtype=U)) + len(scrambled)) * 0x9E3779B97F4A7C15 % 2 ** 64
    return (total ^ total >> 32) >> 1 & ~1


def segment_keys(shingles: np.ndarray, scrambled: np.ndarray, limit: Threshold, role: int) -> tuple[np.ndarray, int]:
    """Index keys of a set as the smaller (role 0) or larger (role 1) partner, and what they promise.

    That is how many of its keys it surely has in common with any partner, as long as none of them
    is too common to be compared. Sets that have nothing surely in common that way also get keys
    with one shingle left out, and if their segments bear too few differences even so, one key for
    each shingle.
    """
    size = len(shingles)
    band = limit.band(size) - role
    if band < 0 or not size:
        return np.empty(0, U), 1
    count, top = limit.segments(band), limit.largest(band)
    partner = size * 100 // limit.percent if role == 0 else min(top, size)
    differ = limit.most_different(size, partner)
    segment = shingles >> U(32)
    segment *= U(count)
    segment >>= U(32)  # ascending, as the shingles are
    starts = np.append(0, np.flatnonzero(segment[1:] != segment[:-1]) + 1)
    sums = np.add.reduceat(scrambled, starts)
    tags = (segment[starts] + U(1)) * U(0xD6E8FEB86659FD93) + U(band)
    sure = len(starts) - differ
    keys = [sums + tags]
    if sure <= 0:
        lengths = np.diff(np.append(starts, size))
        each = np.repeat(np.arange(len(starts)), lengths)
        several = lengths[each] > 1
        keys.append((sums[each] - scrambled + tags[each])[several])
        if int(np.minimum(lengths, 2).sum()) <= differ:
            keys.append(scrambled ^ U(band + 1))
    return mix(np.concatenate(keys)), sure


_KEY_ROWS = "bucket int, keys binary, refs binary, sure binary"
_KEY_COLUMNS = ("<u4", "<u8", "<i2")


def _bucketed(buckets: int, keys: list[np.ndarray], refs: list[np.ndarray], sure: list[np.ndarray]) -> pa.RecordBatch:
    """Keys, their sets' names and sure counts in few rows, one for each bucket of keys.

    Of a key, the upper 32 bits of its place in the bucket are sent: two keys that differ below only
    cost a comparison.
    """
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    width = 2 ** 64 // buckets
    starts = np.arange(buckets, dtype=U) * U(width)
    cuts = np.searchsorted(key, starts[1:])
    key -= np.repeat(starts, np.diff(cuts, prepend=0, append=len(key)))
    key >>= U((width + buckets).bit_length() - 32)  # the last bucket is a little wider
    columns = [np.split(c, cuts) for c in (key.astype("<u4"), np.concatenate(refs)[order], np.concatenate(sure)[order])]
    parts = [(b, *(c.tobytes() for c in row)) for b, row in enumerate(zip(*columns)) if len(row[0])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.binary()] * 3))],
                                      ["bucket", "keys", "refs", "sure"])


def _index(sets: Iterator[np.ndarray], limit: Threshold, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys of all sets in both roles, of equal sets once per task.

    With each key goes what ``segment_keys`` promises for its set.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    count, seen = 0, set()
    for shingles in sets:
        scrambled = mix(shingles)
        name = digest(scrambled)
        if not len(shingles) or name in seen:
            continue
        seen.add(name)
        for role in (0, 1):
            new, sure = segment_keys(shingles, scrambled, limit, role)
            held.append((new, np.full(len(new), name | role, U), np.full(len(new), min(max(sure, -1), 0x7FFF), np.int16)))
            count += len(new)
        if count > _HELD_KEYS:
            yield _bucketed(buckets, *zip(*held))
            held, count = [], 0
    if count:
        yield _bucketed(buckets, *zip(*held))


_SHARED = "kind string, a long, b long, n long, sure_a long, sure_b long"


def pairs_of_bucket(key: np.ndarray, ref: np.ndarray, sure: np.ndarray, common: int) -> Iterator[tuple]:
    """What one bucket of keys tells, as columns of ``_SHARED``.

    ``pair``: sets a and b share n keys. ``common``: set a has key b, which over ``common`` sets
    have. ``star``: such a set and one of the key's others, to be tried first.
    """
    order = np.argsort(key)
    again = key[order][1:] == key[order][:-1]
    order = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]  # keys of one set tell nothing
    order = order[np.lexsort((ref[order], key[order]))]
    key, ref, sure = key[order], ref[order], sure[order].astype(np.int64)
    if not len(key):
        return
    first = np.concatenate([[True], (key[1:] != key[:-1]) | (ref[1:] != ref[:-1])])
    key, ref, sure = key[first], ref[first], sure[first]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    lengths = np.diff(np.append(starts, len(key)))
    few = np.repeat(lengths <= common, lengths)
    small = np.flatnonzero(few)
    pairs = [np.empty((0, 2), np.int64)]
    for step in range(1, common):
        same = np.flatnonzero(key[small][step:] == key[small][:-step])
        pairs.append(np.stack([small[same], small[same + step]], axis=1))
        if not len(same):
            break
    pair = np.concatenate(pairs)
    x, y = ref[pair[:, 0]], ref[pair[:, 1]]  # ascending within a key
    pair = pair[((x & y & U(1)) == 0) & (x >> U(1) != y >> U(1))]  # two larger partners meet in their own band
    if len(pair):
        pair = pair[np.lexsort((ref[pair[:, 1]], ref[pair[:, 0]]))]
        both = ref[pair]
        begin = np.flatnonzero(np.concatenate([[True], (both[1:] != both[:-1]).any(axis=1)]))
        yield "pair", *both[begin].T, np.diff(np.append(begin, len(pair))), *sure[pair[begin]].T
    if few.all():
        return
    key, ref, sure = key[~few], ref[~few], sure[~few]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    lengths = np.diff(np.append(starts, len(key)))
    yield "common", ref, key, np.ones(len(key), np.int64), sure, sure
    # One of eight orders for each key, so that a group's keys agree on few leaders.
    rank = mix((ref >> U(1)) + np.repeat(key[starts] >> U(32) & U(7), lengths))
    leads = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), lengths))
    leader = np.repeat(leads[np.searchsorted(leads, starts)], lengths)
    star = np.stack([leader, np.arange(len(key))], axis=1)[ref[leader] >> U(1) != ref >> U(1)]
    _, one = np.unique(ref[star], axis=0, return_index=True)
    star = star[one]
    yield "star", *ref[star].T, np.zeros(len(star), np.int64), *sure[star].T


def _shared_keys(keys: DataFrame, common: int) -> DataFrame:
    """``pairs_of_bucket`` over all buckets; a task holds one bucket at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _SHARED.split(", ")]
        now, held = None, []

        def close() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            place, ref, sure = (np.concatenate([np.frombuffer(row[c], kind) for row in held]) for c, kind in enumerate(_KEY_COLUMNS))
            for kind, *columns in pairs_of_bucket(place.astype(U) << U(32) | U(now), ref, sure, common):
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(columns[0]), pa.string()),
                                                  *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns)], names)

        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != now:
                    yield from close()
                    now, held = bucket, []
                held.append(row)
        yield from close()

    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(tidy(run), _SHARED)


def fine_sketch(scrambled: np.ndarray) -> bytes:
    """A sketch with two to four bits for each shingle, so that it tells large sets apart as well."""
    bits = 1 << max(6, (2 * len(scrambled)).bit_length())
    return np.packbits((np.bincount((scrambled & U(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def fine_difference(x: bytes, y: bytes) -> int:
    """Bits in which two fine sketches differ, the longer one folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0) ^ a).sum())


def _sketches(sets: DataFrame) -> DataFrame:
    """``size`` of each set and, for each bit of a sketch, whether an odd number of shingles falls on it.

    Shingles that two sets share cancel out, so sketches differ in no more bits than the sets in shingles.
    One sketch has a fixed length, ``fine`` has one that grows with the set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(s, U) for s in batch.column(1).to_pylist()]
            scrambled = [mix(s) for s in held]
            odd = [np.bincount((s % U(64 * _SKETCH_WORDS)).astype(np.int64), minlength=64 * _SKETCH_WORDS) & 1 for s in scrambled]
            bits = np.packbits(np.array(odd, np.uint8).reshape(len(held), -1), axis=1).view(np.int64).reshape(-1, _SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in held], pa.int64()), *map(pa.array, bits.T.copy()),
                                              pa.array(map(fine_sketch, scrambled), pa.binary())],
                                             ["name", "size", *(f"bits{k}" for k in range(_SKETCH_WORDS)), "fine"])

    words = ", ".join(f"bits{k} long" for k in range(_SKETCH_WORDS))
    return sets.select("name", "shingles").mapInArrow(tidy(run), f"name long, size long, {words}, fine binary")


def _may_be_similar(x: str, y: str, limit: Threshold) -> Column:
    """False if the sketches of ``x`` and ``y``, two sides of a join, rule out that their sets are similar."""
    differ = " + ".join(f"bit_count({x}.bits{k} ^ {y}.bits{k})" for k in range(_SKETCH_WORDS))
    return F.expr(f"100 * least({x}.size, {y}.size) >= {limit.percent} * greatest({x}.size, {y}.size) "
                  f"AND {100 + limit.percent} * ({differ}) <= {100 - limit.percent} * ({x}.size + {y}.size)")


def _near(pairs: DataFrame, sketches: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs that neither kind of sketch rules out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([fine_difference(x, y) for x, y in zip(*(c.to_pylist() for c in batch.columns[3:]))], np.int64)
            keep = (100 + limit.percent) * differ <= (100 - limit.percent) * batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep))

    x, y = sketches.drop("fine").alias("x"), sketches.drop("fine").alias("y")
    pairs = (pairs.join(x, F.col("a") == F.col("x.name")).join(y, (F.col("b") == F.col("y.name")) & _may_be_similar("x", "y", limit))
             .select("a", "b", (F.col("x.size") + F.col("y.size")).alias("size")))
    return (pairs.join(sketches.select(F.col("name").alias("a"), F.col("fine").alias("x")), "a")
            .join(sketches.select(F.col("name").alias("b"), F.col("fine").alias("y")), "b")
            .select("a", "b", "size", "x", "y").mapInArrow(tidy(run), "a long, b long"))


def _similar(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs whose sets are similar enough. Only sets that occur in a pair are sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.concatenate([np.frombuffer(x, U), np.frombuffer(y, U)])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= limit.percent * (len(both) - same))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Few sets can have many pairs. Below a checked size they go to every executor once, instead
    # of being shuffled with each pair.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    size = sketches.join(ends, "name", "left_semi").agg(F.coalesce(F.sum(8 * F.col("size") + 64), F.lit(0))).first()[0]
    sets = sets.join(broadcast_if_small(ends), "name", "left_semi")
    held = F.broadcast(sets) if size <= _BROADCAST_BYTES else sets
    left = held.select(F.col("name").alias("a"), F.col("shingles").alias("x"))
    right = held.select(F.col("name").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(tidy(run), "a long, b long")


class _Join:
    """One run over some documents, with its stored steps in one folder."""

    def __init__(self, docs: DataFrame, folder: str, limit: Threshold, common: int):
        self.spark, self.folder, self.limit, self.common = docs.sparkSession, folder, limit, common
        self.texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        self.sets = self.sketches = self.parts = None
        self.rounds = 0

    def measured(self) -> DataFrame:
        """Size and name of every document's set."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(len(s), digest(mix(s))) for s in map(shingle_set, batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [])))],
                                                 ["doc_id", "n_shingles", "name"])

        return self.texts.mapInArrow(tidy(run), "doc_id long, n_shingles long, name long")

    def keys_of_texts(self) -> DataFrame:
        limit = self.limit
        # With the shuffle's partitions, buckets get more, not larger, as the corpus grows.
        buckets = 8 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.texts.mapInArrow(tidy(lambda batches: _index(
            (shingle_set(t) for b in batches for t in b.column(1).to_pylist()), limit, buckets)), _KEY_ROWS)

    def sets_of(self, names: DataFrame, docs: DataFrame) -> DataFrame:
        """``name`` and ``shingles`` of the named sets, once each.

        One document of each is looked up. A bit filter of fixed size over document ids spares most
        other texts the work; documents without id always pass, and the final join is exact.
        """
        slots = 1 << _FILTER_BITS
        words = (docs.join(names, "name", "left_semi").groupBy("name").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
                 .select(F.expr(f"pmod(doc_id, {slots}L)").alias("slot"))
                 .groupBy(F.expr("shiftright(slot, 5)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 31)))").alias("bits")).toArrow())
        bits = np.zeros(slots >> 5, np.int64)
        bits[words.column(0).to_numpy()] = words.column(1).to_numpy()
        shared = self.spark.sparkContext.broadcast(bits)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                ids = batch.column(0)
                slot = ids.fill_null(0).to_numpy() % slots
                wanted = (shared.value[slot >> 5] >> (slot & 31) & 1).astype(bool) | ids.is_null().to_numpy(zero_copy_only=False)
                rows = {}
                for s in map(shingle_set, batch.column(1).filter(pa.array(wanted)).to_pylist()):
                    if (name := digest(mix(s))) not in seen:
                        seen.add(name)
                        rows[name] = s.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())], ["name", "shingles"])

        found = self.texts.mapInArrow(tidy(run), "name long, shingles binary")
        return found.join(names, "name", "left_semi").groupBy("name").agg(F.first("shingles").alias("shingles"))

    def connect(self, pairs: DataFrame) -> None:
        """Verify pairs whose ends are not connected yet, and connect those that are similar."""
        self.rounds += 1
        if self.parts is not None:
            of = self.parts.select(F.col("node"), "component")
            pairs = (pairs.join(of.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
                     .join(of.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
                     .where("coalesce(ca, a) <> coalesce(cb, b)").select("a", "b"))
        near = stored(_near(pairs.select("a", "b").distinct(), self.sketches, self.limit), f"{self.folder}/near-{self.rounds}")
        new = stored(_similar(near, self.sets, self.sketches, self.limit), f"{self.folder}/links-{self.rounds}")
        if self.parts is not None and new.isEmpty():
            return
        # A component is as well connected by links to its smallest member as by those that made it.
        links = new if self.parts is None else new.unionAll(self.parts.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.parts = stored(connected_components(links, f"{self.folder}/components-{self.rounds}"), f"{self.folder}/parts-{self.rounds}")

    def run(self) -> DataFrame:
        docs = stored(self.measured(), f"{self.folder}/documents")
        plain = [F.expr("a & ~1L").alias("a"), F.expr("b & ~1L").alias("b")]

        found = stored(_shared_keys(self.keys_of_texts(), self.common), f"{self.folder}/shared-keys")
        hot = stored(self._common(found), f"{self.folder}/common")
        weak = hot.where("sure <= hot")
        # Common keys are not counted for a pair, so each side surely shares that many fewer.
        pairs = (found.where("kind = 'pair'").groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("sure_a").alias("sure_a"), F.max("sure_b").alias("sure_b"))
                 .join(hot.select(F.col("ref").alias("a"), F.col("hot").alias("hot_a")), "a", "left")
                 .join(hot.select(F.col("ref").alias("b"), F.col("hot").alias("hot_b")), "b", "left")
                 .where("n >= sure_a - coalesce(hot_a, 0) AND n >= sure_b - coalesce(hot_b, 0)"))
        stars = (found.where("kind = 'star'").select("a", "b", "n").distinct().join(weak.select(F.col("ref").alias("a")), "a", "left_semi")
                 .join(weak.select(F.col("ref").alias("b")), "b", "left_semi"))
        candidates = stored(pairs.select("a", "b", "n").unionAll(stars.select("a", "b", "n")).select(*plain, "n").groupBy("a", "b").agg(F.max("n").alias("n")),
                            f"{self.folder}/candidates")
        weak = stored(weak.select(F.expr("ref & ~1L").alias("name")).distinct(), f"{self.folder}/weak")
        ends = candidates.select(F.explode(F.array("a", "b")).alias("name")).unionAll(weak).distinct()
        self.sets = stored(self.sets_of(stored(ends, f"{self.folder}/ends"), docs), f"{self.folder}/sets")
        self.sketches = stored(_sketches(self.sets), f"{self.folder}/sketches")

        # First each set's likeliest partner and the stars: these connect most groups.
        best = candidates.where("n > 0").groupBy("a").agg(F.max_by("b", "n").alias("b"))
        self.connect(best.unionAll(candidates.where("n = 0").select("a", "b")))
        self.connect(candidates)

        self.connect(self._rest(found, hot.where("sure <= hot")))

        groups = docs.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("smallest")).join(
            self.parts.withColumnRenamed("node", "name"), "name", "left").select("name", "smallest", F.coalesce("component", "name").alias("component"))
        smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
        of = groups.join(smallest, "component").select("name", "component_id")
        return docs.select("doc_id", "n_shingles", F.expr("IF(n_shingles > 0, name, NULL)").alias("name")).join(of, "name", "left").select(
            "doc_id", "n_shingles", F.expr("IF(n_shingles > 0, component_id, doc_id)").alias("component_id"))

    @staticmethod
    def _common(found: DataFrame) -> DataFrame:
        """Sets with common keys: how many, and what their keys promise if none were common."""
        return found.where("kind = 'common'").groupBy(F.col("a").alias("ref")).agg(F.count("*").alias("hot"), F.max("sure_a").alias("sure"))

    def _rest(self, found: DataFrame, weak: DataFrame) -> DataFrame:
        """Pairs of unconnected sets that may be similar but share common keys only.

        Such sets share at least as many common keys as either surely has in common with a partner,
        and only keys that lie in several components count. So the rarest of these suffice, on both
        sides: all but that number, and one more. For each key, sets outside its largest component
        meet the others, and pairs whose sketches differ too much never leave the join.

        A pair with many of these keys in common need meet only at the first. So each key goes with
        the smallest of its set's earlier keys, in eight different orders: where two sets agree on
        one of these, they have met before.
        """
        members = stored(found.where("kind = 'common'").select(F.col("a").alias("ref"), F.col("b").alias("key")).join(weak, "ref")
                         .withColumn("name", F.expr("ref & ~1L")).join(self.parts.withColumnRenamed("node", "name"), "name", "left")
                         .select("ref", "name", "key", "sure", F.coalesce("component", "name").alias("part")), f"{self.folder}/rest")
        sizes = members.groupBy("key", "part").agg(F.count("*").alias("n"))
        main = sizes.groupBy("key").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("size"),
                                        F.count("*").alias("parts")).where("parts > 1")
        own = Window.partitionBy("ref")
        ordered = own.orderBy("size", "key")
        earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
        firsts = [F.min(F.col("key").bitwiseXOR(F.lit((k - 4) << 61))).over(earlier).alias(f"first{k}") for k in range(8)]
        rarest = (members.join(main, "key").select("*", F.row_number().over(ordered).alias("rank"), F.count("*").over(own).alias("keys"), *firsts)
                  .where("rank <= keys - greatest(sure, 1) + 1"))
        rarest = stored(rarest.select("ref", "name", "key", "part", "main", *(f"first{k}" for k in range(8))), f"{self.folder}/rarest")
        sketched = rarest.join(self.sketches.drop("fine"), "name")
        x, y = sketched.where("part <> main").alias("x"), sketched.alias("y")
        new = " AND ".join(f"coalesce(x.first{k} <> y.first{k}, true)" for k in range(8))
        near = F.expr(f"x.part <> y.part AND x.ref & y.ref & 1 = 0 AND (y.part = y.main OR x.ref < y.ref) AND {new}") & _may_be_similar("x", "y", self.limit)
        return x.join(y, (F.col("x.key") == F.col("y.key")) & near).select(
            F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")).distinct()


def similar_groups(docs: DataFrame, folder: str, percent: int = 75, common: int = 12) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their sets of 5-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; a component is what links connect, known by its smallest ``doc_id``.
    Equal sets are handled once, however many documents have them. Documents without words
    (null texts too) have no shingles and stand alone. Steps are stored in ``folder``, a new URI
    that all executors share. Keys of over ``common`` sets count as common.
    """
    return _Join(docs, folder, Threshold(percent), common).run()


def keep_one_of_each_group(docs: DataFrame, folder: str, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest ``doc_id``.

    Rows that repeat an id and its text count once. Rows without id and documents without words stay.
    """
    groups = stored(similar_groups(docs, folder, percent), f"{folder}/groups")
    similar = stored(groups.where("n_shingles > 0 AND doc_id > component_id").select(F.col("doc_id").alias("_known_id")).distinct(),
                     f"{folder}/similar")
    repeated = stored(groups.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_known_id")).agg(F.count("*").alias("_rows"))
                      .where("_rows > 1").select("_known_id"), f"{folder}/repeated")
    same = F.col("doc_id") == F.col("_known_id")
    kept = docs.join(broadcast_if_small(similar), same, "left_anti")
    once = kept.join(broadcast_if_small(repeated), same, "left_anti")
    return once.unionAll(kept.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))
