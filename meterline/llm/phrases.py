"""Find word pairs, triples and quadruples that belong together, with exact counts.

Texts are walks through a graph whose nodes are runs of three words and whose edges are the runs of
four that join them. Only edges are counted over the corpus; where a piece of text ends, its last
words count as edges to nowhere. The count of a shorter run is then the flow through its node: all
edges that leave it, those to nowhere included.

Most runs of a corpus occur once or twice. A first pass over the texts therefore counts short hashes
of all runs but the longest. Runs that share a hash can only look more frequent than they are, so
what stays below the least count is surely too rare, and an edge may end before it.

In the graph of frequent edges, paths without forks are put together: they are passages that recur
word by word, and show which phrases are mere parts of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import U, mix, word_hashes

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_END = b"A"  # of a piece; no word, as words are in lower case
_END_HASH = word_hashes(_END)[0][0]
_BLOCK = 8 << 20  # bytes of text taken at once
_HELD = 500_000  # counters are emptied at this size


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined, in lower case, words apart by spaces and pieces by ``_END``."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: Counter = Counter()

    def joined(lang: str) -> tuple[str, bytes]:
        del size[lang]
        return lang, b"\n".join([*held.pop(lang), b""]).translate(_LOWER).replace(b"\n", b" %b " % _END)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held[lang].append(text.as_py())
            size[lang] += len(held[lang][-1])
            if size.total() > _BLOCK:
                yield joined(size.most_common(1)[0][0])
    for lang in list(held):
        yield joined(lang)


def run_keys(hashes: np.ndarray, lang: str, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: a key at each word, and whether the run ends within its piece.

    A key is a bucket and 32 bits within it, so keys stay as telling as there are more buckets.
    """
    total, alive = hashes + U(crc32(lang.encode())), hashes != _END_HASH
    for k in range(longest):
        if k:
            total = total[:-1] * U(0x9E3779B97F4A7C15) + hashes[k:]
            alive = alive[:-1] & (hashes[k:] != _END_HASH)
        key = mix(total)
        yield (key >> U(32)) * U(buckets) >> U(32) << U(32) | key & U(0xFFFFFFFF), alive


def _hashed_runs(batches: Iterator[pa.RecordBatch], min_count: int, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys and counts of runs, one row for each bucket; counts over ``min_count`` tell no more and are cut to it."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        keys, n = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.argsort(keys)
        bucket = (keys[order] >> U(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[:len(keys)]
        parts = [[part.tobytes() for part in np.split(c[order], starts[1:])][:len(starts)]
                 for c in (keys.astype("<u4"), np.minimum(n, min_count).astype("<u2"))]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *(pa.array(c, pa.binary()) for c in parts)], ["bucket", "keys", "n"])

    for lang, text in _blocks(batches):
        hashes = word_hashes(text)[0]
        held += [np.unique(keys[alive], return_counts=True) for keys, alive in run_keys(hashes, lang, longest, buckets)]
        if sum(len(keys) for keys, _ in held) > 4 * _HELD:
            yield from rows()
    if held:
        yield from rows()


def _frequent_keys(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Keys that reach ``min_count``, from rows in the order of buckets."""
    now, held = None, []

    def close() -> Iterator[pa.RecordBatch]:
        if held:
            keys, n = (np.concatenate([np.frombuffer(row[c], kind) for row in held]) for c, kind in enumerate(("<u4", "<u2")))
            order = np.argsort(keys)
            starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
            often = np.add.reduceat(n[order].astype(np.int64), starts) >= min_count
            yield pa.RecordBatch.from_arrays([pa.array(keys[order[starts[often]]].astype(np.int64) | now << 32)], ["key"])

    for batch in batches:
        for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now:
                yield from close()
                now, held = bucket, []
            held.append(row)
    yield from close()


def frequency_sieve(texts: DataFrame, folder: str, min_count: int, longest: int, buckets: int) -> np.ndarray:
    """Bits for the keys of all runs of up to ``longest`` words that may occur ``min_count`` times.

    16 bits for each such key, 128 MB at most. Beyond that more rare runs pass, which costs time only.
    """
    hashed = texts.mapInArrow(lambda batches: _hashed_runs(batches, min_count, longest, buckets), "bucket long, keys binary, n binary")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = stored(hashed.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _frequent_keys(batches, min_count), "key long"), folder)
    slots = 1 << min(30, max(20, (16 * often.count()).bit_length()))
    found = often.select(F.expr(f"pmod(key ^ shiftright(key, 29), {slots}L)").alias("slot")).groupBy(F.expr("shiftright(slot, 5)").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 31)))").alias("bits")).toArrow()
    bits = np.zeros(slots >> 5, np.uint32)
    bits[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys ^ keys >> U(29)) & U((len(bits) << 5) - 1)
    return (bits[slot >> U(5)] >> (slot & U(31)).astype(np.uint32) & 1).astype(bool)


def _edges(batches: Iterator[pa.RecordBatch], bits: np.ndarray, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase`` and ``n`` of one run for each word: the longest from there that may be frequent.

    Words that are too rare themselves have none. An empty run stands for all words of a language.
    """
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows(lang: str) -> Iterator[pa.RecordBatch]:
        counter = counts.pop(lang)
        phrases, n = list(counter), list(counter.values())
        for k in range(0, len(n), 100_000):
            part = pa.array(phrases[k:k + 100_000], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), part, pa.array(n[k:k + 100_000], pa.int64())], ["lang", "phrase", "n"])

    for lang, text in _blocks(batches):
        words, hashes = text.split(), word_hashes(text)[0]
        reach = np.zeros(len(words) + 1, np.int64)
        for size, (keys, alive) in enumerate(run_keys(hashes, lang, longest - 1, buckets), 1):
            if size == 1:
                counts[lang][b""] += int(alive.sum())
            reach[:len(keys)][alive & _passes(bits, keys) & (reach[:len(keys)] == size - 1)] = size
        # Within a frequent run all shorter ones are frequent: none reaches further than the next one.
        reach[:-1] += (reach[:-1] == longest - 1) & (reach[1:] == longest - 1)
        for _ in range(longest):
            reach[:-1] = np.minimum(reach[:-1], reach[1:] + 1)
        counter = counts[lang]
        counter.update(map(words.__getitem__, np.flatnonzero(reach == 1).tolist()))
        several = np.flatnonzero(reach > 1)
        counter.update(b" ".join(words[k:end]) for k, end in zip(several.tolist(), (several + reach[several]).tolist()))
        if len(counter) > _HELD:
            yield from rows(lang)
    for lang in list(counts):
        yield from rows(lang)


def _prefix(words: int) -> Column:
    """So many words of a phrase: its first ones, or its last ones if negative."""
    return F.substring_index("phrase", " ", words)


def frequent_runs(texts: DataFrame, folder: str, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of all runs of 1 to ``longest`` words that occur ``min_count`` times.

    An empty phrase has the number of all words.
    """
    spark = texts.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(frequency_sieve(texts, folder, min_count, longest - 1, buckets))
    edges = texts.mapInArrow(lambda batches: _edges(batches, shared.value, longest, buckets), "lang string, phrase string, n long")
    # All edges of a node meet in one place: their counts and the node's own need no further shuffle.
    edges = edges.withColumn("node", _prefix(longest - 1)).repartition("lang", "node")
    total = F.sum("n").alias("n")
    level, found = edges.groupBy("lang", "node", "phrase").agg(total), []
    for size in range(longest, 0, -1):
        # Runs of fewer words are pieces' ends, not yet the whole flow. This is one condition with the
        # count: by itself it would move before the shuffle, which all sizes share.
        whole = F.lit(True) if size == 1 else _prefix(size - 1) != F.col("phrase")
        found.append(level.where(F.when(whole, F.col("n")) >= min_count).select("lang", "phrase", F.lit(size).alias("size"), F.col("n").alias("f")))
        if size == longest:  # the sum names the phrase, so that the shuffle keeps it and can be shared
            level = edges.groupBy("lang", "node").agg(F.sum(F.when(F.col("phrase").isNotNull(), F.col("n"))).alias("n"))
        else:
            level = level.groupBy("lang", _prefix(size - 1).alias("node")).agg(total)
        level = level.withColumnRenamed("node", "phrase")
    return reduce(DataFrame.unionAll, found)


def compact_paths(edges: DataFrame, folder: str, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``passage`` for edges of ``longest`` words on paths without forks: the whole path's words.

    Two edges are on one path if the node between them has no other edge in or out. Each edge jumps
    along its path, twice as far each time, until it knows the last edge and its distance to it.
    Paths that run in a circle have no last edge and are left out.
    """
    ways = edges.select("lang", "phrase", _prefix(longest - 1).alias("start"), _prefix(1 - longest).alias("end"))
    into = ways.groupBy("lang", F.col("end").alias("node")).agg(F.count("*").alias("n"), F.first("phrase").alias("phrase")).where("n = 1")
    out = ways.groupBy("lang", F.col("start").alias("node")).agg(F.count("*").alias("m"), F.first("phrase").alias("next")).where("m = 1")
    steps = into.join(out, ["lang", "node"]).where("phrase <> next").select("lang", "phrase", "next")
    steps = stored(steps.unionAll(steps.selectExpr("lang", "next", "NULL")).groupBy("lang", "phrase").agg(F.max("next").alias("next")).select(
        "lang", "phrase", F.coalesce("next", "phrase").alias("next"), F.col("next").isNotNull().cast("long").alias("steps")), f"{folder}/steps-0")
    count, jump = steps.count(), 0
    while 1 << jump < count:
        jump += 1
        ahead = steps.select("lang", F.col("phrase").alias("next"), F.col("next").alias("after"), F.col("steps").alias("more"))
        further = stored(steps.join(ahead, ["lang", "next"]).select("lang", "phrase", F.col("after").alias("next"), (F.col("steps") + F.col("more")).alias("steps")),
                         f"{folder}/steps-{jump}")
        done = further.agg(F.sum("steps")).first() == steps.agg(F.sum("steps")).first()
        steps = further
        if done:
            break
    ends = steps.where("steps = 0").select("lang", "next")
    words = F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("at"), "phrase")))
    paths = steps.join(ends, ["lang", "next"]).groupBy("lang", "next").agg(words.alias("w")).select(
        "lang", "w", F.concat_ws(" ", F.col("w")[0]["phrase"], F.expr("transform(slice(w, 2, size(w)), e -> substring_index(e.phrase, ' ', -1))")).alias("passage"))
    return paths.select("lang", F.explode("w.phrase").alias("phrase"), "passage")


def find_phrases(docs: DataFrame, folder: str, min_count: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) by how firmly their words belong together.

    Texts, A-Z in lower case, are cut into pieces at ``. , ; : ! ?`` and line breaks, and those into
    words at spaces and tabs. A phrase has 2 to ``longest`` words of a piece and occurs ``a`` >=
    ``min_count`` times in its language. Cut in two, it scores 2,000,000 a / (l + r), rounded down,
    where l and r count its parts; its weakest cut decides, of equal ones the first. A phrase that
    occurs mostly, at 80 % or more, within one longer phrase is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words),
    ``score`` and, for a phrase that is part of a longer fixed passage, that ``passage``; equal
    scores go by ``a``, then by the phrase's bytes. Texts without language are
    taken together as ``und``; missing and empty texts have no words. Steps are stored in
    ``folder``, a new URI that all executors share.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    runs = stored(frequent_runs(texts, f"{folder}/frequent", min_count, longest), f"{folder}/runs")
    phrases = runs.where("size > 1").withColumn("w", F.split("phrase", " "))

    def part(start: str, size: str) -> Column:
        return F.expr(f"array_join(slice(w, {start}, {size}), ' ')")

    inner = phrases.where("size > 2").withColumn("k", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "at", F.explode(F.expr("sequence(1, size - k + 1)"))).groupBy("lang", part("at", "k").alias("phrase")).agg(F.max("f").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < 80 * CAST(f AS DECIMAL(20, 0))")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", part("1", "k").alias("first"), part("k + 1", "size - k").alias("rest"))
    counts = runs.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    cuts = cuts.join(counts, ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = runs.where("phrase = ''").select("lang", F.col("f").alias("n"))
    passages = compact_paths(runs.where(F.col("size") == longest), folder, longest)
    return best.join(totals, "lang").join(passages, ["lang", "phrase"], "left").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "passage")
