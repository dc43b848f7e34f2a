"""Connected components of a graph of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node with a link.

    ``links`` has columns ``a`` and ``b``. Large and small stars take turns: each node's larger,
    then its smaller neighbours are tied to the smallest one it sees. Every round is stored in
    ``folder``, a URI that all executors share, so a lost executor costs one round at most. Only
    minima are taken per node, so a node with many links is no burden to any one task.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is the larger end.
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    before, step = None, 0
    while (now := state(edges)) != before:
        before, step = now, step + 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, f"{folder}/large-{step}")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/links-{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
