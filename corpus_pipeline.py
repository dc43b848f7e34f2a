"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of Parquet tables) and returns
a DataFrame; all but the last return documents with the columns they got. ``run`` stores every
step's result in the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import disclosure
from meterline.llm.decontamination import find_benchmark_passages
from meterline.llm.jaccard_join import keep_one_of_each_group
from meterline.llm.packing import pack_documents
from meterline.llm.quality_rules import fit_quality_trees, keep_good_documents
from meterline.llm.queries import table, tokenizer_path
from meterline.llm.storage import broadcast_if_small, stored
from meterline.session import fresh_location


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs, fit_quality_trees(docs, table(spark, folder, "labels")))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each_group(docs, fresh_location(spark, "similar"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item's text. Those without id are told apart by their text."""
    key = F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = find_benchmark_passages(docs.withColumn("doc_id", key), table(spark, folder, "benchmark"))
    known = stored(found.selectExpr("doc_id AS _found_id").distinct(), fresh_location(spark, "benchmark"))
    return docs.join(broadcast_if_small(known), key == F.col("_found_id"), "left_anti")


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with identifiers and revealing terms replaced; ``n_chars``, if there, counts the new text."""
    # Other columns take numbers for names meanwhile, as theirs may be those of the step's own results.
    names = {c: c if c in ("doc_id", "text") else f"_{k}" for k, c in enumerate(docs.columns)}
    clean = disclosure.sanitise(docs.toDF(*names.values()), fresh_location(spark, "disclosure"))
    new = {"text": "clean_text AS text", "n_chars": "CAST(length(clean_text) AS BIGINT) AS n_chars"}
    return clean.selectExpr(*[new.get(c, f"`{n}` AS `{c}`") for c, n in names.items()])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), fresh_location(spark, name.replace(" ", "-")))
    return docs
