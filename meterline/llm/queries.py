"""The text operators applied to whole tables: functions of (spark, folder of Parquet tables).

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names,
unless ``tokenizers`` is given. Stored steps go to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import disclosure, warc
from meterline.llm.decontamination import find_benchmark_passages
from meterline.llm.jaccard_join import similar_groups
from meterline.llm.language import fit_languages, identify_languages
from meterline.llm.licenses import scan_licenses
from meterline.llm.packing import pack_documents
from meterline.llm.phrases import find_phrases
from meterline.llm.quality_rules import fit_quality_trees, judge_documents
from meterline.llm.rule_ensemble import fit_rule_ensemble, score_documents
from meterline.llm.similar_vectors import similar_vectors
from meterline.llm.token_files import read_token_files, write_token_files
from meterline.llm.vector_codes import compress_vectors
from meterline.session import fresh_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents into folds by their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of base rules and boosted trees for every document."""
    docs = table(spark, folder, "documents")
    return judge_documents(docs, fit_quality_trees(docs, table(spark, folder, "labels")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of identifiers per document, all sanitised spans, and a digest of the identifiers' spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = disclosure.sanitise(docs, fresh_location(spark, "disclosure"))
    names = F.array(*[F.lit(k) for k in (*disclosure.KINDS, "term", "term")])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    spans = F.col("pii_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(disclosure.KINDS)]
    base = listed(F.filter(spans, lambda s: s["kind"] < len(disclosure.KINDS)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(spans).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    names, prototypes = fit_languages(docs.where(id_remainder(4) != 2))
    return identify_languages(docs, names, prototypes).select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item's text, with the item."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from token files."""
    store = fresh_location(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), store, tokenizer_path("byte_bpe_50k.json", tokenizers))
    return read_token_files(spark, store)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens and its checksum."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_groups(table(spark, folder, "documents"), fresh_location(spark, "similar"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by weighted rules; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = score_documents(docs, fit_rule_ensemble(docs, labels.where(id_remainder(5) != 0)))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from WARC archives."""
    store = fresh_location(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), store)
    return warc.read_archives(spark, store).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices occur in documents."""
    return scan_licenses(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte code and error of every usable vector."""
    return compress_vectors(table(spark, folder, "embeddings"), fresh_location(spark, "vector-codes"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near copies and their group for every vector."""
    return similar_vectors(table(spark, folder, "embeddings"), fresh_location(spark, "similar-vectors"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of every language with their counts."""
    return find_phrases(table(spark, folder, "documents"), fresh_location(spark, "phrases"))
