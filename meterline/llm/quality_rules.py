"""Keep or reject documents: fixed base rules, then boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents, with scores that can only fall
as repetition or symbols grow. They are sent to the tasks as flat node arrays, so each batch of
documents is scored by a few vectorised steps next to the counting of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.text_statistics import COUNTS, RATES, count_texts, labelled_sample
from meterline.llm.trees import Forest, fit_forest

from meterline.llm.storage import tidy

#: The score never rises with these.
FALLING = ["symbol_rate", "repeat_rate", "dup_line_rate", "exclamation_rate", "bar_rate"]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fit_quality_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Forest:
    """Trees for ``labels.quality``, from at most ``max_rows`` labelled documents."""
    x, y = labelled_sample(docs, labels, max_rows)
    return fit_forest(x, y, monotone={RATES.index(name): -1 for name in FALLING})


def judge_texts(texts: list[bytes | None], forest: Forest, threshold: float) -> tuple[np.ndarray, ...]:
    """Counts, base verdict, score and final verdict of each text."""
    counts, rates = count_texts(texts)
    n, repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
    score = forest.score(rates)
    return counts, failed, score, ~failed & (score >= threshold)


def judge_documents(docs: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """One row per document: id, counts, ``base_failed``, ``kept`` and the trees' ``quality_score``.

    A null text counts as empty and so fails the base rules; repeated rows are judged each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, score, kept = judge_texts(batch.column(1).to_pylist(), forest, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (*counts.T, failed, kept, score))],
                ["doc_id", *COUNTS, "base_failed", "kept", "quality_score"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean",
                        "quality_score double"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(tidy(run), schema)


def keep_good_documents(docs: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns and no others."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(judge_texts(texts, forest, threshold)[3]))

    return docs.mapInArrow(tidy(run), docs.schema)
