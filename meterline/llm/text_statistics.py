"""Counts and rates that describe a document's text, for rules and quality models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import distinct, window_hashes, word_hashes

from meterline.llm.storage import tidy

#: Whole numbers of a text, in the order that ``count_text`` gives them.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Model inputs, in the order that ``count_text`` gives them after the counts.
RATES = ["log_words", "word_length", "symbol_rate", "repeat_rate", "dup_line_rate", "upper_rate",
         "exclamation_rate", "bar_rate", "digit_rate", "stop_rate", "comma_rate", "distinct_rate", "short_rate"]

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
REPEAT_WINDOW = 8


def _bytes_of(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more, first finds included."""
    windows = window_hashes(hashes, size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: bytes | None) -> tuple:
    """The values of ``COUNTS`` and ``RATES`` for one text; all are defined for an empty one."""
    text = text or b""
    hashes, lengths = word_hashes(text)
    n, size = len(hashes), int(lengths.sum())
    chars = size - _bytes_of(text, _CONTINUATION)
    symbols = _bytes_of(text, _SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(hashes)
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    return (n, chars, symbols, dup_lines, repeats,
            math.log1p(n), chars * per_word, symbols * per_word, repeats * per_word, dup_lines / max(len(lines), 1),
            _bytes_of(text, _UPPER) * per_char, text.count(b"!") * per_word, text.count(b"|") * per_word,
            _bytes_of(text, _DIGITS) * per_char, text.count(b".") * per_word, text.count(b",") * per_word,
            len(distinct(hashes)) * per_word, int(np.count_nonzero(lengths < 4)) * per_word)


def count_texts(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (whole numbers) and rates of many texts, one row for each."""
    rows = np.array([count_text(t) for t in texts], np.float64).reshape(-1, len(COUNTS) + len(RATES))
    return rows[:, :len(COUNTS)].astype(np.int64), rows[:, len(COUNTS):]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` with every count and rate of the text, one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rates = count_texts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), *map(pa.array, rates.T)], ["doc_id", *COUNTS, *RATES])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{r} double" for r in RATES)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(tidy(run), schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Rates and 0/1 quality labels of at most ``max_rows`` labelled documents.

    The sample is the rows with the smallest hashes of their ids, so it is the same on every
    run and does not depend on the order of the tables. Rows without id or label are left out.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # max_rows bounds the broadcast side.
    found = texts.join(F.broadcast(chosen.select("labelled_id").distinct()), F.expr("doc_id = labelled_id"), "left_semi")
    rows = measure(found).join(F.broadcast(chosen), F.expr("doc_id = labelled_id")).select("label", *RATES)
    table = rows.limit(max_rows).toArrow()
    data = np.column_stack([c.to_numpy() for c in table.columns]) if table.num_rows else np.empty((0, len(RATES) + 1))
    return data[:, 1:], data[:, 0]
