"""Tables read by the caller's own code: a Python function that turns one file into batches of rows."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Reader = Callable[[str], Iterator[pd.DataFrame]]

DISPATCHES = ("file_path string, line_number bigint, dispatching_base_num string, pickup_datetime timestamp_ntz, "
              "dropoff_datetime timestamp_ntz")


def open_text(path: str) -> io.TextIOWrapper:
    """A file's text as a stream, from any store that Arrow knows by its URI; ``.gz`` files unpacked."""
    store, inner = fs.FileSystem.from_uri(path)
    return io.TextIOWrapper(store.open_input_stream(inner), encoding="utf-8", newline="\n")


def read_dispatches(path: str, rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """One row per data line of a for-hire CSV file, its columns found by header name in any case.

    Base numbers stay exactly as written; an empty field is NULL and an empty line no row.
    """
    names = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime"]
    with open_text(path) as lines:
        header = [c.strip().lower() for c in next(lines, "").split(",")]
        places = [header.index(n) for n in names]
        held = []
        for number, line in enumerate(lines, 2):
            fields = line.rstrip("\r\n").split(",")
            if fields != [""]:
                held.append((path, number, *(fields[k] or None for k in places)))
            if len(held) == rows:
                yield _frame(held, names)
                held = []
        if held:
            yield _frame(held, names)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["file_path", "line_number", *names])
    return frame.assign(**{c: pd.to_datetime(frame[c], format="%Y-%m-%d %H:%M:%S") for c in names[1:]})


def read_with(files: DataFrame, reader: Reader, schema: T.StructType | str) -> DataFrame:
    """Rows that ``reader`` yields for each file of ``files`` (column ``path``), under ``schema``.

    Column ``_file`` names the file. After its last batch comes one more row, otherwise NULL, whose
    ``_ended`` is '' or tells why the reader failed: only then is it known whether a file's rows count.
    Executors share the files; a task holds one batch at a time.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = T.StructType([*schema.fields, T.StructField("_file", T.StringType()), T.StructField("_ended", T.StringType())])
    names = whole.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            ended = ""
            try:
                for frame in reader(path):
                    yield frame.assign(_file=path, _ended=None)[names]
            except Exception as error:  # whatever the caller's code does wrong
                ended = f"{type(error).__name__}: {error}"
            yield pd.DataFrame([dict.fromkeys(names) | {"_file": path, "_ended": ended}], columns=names, dtype=object)

    return files.select("path").mapInPandas(run, whole)


def whole_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From stored rows of ``read_with``: those of files read to their end, and ``path`` and ``reason`` of the others."""
    ends = rows.where("_ended IS NOT NULL").select("_file", "_ended").distinct()
    kept = rows.where("_ended IS NULL").join(ends.where("_ended = ''").select("_file"), "_file", "left_semi")
    return kept.drop("_file", "_ended"), ends.where("_ended <> ''").select(F.col("_file").alias("path"), F.col("_ended").alias("reason"))
