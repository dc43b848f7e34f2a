"""File readers: Parquet, CSV (inferred or pinned), drifting files and month ranges."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read Parquet files or folders; filters and column choices reach the scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return scan_parquet(spark, table_path(root, name))


def scan_csv_infer(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Header CSV, plain or gzip, with column types inferred from the data (one extra pass)."""
    opts = {"header": "true", "inferSchema": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    opts.update({k: v for k, v in options.items() if v is not None})
    return spark.read.options(**opts).csv(paths if isinstance(paths, str) else list(paths))


def scan_csv_schema(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                    **options) -> DataFrame:
    """CSV under a fixed schema bound by column position; no inference pass.

    A field that does not parse under its type reads NULL (permissive mode); the line is kept.
    """
    opts = {"header": "true", "mode": "PERMISSIVE", "enforceSchema": "true",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(paths if isinstance(paths, str) else list(paths))


def schema_to_json(schema: T.StructType) -> str:
    """The JSON text of a schema."""
    return schema.json()


def schema_from_json(text: str) -> T.StructType:
    """A schema from its JSON text."""
    return T.StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Store a schema as one JSON document at ``path`` (a folder holding one text file)."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """A schema stored by ``save_schema``."""
    row = spark.read.text(path).first()
    if row is None:
        raise FileNotFoundError(f"no schema stored at {path}")
    return schema_from_json(row[0])


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register files in place as a catalog table that stores nothing of its own."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A small lookup table from a header CSV under a declared schema.

    Texts such as 'NA' and 'N/A' are values: no string is read as NULL except an empty field.
    """
    return (spark.read.schema(schema).option("header", "true").option("nullValue", "")
            .option("emptyValue", "").csv(path))


def python_table_source(tasks: DataFrame, fn, schema: T.StructType | str) -> DataFrame:
    """Rows produced by user code for each task row (a file, a month), run on the executors.

    ``fn`` takes an iterator of pandas frames of task rows and yields pandas frames of output
    rows; Spark spreads the task rows over executors and streams Arrow batches in and out.
    """
    return tasks.mapInPandas(fn, schema)
