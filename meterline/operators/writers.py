"""Stored tables of Parquet files and the write strategies that keep them current.

A stored table is a folder of writes and of versions::

    <path>/_write=<id>/[<col>=<value>/]part-*.parquet    rows, never changed once written
    <path>/_versions/<number>                            which of them make up one version

Every strategy writes its rows first and then publishes a new version by renaming one small file.
A reader takes the newest version, or an earlier one by number, and never writes: whatever runs
meanwhile, it sees one whole version. A write that fails leaves the table as it was. Partitions that
a write doesn't touch are carried over by name, not copied. Files of earlier versions stay until
whoever keeps the store removes them.

- ``write_new``          create; fails if the folder exists
- ``overwrite``          replace the whole table (full refresh)
- ``append``             insert only; a re-run duplicates, later de-duplication removes it
- ``replace_partitions`` make chosen partitions hold exactly the given rows, emptied ones too
- ``merge_upsert``       replace rows whose key matches, insert the rest (new columns widen the table)
- ``delete_insert``      drop every row sharing a key with the batch, then insert the batch
- ``replace_window``     drop a time window and insert the batch; rows outside it stay
- ``high_water_rows``    source rows strictly later than the target's newest

A single writer per table is assumed; a second one that publishes the same version fails.

Before a partitioned write, unless told otherwise, rows are rebalanced on the partition column: each table partition goes to one
shuffle partition, and adaptive execution splits a hot one over several tasks, so no task writes
an outsized share whatever the skew.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import in_window

# How Spark names partition folders: NULL and empty text have a name of their own, and these
# characters and control characters are written as % and two hexadecimal digits.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = set("\"#%'*/:=?\\{[]^\x7f")

WRITE, VERSIONS = "_write", "_versions"


class DuplicateKeyError(ValueError):
    """A merge batch holds the same key more than once."""


# --- file system helpers (Hadoop FileSystem, so they work on any cluster store) -------------

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def has_data(spark: SparkSession, path: str) -> bool:
    """True for a stored table, or a folder with at least one Parquet file; unfinished writes do not count."""
    if versions(spark, path):
        return True
    if not path_exists(spark, path):
        return False
    p, fs = _hadoop_path(spark, path)
    depth = len(fs.makeQualified(p).toString().rstrip("/")) + 1
    it = fs.listFiles(p, True)
    while it.hasNext():
        parts = it.next().getPath().toString()[depth:].split("/")
        if parts[-1].endswith(".parquet") and not any(x.startswith(("_", ".")) for x in parts):
            return True
    return False


# --- versions ----------------------------------------------------------------------------

@dataclass
class Version:
    """What one version of a table consists of.

    ``writes`` maps the id of a write to the names of its partition folders that count, or to None
    if all of it does.
    """

    schema: T.StructType
    partition_col: str | None
    writes: dict[str, list[str] | None] = field(default_factory=dict)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's versions, oldest first."""
    return sorted(int(name) for name in _children(spark, f"{path}/{VERSIONS}") if name.isdigit())


def load_version(spark: SparkSession, path: str, number: int) -> Version:
    """The description of one version."""
    p, fs = _hadoop_path(spark, f"{path}/{VERSIONS}/{number:010d}")
    stream = fs.open(p)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(T.StructType.fromJson(found["schema"]), found["partition_col"], found["writes"])


def _newest(spark: SparkSession, path: str) -> tuple[int, Version | None]:
    known = versions(spark, path)
    return (known[-1], load_version(spark, path, known[-1])) if known else (0, None)


def _publish(spark: SparkSession, path: str, number: int, version: Version) -> None:
    """Make ``version`` the table's newest, by one rename."""
    text = json.dumps({"schema": version.schema.jsonValue(), "partition_col": version.partition_col, "writes": version.writes})
    draft, fs = _hadoop_path(spark, f"{path}/{VERSIONS}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    target, _ = _hadoop_path(spark, f"{path}/{VERSIONS}/{number:010d}")
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"version {number} of {path} has been published by another writer")


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The stored table, or None if nothing is stored yet; ``version`` asks for an earlier state.

    Columns that were added later read NULL in older files. A plain folder of Parquet files is read
    as it is.
    """
    if version is None:
        _, found = _newest(spark, path)
        if found is None:
            return spark.read.parquet(path) if has_data(spark, path) else None
    else:
        found = load_version(spark, path, version)
    folders = [f"{path}/{WRITE}={i}" + (f"/{name}" if name else "") for i, names in found.writes.items() for name in (names if names is not None else [""])]
    if not folders:
        return spark.createDataFrame([], found.schema)
    schema = T.StructType([*found.schema.fields, T.StructField(WRITE, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop(WRITE)


# --- writes ------------------------------------------------------------------------------

@contextmanager
def _spread_over_tasks(spark: SparkSession):
    """Keep a partitioned write's shuffle partitions apart.

    Coalescing by bytes would pack every small table partition into one task, which then writes
    all partition folders one after another; skewed partitions are still split.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _write(df: DataFrame, path: str, partition_col: str | None, mode: str, options: dict | None = None,
           sort_cols: Sequence[str] = (), as_dealt: bool = False) -> None:
    frame = df.hint("rebalance", partition_col) if partition_col and not as_dealt else df
    if sort_cols:
        frame = frame.sortWithinPartitions(*([partition_col] if partition_col else []), *sort_cols)
    w = frame.write.mode(mode).options(**(options or {}))
    if partition_col is None or as_dealt:
        (w.partitionBy(partition_col) if partition_col else w).parquet(path)
        return
    with _spread_over_tasks(df.sparkSession):
        w.partitionBy(partition_col).parquet(path)


def _add_write(df: DataFrame, path: str, partition_col: str | None, as_dealt: bool = False) -> tuple[str, list[str]]:
    """Write rows beside those stored; returns the write's id and its partition folders."""
    spark, name = df.sparkSession, uuid.uuid4().hex[:16]
    folder = f"{path}/{WRITE}={name}"
    try:
        _write(df, folder, partition_col, "errorifexists", as_dealt=as_dealt)
    except BaseException:
        p, fs = _hadoop_path(spark, folder)
        fs.delete(p, True)
        raise
    return name, [x for x in _children(spark, folder) if x.startswith(f"{partition_col}=")] if partition_col else []


def _widened(old: T.StructType | None, new: T.StructType, partition_col: str | None) -> T.StructType:
    """Columns of both, the partition column last."""
    fields = {f.name: f for f in [*new.fields, *(old.fields if old else [])]}  # a stored column keeps its type
    order = list(dict.fromkeys([*(old.names if old else []), *new.names]))
    ordered = [fields[n] for n in order if n != partition_col] + ([fields[partition_col]] if partition_col else [])
    return T.StructType([T.StructField(f.name, f.dataType) for f in ordered])


def write_new(df: DataFrame, path: str, partition_col: str | None = None, as_dealt: bool = False) -> None:
    """Create the table; fails if the folder already exists. ``as_dealt`` is that of ``overwrite``."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} exists")
    overwrite(df, path, partition_col, as_dealt)


def overwrite(df: DataFrame, path: str, partition_col: str | None = None, as_dealt: bool = False) -> None:
    """Replace the whole table with ``df``, which may read from it: stored rows, columns and partitions are discarded.

    With ``as_dealt`` tasks write the rows that they hold, without a shuffle on the partition column. This suits
    frames dealt out by ranges of it; others get up to a file for each task and partition.
    """
    name, _ = _add_write(df, path, partition_col, as_dealt)
    known = versions(df.sparkSession, path)
    _publish(df.sparkSession, path, (known or [0])[-1] + 1, Version(_widened(None, df.schema, partition_col), partition_col, {name: None}))


def _stored(spark: SparkSession, path: str, partition_col: str | None) -> tuple[int, Version | None]:
    """The newest version to build on; a plain folder of Parquet files becomes a stored table first."""
    number, version = _newest(spark, path)
    if version is None and has_data(spark, path):
        overwrite(spark.read.parquet(path), path, partition_col)
        return _newest(spark, path)
    return number, version


def append(df: DataFrame, path: str, partition_col: str | None = None) -> str:
    """Insert only; nothing stored is read or changed. Returns an id by which ``read_write`` finds these rows."""
    spark = df.sparkSession
    number, old = _stored(spark, path, partition_col)
    name, _ = _add_write(df, path, partition_col)
    schema = _widened(old.schema if old else None, df.schema, partition_col)
    _publish(spark, path, number + 1, Version(schema, partition_col, {**(old.writes if old else {}), name: None}))
    return name


def read_write(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of one write alone."""
    return spark.read.parquet(f"{path}/{WRITE}={name}")


def repartition_write(df: DataFrame, n: int, path: str, mode: str = "errorifexists") -> None:
    """Spread the rows over ``n`` files with a round-robin shuffle."""
    df.repartition(n).write.mode(mode).parquet(path)


def partition_cluster_write(df: DataFrame, partition_col: str, cluster_cols: Sequence[str], path: str,
                            mode: str = "errorifexists") -> None:
    """Partition by ``partition_col`` and sort rows inside each file by ``cluster_cols``.

    Sorted files carry tight min/max statistics per row group, so filters on the cluster
    columns skip row groups as well as partitions.
    """
    _write(df, path, partition_col, mode, sort_cols=cluster_cols)


def partition_folder(col: str, value) -> str:
    """The name of the folder that holds a partition value, as Spark writes it."""
    if isinstance(value, datetime.datetime):
        value = value.isoformat(sep=" ")
    text = "" if value is None else str(value)
    return f"{col}=" + ("".join(f"%{ord(c):02X}" if c in ESCAPED or c < " " else c for c in text) or NULL_PARTITION)


def _in_partitions(col: str, values: Iterable) -> Column:
    """True for rows of the listed partitions, NULL among them."""
    values = list(values)
    known = F.coalesce(F.col(col).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(col).isNull() if None in values else known


def _values(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).distinct().collect()]


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str,
                       partitions: Iterable | None = None) -> None:
    """Make each listed partition hold exactly ``rows``' rows for it; other partitions are untouched.

    Listed partitions with no rows are emptied. With ``partitions=None`` the partitions are
    those present in ``rows``. ``rows`` may read the table itself.
    """
    number, old = _stored(spark, path, partition_col)
    name, present = _add_write(rows, path, partition_col)
    replaced = {*present, *(partition_folder(partition_col, v) for v in partitions or ())}
    writes: dict[str, list[str] | None] = {}
    for earlier, folders in (old.writes if old else {}).items():
        folders = folders if folders is not None else _children(spark, f"{path}/{WRITE}={earlier}")
        kept = [x for x in folders if x.startswith(f"{partition_col}=") and x not in replaced]
        if kept:
            writes[earlier] = kept
    if present:
        writes[name] = None
    _publish(spark, path, number + 1, Version(_widened(old.schema if old else None, rows.schema, partition_col), partition_col, writes))


# --- keyed strategies -------------------------------------------------------------------

def _key_join(left: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``left`` with the distinct key tuples of ``keys_df`` (NULL equals NULL).

    Spark broadcasts the distinct keys when their bytes allow; else the join is shuffled and
    adaptive execution splits skewed partitions.
    """
    k = keys_df.select(*[F.col(c).alias(f"__k_{c}") for c in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(k[f"__k_{c}"]) for c in keys])
    return left.join(k, cond, how)


def _null_safe_anti(left: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key tuple is not in ``keys_df``."""
    return _key_join(left, keys_df, keys, "left_anti")


def _null_safe_semi(left: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _key_join(left, keys_df, keys, "left_semi")


def reject_duplicate_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs twice in ``batch`` (checked with one aggregate)."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {[dup[0][k] for k in keys]}")


def _affected_partitions(target: DataFrame, batch: DataFrame, keys: Sequence[str], partition_col: str) -> list:
    """Partitions holding batch rows or stored rows whose key the batch carries.

    If the partition column belongs to the key, those are the batch's own and nothing stored is read.
    """
    if partition_col in keys:
        return _values(batch, partition_col)
    old = _null_safe_semi(target.select(*keys, partition_col), batch.select(*keys), keys).select(partition_col)
    return _values(batch.select(partition_col).unionByName(old), partition_col)


def _replace_keys(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                  partition_col: str | None) -> None:
    target = read_table(spark, path)
    if target is None:
        overwrite(batch, path, partition_col)
        return
    if partition_col is None:
        overwrite(_null_safe_anti(target, batch, keys).unionByName(batch, allowMissingColumns=True), path)
        return
    parts = _affected_partitions(target, batch, keys, partition_col)
    scope = target.where(_in_partitions(partition_col, parts))
    merged = _null_safe_anti(scope, batch, keys).unionByName(batch, allowMissingColumns=True)
    replace_partitions(spark, merged, path, partition_col, parts)


def merge_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                 partition_col: str | None = None) -> None:
    """Replace stored rows whose key is in the batch, insert the other batch rows.

    A batch repeating a key is rejected before anything changes. Columns new in the batch are
    appended to the stored schema and read NULL in rows the batch did not write; no column is
    dropped. Repeating the same merge changes nothing.
    """
    batch = batch.persist()
    try:
        reject_duplicate_keys(batch, keys)
        _replace_keys(spark, batch, path, keys, partition_col)
    finally:
        batch.unpersist()


def delete_insert(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                  partition_col: str | None = None) -> None:
    """Delete every stored row sharing a key with the batch, then insert the whole batch.

    Keys may repeat in the batch (a date shared by many trips, say).
    """
    batch = batch.persist()
    try:
        _replace_keys(spark, batch, path, keys, partition_col)
    finally:
        batch.unpersist()


def day_partitions(start, end) -> list[datetime.date]:
    """Calendar dates whose day overlaps [start, end)."""
    s = datetime.datetime.fromisoformat(str(start))
    e = datetime.datetime.fromisoformat(str(end))
    days, d = [], s.date()
    while datetime.datetime.combine(d, datetime.time()) < e:
        days.append(d)
        d += datetime.timedelta(days=1)
    return days


def replace_window(spark: SparkSession, batch: DataFrame, path: str, ts_col: str, start, end,
                   partition_col: str, partition_expr: Column) -> None:
    """Replace the rows of [start, end) on ``ts_col`` with the batch's rows of that window.

    Only the day partitions the window overlaps are rewritten (emptied days included); stored
    rows of those days outside the window are kept. An empty batch leaves the window empty.
    Repeating the call changes nothing.
    """
    days = day_partitions(start, end)
    new = batch.where(in_window(ts_col, start, end)).withColumn(partition_col, partition_expr)
    target = read_table(spark, path)
    whole_days = all(datetime.datetime.fromisoformat(str(b)).time() == datetime.time() for b in (start, end))
    if target is None or whole_days:
        # A whole-day window owns its partitions outright: nothing stored in them is kept.
        replace_partitions(spark, new, path, partition_col, days)
        return
    kept = target.where(_in_partitions(partition_col, days) & ~in_window(ts_col, start, end))
    replace_partitions(spark, kept.unionByName(new, allowMissingColumns=True), path, partition_col, days)


def high_water_mark(target: DataFrame | None, ts_col: str):
    """The target's largest ``ts_col`` (one scalar), or None when the target is empty or absent."""
    if target is None:
        return None
    return target.agg(F.max(ts_col)).first()[0]


def high_water_rows(source: DataFrame, target: DataFrame | None, ts_col: str,
                    lookback: datetime.timedelta | None = None) -> DataFrame:
    """Source rows strictly later than the target's mark; all rows on a first run.

    The mark is computed before anything is written. ``lookback`` moves the mark back to admit
    late rows (merge on a key afterwards to avoid duplicates).
    """
    mark = high_water_mark(target, ts_col)
    if mark is None:
        return source
    if lookback is not None:
        mark = mark - lookback
    return source.where(F.col(ts_col) > F.lit(mark.isoformat(sep=" ")).cast(T.TimestampNTZType()))


def write_per_resource(df: DataFrame, name_col: str, root: str, mode: str = "overwrite") -> None:
    """One Parquet table per value of ``name_col``, as ``<root>/<name_col>=<value>``, in one job."""
    _write(df, root, name_col, mode, {"partitionOverwriteMode": "dynamic"} if mode == "overwrite" else None)


def observed_write(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` and return how many rows the write itself saw (no second pass)."""
    from pyspark.sql import Observation
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


__all__ = [
    "DuplicateKeyError", "append", "day_partitions", "delete_insert", "has_data",
    "high_water_mark", "high_water_rows", "merge_upsert", "observed_write", "overwrite",
    "partition_cluster_write", "path_exists", "read_table", "read_write", "replace_partitions", "replace_window",
    "repartition_write", "reject_duplicate_keys", "versions", "write_new", "write_per_resource",
]
