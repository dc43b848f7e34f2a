"""Loading monthly slices: harmonised extracts, slice planning, month rewrites, partitioned copies."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.functions import date_between, truncate_month
from meterline.operators import writers as w
from meterline.sources.files import load_schema, save_schema

# Columns of the landing table, in stored order, with the type a missing column takes.
LANDING_COLUMNS = [
    ("vendorid", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("ratecodeid", "int"),
    ("store_and_fwd_flag", "string"), ("pulocationid", "int"), ("dolocationid", "int"), ("payment_type", "int"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("ehail_fee", "string"), ("trip_type", "int"),
]


def months_touched(start, end) -> list[datetime.date]:
    """First days of every calendar month that [start, end] touches, end month included."""
    s = datetime.date.fromisoformat(str(start)[:10]).replace(day=1)
    e = datetime.date.fromisoformat(str(end)[:10]).replace(day=1)
    out = []
    while s <= e:
        out.append(s)
        s = (s + datetime.timedelta(days=32)).replace(day=1)
    return out


def harmonise(df: DataFrame, service: str, at: str) -> DataFrame:
    """Lower-case names, green's ``lpep_`` times as ``tpep_``, a pickup copy, service and extraction time.

    Values keep their source types; a column the service lacks is NULL.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns])
    renamed = lowered.withColumnsRenamed({c: "tpep_" + c[len("lpep_"):] for c in lowered.columns if c.startswith("lpep_")})
    present = set(renamed.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in LANDING_COLUMNS]
    return renamed.select(*cols, F.lit(service).alias("taxi_type"),
                          F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                          F.lit(at).cast("timestamp_ntz").alias("extracted_at"))


@dataclass
class IngestResult:
    rows: DataFrame
    missing: list


def ingest_trip_months(spark: SparkSession, feeds: dict[str, tuple[DataFrame, str]], start, end, at: str,
                       landing: str) -> IngestResult:
    """Append the harmonised rows of every service-month that [start, end] touches to ``landing``.

    ``feeds`` maps a service to (raw trips, pickup column). Service-months without rows are
    reported in ``missing``; the months present are observed during the append itself. A rerun
    appends again (later cleaning keeps one row per trip).
    """
    months = months_touched(start, end)
    lo = F.lit(months[0].isoformat()).cast("timestamp_ntz")
    hi = F.lit((months[-1] + datetime.timedelta(days=32)).replace(day=1).isoformat()).cast("timestamp_ntz")
    parts = []
    for service, (df, pickup) in feeds.items():
        picked = df.where((F.col(pickup) >= lo) & (F.col(pickup) < hi))
        parts.append(harmonise(picked, service, at))
    rows = reduce(DataFrame.unionByName, parts)
    obs = Observation("months_landed")
    observed = rows.observe(obs, F.collect_set(F.concat_ws("|", "taxi_type",
                                                           F.date_format(truncate_month("tpep_pickup_datetime"), "yyyy-MM-dd"))).alias("seen"))
    run = w.append(observed, landing)
    seen = set(obs.get["seen"] or [])
    missing = [(s, m) for s in feeds for m in months if f"{s}|{m.isoformat()}" not in seen]
    return IngestResult(w.read_write(spark, landing, run).select(*[c for c, _ in LANDING_COLUMNS], "taxi_type", "pickup_datetime", "extracted_at"),
                        missing)


def expand_slices(slices: DataFrame, service: str | None = None, year: int | None = None,
                  month: int | None = None) -> DataFrame:
    """Every (taxi_type, year, month) combination of each request row, once; filters optional."""
    out = (slices.select(F.explode("taxi_types").alias("taxi_type"), "years", "months")
           .select("taxi_type", F.explode("years").alias("year"), "months")
           .select("taxi_type", "year", F.explode("months").alias("month"))
           .distinct())
    if service is not None:
        out = out.where(F.col("taxi_type") == service)
    if year is not None:
        out = out.where(F.col("year") == year)
    if month is not None:
        out = out.where(F.col("month") == month)
    return out


def loaded_months(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(taxi_type, year, month) holding at least one row, per service table; aggregated per table."""
    parts = [df.select(F.year(col).alias("year"), F.month(col).alias("month")).distinct()
             .select(F.lit(service).alias("taxi_type"), "year", "month") for service, (df, col) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def slice_status(slices: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each requested slice marked 'existing' when loaded holds it, else 'new'."""
    marks = loaded.distinct().withColumn("__here", F.lit(True))
    return (slices.join(marks, ["taxi_type", "year", "month"], "left")
            .select("taxi_type", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.when(F.col("__here"), "existing").otherwise("new").alias("status")))


def load_missing_slices(spark: SparkSession, requested: DataFrame, sources: dict[str, tuple[DataFrame, str]],
                        target: str, force: bool = False) -> DataFrame:
    """Load into ``target`` (partitioned by taxi_type, year, month) only the slices it lacks.

    With ``force`` the requested slices are reloaded even if present, and those whose source has
    no rows any more are emptied. A rerun after an interruption loads only what is still missing.
    Every load stores the columns of all ``sources``, whichever services it is for. Returns the
    slices loaded.
    """
    keys = ["taxi_type", "year", "month"]
    stored = w.read_table(spark, target)
    have = (stored.select(keys).distinct() if stored is not None
            else spark.createDataFrame([], "taxi_type string, year int, month int"))
    wanted = (requested if force else requested.join(have, keys, "left_anti")).select(keys).collect()
    todo = spark.createDataFrame(wanted, requested.select(keys).schema)
    if not wanted:
        return todo
    emptied = todo.join(have, keys, "left_semi").join(loaded_months(sources), keys, "left_anti").collect() if force else []
    parts = []
    for service, (df, col) in sources.items():
        months = todo.where(F.col("taxi_type") == service).select("year", "month")
        rows = df.withColumn("year", F.year(col)).withColumn("month", F.month(col)).join(
            F.broadcast(months), ["year", "month"], "left_semi")
        parts.append(rows.withColumn("taxi_type", F.lit(service)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(target))
    for r in emptied:
        folder = "/".join(w.partition_folder(k, r[k]) for k in keys)
        spark.createDataFrame([], rows.drop(*keys).schema).write.mode("overwrite").parquet(f"{target}/{folder}")
    return todo


def month_to_parquet(spark: SparkSession, df: DataFrame, ts_col: str, month: str, out: str, schema_path: str,
                     files: int = 24) -> DataFrame:
    """Rewrite one calendar month of ``df`` as ``files`` Parquet files; returns the copy read back.

    The month's schema is captured once and saved as JSON; the read-back uses the saved schema.
    The write fails if ``out`` already exists.
    """
    first = datetime.date.fromisoformat(month[:10]).replace(day=1)
    nxt = (first + datetime.timedelta(days=32)).replace(day=1)
    rows = df.where((F.col(ts_col) >= F.lit(first.isoformat()).cast("timestamp_ntz"))
                    & (F.col(ts_col) < F.lit(nxt.isoformat()).cast("timestamp_ntz")))
    save_schema(spark, rows.schema, schema_path)
    rows.repartition(files).write.mode("errorifexists").parquet(out)
    return spark.read.schema(load_schema(spark, schema_path)).parquet(out)


@dataclass
class PartitionedCopies:
    external: str
    plain: str
    by_day: str


DAY_COL = "pickup_date"


def publish_trip_tables(spark: SparkSession, source_path: str, store: str, ts_col: str, cluster_col: str,
                        external_name: str) -> PartitionedCopies:
    """An external table over the source files, a plain stored copy, and a copy partitioned by
    pickup date with rows ordered by ``cluster_col`` inside each partition."""
    from meterline.sources.files import external_table
    external_table(spark, external_name, source_path)
    src = spark.read.parquet(source_path)
    plain, by_day = f"{store}/plain", f"{store}/by_day"
    src.write.parquet(plain)
    w.partition_cluster_write(src.withColumn(DAY_COL, F.to_date(ts_col)), DAY_COL, [cluster_col], by_day)
    return PartitionedCopies(external_name, plain, by_day)


def rows_per_day(spark: SparkSession, by_day: str) -> DataFrame:
    """Rows per partition of the day-partitioned copy."""
    return spark.read.parquet(by_day).groupBy(DAY_COL).agg(F.count(F.lit(1)).alias("trips"))


def in_date_range(spark: SparkSession, by_day: str, d1: str, d2: str) -> DataFrame:
    """Rows of the day-partitioned copy dated d1..d2; only those partitions are listed and read."""
    return w.read_table(spark, by_day).where(F.col(DAY_COL).between(F.lit(d1).cast("date"), F.lit(d2).cast("date")))


def flat_in_date_range(df: DataFrame, ts_col: str, d1: str, d2: str) -> DataFrame:
    """Rows of an unpartitioned table whose ``ts_col`` falls on dates d1..d2."""
    return df.where(date_between(ts_col, d1, d2))


__all__ = ["IngestResult", "PartitionedCopies", "expand_slices", "harmonise", "in_date_range", "ingest_trip_months",
           "load_missing_slices", "loaded_months", "month_to_parquet", "months_touched", "publish_trip_tables",
           "rows_per_day", "slice_status"]
