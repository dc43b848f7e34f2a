"""Loads from the paged trip API and the keyed base registry into normalised tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import writers as w
from meterline.sources import pages as pg
from meterline.sources.files import read_named

# Record layout of the trip feeds.
TRIP_RECORD = T.StructType([
    T.StructField("trip_ref", T.StringType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("pickup_at", T.TimestampNTZType()),
    T.StructField("dropoff_at", T.TimestampNTZType()),
    T.StructField("zones", T.StructType([T.StructField("pickup", T.LongType()),
                                         T.StructField("dropoff", T.LongType())])),
    T.StructField("passengers", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("fare", T.StructType([T.StructField("amount", T.DoubleType()),
                                        T.StructField("tip", T.DoubleType()),
                                        T.StructField("currency", T.StringType())])),
    T.StructField("payment", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])

# Value layout of the base registry, keyed by base number.
BASE_RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("licence", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("addresses", T.ArrayType(T.StructType([T.StructField("street", T.StringType()),
                                                         T.StructField("zone", T.LongType())]))),
])


def json_select_records(spark: SparkSession, root: str) -> DataFrame:
    """Every stored API response split into records (array elements or keyed object values)."""
    return pg.select_records(read_named(spark, root, "api_pages"))


def rest_pages_read(spark: SparkSession, source: pg.PagedSource, feeds: Sequence[str], store: str) -> DataFrame:
    """Pages read per feed up to its first empty page, with their record counts."""
    return pg.read_pages(spark, source, feeds, f"{store}/_pages").select("feed", "page", "records")


def rest_trip_pages_load(spark: SparkSession, source: pg.PagedSource, feeds: Sequence[str],
                         dataset: str) -> DataFrame:
    """Load trip feeds into ``trips`` (flattened) and ``trips__tags`` under a fresh dataset folder."""
    pages = pg.read_pages(spark, source, feeds, f"{dataset}/_pages")
    records = pg.select_records(pages)
    tables = pg.normalise(records, TRIP_RECORD, ["feed", "page", "position"], "trips")
    for name, df in tables.items():
        w.write_new(df, f"{dataset}/{name}")
    return w.read_table(spark, f"{dataset}/trips")


def keyed_base_registry_load(spark: SparkSession, source: pg.PagedSource, feeds: Sequence[str],
                             dataset: str) -> DataFrame:
    """Load the keyed base registry: one row per base, the value from the highest page kept,
    addresses in ``bases__addresses``. The dataset is replaced on every run."""
    w.overwrite(spark.createDataFrame([], f"{pg.PAGE_SCHEMA}, records int, missing boolean"), f"{dataset}/_pages")  # earlier runs' pages
    pages = pg.read_pages(spark, source, feeds, f"{dataset}/_pages")
    entries = pg.select_records(pages).withColumnRenamed("record_key", "base_num")
    latest = (entries.withColumn("__rn", F.row_number().over(
        Window.partitionBy("feed", "base_num").orderBy(F.col("page").desc(), F.col("position").desc())))
        .where(F.col("__rn") == 1).drop("__rn"))
    tables = pg.normalise(latest, BASE_RECORD, ["feed", "base_num"], "bases")
    addresses = tables["bases__addresses"].withColumnRenamed("index", "position")
    w.overwrite(tables["bases"], f"{dataset}/bases")
    w.overwrite(addresses, f"{dataset}/bases__addresses")
    return w.read_table(spark, f"{dataset}/bases")


def nested_document_tables(spark: SparkSession, documents: DataFrame, dataset: str) -> DataFrame:
    """Store nested trip documents as linked tables; returns every record's tags with what they belong to.

    ``documents`` has ``feed``, ``page``, ``fetched_at`` and the JSON text ``document`` with its list
    of ``records``. Tables: ``documents``, ``documents__records`` and ``documents__records__tags``.
    """
    schema = T.StructType([T.StructField("records", T.ArrayType(TRIP_RECORD))])
    for name, df in pg.normalise(documents, schema, ["feed", "page"], "documents", "document").items():
        w.overwrite(df if name != "documents" else documents.drop("document"), f"{dataset}/{name}")
    roots, records, tags = (w.read_table(spark, f"{dataset}/documents{n}") for n in ("", "__records", "__records__tags"))
    records = records.select("feed", "page", F.col("index").alias("records__index"), "trip_ref")
    return tags.join(records, ["feed", "page", "records__index"]).join(roots, ["feed", "page"]).select(
        "feed", "page", "fetched_at", F.col("records__index").alias("record_index"), "trip_ref",
        F.col("index").alias("tag_index"), F.col("value").alias("tag"))
