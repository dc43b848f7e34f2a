"""Loading jobs over a folder of raw tables: extracts, slice plans, month rewrites, partitioned copies."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import writers as w
from meterline.plans import loading as ld
from meterline.plans.services import SERVICES
from meterline.session import fresh_location
from meterline.sources.files import read_named, table_path


def ingest_trip_months(spark: SparkSession, root: str, services: Sequence[str] = ("yellow",),
                       start: str = "2019-01-01", end: str = "2020-12-31", at: str = "2021-01-01 00:00:00",
                       landing: str | None = None) -> DataFrame:
    """Append the harmonised monthly extracts of ``services`` to a landing table; returns this run's rows."""
    feeds = {s: (read_named(spark, root, SERVICES[s].table), SERVICES[s].pickup) for s in services}
    result = ld.ingest_trip_months(spark, feeds, start, end, at, landing or fresh_location(spark, "landing"))
    if result.missing:
        print(f"months without rows, skipped: {', '.join(f'{s} {m:%Y-%m}' for s, m in result.missing)}")
    return result.rows


def load_missing_months(spark: SparkSession, root: str, service: str | None = None, year: int | None = None,
                        month: int | None = None, store: str | None = None, force: bool = False) -> DataFrame:
    """Load the requested (service, year, month) slices that ``store`` lacks, or all with ``force``.

    Returns every requested slice, 'existing' if its trip table holds that month, else 'new'.
    """
    requested = ld.expand_slices(read_named(spark, root, "trip_slices"), service, year, month)
    tables = {s.name: (read_named(spark, root, s.table), s.pickup) for s in SERVICES.values()}
    ld.load_missing_slices(spark, requested, tables, store or fresh_location(spark, "trip-slices"), force)
    return ld.slice_status(requested, ld.loaded_months(tables))


def hvfhv_month_to_parquet(spark: SparkSession, root: str, month: str = "2020-01-01",
                           store: str | None = None) -> DataFrame:
    """One month of high-volume trips rewritten as 24 Parquet files under a saved schema, read back."""
    store = store or fresh_location(spark, "hvfhv-month")
    return ld.month_to_parquet(spark, read_named(spark, root, "hvfhv_trips"), "pickup_datetime", month,
                               f"{store}/{month[:7]}", f"{store}/schema")


def _copies(spark: SparkSession, root: str, store: str | None) -> ld.PartitionedCopies:
    store = store or fresh_location(spark, "yellow-tables")
    return ld.publish_trip_tables(spark, table_path(root, "yellow_trips"), store, "tpep_pickup_datetime",
                                  "VendorID", f"yellow_trips_external_{uuid.uuid4().hex[:8]}")


def partitioned_trip_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the yellow tables (external, plain, by day) and count rows per day partition."""
    return ld.rows_per_day(spark, _copies(spark, root, store).by_day)


def vendors_in_date_range(spark: SparkSession, root: str, d1: str = "2019-03-01", d2: str = "2019-03-15",
                          store: str | None = None) -> DataFrame:
    """Distinct vendors with pickups dated d1..d2, read from a table partitioned by day.

    The range's days are loaded anew from the source first, so the answer is never older than it; other
    days are neither read nor written."""
    store = store or fresh_location(spark, "yellow-tables")
    by_day = f"{store}/range_by_day"
    rows = ld.flat_in_date_range(read_named(spark, root, "yellow_trips"), "tpep_pickup_datetime", d1, d2)
    days = [d.date() for d in pd.date_range(d1, d2)]
    w.replace_partitions(spark, rows.withColumn(ld.DAY_COL, F.to_date("tpep_pickup_datetime")), by_day, ld.DAY_COL, days)
    return ld.in_date_range(spark, by_day, d1, d2).select("VendorID").distinct()
