"""Building, refreshing and checking the stored trip warehouse.

Layout under one warehouse folder::

    int_trips_unioned/   united staging trips                 (stored)
    int_trips/           enriched, de-duplicated trips        (stored)
    dim_zones/           zone dimension                       (stored)
    fct_trips/           trip fact, partitioned by pickup month (stored)
    dim_vendors/         vendor dimension                     (stored)
    fct_monthly_zone_revenue/                                 (stored)

Staging results are temporary views only. Each stored step reads its input back from storage,
which cuts the lineage: a lost executor recomputes from the last stored table, not from the raw
files. The fact's schema is compared with its declaration before it is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.functions import truncate_month
from meterline.operators import quality as q
from meterline.operators import writers as w
from meterline.plans import warehouse as wh

FACT_PARTITION = "pickup_month"
FACT_KEY = "trip_id"

TABLES = ["int_trips_unioned", "int_trips", "dim_zones", "fct_trips", "dim_vendors", "fct_monthly_zone_revenue"]

# Declared checks of the warehouse tables.
WAREHOUSE_CHECKS = [
    q.Check("stg_green_tripdata", "not_null", {"columns": ["vendor_id", "pickup_datetime"]}),
    q.Check("stg_yellow_tripdata", "not_null", {"columns": ["vendor_id", "pickup_datetime"]}),
    q.Check("stg_fhv_tripdata", "not_null", {"columns": ["dispatching_base_num", "pickup_datetime"]}),
    q.Check("int_trips", "unique", {"column": "trip_id"}),
    q.Check("int_trips", "not_null", {"columns": ["trip_id", "vendor_id", "service_type", "pickup_datetime",
                                                  "total_amount"]}),
    q.Check("int_trips", "accepted_values", {"column": "service_type", "values": ["Green", "Yellow"]}),
    q.Check("dim_zones", "unique", {"column": "location_id"}),
    q.Check("dim_zones", "not_null", {"columns": ["location_id"]}),
    q.Check("dim_vendors", "unique", {"column": "vendor_id"}),
    q.Check("dim_vendors", "not_null", {"columns": ["vendor_id"]}),
    q.Check("fct_trips", "unique", {"column": "trip_id"}),
    q.Check("fct_trips", "not_null", {"columns": ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]}),
    q.Check("fct_trips", "accepted_values", {"column": "service_type", "values": ["Green", "Yellow"]}),
    q.Check("fct_trips", "relationships", {"column": "pickup_location_id", "parent": "dim_zones",
                                           "field": "location_id"}),
    q.Check("fct_trips", "relationships", {"column": "dropoff_location_id", "parent": "dim_zones",
                                           "field": "location_id"}),
    q.Check("fct_monthly_zone_revenue", "unique_combination",
            {"columns": ["pickup_zone", "revenue_month", "service_type"]}),
    q.Check("fct_monthly_zone_revenue", "not_null", {"columns": ["pickup_zone", "revenue_month", "service_type",
                                                                 "revenue_monthly_total_amount",
                                                                 "total_monthly_trips"]}),
    q.Check("fct_monthly_zone_revenue", "accepted_values", {"column": "service_type",
                                                            "values": ["Green", "Yellow"]}),
    q.Check("payment_type_lookup", "unique", {"column": "payment_type"}),
    q.Check("payment_type_lookup", "not_null", {"columns": ["payment_type"]}),
]


@dataclass
class RawInputs:
    green: DataFrame
    yellow: DataFrame
    fhv: DataFrame | None
    payments: DataFrame
    zones: DataFrame


def table_location(root: str, name: str) -> str:
    """Folder of a warehouse table under the warehouse root."""
    return f"{root.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored warehouse table; raises if it was never built."""
    df = w.read_table(spark, table_location(root, name))
    if df is None:
        raise FileNotFoundError(f"warehouse table {name} is not stored under {root}")
    return df


def stored_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored fact without its partition column, or None before the first build."""
    df = w.read_table(spark, table_location(root, "fct_trips"))
    return None if df is None else df.drop(FACT_PARTITION)


def _with_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, truncate_month("pickup_datetime"))


def register_staging_views(raw: RawInputs, dev: bool = False) -> dict[str, DataFrame]:
    """Staging results as temporary views (nothing is stored for them)."""
    window = wh.DEV_WINDOW if dev else None
    views = {"stg_green_tripdata": wh.stage_green(raw.green, window),
             "stg_yellow_tripdata": wh.stage_yellow(raw.yellow, window)}
    if raw.fhv is not None:
        views["stg_fhv_tripdata"] = wh.stage_fhv(raw.fhv, window)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build(spark: SparkSession, raw: RawInputs, root: str, dev: bool = False) -> DataFrame:
    """Full build of every stored table; returns the stored monthly zone revenue.

    The fact's columns are checked against its declaration first; a mismatch raises before
    anything is written.
    """
    views = register_staging_views(raw, dev)
    united = wh.union_trips(views["stg_green_tripdata"], views["stg_yellow_tripdata"])
    q.enforce_contract(wh.trip_fact(wh.enrich_trips(united, raw.payments), wh.zone_dimension(raw.zones)), wh.FACT_SCHEMA)
    w.overwrite(united, table_location(root, "int_trips_unioned"))
    w.overwrite(wh.enrich_trips(read_stored(spark, root, "int_trips_unioned"), raw.payments),
                table_location(root, "int_trips"))
    w.overwrite(wh.zone_dimension(raw.zones), table_location(root, "dim_zones"))
    fact = wh.trip_fact(read_stored(spark, root, "int_trips"), read_stored(spark, root, "dim_zones"))
    w.overwrite(_with_partition(fact), table_location(root, "fct_trips"), FACT_PARTITION)
    rebuild_marts(spark, root)
    return read_stored(spark, root, "fct_monthly_zone_revenue")


def rebuild_marts(spark: SparkSession, root: str) -> None:
    """Rebuild the vendor dimension and the monthly report from the stored fact."""
    fact = stored_fact(spark, root)
    w.overwrite(wh.vendor_dimension(fact), table_location(root, "dim_vendors"))
    w.overwrite(wh.monthly_zone_revenue(fact), table_location(root, "fct_monthly_zone_revenue"))


def full_refresh_fact(spark: SparkSession, fact: DataFrame, root: str, in_time_order: bool = False) -> DataFrame:
    """Replace the stored fact from scratch: stored rows, extra columns and the high-water
    state are discarded. ``fact`` must be computed from the raw inputs, not from the store.
    Trips that come from ``warehouse.in_time_order`` are stored without another shuffle if the call says so."""
    q.enforce_contract(fact, wh.FACT_SCHEMA)
    w.overwrite(_with_partition(fact), table_location(root, "fct_trips"), FACT_PARTITION, as_dealt=in_time_order)
    return stored_fact(spark, root)


def incremental_refresh(spark: SparkSession, source_fact: DataFrame, root: str) -> DataFrame:
    """Merge source trips later than the stored high-water mark on ``trip_id``, then rebuild
    the marts. An empty or absent stored fact takes every source row. Columns new in the source
    are appended to the stored schema. A second refresh on the same source changes nothing."""
    path = table_location(root, "fct_trips")
    current = stored_fact(spark, root)
    batch = w.high_water_rows(source_fact, current, "pickup_datetime")
    w.merge_upsert(spark, _with_partition(batch), path, [FACT_KEY], FACT_PARTITION)
    rebuild_marts(spark, root)
    return stored_fact(spark, root)


def check_suite(spark: SparkSession, raw: RawInputs, root: str, dev: bool = False) -> DataFrame:
    """The declared warehouse checks over the stored tables and staging views; one row each."""
    views = register_staging_views(raw, dev)
    tables = dict(views)
    for name in ["int_trips", "dim_zones", "dim_vendors", "fct_monthly_zone_revenue"]:
        tables[name] = read_stored(spark, root, name)
    tables["fct_trips"] = stored_fact(spark, root)
    tables["payment_type_lookup"] = raw.payments
    checks = [c for c in WAREHOUSE_CHECKS if c.target in tables]
    return q.run_checks(tables, checks)
