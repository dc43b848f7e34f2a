"""Jobs that read the raw feeds directly: counts, projections, encodings and raw checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import base_code, date_between, truncate_month
from meterline.operators import quality as q
from meterline.plans.services import RAW_TRIP_TABLES, SERVICES
from meterline.sources.files import read_named

# Declared schema of the landing table (timestamps without time zone).
LANDING_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])


def trip_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw trip table; the counts read only Parquet footers and row groups."""
    parts = [read_named(spark, root, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in RAW_TRIP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def trips_per_service_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips per service and pickup month across the four feeds."""
    parts = []
    for s in SERVICES.values():
        df = read_named(spark, root, s.table)
        parts.append(df.groupBy(truncate_month(s.pickup).alias("pickup_month"))
                     .agg(F.count(F.lit(1)).alias("trips"))
                     .select(F.lit(s.name).alias("service"), "pickup_month", "trips"))
    return reduce(DataFrame.unionByName, parts)


def distinct_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup zone ids of yellow trips, ids without a zone included."""
    return (read_named(spark, root, "yellow_trips")
            .agg(F.count_distinct("PULocationID").alias("zones")))


def zero_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero (negative zero included)."""
    return (read_named(spark, root, "yellow_trips").where(F.col("fare_amount") == F.lit(0.0))
            .agg(F.count(F.lit(1)).alias("trips")))


def approx_distinct_trip_keys(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct (vendor, pickup time, pickup zone); a NULL vendor is a value.

    Each task builds one sketch of 2^``lg_config_k`` registers and only sketches are shuffled and
    merged, so the cost stays one scan at any scale. With 16 the relative standard error is about
    0.4%, a fifth of the 2% tolerance. The estimate does not depend on row order or partitioning
    beyond that error.
    """
    df = read_named(spark, root, "yellow_trips")
    key = F.xxhash64(F.coalesce(F.col("VendorID").cast("string"), F.lit("\u0000null")),
                     F.col("tpep_pickup_datetime"), F.col("PULocationID"))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double")
                  .alias("distinct_trips_estimate"))


def license_trip_listing(spark: SparkSession, root: str, licence: str = "HV0102") -> DataFrame:
    """Pickup and dropoff times and zones of one licence's high-volume trips."""
    return (read_named(spark, root, "hvfhv_trips").where(F.col("hvfhs_license_num") == licence)
            .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"))


def hvfhv_dispatch_projection(spark: SparkSession, root: str) -> DataFrame:
    """Encoded base id, pickup and dropoff dates and zone ids of every high-volume trip."""
    df = read_named(spark, root, "hvfhv_trips")
    return df.select(base_code("dispatching_base_num").alias("base_id"),
                     F.to_date("pickup_datetime").alias("pickup_date"),
                     F.to_date("dropoff_datetime").alias("dropoff_date"),
                     "PULocationID", "DOLocationID")


def fhv_base_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every dispatching base as stored, its encoded id and its trip count.

    Counting runs before encoding, so the encoding is computed once per base, not per trip.
    """
    df = read_named(spark, root, "fhv_trips")
    counted = df.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return counted.select("dispatching_base_num", base_code("dispatching_base_num").alias("base_code"), "trips")


def vendors_in_date_range(spark: SparkSession, root: str, d1: str = "2019-03-01",
                          d2: str = "2019-03-15") -> DataFrame:
    """Distinct vendors with yellow pickups on calendar dates d1..d2 of the flat table.

    The date test is rewritten as a half-open timestamp range so Parquet row groups are skipped.
    """
    df = read_named(spark, root, "yellow_trips")
    lo = F.lit(d1).cast("timestamp_ntz")
    hi = F.date_add(F.lit(d2).cast("date"), 1).cast("timestamp_ntz")
    return (df.where((F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi))
            .select("VendorID").distinct())


def check_freshness(spark: SparkSession, root: str, now: str = "2021-01-02 00:00:00") -> DataFrame:
    """Pass, warn or error per raw feed from the age of its newest pickup at ``now``."""
    sources = {s: (read_named(spark, root, SERVICES[k].table), SERVICES[k].pickup)
               for s, k in [("green_trips", "green"), ("yellow_trips", "yellow"), ("fhv_trips", "fhv")]}
    return q.check_freshness(sources, now)


def check_landing_contract(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the landing table's schema and its declaration; reads no rows."""
    actual = read_named(spark, root, "landed_trips").schema
    return q.contract_differences(spark, actual, LANDING_SCHEMA)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of raw yellow trips."""
    return q.check_not_null(read_named(spark, root, "yellow_trips"), "yellow_trips")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Declared unique columns of the lookup tables."""
    zones = read_named(spark, root, "taxi_zones")
    return reduce(DataFrame.unionByName, [
        q.check_unique(zones, "taxi_zones", "locationid"),
        q.check_unique(zones, "taxi_zones", "zone"),
        q.check_unique(read_named(spark, root, "payment_types"), "payment_types", "payment_type"),
        q.check_unique(read_named(spark, root, "payment_lookup"), "payment_lookup", "payment_type_id"),
    ])


def check_landing_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated trip keys in the landing table."""
    return q.check_unique_combination(read_named(spark, root, "landed_trips"), "landed_trips",
                                      ["vendorid", "tpep_pickup_datetime", "passenger_count"])


def yellow_in_dates(spark: SparkSession, root: str, d1: str, d2: str) -> DataFrame:
    """Yellow trips picked up on calendar dates d1..d2."""
    return read_named(spark, root, "yellow_trips").where(date_between("tpep_pickup_datetime", d1, d2))


def dispatch_base_activity(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips per encoded dispatching base and pickup month, with distinct pickup zones.

    Grouping is on the stored base text; the encoding is applied to the small grouped result.
    """
    df = read_named(spark, root, "hvfhv_trips")
    per = (df.groupBy("dispatching_base_num", truncate_month("pickup_datetime").alias("pickup_month"))
           .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("PULocationID").alias("pickup_zones")))
    return per.select(base_code("dispatching_base_num").alias("base_id"), "dispatching_base_num",
                      "pickup_month", "trips", "pickup_zones")
