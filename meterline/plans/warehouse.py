"""The trip warehouse: staging, union, enrichment, star schema and revenue reports.

Data flow (all lazy until a report is written)::

    green ─ stage_green ─┐
                         ├─ union_trips ─ enrich_trips ─ trip_fact ─ monthly_zone_revenue
    yellow ─ stage_yellow┘       (payment lookup)   (zones x2)     ├─ vendor_dimension
                                                                   └─ ...reports

Two shuffles reach the monthly report: the de-duplication window in ``enrich_trips`` and the
final aggregate. Lookups (payments, zones) are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import (
    MONEY,
    duration_minutes,
    epoch_micros,
    in_window,
    int_of,
    money,
    surrogate_key,
    truncate_month,
    vendor_name,
)
from meterline.operators.transforms import dedup_keep_first, lookup, unpivot_roles

# The eight money columns of a trip, in report order.
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]

# Development window applied to staging when a build runs in dev mode.
DEV_WINDOW = ("2019-01-01", "2019-02-01")

# Declared columns and types of the trip fact, checked before every write of it.
FACT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("dropoff_borough", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("trip_duration_minutes", T.LongType()),
    T.StructField("fare_amount", MONEY),
    T.StructField("extra", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("ehail_fee", MONEY),
    T.StructField("improvement_surcharge", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("payment_type_description", T.StringType()),
])

UNION_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                 "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                 "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type", "service_type"]

ENRICHED_COLUMNS = ["trip_id", *UNION_COLUMNS, "payment_type_description"]


def _window(df: DataFrame, col: str, window: tuple | None) -> DataFrame:
    return df if window is None else df.where(in_window(col, *window))


def stage_green(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Typed, renamed green trips; rows without a vendor dropped; congestion surcharge not carried.

    Codes that cannot be read as integers become NULL; ``ehail_fee`` is parsed from text and
    text that is not a number fails the job.
    """
    df = _window(raw.where(F.col("VendorID").isNotNull()), "lpep_pickup_datetime", window)
    return df.select(
        int_of(df, "VendorID").alias("vendor_id"),
        int_of(df, "RatecodeID", strict=False).alias("rate_code_id"),
        int_of(df, "PULocationID").alias("pickup_location_id"),
        int_of(df, "DOLocationID").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        int_of(df, "passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        int_of(df, "trip_type", strict=False).alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        money(F.trim(F.col("ehail_fee").cast("string"))).alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        int_of(df, "payment_type", strict=False).alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Typed, renamed yellow trips; rows without a vendor dropped; all casts strict."""
    df = _window(raw.where(F.col("VendorID").isNotNull()), "tpep_pickup_datetime", window)
    return df.select(
        int_of(df, "VendorID").alias("vendor_id"),
        int_of(df, "RatecodeID").alias("rate_code_id"),
        int_of(df, "PULocationID").alias("pickup_location_id"),
        int_of(df, "DOLocationID").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        int_of(df, "passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        int_of(df, "payment_type").alias("payment_type"),
    )


def stage_fhv(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Typed, renamed for-hire dispatches; rows without a dispatching base dropped.

    Base numbers keep their exact text (case and padding included).
    """
    df = _window(raw.where(F.col("dispatching_base_num").isNotNull()), "pickup_datetime", window)
    return df.select(
        F.col("dispatching_base_num").cast("string"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        int_of(df, "PUlocationID").alias("pickup_location_id"),
        int_of(df, "DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("string").alias("sr_flag"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips as one bag tagged by service; yellow gets trip type 1, no e-hail fee."""
    g = green.withColumn("service_type", F.lit("Green"))
    y = (yellow.withColumn("trip_type", F.lit(1))
         .withColumn("ehail_fee", F.lit(0).cast(MONEY))
         .withColumn("service_type", F.lit("Yellow")))
    return g.select(*UNION_COLUMNS).unionByName(y.select(*UNION_COLUMNS))


def in_time_order(trips: DataFrame) -> DataFrame:
    """The trips dealt out by ranges of pickup time.

    ``enrich_trips`` then needs no shuffle of its own, and its trips can be stored by month as they lie.
    """
    return trips.repartitionByRange("pickup_datetime")


def enrich_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the payment description, keeping one row per trip.

    A trip is (vendor, pickup time, pickup zone, service); of its rows the earliest dropoff is
    kept, a NULL dropoff counting as latest. Remaining ties are broken on the other columns so
    the same row wins on every run.
    """
    keys = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
    df = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    df = lookup(df, payment_types, F.col("payment_type"), "payment_type",
                {"payment_type_description": F.col("description")})
    df = df.withColumn("payment_type_description",
                       F.coalesce(F.col("payment_type_description"), F.lit("Unknown")))
    order = [F.col("dropoff_datetime").asc_nulls_last(), F.col("total_amount").asc_nulls_last(),
             F.col("tip_amount").asc_nulls_last(), F.col("fare_amount").asc_nulls_last(),
             F.col("dropoff_location_id").asc_nulls_last(), F.col("passenger_count").asc_nulls_last(),
             F.col("trip_distance").asc_nulls_last(), F.col("payment_type").asc_nulls_last(),
             F.col("rate_code_id").asc_nulls_last(), F.col("store_and_fwd_flag").asc_nulls_last(),
             F.col("trip_type").asc_nulls_last(), F.col("ehail_fee").asc_nulls_last(),
             F.col("extra").asc_nulls_last(), F.col("mta_tax").asc_nulls_last(),
             F.col("tolls_amount").asc_nulls_last(), F.col("improvement_surcharge").asc_nulls_last()]
    kept = dedup_keep_first(df, keys, order)
    trip_id = surrogate_key("vendor_id", epoch_micros("pickup_datetime"), "pickup_location_id",
                            "service_type")
    return kept.withColumn("trip_id", trip_id).select(*ENRICHED_COLUMNS)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup keyed by ``location_id``; texts such as 'NA' stay values."""
    return zones.select(int_of(zones, "locationid").alias("location_id"),
                        F.col("borough").cast("string"), F.col("zone").cast("string"),
                        F.col("service_zone").cast("string"))


def trip_fact(enriched: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Enriched trips with borough and zone at both ends and the duration in minutes.

    Unmatched zone ids (such as 0) keep their trip with NULL names.
    """
    z = zones_dim.select("location_id", "borough", "zone")
    df = lookup(enriched, z, F.col("pickup_location_id"), "location_id",
                {"pickup_borough": F.col("borough"), "pickup_zone": F.col("zone")})
    df = lookup(df, z, F.col("dropoff_location_id"), "location_id",
                {"dropoff_borough": F.col("borough"), "dropoff_zone": F.col("zone")})
    df = df.withColumn("trip_duration_minutes",
                       duration_minutes("pickup_datetime", "dropoff_datetime"))
    return df.select(*FACT_SCHEMA.fieldNames())


def vendor_dimension(fact: DataFrame) -> DataFrame:
    """Vendors present in the fact, with their names."""
    return fact.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Zone ids sharing a name merge into one group; a NULL name is 'Unknown Zone'. Money sums stay
    decimal; means are the exact decimal sum over the non-NULL count, as doubles.
    """
    sums = [F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
            for c in MONEY_COLUMNS]
    return (
        fact.groupBy(F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
                     truncate_month("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
        .agg(*sums,
             F.count(F.lit(1)).alias("total_monthly_trips"),
             (F.sum("passenger_count").cast("double") / F.count("passenger_count")).alias("avg_monthly_passenger_count"),
             (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"))
    )


def annual_zone_revenue(monthly: DataFrame, zones_dim: DataFrame, year: int, service: str,
                        names: Sequence[str]) -> DataFrame:
    """Listed pickup zones ranked by one year's total revenue for one service.

    A name held by several zone ids is counted once: the zone side is reduced to distinct names
    before the join.
    """
    names = list(names)
    rev = (monthly.where((F.year("revenue_month") == year) & (F.col("service_type") == service)
                         & F.col("pickup_zone").isin(names))
           .groupBy("pickup_zone")
           .agg(F.sum("revenue_monthly_total_amount").cast(T.DecimalType(38, 3)).alias("annual_revenue")))
    zone_names = zones_dim.where(F.col("zone").isin(names)).select(F.col("zone")).distinct()
    out = rev.join(zone_names, rev.pickup_zone == zone_names.zone, "inner")
    return out.select("pickup_zone", "zone", "annual_revenue").orderBy(F.col("annual_revenue").desc())


def monthly_trip_total(monthly: DataFrame, month: str, service: str) -> DataFrame:
    """Trips of one service in one revenue month; NULL when no report row matches."""
    return (monthly.where((F.col("revenue_month") == F.lit(month).cast("date"))
                          & (F.col("service_type") == service))
            .agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))


def zone_name_join_revenue(monthly: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Monthly revenue joined to zones by exact name; names held by several ids repeat the revenue."""
    z = zones_dim.select("location_id", F.col("zone"))
    j = monthly.join(z, monthly.pickup_zone == z.zone, "inner")
    return j.select("pickup_zone", "location_id", "revenue_month", "service_type",
                    "revenue_monthly_total_amount")


def orphan_zone_trips(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Fact rows whose pickup or dropoff id matches no zone, counted per service, role and id."""
    roles = unpivot_roles(fact, {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
                          "location_id", ["service_type"])
    # Aggregate first: the anti join then sees one row per (service, role, id), not one per trip.
    counted = (roles.where(F.col("location_id").isNotNull())
               .groupBy("service_type", "role", "location_id").agg(F.count(F.lit(1)).alias("trips")))
    ids = zones_dim.select("location_id")
    return counted.join(ids, "location_id", "left_anti").select("service_type", "role", "location_id", "trips")


def top_pickup_zones(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zone names with the most trips, ranked; ties by name in code-point order."""
    counts = (fact.groupBy(F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    top = counts.orderBy(F.col("trip_count").desc(), F.col("pickup_zone").asc()).limit(n)
    w = Window.orderBy(F.col("trip_count").desc(), F.col("pickup_zone").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pickup_zone", "trip_count")


def count_in_window(df: DataFrame, col: str, start: str, end: str, name: str) -> DataFrame:
    """One row: rows of ``df`` whose ``col`` lies in [start, end)."""
    return df.where(in_window(col, start, end)).agg(F.count(F.lit(1)).alias(name))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup zone, dropoff zone) name pair, month and service.

    A NULL zone name reads 'Unknown Zone'. The aggregate is partial/final, so a hot pickup zone is
    summed on the map side before any row is shuffled.
    """
    unknown = F.lit("Unknown Zone")
    return (fact.groupBy(F.coalesce("pickup_zone", unknown).alias("pickup_zone"),
                         F.coalesce("dropoff_zone", unknown).alias("dropoff_zone"),
                         truncate_month("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_total_amount")))
