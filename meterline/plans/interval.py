"""The interval job: land monthly extracts, clean a time window, report per day.

``ingest_trip_months`` appends harmonised extracts to the landing table; ``clean_trips`` turns
the landing rows of a window into staging trips (validate, keep the latest extract per trip,
readable id, payment name); ``daily_trip_report`` summarises staging trips per day. The stored
versions of both are refreshed one window at a time by ``meterline.plans.interval_run``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import composite_key, in_window, int_of, timestamp_digits, truncate_month
from meterline.operators.transforms import dedup_keep_first, lookup

# Columns of staging trips, in stored order.
CLEAN_COLUMNS = ["trip_id", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag",
                 "pulocation_id", "dolocation_id", "payment_type", "payment_type_name",
                 "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
                 "pickup_datetime", "taxi_type", "extracted_at"]

REPORT_COLUMNS = ["pickup_date", "taxi_type", "payment_type_name", "trip_count", "total_fare",
                  "total_tip", "total_amount", "avg_fare", "avg_tip", "avg_trip_distance",
                  "avg_passenger_count", "max_fare", "min_fare"]

# A landing row must carry these to be a trip.
REQUIRED = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
            "trip_distance", "payment_type", "total_amount"]

# Identity of a trip across extracts.
TRIP_KEYS = ["vendorid", "tpep_pickup_datetime", "passenger_count"]


def valid_landed(landed: DataFrame, start=None, end=None) -> DataFrame:
    """Landing rows of the window [start, end) on pickup_datetime that pass validation."""
    cond = in_window("pickup_datetime", start, end)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("passenger_count") > 0) & (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
    return landed.where(cond)


def latest_extract_order() -> list:
    """Newest extract first; the remaining columns only make the pick repeatable."""
    return [F.col("extracted_at").desc_nulls_last(), F.col("tpep_dropoff_datetime").desc_nulls_last(),
            F.col("total_amount").desc_nulls_last(), F.col("tip_amount").desc_nulls_last(),
            F.col("fare_amount").desc_nulls_last(), F.col("pulocationid").asc_nulls_last(),
            F.col("dolocationid").asc_nulls_last(), F.col("trip_distance").desc_nulls_last(),
            F.col("payment_type").asc_nulls_last(), F.col("taxi_type").asc_nulls_last(),
            F.col("pickup_datetime").asc_nulls_last(), F.col("store_and_fwd_flag").asc_nulls_last(),
            F.col("ratecodeid").asc_nulls_last(), F.col("extra").asc_nulls_last(),
            F.col("mta_tax").asc_nulls_last(), F.col("tolls_amount").asc_nulls_last()]


def shape_clean(df: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Typed, renamed staging columns with ``trip_id`` and the payment name."""
    typed = df.select(
        int_of(df, "vendorid").alias("vendor_id"),
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
        int_of(df, "passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double"),
        int_of(df, "ratecodeid").alias("ratecode_id"),
        F.col("store_and_fwd_flag").cast("string"),
        int_of(df, "pulocationid").alias("pulocation_id"),
        int_of(df, "dolocationid").alias("dolocation_id"),
        int_of(df, "payment_type").alias("payment_type"),
        *[F.col(c).cast("double").alias(c) for c in
          ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]],
        F.col("pickup_datetime"), F.col("taxi_type").cast("string"), F.col("extracted_at"),
    )
    typed = typed.withColumn("trip_id", composite_key("vendor_id", timestamp_digits("tpep_pickup_datetime"),
                                                       "passenger_count"))
    named = lookup(typed, payment_lookup, F.col("payment_type"), "payment_type_id",
                   {"payment_type_name": F.col("payment_type_name")})
    named = named.withColumn("payment_type_name", F.coalesce("payment_type_name", F.lit("unknown")))
    return named.select(*CLEAN_COLUMNS)


def clean_trips(landed: DataFrame, payment_lookup: DataFrame, start=None, end=None,
                keys: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """Staging trips for the window [start, end): validated, latest extract per trip, named.

    Validation runs before de-duplication: an invalid newer copy does not hide a valid older one.
    """
    valid = valid_landed(landed, start, end)
    latest = dedup_keep_first(valid, list(keys), latest_extract_order())
    return shape_clean(latest, payment_lookup)


def daily_trip_report(clean: DataFrame, start=None, end=None) -> DataFrame:
    """Per pickup date, taxi type and payment name: count, totals, means and fare extremes."""
    df = clean.where(in_window("pickup_datetime", start, end))
    return (
        df.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                   F.coalesce(F.col("taxi_type"), F.lit("unknown")).alias("taxi_type"),
                   F.coalesce(F.col("payment_type_name"), F.lit("unknown")).alias("payment_type_name"))
        .agg(F.count(F.lit(1)).alias("trip_count"),
             F.sum("fare_amount").alias("total_fare"),
             F.sum("tip_amount").alias("total_tip"),
             F.sum("total_amount").alias("total_amount"),
             F.avg("fare_amount").alias("avg_fare"),
             F.avg("tip_amount").alias("avg_tip"),
             F.avg("trip_distance").alias("avg_trip_distance"),
             F.avg("passenger_count").cast("double").alias("avg_passenger_count"),
             F.max("fare_amount").alias("max_fare"),
             F.min("fare_amount").alias("min_fare"))
        .select(*REPORT_COLUMNS)
    )


def report_display_order(report: DataFrame) -> DataFrame:
    """Report rows, newest day first, then taxi type and payment name."""
    return report.orderBy(F.col("pickup_date").desc(), F.col("taxi_type").asc(), F.col("payment_type_name").asc())


def clean_display_order(clean: DataFrame) -> DataFrame:
    """Clean trips, newest pickup first (a global sort, for display)."""
    return clean.orderBy(F.col("tpep_pickup_datetime").desc())


def payment_mix_by_month(clean: DataFrame) -> DataFrame:
    """Per pickup month and payment name: trips, revenue and the share of the month's trips.

    The share is a window over the small aggregated result, partitioned by month.
    """
    per = (clean.groupBy(truncate_month("pickup_datetime").alias("pickup_month"),
                         F.coalesce("payment_type_name", F.lit("unknown")).alias("payment_type_name"))
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return per.withColumn("trip_share", F.col("trips").cast("double") / month_total)
