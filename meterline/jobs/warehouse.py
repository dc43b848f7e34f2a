"""Warehouse jobs over a folder of raw tables (``<root>/<table>.parquet``).

Each function takes ``(spark, root)`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import truncate_month
from meterline.operators import quality as q
from meterline.plans import warehouse as wh
from meterline.sources.files import read_named


def staged_green(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """Green trips typed and renamed for the warehouse; rows without a vendor dropped."""
    return wh.stage_green(read_named(spark, root, "green_trips"), window)


def staged_yellow(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """Yellow trips typed and renamed for the warehouse; rows without a vendor dropped."""
    return wh.stage_yellow(read_named(spark, root, "yellow_trips"), window)


def staged_fhv(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """For-hire dispatches typed and renamed; rows without a dispatching base dropped."""
    return wh.stage_fhv(read_named(spark, root, "fhv_trips"), window)


def united_trips(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """Staged green and yellow trips as one table tagged by service."""
    return wh.union_trips(staged_green(spark, root, window), staged_yellow(spark, root, window))


def enriched_trips(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """United trips with a stable trip id and payment description, one row per trip."""
    return wh.enrich_trips(united_trips(spark, root, window), read_named(spark, root, "payment_types"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as a dimension keyed by location id."""
    return wh.zone_dimension(read_named(spark, root, "taxi_zones"))


def fact_trips(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The trip fact: enriched trips with both zone roles and the duration in minutes."""
    return wh.trip_fact(enriched_trips(spark, root, window), zones(spark, root))


def vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors present in the fact, with their names."""
    return wh.vendor_dimension(fact_trips(spark, root))


def zone_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pickup zone name, month and service, from the fact."""
    return wh.monthly_zone_revenue(fact_trips(spark, root))


def annual_revenue_of_listed_zones(spark: SparkSession, root: str, year: int = 2020,
                                   service: str = "Green",
                                   names=("Copper Hill", "Central Midtown", "Yarrow Landing", "Quarry Wharf")) -> DataFrame:
    """Listed pickup zones ranked by one year's revenue for one service."""
    return wh.annual_zone_revenue(zone_revenue_by_month(spark, root), zones(spark, root), year, service, names)


def trips_in_report_month(spark: SparkSession, root: str, month: str = "2019-10-01",
                          service: str = "Green") -> DataFrame:
    """Trips of one service in one revenue month, from the monthly report."""
    return wh.monthly_trip_total(zone_revenue_by_month(spark, root), month, service)


def revenue_joined_by_zone_name(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue joined to zones by exact zone name (names held by several ids repeat)."""
    return wh.zone_name_join_revenue(zone_revenue_by_month(spark, root), zones(spark, root))


def trips_with_unknown_zones(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose pickup or dropoff id has no zone, per service, role and id."""
    return wh.orphan_zone_trips(fact_trips(spark, root), zones(spark, root))


def busiest_pickup_zones(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The pickup zone names with the most trips, ranked."""
    return wh.top_pickup_zones(fact_trips(spark, root), n)


def fhv_trips_in_2019(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips picked up in 2019."""
    return wh.count_in_window(staged_fhv(spark, root), "pickup_datetime", "2019-01-01", "2020-01-01", "trips")


def fhv_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips per pickup month (a view of the staging output)."""
    return (staged_fhv(spark, root).groupBy(truncate_month("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def service_type_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Service types outside Green/Yellow in the united trips, the fact and the monthly report."""
    accepted = ["Green", "Yellow"]
    fact = fact_trips(spark, root)
    return reduce(DataFrame.unionByName, [
        q.check_accepted_values(united_trips(spark, root), "union_trips", "service_type", accepted),
        q.check_accepted_values(fact, "trip_fact", "service_type", accepted),
        q.check_accepted_values(wh.monthly_zone_revenue(fact), "monthly_zone_revenue", "service_type", accepted),
    ])


def fact_zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact zone ids that match no zone of the dimension, for both roles."""
    fact, dim = fact_trips(spark, root), zones(spark, root)
    return reduce(DataFrame.unionByName, [
        q.check_relationships(fact, "trip_fact", "pickup_location_id", dim, "location_id"),
        q.check_relationships(fact, "trip_fact", "dropoff_location_id", dim, "location_id"),
    ])


def declared_key_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated composite keys of the monthly report and the landing table."""
    monthly = zone_revenue_by_month(spark, root)
    landed = read_named(spark, root, "landed_trips")
    return q.check_unique_combination(monthly, "monthly_zone_revenue",
                                      ["pickup_zone", "revenue_month", "service_type"]).unionByName(
        q.check_unique_combination(landed, "landed_trips", ["vendorid", "tpep_pickup_datetime", "passenger_count"]))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup and dropoff zone pair, month and service, from the fact."""
    return wh.zone_pair_flows(fact_trips(spark, root))
