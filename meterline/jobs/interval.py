"""Interval jobs over a folder of raw tables: clean trips, the daily report and their checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import quality as q
from meterline.plans import interval as iv
from meterline.sources.files import read_named

CLEAN_NON_NEGATIVE = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]
CLEAN_POSITIVE = ["passenger_count", "trip_distance", "total_amount"]
REPORT_NON_NEGATIVE = ["total_fare", "total_tip", "total_amount", "min_fare"]
REPORT_POSITIVE = ["trip_count"]


def clean(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Clean staging trips of the landing table for the window [start, end); all rows by default."""
    return iv.clean_trips(read_named(spark, root, "landed_trips"), read_named(spark, root, "payment_lookup"),
                          start, end)


def clean_sorted(spark: SparkSession, root: str) -> DataFrame:
    """All clean trips, newest pickup first."""
    return iv.clean_display_order(clean(spark, root))


def report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The daily trip report over clean trips of the window."""
    return iv.daily_trip_report(clean(spark, root, start, end), start, end)


def report_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The daily trip report of all rows, newest day first."""
    return iv.report_display_order(report(spark, root))


def non_negative_values(spark: SparkSession, root: str) -> DataFrame:
    """Negative values in the money columns of clean trips and the daily report."""
    c = clean(spark, root)
    return reduce(DataFrame.unionByName, [
        q.check_non_negative(c, "clean_trips", CLEAN_NON_NEGATIVE),
        q.check_non_negative(iv.daily_trip_report(c), "daily_trip_report", REPORT_NON_NEGATIVE),
    ])


def positive_values(spark: SparkSession, root: str) -> DataFrame:
    """Zero or negative values in columns declared positive, in clean trips and the report."""
    c = clean(spark, root)
    return reduce(DataFrame.unionByName, [
        q.check_positive(c, "clean_trips", CLEAN_POSITIVE),
        q.check_positive(iv.daily_trip_report(c), "daily_trip_report", REPORT_POSITIVE),
    ])


def window_duplicates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Whether clean trip ids are all present and distinct in the window."""
    return q.check_window_duplicates(clean(spark, root, start, end), "trip_id")


def payment_coverage(spark: SparkSession, root: str, start=None, end=None,
                     threshold: float = 0.95) -> DataFrame:
    """Whether more than the threshold share of clean trips carry a payment name."""
    return q.check_coverage(clean(spark, root, start, end), F.col("payment_type_name").isNotNull(),
                            threshold).select("rows", "named", "share", "status")


def positive_trip_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Whether every daily report row in the window has a positive trip count."""
    r = report(spark, root, start, end)
    return q.check_all_rows(r, F.col("trip_count") > 0).select("rows", "failing", "status")


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and trip share per payment name and pickup month of clean trips."""
    return iv.payment_mix_by_month(clean(spark, root))
