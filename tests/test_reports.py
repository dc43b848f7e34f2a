"""Report semantics that multiset comparisons cannot see: display order and repeated zone names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterline.jobs import interval as ji
from meterline.jobs import warehouse as jw
from meterline.plans import warehouse as wh


def test_display_orders(spark, sf0001):
    rep = [(r.pickup_date, r.taxi_type, r.payment_type_name) for r in ji.report_sorted(spark, sf0001).collect()]
    assert rep == sorted(rep, key=lambda r: (-r[0].toordinal(), r[1], r[2]))
    clean = [r.tpep_pickup_datetime for r in ji.clean_sorted(spark, sf0001).collect()]
    assert clean == sorted(clean, reverse=True)
    top = jw.busiest_pickup_zones(spark, sf0001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [(-r.trip_count, r.pickup_zone) for r in top] == sorted((-r.trip_count, r.pickup_zone) for r in top)


def monthly_rows(spark, rows):
    schema = ("pickup_zone string, revenue_month date, service_type string, revenue_monthly_total_amount decimal(28,3)")
    return spark.createDataFrame(rows, schema)


def test_name_join_repeats_revenue_but_annual_ranking_counts_once(spark):
    zones = spark.createDataFrame([(56, "Southport", "Copper Hill", "Outer"), (57, "Westbank", "Copper Hill", "Outer"),
                                   (199, "Westbank", "Yarrow Landing", "Core"), (200, "Westbank", "Yarrow Landing ", "Outer")],
                                  "location_id int, borough string, zone string, service_zone string")
    monthly = monthly_rows(spark, [("Copper Hill", dt.date(2020, 1, 1), "Green", Decimal("10.000")),
                                   ("Copper Hill", dt.date(2020, 2, 1), "Green", Decimal("5.500")),
                                   ("Yarrow Landing", dt.date(2020, 1, 1), "Green", Decimal("3.000")),
                                   ("Unknown Zone", dt.date(2020, 1, 1), "Green", Decimal("1.000"))])
    joined = wh.zone_name_join_revenue(monthly, zones).collect()
    assert sorted((r.pickup_zone, r.location_id) for r in joined if r.pickup_zone == "Copper Hill") == [
        ("Copper Hill", 56), ("Copper Hill", 56), ("Copper Hill", 57), ("Copper Hill", 57)]
    assert all(r.pickup_zone != "Unknown Zone" for r in joined)
    assert [(r.location_id) for r in joined if r.pickup_zone == "Yarrow Landing"] == [199]
    annual = wh.annual_zone_revenue(monthly, zones, 2020, "Green",
                                    ["Copper Hill", "Yarrow Landing", "Quarry Wharf"]).collect()
    assert [(r.pickup_zone, r.annual_revenue) for r in annual] == [("Copper Hill", Decimal("15.500")),
                                                                   ("Yarrow Landing", Decimal("3.000"))]


def test_monthly_total_is_null_without_a_matching_row(spark):
    monthly = monthly_rows(spark, [("Copper Hill", dt.date(2020, 1, 1), "Green", Decimal("1.000"))]).withColumn(
        "total_monthly_trips", F.lit(3).cast("bigint"))
    assert wh.monthly_trip_total(monthly, "2019-10-01", "Green").first().total_trips is None
    assert wh.monthly_trip_total(monthly, "2020-01-01", "Green").first().total_trips == 3
