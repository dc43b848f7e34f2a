"""The warehouse's models and the daily report on a few made-up trips, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from meterline.jobs import warehouse as jw
from meterline.plans import interval as iv
from meterline.sources.files import read_named

JAN, FEB = dt.date(2019, 1, 1), dt.date(2019, 2, 1)


def _time(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


@pytest.fixture
def folder(spark, sf0001, scratch) -> str:
    """Raw tables: an ordinary trip, its repeat, one without vendor, a reversal over midnight, and an unfinished green one."""
    def store(name: str, rows: list[dict]) -> None:
        schema = read_named(spark, sf0001, name).schema
        spark.createDataFrame([tuple(r.get(f.name, 0.0 if f.dataType.typeName() == "double" else None) for f in schema) for r in rows],
                              schema).write.parquet(f"{scratch}/{name}.parquet")

    trip = {"VendorID": 1, "tpep_pickup_datetime": _time("2019-01-05 10:00"), "tpep_dropoff_datetime": _time("2019-01-05 10:12"), "passenger_count": 2,
            "trip_distance": 1.5, "PULocationID": 1, "DOLocationID": 2, "payment_type": 1, "fare_amount": 10.0, "total_amount": 13.3}
    store("yellow_trips", [
        trip, trip | {"tpep_dropoff_datetime": _time("2019-01-05 10:20"), "total_amount": 99.0}, trip | {"VendorID": None},
        trip | {"VendorID": 2, "tpep_pickup_datetime": _time("2019-01-31 23:50"), "tpep_dropoff_datetime": _time("2019-02-01 00:02"), "passenger_count": None,
                "trip_distance": 2.5, "PULocationID": 3, "DOLocationID": 0, "payment_type": None, "fare_amount": -5.0, "total_amount": -5.8}])
    store("green_trips", [{"VendorID": 2, "lpep_pickup_datetime": _time("2019-02-01 00:00"), "PULocationID": 0, "DOLocationID": 1, "passenger_count": 1,
                           "ehail_fee": " 2.75", "payment_type": 2, "trip_type": 2, "fare_amount": 4.0, "total_amount": 7.0}])
    spark.createDataFrame([(1, "North", "Elm", "Core"), (2, "North", "Oak", "Core"), (3, "South", "Elm", "Outer")],
                          "locationid int, borough string, zone string, service_zone string").write.parquet(f"{scratch}/taxi_zones.parquet")
    spark.createDataFrame([(0, "Unknown"), (1, "Card"), (2, "Cash")], "payment_type int, description string").write.parquet(f"{scratch}/payment_types.parquet")
    return scratch


def _rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_the_fact_holds_each_trip_once(spark, folder):
    fact = jw.fact_trips(spark, folder)
    assert _rows(fact, "service_type", "vendor_id", "pickup_borough", "pickup_zone", "dropoff_zone", "trip_duration_minutes", "total_amount",
                 "payment_type_description", "trip_type", "ehail_fee") == [
        ("Green", 2, None, None, "Elm", None, D("7.000"), "Cash", 2, D("2.750")),
        ("Yellow", 1, "North", "Elm", "Oak", 12, D("13.300"), "Card", 1, D("0.000")),
        ("Yellow", 2, "South", "Elm", None, 12, D("-5.800"), "Unknown", 1, D("0.000"))]
    assert len({r.trip_id for r in fact.collect()}) == 3
    assert _rows(jw.vendors(spark, folder), "vendor_id") == [(1,), (2,)]


def test_revenue_goes_to_the_pickup_zone_and_month(spark, folder):
    monthly = jw.zone_revenue_by_month(spark, folder)
    assert _rows(monthly, "pickup_zone", "revenue_month", "service_type", "revenue_monthly_fare", "revenue_monthly_total_amount", "total_monthly_trips",
                 "avg_monthly_passenger_count", "avg_monthly_trip_distance") == [
        ("Elm", JAN, "Yellow", D("5.000"), D("7.500"), 2, 2.0, 2.0), ("Unknown Zone", FEB, "Green", D("4.000"), D("7.000"), 1, 1.0, 0.0)]
    assert _rows(jw.revenue_joined_by_zone_name(spark, folder), "pickup_zone", "location_id", "revenue_monthly_total_amount") == [
        ("Elm", 1, D("7.500")), ("Elm", 3, D("7.500"))]


def test_reports_on_zones(spark, folder):
    assert _rows(jw.trips_with_unknown_zones(spark, folder), "service_type", "role", "location_id", "trips") == [
        ("Green", "pickup", 0, 1), ("Yellow", "dropoff", 0, 1)]
    assert _rows(jw.busiest_pickup_zones(spark, folder), "rank", "pickup_zone", "trip_count") == [(1, "Elm", 2), (2, "Unknown Zone", 1)]
    assert _rows(jw.zone_pair_flows(spark, folder), "pickup_zone", "dropoff_zone", "trips", "revenue_total_amount") == [
        ("Elm", "Oak", 1, D("13.300")), ("Elm", "Unknown Zone", 1, D("-5.800")), ("Unknown Zone", "Elm", 1, D("7.000"))]


def test_the_daily_report_sums_each_day_and_payment(spark):
    trips = [(_time("2019-01-05 00:00"), "yellow", "card", 8.0, 2.0, 11.0, 1.0, 1.0), (_time("2019-01-05 23:59"), "yellow", "card", 4.0, 0.0, 5.0, 3.0, 2.0),
             (_time("2019-01-06 00:00"), "yellow", "cash", 6.0, 0.0, 7.0, 1.0, 1.0)]
    clean = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, fare_amount double, "
                                         "tip_amount double, total_amount double, trip_distance double, passenger_count double")
    assert _rows(iv.daily_trip_report(clean), "pickup_date", "payment_type_name", "trip_count", "total_fare", "total_tip", "total_amount", "avg_fare",
                 "avg_trip_distance", "max_fare", "min_fare") == [
        (dt.date(2019, 1, 5), "card", 2, 12.0, 2.0, 16.0, 6.0, 2.0, 8.0, 4.0), (dt.date(2019, 1, 6), "cash", 1, 6.0, 0.0, 7.0, 6.0, 1.0, 6.0, 6.0)]
