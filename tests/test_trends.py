"""Trend reports and extract accounts on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from test_interval import LANDED, landed_row

from meterline.jobs import trends as jt
from meterline.operators import writers as w
from meterline.plans import extracts as ex
from meterline.plans import interval as iv
from meterline.plans import trends as tr
from meterline.sources.files import read_named

ZONES = "location_id int, borough string, zone string, service_zone string"


def test_growth_compares_with_the_same_quarter_a_year_earlier(spark):
    rows = [("A", dt.date(2019, 1, 1), "Green", 3, Decimal("10.000")), ("A", dt.date(2019, 3, 1), "Green", 1, Decimal("-10.000")),
            ("A", dt.date(2020, 2, 1), "Green", 5, Decimal("7.000")), ("A", dt.date(2020, 4, 1), "Green", 2, Decimal("1.000")),
            ("A", dt.date(2020, 2, 1), "Yellow", 9, Decimal("1.000")), ("A", dt.date(2021, 1, 1), "Green", 4, Decimal("14.000"))]
    monthly = spark.createDataFrame(rows, "pickup_zone string, revenue_month date, service_type string, "
                                          "total_monthly_trips bigint, revenue_monthly_total_amount decimal(28,3)")
    got = {(r.service_type, r.quarter.isoformat()): (r.trips, r.trips_year_before, r.trips_growth, r.revenue_growth)
           for r in tr.quarterly_zone_growth(monthly).collect()}
    assert got == {("Green", "2019-01-01"): (4, None, None, None), ("Green", "2020-01-01"): (5, 4, 0.25, None),
                   ("Green", "2020-04-01"): (2, None, None, None), ("Green", "2021-01-01"): (4, 5, -0.2, 1.0),
                   ("Yellow", "2020-01-01"): (9, None, None, None)}


def test_travel_times_interpolate_and_keep_untimed_trips(spark):
    at = dt.datetime(2019, 5, 3, 10)
    rows = [(at, at + dt.timedelta(minutes=10), 1), (at, at + dt.timedelta(minutes=20), 1), (at, None, 1), (at, None, None)]
    staged = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int")
    zones = spark.createDataFrame([(1, "x", "Mill", "Core")], ZONES)
    got = {tuple(r)[1:] for r in tr.fhv_travel_times(staged, zones).collect()}
    assert got == {(1, "Mill", 3, 2, 15.0, 19.0), (None, None, 1, 0, None, None)}


def test_every_duration_falls_into_one_band(spark):
    minutes = [-1, 0, 9, 10, 19, 20, 29, 30, 59, 60, 1439, 1440, None]
    fact = spark.createDataFrame([("Green", dt.datetime(2019, 5, 3), m) for m in minutes],
                                 "service_type string, pickup_datetime timestamp_ntz, trip_duration_minutes bigint")
    got = {r.duration_band: r.trips for r in tr.trip_duration_profile(fact).collect()}
    assert got == {"negative": 1, "0-9": 2, "10-19": 2, "20-29": 2, "30-59": 2, "60-1439": 2, "1440+": 1, "unknown": 1}


def test_volume_alerts_rate_limits_exactly_and_show_missing_days(spark):
    first = dt.date(2019, 3, 4)
    trips = {0: 10, 7: 10, 14: 10, 21: 10, 28: 7, 42: 20}  # days after the first; day 35 has none
    daily = spark.createDataFrame([("fhv", first + dt.timedelta(days=k), n) for k, n in trips.items()],
                                  "service string, pickup_date date, trips bigint")
    got = {(r.pickup_date - first).days: (r.trips, r.expected_trips, r.status) for r in tr.daily_volume_alerts(daily, 0.3).collect()}
    assert got == {**{k: (10, None, "unrated") for k in (0, 7, 14, 21)}, 28: (7, 10.0, "normal"), 35: (0, 9.25, "low"),
                   42: (20, None, "unrated")}


def test_shares_of_a_zone_and_month_sum_to_one(spark, sf0001):
    sums, trips = {}, 0
    for r in jt.four_service_share(spark, sf0001).collect():
        key = r.pickup_month, r.pickup_location_id
        sums[key], trips = sums.get(key, 0) + r.zone_share, trips + r.trips
    assert all(abs(s - 1) < 1e-9 for s in sums.values())
    fhv = read_named(spark, sf0001, "fhv_trips").where("dispatching_base_num IS NOT NULL").count()
    assert trips == jt.jw.fact_trips(spark, sf0001).count() + fhv + read_named(spark, sf0001, "hvfhv_trips").count()


def test_forecast_ignores_later_trips_and_beats_repeating_the_last_week(spark, sf001):
    fact, zones = jt.jw.fact_trips(spark, sf001).select("pickup_location_id", "pickup_datetime").persist(), jt.jw.zones(spark, sf001)
    rows = tr.zone_demand_forecast(fact, zones, "2020-12-04").collect()
    assert len(rows) == 28 * zones.count()
    earlier = tr.zone_demand_forecast(fact.where("pickup_datetime < timestamp_ntz'2020-12-04'"), zones, "2020-12-04").collect()
    assert {tuple(r)[:3] for r in rows} == {tuple(r)[:3] for r in earlier}
    last: dict[tuple, int] = {}
    for r in fact.where("pickup_datetime >= timestamp_ntz'2020-11-27' AND pickup_datetime < timestamp_ntz'2020-12-04'").collect():
        key = r.pickup_location_id, r.pickup_datetime.weekday()
        last[key] = last.get(key, 0) + 1
    repeated = sum((last.get((r.pickup_location_id, r.pickup_date.weekday()), 0) - r.actual_trips) ** 2 for r in rows)
    assert sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows) < repeated
    fact.unpersist()


def test_every_landed_row_is_accounted_for(spark, scratch):
    first, second = "2019-02-01 00:00:00", "2019-03-01 00:00:00"
    rows = [landed_row("2019-01-05 10:00:00", first), landed_row("2019-01-05 10:00:00", second),
            landed_row("2019-01-06 10:00:00", first), landed_row("2019-01-06 10:00:00", first),
            landed_row("2019-01-07 10:00:00", first, total=-1.0, payment=None), landed_row("2019-01-08 10:00:00", second, passengers=0.0)]
    landed = spark.createDataFrame(rows, LANDED)
    quarantine = ex.quarantine_rejected(landed, scratch)
    assert sorted(r.broken_rules for r in quarantine.collect()) == [
        ["passenger_count not positive"], ["payment_type missing", "total_amount not positive"]]
    assert sorted(map(str, quarantine.drop("broken_rules").collect())) == sorted(map(str, landed.collect()[4:]))
    got = {r.extracted_at.month: tuple(r)[1:] for r in ex.extract_row_audit(landed, quarantine).collect()}
    assert got == {2: (4, 1, 2, 1, 1, 1), 3: (2, 1, 0, 1, 0, 1)}


def test_rules_reject_the_same_rows_as_staging(spark, sf0001):
    landed = read_named(spark, sf0001, "landed_trips")
    assert landed.where(F.size(ex.broken_rules()) == 0).count() == iv.valid_landed(landed).count()


def test_amount_history_is_the_same_however_extracts_arrive(spark, scratch):
    pickup = "2019-01-05 10:00:00"
    shown = [("2019-02-01", 10.0), ("2019-03-01", 12.0), ("2019-04-01", 10.0), ("2019-05-01", 10.0)]
    parts = [spark.createDataFrame([landed_row(pickup, at, total=total), landed_row(pickup, at, total=total - 1)], LANDED) for at, total in shown]
    for name, order in {"in-turn": [0, 1, 2, 3], "mixed": [3, 0, 2, 0, 1, 1]}.items():
        for k in order:
            ex.add_to_amount_history(spark, parts[k], f"{scratch}/{name}")
        got = w.read_table(spark, f"{scratch}/{name}").orderBy("version").collect()
        assert [(r.version, r.total_amount, r.valid_from.month, r.valid_to and r.valid_to.month) for r in got] == [
            (1, 10.0, 2, 3), (2, 12.0, 3, 4), (3, 10.0, 4, None)]


def test_amount_history_of_two_runs_covers_every_valid_trip(spark, sf0001):
    rows = jt.trip_amount_history(spark, sf0001).collect()
    current = [r.trip_id for r in rows if r.valid_to is None]
    landed = iv.clean_trips(read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup"))
    assert len(current) == len(set(current)) and set(current) == {r.trip_id for r in landed.select("trip_id").collect()}
