"""Interval job: validation before de-duplication, window refreshes, resumable backfills."""

from __future__ import annotations

import datetime as dt

from oracle import normalise

from meterline.operators import writers as w
from meterline.plans import interval as iv
from meterline.plans import interval_run as ir
from meterline.sources.files import read_named

LANDED = ("vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
          "pulocationid int, dolocationid int, payment_type bigint, fare_amount double, extra double, "
          "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
          "total_amount double, congestion_surcharge double, ehail_fee double, trip_type double, "
          "taxi_type string, pickup_datetime timestamp_ntz, extracted_at timestamp_ntz")


def landed_row(pickup, extracted, total=10.0, passengers=1.0, payment=1, tip=1.0):
    p = dt.datetime.fromisoformat(pickup)
    return (1, p, p + dt.timedelta(minutes=10), passengers, 1.5, 1.0, "N", 10, 20, payment, 8.0, 0.5, 0.5, tip, 0.0,
            0.3, total, 2.5, None, None, "yellow", p, dt.datetime.fromisoformat(extracted))


def test_invalid_newer_copy_does_not_hide_a_valid_older_one(spark):
    df = spark.createDataFrame([landed_row("2019-01-05 10:00:00", "2019-02-01 00:00:00", total=12.0),
                                landed_row("2019-01-05 10:00:00", "2019-03-01 00:00:00", total=-12.0)], LANDED)
    pay = spark.createDataFrame([(1, "card")], "payment_type_id int, payment_type_name string")
    out = iv.clean_trips(df, pay).collect()
    assert len(out) == 1 and out[0].total_amount == 12.0
    assert out[0].trip_id == "1_20190105100000_1" and out[0].payment_type_name == "card"


def test_latest_extract_wins_and_unknown_payment_is_named(spark):
    df = spark.createDataFrame([landed_row("2019-01-05 10:00:00", "2019-02-01 00:00:00", tip=1.0, payment=9),
                                landed_row("2019-01-05 10:00:00", "2019-03-01 00:00:00", tip=2.0, payment=9)], LANDED)
    pay = spark.createDataFrame([(1, "card")], "payment_type_id int, payment_type_name string")
    out = iv.clean_trips(df, pay).collect()
    assert [(r.tip_amount, r.payment_type_name) for r in out] == [(2.0, "unknown")]


def test_month_windows_equal_one_run_and_resume(spark, sf0001, scratch):
    landed, pay = read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup")
    staging, report, progress = f"{scratch}/s", f"{scratch}/r", f"{scratch}/p"
    ran = ir.backfill(spark, landed, pay, staging, report, progress, "2019-01-01", "2019-07-01", max_windows=2)
    assert len(ran) == 2
    ran = ir.backfill(spark, landed, pay, staging, report, progress, "2019-01-01", "2019-07-01")
    assert len(ran) == 4
    ir.interval_run(spark, landed, pay, staging, report, "2019-02-01", "2019-03-01")
    got = sorted(tuple(r) for r in w.read_table(spark, staging).drop(ir.DAY_COL).select(*iv.CLEAN_COLUMNS).collect())
    want = sorted(tuple(r) for r in iv.clean_trips(landed, pay, "2019-01-01", "2019-07-01").collect())
    assert got == want
    rep = w.read_table(spark, report).select(*iv.REPORT_COLUMNS)
    want_rep = iv.daily_trip_report(iv.clean_trips(landed, pay, "2019-01-01", "2019-07-01"))
    # Double sums may differ in the last bits with the order rows are added in.
    assert normalise(rep.collect()) == normalise(want_rep.collect())


def test_a_run_reports_failing_checks_without_undoing_the_write(spark, sf0001, scratch):
    landed, pay = read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup")
    res = ir.interval_run(spark, landed, pay, f"{scratch}/s", f"{scratch}/r", "2019-01-01", "2019-02-01")
    names = {(r.target, r.check, r.column_name) for r in res.checks}
    assert ("staging_trips", "no_duplicate_trips", None) in names
    assert ("daily_report", "positive_trip_counts", None) in names
    assert res.report.count() > 0


def test_windows_must_be_whole_days(spark, sf0001, scratch):
    import pytest
    landed, pay = read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup")
    with pytest.raises(ValueError):
        ir.interval_run(spark, landed, pay, f"{scratch}/s", f"{scratch}/r", "2019-01-01 12:00:00", "2019-02-01")
