"""Jobs that load, refresh and check stored tables, on small made-up rows with hand-worked results."""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

from pyspark.sql import functions as F

from meterline.functions.columns import base_code, encode_base
from meterline.jobs import api, pipelines
from meterline.operators import writers as w
from meterline.operators.quality import run_custom_checks
from meterline.plans import interval_run as ir
from meterline.plans.interval import CLEAN_COLUMNS, REPORT_COLUMNS, clean_trips, daily_trip_report
from meterline.sources.files import read_named

YELLOW = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,"
          "PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,"
          "total_amount,congestion_surcharge")


def test_documents_become_linked_tables(spark, scratch):
    text = """{"records": [{"trip_ref": "t1", "tags": ["a", null, "a"]}, {"trip_ref": "t2"}, {"trip_ref": null, "tags": [" B "]}]}"""
    docs = spark.createDataFrame([("trips-x", 1, dt.datetime(2020, 1, 1), text), ("trips-x", 2, dt.datetime(2020, 1, 2), '{"records": []}')],
                                 "feed string, page int, fetched_at timestamp_ntz, document string")
    for _ in range(2):
        got = api.nested_document_tables(spark, docs, scratch).collect()
    assert sorted((r.page, r.record_index, r.trip_ref, r.tag_index, r.tag) for r in got) == [
        (1, 0, "t1", 0, "a"), (1, 0, "t1", 1, None), (1, 0, "t1", 2, "a"), (1, 2, None, 0, " B ")]
    assert w.read_table(spark, f"{scratch}/documents__records").count() == 3
    assert w.read_table(spark, f"{scratch}/documents").count() == 2


def test_custom_checks_do_not_disturb_each_other(spark, scratch):
    w.write_new(spark.range(3), f"{scratch}/numbers")
    got = run_custom_checks(spark, {"numbers": f"{scratch}/numbers"}, [
        ("right", "SELECT count(*) FROM numbers", 3), ("wrong", "SELECT max(id) FROM numbers", 3), ("half", "SELECT 0.5", 0),
        ("truth", "SELECT true -- a remark", 1), ("null", "SELECT NULL", 0), ("broken", "SELECT nothing FROM nowhere", 0),
        ("none", "SELECT id FROM numbers WHERE id > 9", 0), ("drop", "DROP VIEW numbers", 0), ("last", "SELECT count(*) FROM numbers", 3)])
    assert [tuple(r) for r in got.collect()] == [
        ("right", 3, 3, "pass"), ("wrong", 2, 3, "fail"), ("half", 0, 0, "fail"), ("truth", 1, 1, "pass"), ("null", None, 0, "fail"),
        ("broken", None, 0, "fail"), ("none", None, 0, "fail"), ("drop", None, 0, "fail"), ("last", 3, 3, "pass")]
    assert not spark.catalog.tableExists("numbers")


def test_late_extracts_refresh_only_the_days_they_touch(spark, sf0001, scratch):
    landed, payments = read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup")
    since = str(landed.agg(F.max("extracted_at")).first()[0])
    early = clean_trips(landed.where(F.col("extracted_at") < F.lit(since).cast("timestamp_ntz")), payments)
    staging, report = f"{scratch}/staging", f"{scratch}/report"
    w.write_new(early.withColumn(ir.DAY_COL, F.to_date("pickup_datetime")), staging, ir.DAY_COL)
    w.write_new(daily_trip_report(early), report, ir.DAY_COL)

    def stored_files() -> set:
        return {(r[0], r[1]) for r in w.read_table(spark, staging).select(ir.DAY_COL, F.input_file_name()).distinct().collect()}

    before, trips = stored_files(), early.groupBy(F.to_date("pickup_datetime")).count().collect()
    got = {r.pickup_date: r for r in ir.refresh_late_extracts(spark, landed, payments, staging, report, since).collect()}
    late = {r[0] for r in landed.where(F.col("extracted_at") == F.lit(since).cast("timestamp_ntz")).select(F.to_date("pickup_datetime")).distinct().collect()}
    assert got.keys() == late and {d: n for d, n in trips if d in late} == {d: r.trips_before for d, r in got.items() if r.trips_before}
    assert {f for f in before if f[0] not in late} == {f for f in stored_files() if f[0] not in late}
    whole = clean_trips(landed, payments)
    assert w.read_table(spark, staging).select("trip_id").exceptAll(whole.select("trip_id")).isEmpty()
    assert w.read_table(spark, staging).count() == whole.count() == sum(r.trips_after for r in got.values()) + sum(n for d, n in trips if d not in late)
    counts = [c for c in REPORT_COLUMNS if c in ("pickup_date", "taxi_type", "payment_type_name", "trip_count")]
    assert w.read_table(spark, report).select(counts).exceptAll(daily_trip_report(whole).select(counts)).isEmpty()
    again = ir.refresh_late_extracts(spark, landed, payments, staging, report, since).collect()
    assert all(r.trips_before == r.trips_after == got[r.pickup_date].trips_after for r in again)


def test_every_extract_month_is_a_version(spark, sf0001, scratch):
    landed, payments = read_named(spark, sf0001, "landed_trips"), read_named(spark, sf0001, "payment_lookup")
    some = landed.where("extracted_at < '2019-05-01'")
    got = ir.merge_extract_months(spark, some, payments, scratch).collect()
    assert [r.version for r in got] == w.versions(spark, scratch) and len(got) > 1
    for r in got:
        assert w.read_table(spark, scratch, r.version).count() == r.trips
    last = w.read_table(spark, scratch).select(CLEAN_COLUMNS[0])
    assert sorted(last.collect()) == sorted(clean_trips(some, payments).select(CLEAN_COLUMNS[0]).collect())


def _file(root: str, service: str, month: str, lines: list[str]) -> None:
    folder = Path(root.removeprefix("file:")) / "raw" / service / month.replace("-", "/")
    folder.mkdir(parents=True)
    with gzip.open(folder / f"{service}_tripdata_{month}_001.csv.gz", "wt") as out:
        out.write("\n".join(lines) + "\n")


def test_the_python_encoder_equals_the_column_function(spark, sf0001):
    bases = read_named(spark, sf0001, "fhv_trips").select("dispatching_base_num").distinct()
    got = bases.select("dispatching_base_num", base_code("dispatching_base_num").alias("code")).collect()
    assert len(got) > 10 and all(r.code == encode_base(r.dispatching_base_num) for r in got)


def test_month_files_become_named_tables_and_revenue(spark, scratch):
    trip = "2,2020-01-05 10:00:00,2020-01-05 10:10:00,{n},1.5,1,N,1,2,1,{fare},0.5,0.5,1,0,0.3,12.3,2.5"
    _file(scratch, "yellow", "2020-01", [YELLOW, trip.format(n="1", fare="10"), "", trip.format(n="3", fare="8").replace("05 10:0", "06 11:0")])
    _file(scratch, "yellow", "2020-02", [YELLOW.upper(), trip.format(n="2.0", fare="7").replace("2,2020-01", "2.0,2020-02").replace("1,2,1,7", "1.0,2.0,1.0,7")])
    payments = spark.createDataFrame([(1, "Card")], "payment_type int, description string")
    zones = spark.createDataFrame([(1, "North", "Elm", "Core"), (2, "North", "Oak", "Core")], "locationid int, borough string, zone string, service_zone string")
    for run in range(2):
        got = pipelines.month_files_to_revenue(spark, scratch, payments, zones, f"{scratch}/store-{run}", "month_file_tests").collect()
        assert sorted((r.pickup_zone, str(r.revenue_month), r.service_type, float(r.revenue_monthly_fare), r.total_monthly_trips,
                       r.avg_monthly_passenger_count) for r in got) == [("Elm", "2020-01-01", "Yellow", 18.0, 2, 2.0), ("Elm", "2020-02-01", "Yellow", 7.0, 1, 2.0)]
        assert spark.table("month_file_tests.yellow_tripdata").count() == 3
        assert spark.table("month_file_tests.green_tripdata").count() == 0
