"""Slice planning and loading, extracts, month rewrites, seeds and counted writes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterline.jobs import loading as jl
from meterline.operators import writers as w
from meterline.plans import loading as ld
from meterline.sources.files import load_seed, read_named

SLICES = "request_id long, taxi_types array<string>, years array<int>, months array<int>"


def plan(spark, groups, **filters):
    df = spark.createDataFrame([(i, *g) for i, g in enumerate(groups)], SLICES)
    return ld.expand_slices(df, **filters)


def test_slice_expansion_counts(spark):
    two_services = (["yellow", "green"], [2019, 2020], list(range(1, 13)))
    assert plan(spark, [two_services]).count() == 48
    with_fhv = [two_services, (["fhv"], [2019], list(range(1, 13)))]
    assert plan(spark, with_fhv).count() == 60
    assert plan(spark, [(["yellow"], [2019], [1, 2]), (["yellow"], [2019], [2, 3])]).count() == 3
    assert plan(spark, with_fhv, service="fhv").count() == 12
    assert plan(spark, with_fhv, year=2020).count() == 24
    assert plan(spark, with_fhv, month=6).count() == 5
    assert plan(spark, with_fhv, service="fhvhv").count() == 0
    assert plan(spark, [([], [2020], [1]), (["green"], [2020], [])]).count() == 0


def test_slices_marked_new_or_existing(spark):
    requested = plan(spark, [(["yellow"], [2019], [1, 2, 3])])
    loaded = spark.createDataFrame([("yellow", 2019, 2)], "taxi_type string, year int, month int")
    got = {(r.month, r.status) for r in ld.slice_status(requested, loaded).collect()}
    assert got == {(1, "new"), (2, "existing"), (3, "new")}


def test_only_missing_slices_load_and_force_reloads(spark, sf0001, scratch):
    yellow = read_named(spark, sf0001, "yellow_trips")
    sources = {"yellow": (yellow, "tpep_pickup_datetime")}
    first = plan(spark, [(["yellow"], [2019], [1, 2])])
    assert ld.load_missing_slices(spark, first, sources, scratch).count() == 2
    again = plan(spark, [(["yellow"], [2019], [1, 2, 3])])
    assert [(r.year, r.month) for r in ld.load_missing_slices(spark, again, sources, scratch).collect()] == [(2019, 3)]
    assert ld.load_missing_slices(spark, again, sources, scratch).count() == 0
    assert ld.load_missing_slices(spark, again, sources, scratch, force=True).count() == 3
    stored = w.read_table(spark, scratch)
    want = yellow.where((F.year("tpep_pickup_datetime") == 2019) & F.month("tpep_pickup_datetime").isin(1, 2, 3))
    assert stored.count() == want.count()


def test_reloading_empties_slices_without_rows(spark, sf0001, scratch):
    yellow = read_named(spark, sf0001, "yellow_trips")
    wanted = plan(spark, [(["yellow"], [2019], [1, 2])])
    ld.load_missing_slices(spark, wanted, {"yellow": (yellow, "tpep_pickup_datetime")}, scratch)
    without = {"yellow": (yellow.where(F.month("tpep_pickup_datetime") != 2), "tpep_pickup_datetime")}
    ld.load_missing_slices(spark, wanted, without, scratch, force=True)
    assert [r.month for r in w.read_table(spark, scratch).select("month").distinct().collect()] == [1]


def test_missing_months_are_stored_with_all_columns(spark, sf0001, scratch):
    for service in ("fhv", "yellow"):
        jl.load_missing_months(spark, sf0001, service=service, year=2019, store=scratch)
    asked = {(r.taxi_type, r.month) for r in ld.expand_slices(read_named(spark, sf0001, "trip_slices"), year=2019).collect()}
    yellow = read_named(spark, sf0001, "yellow_trips").where(F.year("tpep_pickup_datetime") == 2019)
    want = yellow.where(F.month("tpep_pickup_datetime").isin([m for s, m in asked if s == "yellow"]))
    got = w.read_table(spark, scratch).where("taxi_type = 'yellow'")
    assert want.count() > 0 and got.select(yellow.columns).exceptAll(want).isEmpty() and got.count() == want.count()


def test_extract_takes_every_touched_month_and_reports_empty_ones(spark, sf0001, scratch):
    yellow = read_named(spark, sf0001, "yellow_trips")
    green = read_named(spark, sf0001, "green_trips")
    feeds = {"yellow": (yellow, "tpep_pickup_datetime"), "green": (green, "lpep_pickup_datetime")}
    res = ld.ingest_trip_months(spark, feeds, "2019-01-15", "2019-02-10", "2021-01-01 00:00:00", scratch)
    months = {(r.taxi_type, r.m) for r in res.rows.select("taxi_type", F.month("pickup_datetime").alias("m"))
              .distinct().collect()}
    assert {m for _, m in months} <= {1, 2}
    want = (yellow.where((F.col("tpep_pickup_datetime") >= "2019-01-01") & (F.col("tpep_pickup_datetime") < "2019-03-01")).count()
            + green.where((F.col("lpep_pickup_datetime") >= "2019-01-01") & (F.col("lpep_pickup_datetime") < "2019-03-01")).count())
    assert res.rows.count() == want
    assert {c for c in res.rows.columns} >= {"tpep_pickup_datetime", "ehail_fee", "trip_type", "taxi_type"}
    none = ld.ingest_trip_months(spark, feeds, "2031-01-01", "2031-01-31", "2021-01-02 00:00:00", scratch)
    assert none.rows.count() == 0 and set(none.missing) == {("yellow", dt.date(2031, 1, 1)), ("green", dt.date(2031, 1, 1))}
    # A rerun appends again; the landing table then holds each row twice.
    ld.ingest_trip_months(spark, feeds, "2019-01-15", "2019-02-10", "2021-01-01 00:00:00", scratch)
    assert w.read_table(spark, scratch).count() == 2 * want


def test_month_rewrite_writes_24_files_and_refuses_an_existing_folder(spark, sf0001, scratch):
    hv = read_named(spark, sf0001, "hvfhv_trips")
    back = ld.month_to_parquet(spark, hv, "pickup_datetime", "2020-01-01", f"{scratch}/out", f"{scratch}/schema")
    assert len(list(Path(scratch.removeprefix("file:")).joinpath("out").glob("*.parquet"))) == 24
    assert back.schema == hv.schema
    with pytest.raises(Exception):
        ld.month_to_parquet(spark, hv, "pickup_datetime", "2020-01-01", f"{scratch}/out", f"{scratch}/schema2")


def test_seed_keeps_na_texts_and_spaces(spark, tmp_path):
    # Made-up zone rows for the test.
    p = tmp_path / "zones.csv"
    p.write_text('locationid,borough,zone,service_zone\n264,Unknown,N/A,N/A\n265,Unknown,NA,N/A\n'
                 '200,Westbank,"Yarrow Landing ",Outer\n')
    df = load_seed(spark, str(p), "locationid int, borough string, zone string, service_zone string")
    assert sorted(r.zone for r in df.collect()) == ["N/A", "NA", "Yarrow Landing "]


def test_observed_write_counts_rows_in_the_write(spark, scratch):
    df = spark.range(0, 1234)
    assert w.observed_write(df, scratch) == 1234
    w.repartition_write(df, 5, f"{scratch}-five")
    assert spark.read.parquet(f"{scratch}-five").rdd.getNumPartitions() >= 1
    assert len(list(Path(f"{scratch}-five".removeprefix("file:")).glob("*.parquet"))) == 5
