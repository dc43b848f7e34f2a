"""Stored warehouse: full build, unchanged rerun, contract check, refreshes and mart totals."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.jobs import pipelines as jp
from meterline.operators import quality as q
from meterline.operators import writers as w
from meterline.plans import warehouse as wh
from meterline.plans import warehouse_build as wb


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_then_rerun_changes_nothing(spark, sf0001, scratch):
    raw = jp.raw_inputs(spark, sf0001)
    first = snapshot(wb.build(spark, raw, scratch))
    fact_first = snapshot(wb.stored_fact(spark, scratch))
    assert snapshot(wb.build(spark, raw, scratch)) == first
    assert snapshot(wb.stored_fact(spark, scratch)) == fact_first
    fact = wb.stored_fact(spark, scratch)
    monthly = wb.read_stored(spark, scratch, "fct_monthly_zone_revenue")
    totals = monthly.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")).first()
    assert tuple(totals) == tuple(fact.agg(F.count(F.lit(1)), F.sum("total_amount")).first())


def test_fact_with_a_wrong_schema_is_not_written(spark, sf0001, scratch):
    fact = wh.trip_fact(wh.enrich_trips(wh.union_trips(wh.stage_green(jp.raw_inputs(spark, sf0001).green),
                                                       wh.stage_yellow(jp.raw_inputs(spark, sf0001).yellow)),
                                        jp.raw_inputs(spark, sf0001).payments),
                        wh.zone_dimension(jp.raw_inputs(spark, sf0001).zones))
    with pytest.raises(q.ContractError):
        wb.full_refresh_fact(spark, fact.withColumn("vendor_id", F.col("vendor_id").cast("bigint")), scratch)
    assert not w.has_data(spark, wb.table_location(scratch, "fct_trips"))


def test_incremental_refresh_is_repeatable_and_first_run_takes_all(spark, sf0001, scratch):
    raw = jp.raw_inputs(spark, sf0001)
    source = wh.trip_fact(wh.enrich_trips(wh.union_trips(wh.stage_green(raw.green), wh.stage_yellow(raw.yellow)),
                                          raw.payments), wh.zone_dimension(raw.zones))
    first = snapshot(wb.incremental_refresh(spark, source, scratch))
    assert len(first) == source.count()
    assert snapshot(wb.incremental_refresh(spark, source, scratch)) == first


def test_check_suite_reports_planted_orphans(spark, sf0001, scratch):
    raw = jp.raw_inputs(spark, sf0001)
    wb.build(spark, raw, scratch)
    out = {(r.target, r.check, r.column_name): r for r in wb.check_suite(spark, raw, scratch).collect()}
    assert out[("fct_trips", "unique", "trip_id")].status == "pass"
    assert out[("fct_trips", "relationships", "pickup_location_id")].status == "fail"


def test_dev_build_keeps_only_january_2019_pickups(spark, sf0001, scratch):
    raw = jp.raw_inputs(spark, sf0001)
    wb.build(spark, raw, scratch, dev=True)
    fact = wb.stored_fact(spark, scratch)
    bounds = fact.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
    assert bounds[0] is None or (bounds[0].year, bounds[0].month) == (2019, 1)
    assert bounds[1] is None or (bounds[1].year, bounds[1].month) == (2019, 1)


def test_unreadable_ehail_fee_text_fails_staging(spark):
    cols = ("VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
            "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, passenger_count int, "
            "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
            "tolls_amount double, ehail_fee string, improvement_surcharge double, total_amount double, "
            "payment_type int, trip_type int, congestion_surcharge double")
    import datetime as dt
    t = dt.datetime(2019, 1, 1, 10)
    good = (1, t, t, "N", 1, 1, 2, 1, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, " 2.75", 0.3, 6.55, 1, 1, 0.0)
    assert wh.stage_green(spark.createDataFrame([good], cols)).first().ehail_fee == Decimal("2.750")
    bad = good[:14] + ("n/a",) + good[15:]
    with pytest.raises(Exception):
        wh.stage_green(spark.createDataFrame([bad], cols)).collect()


def test_trips_in_time_order_are_stored_with_one_shuffle(spark, sf0001, scratch):
    raw = jp.raw_inputs(spark, sf0001)
    united = wh.union_trips(wh.stage_green(raw.green), wh.stage_yellow(raw.yellow))
    zones = wh.zone_dimension(raw.zones)
    fact = wh.trip_fact(wh.enrich_trips(wh.in_time_order(united), raw.payments), zones)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    stored = wb.full_refresh_fact(spark, fact, scratch, in_time_order=True)
    want = wh.trip_fact(wh.enrich_trips(united, raw.payments), zones)
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
