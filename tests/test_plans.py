"""Physical plans: lookups broadcast, filters and columns pushed to the scan, partitions pruned,
per-key limits before the shuffle, and no Python in the warehouse and interval jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.jobs import interval as ji
from meterline.jobs import loading as jl
from meterline.jobs import raw as jr
from meterline.jobs import warehouse as jw
from meterline.plans import loading as ld


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_fact_joins_are_broadcast_and_dedup_limits_before_shuffle(spark, sf0001):
    text = plan_text(jw.fact_trips(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text
    assert "WindowGroupLimit" in text


def test_no_python_evaluation_in_the_models(spark, sf0001):
    for df in [jw.zone_revenue_by_month(spark, sf0001), ji.report(spark, sf0001), jw.vendors(spark, sf0001),
               jr.hvfhv_dispatch_projection(spark, sf0001)]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jw.trips_in_report_month(spark, sf0001))
    assert "congestion_surcharge" not in text
    assert "ReadSchema: struct<fare_amount:double>" in plan_text(jr.zero_fare_trips(spark, sf0001))


def test_service_filter_prunes_the_other_feed(spark, sf0001):
    text = plan_text(jw.trips_in_report_month(spark, sf0001, service="Green"))
    assert "green_trips.parquet" in text and "yellow_trips.parquet" not in text


def test_flat_date_filter_is_pushed_down(spark, sf0001):
    text = plan_text(jr.vendors_in_date_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_day_partitioned_copy_reads_only_the_range(spark, sf001, scratch):
    df = jl.vendors_in_date_range(spark, sf001, "2019-03-01", "2019-03-15", store=scratch)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert ">= 2019-03-01" in text and "<= 2019-03-15" in text
    scan = ld.in_date_range(spark, f"{scratch}/range_by_day", "2019-03-01", "2019-03-15")
    read = {r[0].split("/pickup_date=")[1].split("/")[0]
            for r in scan.select(F.col("_metadata.file_path")).distinct().collect()}
    assert len(read) == 15 and min(read) == "2019-03-01" and max(read) == "2019-03-15"
    flat = jr.vendors_in_date_range(spark, sf001, "2019-03-01", "2019-03-15")
    assert sorted(r[0] for r in df.collect() if r[0] is not None) == sorted(r[0] for r in flat.collect() if r[0] is not None)
    assert (None in [r[0] for r in df.collect()]) == (None in [r[0] for r in flat.collect()])
