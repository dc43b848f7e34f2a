"""De-duplication and lookups: NULL order, ties, defaults and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterline.operators.transforms import dedup_keep_first, lookup, union_fill_missing
from meterline.plans import warehouse as wh


def test_earliest_dropoff_wins_and_null_counts_as_latest(spark):
    t = dt.datetime(2019, 1, 1, 10, 0)
    df = spark.createDataFrame([(1, None), (1, t.replace(minute=9)), (1, t.replace(minute=5))], "k int, d timestamp_ntz")
    out = dedup_keep_first(df, ["k"], [F.col("d").asc_nulls_last()]).collect()
    assert [r.d for r in out] == [t.replace(minute=5)]


def test_dedup_does_not_depend_on_partitioning(spark):
    data = [(i % 7, i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(data, "k int, i int, v int")
    order = [F.col("v").desc(), F.col("i").asc()]
    a = sorted(tuple(r) for r in dedup_keep_first(df.repartition(1), ["k"], order).collect())
    b = sorted(tuple(r) for r in dedup_keep_first(df.repartition(13, "i"), ["k"], order).collect())
    assert a == b and len(a) == 7


def test_payment_lookup_defaults(spark):
    payments = spark.createDataFrame([(0, "Unknown"), (1, "Card")], "payment_type int, description string")
    trips = spark.createDataFrame([(None,), (1,), (7,)], "payment_type int")
    df = trips.withColumn("payment_type", F.coalesce("payment_type", F.lit(0)))
    out = lookup(df, payments, F.col("payment_type"), "payment_type", {"d": F.col("description")})
    got = sorted((r.payment_type, r.d) for r in out.collect())
    assert got == [(0, "Unknown"), (1, "Card"), (7, None)]


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([(2,)], "a int")
    assert sorted(tuple(r) for r in union_fill_missing([a, b]).collect()) == [(1, "x"), (2, None)]


def test_enrich_keeps_one_row_per_trip_and_a_stable_id(spark):
    t = dt.datetime(2019, 1, 1, 10, 0)
    cols = wh.UNION_COLUMNS
    base = {c: None for c in cols}
    def row(**kw):
        r = dict(base, vendor_id=1, pickup_datetime=t, pickup_location_id=5, service_type="Green")
        r.update(kw)
        return tuple(r[c] for c in cols)
    schema = ("vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, "
              "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
              "passenger_count int, trip_distance decimal(18,3), trip_type int, fare_amount decimal(18,3), "
              "extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3), tolls_amount decimal(18,3), "
              "ehail_fee decimal(18,3), improvement_surcharge decimal(18,3), total_amount decimal(18,3), "
              "payment_type int, service_type string")
    df = spark.createDataFrame([row(dropoff_datetime=t.replace(minute=20)), row(dropoff_datetime=t.replace(minute=15)),
                                row(service_type="Yellow")], schema)
    payments = spark.createDataFrame([(0, "Unknown")], "payment_type int, description string")
    out = wh.enrich_trips(df, payments).collect()
    assert len(out) == 2
    green = [r for r in out if r.service_type == "Green"][0]
    assert green.dropoff_datetime == t.replace(minute=15) and green.payment_type == 0
    again = wh.enrich_trips(df.repartition(3), payments).collect()
    assert sorted(r.trip_id for r in out) == sorted(r.trip_id for r in again)
