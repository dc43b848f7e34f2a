"""The landing stream must end equal to the batch jobs, across restarts and late arrivals."""

from __future__ import annotations

from oracle import normalise
from pyspark.sql import functions as F

from meterline.plans import interval as iv
from meterline.sources.files import read_named
from meterline.streaming import landed as ls


def test_stream_in_two_arrivals_equals_the_batch_jobs(spark, sf0001, scratch):
    landed = read_named(spark, sf0001, "landed_trips")
    pay = read_named(spark, sf0001, "payment_lookup")
    arrivals = f"{scratch}/arrivals"
    bucket = F.pmod(F.xxhash64("extracted_at"), F.lit(4))
    targets = ls.LandedTargets(f"{scratch}/state", f"{scratch}/staging", f"{scratch}/report")
    # Later extracts land first, so replaced trips arrive before the rows that replace them and after.
    for group in ([2, 3], [0, 1]):
        landed.where(bucket.isin(group)).repartition(2, bucket).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        ls.start(spark, stream, pay, targets, f"{scratch}/_checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in ls.read_staging(spark, targets).collect())
    want = sorted(tuple(r) for r in iv.clean_trips(landed, pay).collect())
    assert got == want
    # Double sums may differ in the last bits with the order rows are added in.
    rep = normalise(ls.read_report(spark, targets).collect())
    assert rep == normalise(iv.daily_trip_report(iv.clean_trips(landed, pay)).collect())
