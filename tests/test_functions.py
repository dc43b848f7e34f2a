"""Column functions: casts, minutes, keys, encodings and windows, including the edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from meterline.functions import (
    base_code,
    composite_key,
    date_between,
    duration_minutes,
    epoch_micros,
    in_window,
    money,
    ratio,
    safe_cast,
    scalar_udf,
    surrogate_key,
    timestamp_digits,
    to_int,
    truncate_month,
    vendor_name,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_to_int_rounds_doubles_half_to_even_and_reads_numeric_text(spark):
    df = spark.createDataFrame([(2.5, "1.0"), (2.7, "x"), (3.5, None)], "d double, s string")
    rows = df.select(to_int("d").alias("d"), to_int("s", strict=False).alias("s")).collect()
    assert [r.d for r in rows] == [2, 3, 4]
    assert [r.s for r in rows] == [1, None, None]


def test_strict_integer_cast_rejects_text(spark):
    df = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(Exception):
        df.select(to_int("s", strict=True)).collect()


def test_safe_cast_gives_null_and_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("12a", 2.0005, -2.0005)], "s string, a double, b double")
    r = df.select(safe_cast("s", "int").alias("s"), money("a").alias("a"), money("b").alias("b")).first()
    assert r.s is None
    assert str(r.a) == "2.001" and str(r.b) == "-2.001"


def test_minutes_count_boundaries_crossed(spark):
    df = spark.createDataFrame([(ts("2019-01-01 10:00:59"), ts("2019-01-01 10:01:00")),
                                (ts("2019-01-01 10:01:00"), ts("2019-01-01 10:00:59")),
                                (ts("2019-01-01 10:00:00"), None)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in df.select(duration_minutes("a", "b").alias("m")).collect()] == [1, -1, None]


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:xx on this date does not exist in New York; wall-clock values must not move.
        df = spark.createDataFrame([(ts("2019-03-10 01:54:00"), ts("2019-03-10 02:48:59"))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(duration_minutes("a", "b").alias("m"), timestamp_digits("b").alias("d"),
                      epoch_micros("b").alias("us")).first()
        assert r.m == 54
        assert r.d == "20190310024859"
        assert r.us == int((ts("2019-03-10 02:48:59") - ts("1970-01-01 00:00:00")).total_seconds() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_epoch_micros_keeps_fractions(spark):
    t = ts("2020-02-29 23:59:59.123456")
    r = spark.createDataFrame([(t,)], "t timestamp_ntz").select(epoch_micros("t").alias("us")).first()
    assert r.us == int((t - ts("1970-01-01")).total_seconds() * 1_000_000)


def test_base_code(spark):
    values = ["B02884", "B00010", "B04660", "b13579", " B13579 ", "B1357 ", None, "Bxyz", "B"]
    df = spark.createDataFrame([(v,) for v in values], "b string")
    got = [r.c for r in df.select(base_code("b").alias("c")).collect()]
    assert got == ["s/b44", "e/00a", "e/1234", "e/350b", None, "e/54d", None, None, None]


def test_scalar_udf_applies_a_row_function(spark):
    udf = scalar_udf(lambda b: b and b[1:], "string")
    df = spark.createDataFrame([("B02884",), ("B00010",), (None,)], "b string")
    rows = df.select(udf("b").alias("u")).collect()
    assert [r.u for r in rows] == ["02884", "00010", None]


def test_vendor_names_and_unknown_codes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    assert [r.n for r in df.select(vendor_name("v").alias("n")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None]


def test_keys(spark):
    df = spark.createDataFrame([(1, ts("2019-01-01 00:00:00"), 5, "Green"), (None, ts("2019-01-01 00:00:00"), 5, "Green"),
                                (1, ts("2019-01-01 00:00:00.000001"), 5, "Green")],
                               "v int, t timestamp_ntz, z int, s string")
    rows = df.select(surrogate_key("v", epoch_micros("t"), "z", "s").alias("k"),
                     composite_key("v", timestamp_digits("t"), "z").alias("c")).collect()
    keys = [r.k for r in rows]
    assert len(set(keys)) == 3 and all(len(k) == 32 and k == k.lower() for k in keys)
    assert [r.c for r in rows] == ["1_20190101000000_5", "_20190101000000_5", "1_20190101000000_5"]


def test_month_truncation_and_windows(spark):
    df = spark.createDataFrame([(ts("2019-03-01 00:00:00"),), (ts("2019-03-15 23:59:59"),), (ts("2019-03-16 00:00:00"),)],
                               "t timestamp_ntz")
    rows = df.select(truncate_month("t").alias("m"), in_window("t", "2019-03-01", "2019-03-16").alias("w"),
                     date_between("t", "2019-03-01", "2019-03-15").alias("d")).collect()
    assert {r.m for r in rows} == {dt.date(2019, 3, 1)}
    assert [r.w for r in rows] == [True, True, False]
    assert [r.d for r in rows] == [True, True, False]


def test_ratio_of_zero_is_null(spark):
    df = spark.createDataFrame([(0, 0), (96, 100)], "a long, b long")
    assert [r.r for r in df.select(ratio("a", "b").alias("r")).collect()] == [None, 0.96]


def test_plain_filters_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(ts("2019-03-01 10:00:00"), 1)], "t timestamp_ntz, v int").write.parquet(path)
    plan = spark.read.parquet(path).where(in_window("t", "2019-03-01", "2019-04-01")).select("v")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThanOrEqual(t" in text
