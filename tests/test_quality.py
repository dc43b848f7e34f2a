"""Every check must count planted violations exactly, pass clean input and treat NULLs as declared."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import quality as q


def as_dict(df):
    return {(r.target, r.column_name): (r.failures, r.status) for r in df.collect()}


def test_not_null_counts_each_null_and_nan_is_a_value(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, None), (None, 2.0)], "a int, b double")
    assert as_dict(q.check_not_null(df, "t")) == {("t", "a"): (2, "fail"), ("t", "b"): (1, "fail")}


def test_unique_ignores_nulls_and_compares_text_exactly(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x ",), (None,), (None,), ("X",)], "z string")
    assert as_dict(q.check_unique(df, "t", "z")) == {("t", "z"): (1, "fail")}


def test_unique_combination_treats_null_parts_as_values(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (2, 2)], "a int, b int")
    assert as_dict(q.check_unique_combination(df, "t", ["a", "b"])) == {("t", "a,b"): (1, "fail")}
    clean = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    assert as_dict(q.check_unique_combination(clean, "t", ["a", "b"])) == {("t", "a,b"): (0, "pass")}


def test_accepted_values_lets_null_pass(spark):
    df = spark.createDataFrame([("Green",), ("green",), (None,), ("Blue",)], "s string")
    assert as_dict(q.check_accepted_values(df, "t", "s", ["Green", "Yellow"])) == {("t", "s"): (2, "fail")}


def test_relationships_count_orphan_rows_not_keys(spark):
    child = spark.createDataFrame([(1,), (0,), (0,), (None,), (99,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert as_dict(q.check_relationships(child, "t", "k", parent, "k")) == {("t", "k"): (3, "fail")}


def test_positive_and_non_negative(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (2.0,)], "x double")
    assert as_dict(q.check_positive(df, "t", ["x"])) == {("t", "x"): (2, "fail")}
    assert as_dict(q.check_non_negative(df, "t", ["x"])) == {("t", "x"): (1, "fail")}


def test_window_duplicates_fail_on_null_or_repeat_and_pass_empty(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "id string")
    dup = spark.createDataFrame([("a",), ("a",)], "id string")
    nul = spark.createDataFrame([("a",), (None,)], "id string")
    empty = spark.createDataFrame([], "id string")
    status = [q.check_window_duplicates(d, "id").first().status for d in (ok, dup, nul, empty)]
    assert status == ["pass", "fail", "fail", "pass"]


@pytest.mark.parametrize("named,total,expected", [(95, 100, "fail"), (96, 100, "pass"), (0, 0, "pass")])
def test_coverage_must_exceed_the_threshold(spark, named, total, expected):
    rows = [("x",)] * named + [(None,)] * (total - named)
    df = spark.createDataFrame(rows, "n string")
    r = q.check_coverage(df, F.col("n").isNotNull()).first()
    assert r.status == expected
    assert (r.share is None) == (total == 0)


def test_all_rows_counts_null_results_as_failures(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "c long")
    r = q.check_all_rows(df, F.col("c") > 0).first()
    assert (r.rows, r.failing, r.status) == (3, 2, "fail")
    assert q.check_all_rows(df.limit(0), F.col("c") > 0).first().status == "pass"


def test_freshness_grades(spark):
    now = dt.datetime(2021, 1, 2)
    def src(hours):
        return spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "t timestamp_ntz"), "t"
    empty = (spark.createDataFrame([], "t timestamp_ntz"), "t")
    out = q.check_freshness({"a": src(23), "b": src(25), "c": src(49), "d": empty, "e": src(-5)},
                            "2021-01-02 00:00:00")
    got = {r.source: (r.status, r.age_hours) for r in out.collect()}
    assert got["a"] == ("pass", 23.0) and got["b"] == ("warn", 25.0) and got["c"] == ("error", 49.0)
    assert got["d"] == ("error", None) and got["e"] == ("pass", -5.0)


def test_contract_differences_report_missing_extra_and_type(spark):
    declared = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("b", T.StringType()),
                             T.StructField("c", T.TimestampNTZType())])
    actual = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.TimestampNTZType()),
                           T.StructField("d", T.DoubleType())])
    rows = {r.column_name: (r.expected_type, r.actual_type, r.problem)
            for r in q.contract_differences(spark, actual, declared).collect()}
    assert rows == {"a": ("int", "bigint", "type"), "b": ("string", None, "missing"), "d": (None, "double", "extra")}
    assert q.contract_differences(spark, declared, declared).count() == 0


def test_enforce_contract_raises_before_a_write(spark):
    declared = T.StructType([T.StructField("a", T.IntegerType())])
    with pytest.raises(q.ContractError):
        q.enforce_contract(spark.createDataFrame([(1,)], "a long"), declared)
    q.enforce_contract(spark.createDataFrame([(1,)], "A int"), declared)


def test_suite_fuses_row_checks_and_keeps_one_row_per_check(spark):
    df = spark.createDataFrame([(1, "Green"), (None, "Red"), (1, None)], "k int, s string")
    parent = spark.createDataFrame([(2,)], "k int")
    out = q.run_checks({"t": df, "p": parent}, [
        q.Check("t", "not_null", {"columns": ["k", "s"]}),
        q.Check("t", "accepted_values", {"column": "s", "values": ["Green"]}),
        q.Check("t", "unique", {"column": "k"}),
        q.Check("t", "relationships", {"column": "k", "parent": "p", "field": "k"}),
    ])
    got = {(r.check, r.column_name): r.failures for r in out.collect()}
    assert got == {("not_null", "k"): 1, ("not_null", "s"): 1, ("accepted_values", "s"): 1,
                   ("unique", "k"): 1, ("relationships", "k"): 2}


def test_custom_sql_check_binds_parameters(spark):
    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("custom_check_rows")
    ok = q.check_custom_sql(spark, "SELECT count(*) = count(DISTINCT x) FROM custom_check_rows WHERE x >= :lo",
                            True, {"lo": 1}).first()
    assert ok.status == "pass"
    bad = q.check_custom_sql(spark, "SELECT count(*) FROM custom_check_rows", 3).first()
    assert bad.status == "fail"
