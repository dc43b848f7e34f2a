"""Window-at-a-time refresh of stored staging trips and the stored daily report, with checks.

``interval_run`` replaces one window of both stored tables and then runs each table's declared
checks; ``backfill`` runs consecutive windows and records each finished one, so a restart
resumes at the first unfinished window. Both tables are partitioned by pickup date, so a
window rewrites only its own days.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import composite_key, in_window, truncate_month
from meterline.operators import writers as w
from meterline.operators.transforms import dedup_keep_first
from meterline.plans.interval import (
    REPORT_COLUMNS,
    TRIP_KEYS,
    clean_trips,
    daily_trip_report,
    latest_extract_order,
    shape_clean,
    valid_landed,
)
from meterline.session import fresh_location

DAY_COL, TRIP_MONTH, EXTRACT_MONTH = "pickup_date", "trip_month", "extract_month"

# Declared checks of stored staging trips.
STAGING_NOT_NULL = ["trip_id", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "passenger_count", "trip_distance", "payment_type", "fare_amount", "extra",
                    "mta_tax", "tip_amount", "tolls_amount", "total_amount", "pickup_datetime"]
STAGING_POSITIVE = ["passenger_count", "trip_distance", "total_amount"]
STAGING_NON_NEGATIVE = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]

# Declared checks of the stored daily report.
REPORT_NOT_NULL = ["pickup_date", "taxi_type", "payment_type_name", "trip_count", "total_fare",
                   "total_tip", "total_amount", "avg_fare", "avg_tip", "avg_trip_distance",
                   "avg_passenger_count", "max_fare", "min_fare"]
REPORT_POSITIVE = ["trip_count", "avg_trip_distance", "avg_passenger_count"]
REPORT_NON_NEGATIVE = ["total_fare", "total_tip", "total_amount", "avg_fare", "avg_tip", "max_fare", "min_fare"]

RESULT_COLUMNS = ["target", "check", "column_name", "failures", "status"]


def _midnight(value) -> datetime.datetime:
    t = datetime.datetime.fromisoformat(str(value))
    if t.time() != datetime.time():
        raise ValueError(f"window bound {value} is not a whole day")
    return t


def _one_pass(df: DataFrame, target: str, rules: list[tuple[str, str | None, F.Column]]) -> DataFrame:
    """Evaluate every rule of a table in one aggregate; one result row per rule.

    ``rules`` holds (check, column, failures expression over the whole frame).
    """
    one = df.agg(*[expr.cast("bigint").alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(col).cast("string").alias("column_name"),
                              F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("failures"))
                     for i, (check, col, _) in enumerate(rules)])
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(F.lit(target).alias("target"), "check", "column_name", "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def _column_rules(not_null, positive, non_negative) -> list:
    return ([("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
            + [("positive", c, F.count_if(F.col(c) <= 0)) for c in positive]
            + [("non_negative", c, F.count_if(F.col(c) < 0)) for c in non_negative])


def staging_checks(staging: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Staging trips' declared checks in one pass: column checks, distinct trip ids, and payment
    name coverage (failures: rows without a name when the share is not above ``threshold``)."""
    rows, named = F.count(F.lit(1)), F.count_if(F.col("payment_type_name").isNotNull())
    coverage_ok = (rows == 0) | (named.cast("double") / rows > F.lit(threshold))
    rules = _column_rules(STAGING_NOT_NULL, STAGING_POSITIVE, STAGING_NON_NEGATIVE) + [
        ("no_duplicate_trips", None, rows - F.count_distinct("trip_id")),
        ("payment_type_coverage", None, F.when(coverage_ok, F.lit(0)).otherwise(rows - named)),
    ]
    return _one_pass(staging, "staging_trips", rules)


def lookup_checks(payments: DataFrame) -> DataFrame:
    """The payment lookup's declared checks: a key in every row and once only, and a name."""
    key, name = F.col("payment_type_id"), F.col("payment_type_name")
    return _one_pass(payments, "payment_lookup", [
        ("not_null", "payment_type_id", F.count_if(key.isNull())), ("unique", "payment_type_id", F.count(key) - F.count_distinct(key)),
        ("not_null", "payment_type_name", F.count_if(name.isNull()))])


def report_checks(report: DataFrame) -> DataFrame:
    """The daily report's declared checks in one pass: column checks, unique report keys and
    positive trip counts."""
    key = composite_key(F.col("pickup_date").cast("string"), "taxi_type", "payment_type_name")
    rules = _column_rules(REPORT_NOT_NULL, REPORT_POSITIVE, REPORT_NON_NEGATIVE) + [
        ("no_duplicate_aggregations", None, F.count(F.lit(1)) - F.count_distinct(key)),
        ("positive_trip_counts", None, F.count_if(~F.coalesce(F.col("trip_count") > 0, F.lit(False)))),
    ]
    return _one_pass(report, "daily_report", rules)


@dataclass
class RunResult:
    report: DataFrame
    checks: list


def stored_window(spark: SparkSession, path: str, ts_col: str, start, end) -> DataFrame | None:
    """Stored rows of [start, end) on ``ts_col``, or None when nothing is stored.

    Tables are partitioned by ``pickup_date``; the same range on it keeps other days unread.
    """
    t = w.read_table(spark, path)
    if t is None:
        return None
    days = F.col("pickup_date").between(*(F.lit(str(d)[:10]).cast("date") for d in (start, end)))
    return t.where(in_window(ts_col, start, end) & days)


def interval_run(spark: SparkSession, landed: DataFrame, payments: DataFrame, staging_path: str,
                 report_path: str, start, end, run_checks: bool = True) -> RunResult:
    """Refresh staging trips and the daily report for the whole-day window [start, end).

    Rows outside the window stay as stored. Staging checks run after staging is written and
    report checks after the report; their results are returned with the run (failures do not
    undo it). Rerunning the same window gives the same stored tables.
    """
    s, e = _midnight(start), _midnight(end)
    days = w.day_partitions(s, e)
    fresh = clean_trips(landed, payments, s, e)
    w.replace_window(spark, fresh, staging_path, "pickup_datetime", s, e, DAY_COL, F.to_date("pickup_datetime"))
    staged = stored_window(spark, staging_path, "pickup_datetime", s, e)
    results = []
    if run_checks and staged is not None:
        results.extend(staging_checks(staged.drop(DAY_COL)).collect())
    window_report = (daily_trip_report(staged.drop(DAY_COL)) if staged is not None
                     else daily_trip_report(fresh))
    w.replace_partitions(spark, window_report, report_path, DAY_COL, days)
    stored = w.read_table(spark, report_path)
    in_days = (stored.where(F.col(DAY_COL).isin(days)) if stored is not None else window_report.limit(0)
               ).select(*REPORT_COLUMNS)
    if run_checks:
        results.extend(report_checks(in_days).collect())
    return RunResult(in_days, results)


def refresh_late_extracts(spark: SparkSession, landed: DataFrame, payments: DataFrame, staging_path: str,
                          report_path: str, since: str) -> DataFrame:
    """Apply extracts that landed at or after ``since`` to staging trips and the daily report.

    A late extract can correct any earlier day. The pickup days found in late rows, valid or not, are
    rebuilt from all their landed rows; other days keep their files. Returns per touched day its
    trips and their total before and after. Repeating the call changes nothing.
    """
    day = F.to_date("pickup_datetime")
    late = landed.where(F.col("extracted_at") >= F.lit(since).cast("timestamp_ntz"))
    touched = late.select(day.alias(DAY_COL)).distinct()
    days = [r[0] for r in touched.collect()]
    before = w.read_table(spark, staging_path)
    if days:
        span = F.col("pickup_datetime").between(*(F.lit(str(d)).cast("timestamp_ntz") for d in (min(days), max(days) + datetime.timedelta(days=1))))
        fresh = clean_trips(landed.where(span & day.isin(days)), payments)
        w.replace_partitions(spark, fresh.withColumn(DAY_COL, day), staging_path, DAY_COL, days)
        staged = w.read_table(spark, staging_path).where(F.col(DAY_COL).isin(days))
        w.replace_partitions(spark, daily_trip_report(staged.drop(DAY_COL)), report_path, DAY_COL, days)

    def state(table: DataFrame | None, when: str) -> DataFrame:
        rows = table if table is not None else fresh.withColumn(DAY_COL, day).limit(0)
        return rows.where(F.col(DAY_COL).isin(days)).groupBy(DAY_COL).agg(
            F.count("*").alias(f"trips_{when}"), F.sum("total_amount").alias(f"total_{when}"))

    if not days:
        return spark.createDataFrame([], f"{DAY_COL} date, trips_before bigint, trips_after bigint, total_before double, total_after double")
    listed = spark.createDataFrame([(d,) for d in days], f"{DAY_COL} date")
    return listed.join(state(before, "before"), DAY_COL, "left").join(state(w.read_table(spark, staging_path), "after"), DAY_COL, "left").select(
        DAY_COL, *[F.coalesce(f"trips_{when}", F.lit(0)).alias(f"trips_{when}") for when in ("before", "after")], "total_before", "total_after")


def merge_extract_months(spark: SparkSession, landed: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Merge landed extracts into a trip table, one version for each month of extraction.

    Each version stays readable (``read_table(..., version=n)``). Returns per version the month and
    how many trips it inserted, replaced and holds.
    """
    month = truncate_month("extracted_at")
    # All months are cleaned in one pass and stored apart, so that a merge reads its own month only.
    valid = valid_landed(landed).withColumn(EXTRACT_MONTH, month)
    latest = dedup_keep_first(valid, [EXTRACT_MONTH, *TRIP_KEYS], latest_extract_order())
    extracts = fresh_location(spark, "extract-months")
    w.write_new(shape_clean(latest, payments).withColumn(EXTRACT_MONTH, month), extracts, EXTRACT_MONTH)
    cleaned = w.read_table(spark, extracts)
    stored = w.read_table(spark, path)
    changes, trips = [], 0 if stored is None else stored.count()
    for (extracted,) in sorted(landed.select(month).distinct().collect()):
        batch = cleaned.where(F.col(EXTRACT_MONTH) == F.lit(extracted)).drop(EXTRACT_MONTH)
        # A trip's id holds its pickup time: equal ids lie in one month.
        w.merge_upsert(spark, batch.withColumn(TRIP_MONTH, truncate_month("tpep_pickup_datetime")), path, ["trip_id", TRIP_MONTH], TRIP_MONTH)
        before, trips = trips, w.read_table(spark, path).count()
        new = trips - before
        changes.append((len(changes) + 1, extracted, new, batch.count() - new, trips))
    return spark.createDataFrame(changes, "version int, extract_month date, inserted bigint, replaced bigint, trips bigint")


def month_windows(start, end) -> list[tuple[datetime.datetime, datetime.datetime]]:
    """Consecutive calendar-month windows covering [start, end)."""
    s, e = _midnight(start), _midnight(end)
    out, cur = [], s
    while cur < e:
        nxt = (cur.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
        out.append((cur, min(nxt, e)))
        cur = nxt
    return out


def finished_windows(spark: SparkSession, progress_path: str) -> set:
    """Windows recorded as finished in the progress table."""
    done = w.read_table(spark, progress_path)
    if done is None:
        return set()
    return {(r.window_start, r.window_end) for r in done.select("window_start", "window_end").collect()}


def backfill(spark: SparkSession, landed: DataFrame, payments: DataFrame, staging_path: str,
             report_path: str, progress_path: str, start, end, max_windows: int | None = None) -> list:
    """Run ``interval_run`` month by month over [start, end), skipping finished months.

    Each finished month is appended to ``progress_path``; a restart therefore resumes at the
    first unfinished month. ``max_windows`` bounds how many months one call runs; later calls continue.
    Returns the windows run in this call.
    """
    done = finished_windows(spark, progress_path)
    ran = []
    for ws, we in month_windows(start, end):
        if (ws, we) in done:
            continue
        if max_windows is not None and len(ran) >= max_windows:
            break
        interval_run(spark, landed, payments, staging_path, report_path, ws, we, run_checks=False)
        marker = spark.createDataFrame([(ws, we)], "window_start timestamp_ntz, window_end timestamp_ntz")
        w.append(marker, progress_path)
        ran.append((ws, we))
    return ran
