"""End-to-end jobs that store tables: the warehouse build and refreshes, and the interval run.

Each takes ``(spark, root)`` for the raw tables and an optional ``store`` folder; without one,
a fresh folder under the session's shared root (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.jobs.files import load_named_tables
from meterline.operators import writers as w
from meterline.operators.quality import run_custom_checks
from meterline.plans import interval_run as ir
from meterline.plans import warehouse_build as wb
from meterline.session import fresh_location
from meterline.sources.files import read_named

INTERVAL_SPAN = ("2019-01-01", "2021-01-01")


def raw_inputs(spark: SparkSession, root: str) -> wb.RawInputs:
    """The raw feeds and lookups the warehouse build reads."""
    return wb.RawInputs(green=read_named(spark, root, "green_trips"), yellow=read_named(spark, root, "yellow_trips"),
                        fhv=read_named(spark, root, "fhv_trips"), payments=read_named(spark, root, "payment_types"),
                        zones=read_named(spark, root, "taxi_zones"))


def warehouse_build(spark: SparkSession, root: str, store: str | None = None, dev: bool = False) -> DataFrame:
    """Build every warehouse table, run the declared checks, return the stored monthly revenue."""
    store = store or fresh_location(spark, "warehouse")
    raw = raw_inputs(spark, root)
    monthly = wb.build(spark, raw, store, dev)
    checks = wb.check_suite(spark, raw, store, dev)
    w.overwrite(checks, wb.table_location(store, "check_results"))
    return monthly


def warehouse_check_suite(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the warehouse, then return one row per declared check."""
    store = store or fresh_location(spark, "warehouse")
    raw = raw_inputs(spark, root)
    wb.build(spark, raw, store)
    return wb.check_suite(spark, raw, store)


# What should be 0 in a sound warehouse.
CUSTOM_CHECKS = [
    ("report_gap", "SELECT (SELECT count(*) FROM fct_trips) - (SELECT coalesce(sum(total_monthly_trips), 0) FROM fct_monthly_zone_revenue)", 0),
    ("reversed_trips", "SELECT count(*) FROM fct_trips WHERE trip_duration_minutes < 0", 0),
    ("unplaced_trips", "SELECT count(*) FROM fct_trips WHERE pickup_zone IS NULL", 0),
]


def custom_check_run(spark: SparkSession, root: str, checks: Sequence[tuple[str, str, int]] = CUSTOM_CHECKS,
                     store: str | None = None) -> DataFrame:
    """Run the caller's checks on the stored warehouse, which is built first unless ``store`` holds it."""
    if store is None:
        store = fresh_location(spark, "warehouse")
        wb.build(spark, raw_inputs(spark, root), store)
    return run_custom_checks(spark, {name: wb.table_location(store, name) for name in wb.TABLES}, checks)


def month_files_to_revenue(spark: SparkSession, files: str, payments: DataFrame, zones: DataFrame, store: str,
                           namespace: str = "prod") -> DataFrame:
    """From monthly CSV files, gzipped or not, to named tables, the warehouse and monthly zone revenue.

    Each service's files become the table ``<namespace>.<service>_tripdata``, replaced on every run; the
    warehouse reads these tables by name. Check results are stored beside the warehouse's tables.
    """
    load_named_tables(spark, files, store, namespace)
    raw = wb.RawInputs(green=spark.table(f"{namespace}.green_tripdata"), yellow=spark.table(f"{namespace}.yellow_tripdata"),
                       fhv=None, payments=payments, zones=zones)
    monthly = wb.build(spark, raw, store)
    w.overwrite(wb.check_suite(spark, raw, store), wb.table_location(store, "check_results"))
    return monthly


def late_extract_refresh(spark: SparkSession, root: str, staging: str, report: str, since: str = "2020-10-01 00:00:00") -> DataFrame:
    """Apply extracts that landed at or after ``since`` to the stored tables; returns each touched day before and after."""
    return ir.refresh_late_extracts(spark, read_named(spark, root, "landed_trips"), read_named(spark, root, "payment_lookup"),
                                    staging, report, since)


def versioned_trip_merge(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge landed extracts month by month into a versioned trip table; returns what each version changed."""
    return ir.merge_extract_months(spark, read_named(spark, root, "landed_trips"), read_named(spark, root, "payment_lookup"),
                                   path or fresh_location(spark, "versioned-trips"))


def interval_run(spark: SparkSession, root: str, start: str = INTERVAL_SPAN[0], end: str = INTERVAL_SPAN[1],
                 store: str | None = None) -> DataFrame:
    """Refresh stored staging trips and the daily report for [start, end); return the report's
    stored rows for the window. Check results are stored beside the tables."""
    store = store or fresh_location(spark, "interval")
    result = ir.interval_run(spark, read_named(spark, root, "landed_trips"), read_named(spark, root, "payment_lookup"),
                             f"{store}/staging_trips", f"{store}/daily_report", start, end)
    if result.checks:
        checks = spark.createDataFrame(result.checks, "target string, check string, column_name string, "
                                                      "failures bigint, status string")
        w.overwrite(checks, f"{store}/check_results")
    return result.report


def interval_check_suite(spark: SparkSession, root: str, start: str = INTERVAL_SPAN[0],
                         end: str = INTERVAL_SPAN[1], store: str | None = None) -> DataFrame:
    """Refresh the window, then return the lookup, staging and report checks, one row per check."""
    store = store or fresh_location(spark, "interval")
    landed, payments = read_named(spark, root, "landed_trips"), read_named(spark, root, "payment_lookup")
    ir.interval_run(spark, landed, payments, f"{store}/staging_trips", f"{store}/daily_report", start, end,
                    run_checks=False)
    staged = ir.stored_window(spark, f"{store}/staging_trips", "pickup_datetime", start, end)
    report = w.read_table(spark, f"{store}/daily_report")
    report = report.where((F.col(ir.DAY_COL) >= F.lit(start).cast("date")) & (F.col(ir.DAY_COL) < F.lit(end).cast("date")))
    return reduce(DataFrame.unionByName, [ir.lookup_checks(payments), ir.staging_checks(staged.drop(ir.DAY_COL)), ir.report_checks(report)])
