"""Trend reports and extract accounts over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import in_window
from meterline.jobs import warehouse as jw
from meterline.operators import writers as w
from meterline.plans import extracts as ex
from meterline.plans import trends as tr
from meterline.plans.services import SERVICES
from meterline.session import fresh_location
from meterline.sources.files import read_named


def quarterly_zone_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's quarterly trips and revenue against the same quarter a year earlier."""
    return tr.quarterly_zone_growth(jw.zone_revenue_by_month(spark, root))


def fhv_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times of for-hire trips per pickup month and zone."""
    return tr.fhv_travel_times(jw.staged_fhv(spark, root), jw.zones(spark, root))


def trip_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips per duration band, service and pickup month of the trip fact."""
    return tr.trip_duration_profile(jw.fact_trips(spark, root))


def daily_volume_alerts(spark: SparkSession, root: str, limit: float = 0.5) -> DataFrame:
    """Days on which a raw feed is thin, heavy or missing against the same weekday before."""
    daily = [read_named(spark, root, s.table).groupBy(F.to_date(s.pickup).alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")).withColumn("service", F.lit(s.name)) for s in SERVICES.values()]
    return tr.daily_volume_alerts(reduce(DataFrame.unionByName, daily), limit)


def four_service_share(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the trips of all four services in one table; return each service's share per zone and month."""
    store = store or fresh_location(spark, "all-services")
    trips = tr.unite_services(jw.fact_trips(spark, root), jw.staged_fhv(spark, root), read_named(spark, root, "hvfhv_trips"))
    w.overwrite(trips, f"{store}/trips", "pickup_month")
    return tr.service_share(w.read_table(spark, f"{store}/trips"), jw.zones(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str, cutoff: str = "2020-12-04") -> DataFrame:
    """Forecast and actual trips per pickup zone for the 28 days from ``cutoff`` on."""
    return tr.zone_demand_forecast(jw.fact_trips(spark, root), jw.zones(spark, root), cutoff)


def extract_row_audit(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quarantine rejected landing rows with their reasons; return the account of every extract."""
    store = store or fresh_location(spark, "extract-audit")
    landed = read_named(spark, root, "landed_trips")
    return ex.extract_row_audit(landed, ex.quarantine_rejected(landed, f"{store}/quarantine"))


def trip_amount_history(spark: SparkSession, root: str, cut: str = "2020-01-01", store: str | None = None) -> DataFrame:
    """History of every trip's tip and total, stored in two runs: extracts before ``cut``, then the later ones."""
    store = store or fresh_location(spark, "amount-history")
    landed = read_named(spark, root, "landed_trips")
    for part in (in_window("extracted_at", None, cut), in_window("extracted_at", cut)):
        ex.add_to_amount_history(spark, landed.where(part), f"{store}/history")
    return w.read_table(spark, f"{store}/history").select(*ex.HISTORY_COLUMNS)
