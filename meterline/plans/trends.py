"""Reports on how trips develop: growth, travel times, volume alerts, service shares and a forecast.

All of them first aggregate the trips and then compare the few aggregated rows, so a period is set
against earlier ones without joining trips with trips.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import duration_minutes, in_window, int_of, ratio, truncate_month
from meterline.operators.transforms import lookup, union_fill_missing

# First minute of each duration band that follows the negative ones, and its name.
DURATION_BANDS = [(0, "0-9"), (10, "10-19"), (20, "20-29"), (30, "30-59"), (60, "60-1439"), (1440, "1440+")]


def quarterly_zone_growth(monthly: DataFrame) -> DataFrame:
    """Quarterly trips and revenue per zone name and service beside those of a year earlier.

    Growth is a share of the earlier value and NULL unless that is above 0.
    """
    quarter = F.trunc("revenue_month", "quarter")
    sums = (monthly.groupBy("pickup_zone", "service_type", quarter.alias("quarter"))
            .agg(F.sum("total_monthly_trips").alias("trips"),
                 F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue")))
    months = F.year("quarter") * 12 + F.month("quarter")
    year_before = Window.partitionBy("pickup_zone", "service_type").orderBy(months).rangeBetween(-12, -12)

    def growth(name: str) -> Column:
        before = F.col(f"{name}_year_before")
        return F.when(before > 0, ratio(F.col(name) - before, before)).alias(f"{name}_growth")

    both = sums.select("*", *[F.max(c).over(year_before).alias(f"{c}_year_before") for c in ("trips", "revenue")])
    return both.select("pickup_zone", "service_type", "quarter", "trips", "trips_year_before", growth("trips"),
                       "revenue", "revenue_year_before", growth("revenue"))


def fhv_travel_times(staged_fhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of for-hire travel minutes per pickup month and zone id.

    Durations are whole minutes, so a group's state holds one counter per distinct duration,
    however many trips it has.
    """
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime")
    times = (staged_fhv.select(truncate_month("pickup_datetime").alias("pickup_month"), "pickup_location_id",
                               minutes.alias("minutes"))
             .groupBy("pickup_month", "pickup_location_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.count("minutes").alias("timed_trips"),
                  F.percentile("minutes", F.array(F.lit(0.5), F.lit(0.9))).alias("p")))
    named = lookup(times, zones_dim, F.col("pickup_location_id"), "location_id", {"pickup_zone": F.col("zone")})
    return named.select("pickup_month", "pickup_location_id", "pickup_zone", "trips", "timed_trips",
                        F.col("p")[0].alias("median_minutes"), F.col("p")[1].alias("p90_minutes"))


def trip_duration_profile(fact: DataFrame) -> DataFrame:
    """Trips per service, pickup month and duration band; implausible and unknown durations included."""
    minutes = F.col("trip_duration_minutes")
    band = F.when(minutes.isNull(), "unknown")
    for first, name in reversed(DURATION_BANDS):
        band = band.when(minutes >= first, name)
    return (fact.groupBy("service_type", truncate_month("pickup_datetime").alias("pickup_month"),
                         band.otherwise("negative").alias("duration_band"))
            .agg(F.count(F.lit(1)).alias("trips")))


def daily_volume_alerts(daily: DataFrame, limit: float = 0.5) -> DataFrame:
    """Days whose trips differ from the same weekday's mean in the four weeks before by over ``limit``.

    ``daily`` holds ``service``, ``pickup_date`` and ``trips``. Every day is handed on to the four
    days that it is compared with, so a day without any trips shows up as well if all four of its
    earlier days had some. Limits are compared as exact decimals.
    """
    later = F.explode(F.array(*[F.lit(7 * k) for k in range(5)])).alias("days")
    seen = (daily.select("service", "pickup_date", "trips", later)
            .groupBy("service", F.date_add("pickup_date", F.col("days")).alias("pickup_date"))
            .agg(F.sum(F.when(F.col("days") == 0, F.col("trips"))).alias("own"),
                 F.count(F.when(F.col("days") > 0, 1)).alias("weeks"),
                 F.sum(F.when(F.col("days") > 0, F.col("trips"))).alias("before"))
            .where("own IS NOT NULL OR weeks = 4"))
    trips, before, share = F.coalesce("own", F.lit(0)), F.col("before"), Decimal(str(limit))
    status = (F.when(F.col("weeks") < 4, "unrated").when(trips * 4 < before * F.lit(1 - share), "low")
              .when(trips * 4 > before * F.lit(1 + share), "high").otherwise("normal"))
    return seen.select("service", "pickup_date", trips.alias("trips"),
                       F.when(F.col("weeks") == 4, before / 4).alias("expected_trips"), status.alias("status"))


def unite_services(fact: DataFrame, staged_fhv: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Metered and for-hire trips in one table; columns that a service lacks are NULL."""
    high_volume = hvfhv.select(
        F.lit("FHVHV").alias("service_type"), F.col("dispatching_base_num").cast("string"), "pickup_datetime",
        "dropoff_datetime", int_of(hvfhv, "PULocationID").alias("pickup_location_id"),
        int_of(hvfhv, "DOLocationID").alias("dropoff_location_id"))
    metered = fact.select("trip_id", "service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                          "dropoff_location_id", "total_amount")
    for_hire = staged_fhv.select(F.lit("FHV").alias("service_type"), "dispatching_base_num", "pickup_datetime",
                                 "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
    return (union_fill_missing([metered, for_hire, high_volume])
            .withColumn("pickup_month", truncate_month("pickup_datetime")))


def service_share(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Each service's trips and its share of all pickups per month and pickup zone id."""
    counts = trips.groupBy("pickup_month", "pickup_location_id", "service_type").agg(F.count(F.lit(1)).alias("trips"))
    everyone = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_location_id"))
    shares = counts.withColumn("zone_share", ratio("trips", everyone))
    named = lookup(shares, zones_dim, F.col("pickup_location_id"), "location_id", {"pickup_zone": F.col("zone")})
    return named.select("pickup_month", "pickup_location_id", "service_type", "pickup_zone", "trips", "zone_share")


def zone_demand_forecast(fact: DataFrame, zones_dim: DataFrame, cutoff: str, history_weeks: int = 8,
                         weeks: int = 4) -> DataFrame:
    """Forecast daily trips per pickup zone for the weeks from ``cutoff`` on, beside the actual ones.

    The forecast is the zone's mean over the last ``history_weeks`` times the weekday's weight
    among all zones. Single zones are too small for weekday weights of their own. Zones without
    trips get 0. Trips from ``cutoff`` on never enter a forecast.
    """
    first = datetime.date.fromisoformat(cutoff)
    start, end = first - datetime.timedelta(weeks=history_weeks), first + datetime.timedelta(weeks=weeks)
    day = F.to_date("pickup_datetime")
    counts = (fact.where(in_window("pickup_datetime", start, end))
              .groupBy(F.col("pickup_location_id").alias("location_id"), day.alias("pickup_date"))
              .agg(F.count(F.lit(1)).alias("counted")))
    dates = F.explode(F.sequence(F.lit(start), F.lit(end - datetime.timedelta(days=1)))).alias("pickup_date")
    grid = (zones_dim.select("location_id", dates).join(counts, ["location_id", "pickup_date"], "left")
            .withColumn("trips", F.coalesce("counted", F.lit(0)))
            .withColumn("earlier", F.when(F.col("pickup_date") < F.lit(first), F.col("trips"))))
    zone = Window.partitionBy("location_id")
    means = (grid.withColumn("weekday_mean", F.avg("earlier").over(Window.partitionBy(F.weekday("pickup_date"))))
             .withColumn("zone_mean", F.avg("earlier").over(zone))
             .withColumn("overall_mean", F.avg("weekday_mean").over(zone)))
    forecast = F.coalesce(F.col("zone_mean") * ratio("weekday_mean", "overall_mean"), F.lit(0.0))
    return means.where(F.col("pickup_date") >= F.lit(first)).select(
        F.col("location_id").alias("pickup_location_id"), "pickup_date", forecast.alias("forecast_trips"),
        F.col("trips").alias("actual_trips"))
