"""Each query with expected-result SQL must return the same multiset of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from oracle import compare

from meterline.jobs import loading as jl
from meterline.jobs import raw as jr
from meterline.jobs import warehouse as jw
from meterline.sql import expected_sql

CASES = {
    "stage_fhv": jw.staged_fhv,
    "fhv_2019_trip_count": jw.fhv_trips_in_2019,
    "trip_table_counts": jr.trip_table_counts,
    "trips_per_service_month": jr.trips_per_service_month,
    "distinct_pickup_zones": jr.distinct_pickup_zones,
    "zero_fare_trips": jr.zero_fare_trips,
    "license_trip_listing": jr.license_trip_listing,
    "hvfhv_dispatch_projection": jr.hvfhv_dispatch_projection,
    "vendors_in_date_range": jr.vendors_in_date_range,
    "check_not_null": jr.check_not_null,
    "check_unique": jr.check_unique,
    "fhv_trips_by_month": jw.fhv_trips_by_month,
    "dispatch_base_activity": jr.dispatch_base_activity,
    "load_missing_months": jl.load_missing_months,
    "partitioned_trip_table": jl.partitioned_trip_table,
    "hvfhv_month_to_parquet": jl.hvfhv_month_to_parquet,
    "ingest_trip_months": jl.ingest_trip_months,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    assert compare(CASES[name](spark, sf001), sf001, expected_sql(name)) == []
