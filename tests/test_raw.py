"""Raw-feed queries whose answer is an estimate or an encoding, checked against exact versions."""

from __future__ import annotations

from oracle import duck_rows

from meterline.jobs import raw as jr


def test_distinct_estimate_is_within_two_percent(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, "
                               "PULocationID FROM yellow_trips)")
    exact = rows[0][0]
    est = jr.approx_distinct_trip_keys(spark, sf001).first().distinct_trips_estimate
    assert abs(est - exact) / exact <= 0.02
    again = jr.approx_distinct_trip_keys(spark, sf001).first().distinct_trips_estimate
    assert again == est


def test_base_codes_count_each_stored_text(spark, sf001):
    got = {r.dispatching_base_num: (r.base_code, r.trips) for r in jr.fhv_base_codes(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT dispatching_base_num, count(*) FROM fhv_trips GROUP BY 1")
    assert {b: n for b, (_, n) in got.items()} == dict(rows)
    assert got["B13579"][0] == got["b13579"][0] == "e/350b"


def test_landing_contract_lists_every_difference(spark, sf001):
    rows = {r.column_name: r.problem for r in jr.check_landing_contract(spark, sf001).collect()}
    assert rows["vendorid"] == "type" and rows["taxi_type"] == "extra"
    assert "tpep_pickup_datetime" not in rows
