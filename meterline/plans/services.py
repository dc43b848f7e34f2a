"""The four trip feeds: their raw tables and pickup-time columns."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Service:
    name: str
    table: str
    pickup: str


# Feed name, raw table and pickup column of each service.
SERVICES = {
    "yellow": Service("yellow", "yellow_trips", "tpep_pickup_datetime"),
    "green": Service("green", "green_trips", "lpep_pickup_datetime"),
    "fhv": Service("fhv", "fhv_trips", "pickup_datetime"),
    "fhvhv": Service("fhvhv", "hvfhv_trips", "pickup_datetime"),
}

RAW_TRIP_TABLES = ["yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "landed_trips"]
