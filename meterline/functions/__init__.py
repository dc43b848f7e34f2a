"""Column expressions: casts, keys, durations and code mappings."""

from meterline.functions.columns import (
    MONEY,
    VENDOR_NAMES,
    base_code,
    composite_key,
    date_between,
    duration_minutes,
    epoch_micros,
    in_window,
    int_of,
    map_codes,
    minute_number,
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

__all__ = [
    "MONEY", "VENDOR_NAMES", "base_code", "composite_key", "date_between",
    "duration_minutes", "epoch_micros", "in_window", "int_of", "map_codes", "minute_number", "money", "ratio",
    "safe_cast", "scalar_udf", "surrogate_key", "timestamp_digits", "to_int", "truncate_month",
    "vendor_name",
]
