"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation. Timestamps are ``timestamp_ntz`` throughout; no helper converts
time zones, and none depends on the session time zone.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)

# Vendor codes of the trip feeds and their names; any other code has no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: Column | str, data_type: T.DataType | str, strict: bool = False) -> Column:
    """Cast that yields NULL on unreadable input, or raises under ANSI rules when ``strict``."""
    c = _col(c)
    return c.cast(data_type) if strict else c.try_cast(data_type)


def to_int(c: Column | str, strict: bool = True) -> Column:
    """Integer from an integer, a double or numeric text, rounding halves to even.

    A plain Spark cast truncates 2.7 to 2; rounding first gives 3, the usual warehouse answer.
    Text such as '1.0' goes through a decimal so that it reads as 1.
    """
    c = _col(c)
    if strict:
        return F.bround(c.cast(T.DecimalType(38, 6)), 0).cast(T.IntegerType())
    return F.bround(c.try_cast(T.DecimalType(38, 6)), 0).try_cast(T.IntegerType())


def int_of(df, name: str, strict: bool = True) -> Column:
    """``to_int`` for a named column of ``df``, passing integer columns through with a plain cast."""
    dt = df.schema[name].dataType
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.col(name).cast(T.IntegerType())
    if isinstance(dt, T.LongType):
        return F.col(name).cast(T.IntegerType()) if strict else F.col(name).try_cast(T.IntegerType())
    return to_int(name, strict)


def money(c: Column | str) -> Column:
    """decimal(18,3), rounded half away from zero."""
    return _col(c).cast(MONEY)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, with no zone applied."""
    ts = _col(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def minute_number(ts: Column | str) -> Column:
    """Whole minutes since the epoch, on the clock value as stored."""
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(1440)
            + F.hour(ts).cast("bigint") * F.lit(60) + F.minute(ts).cast("bigint"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1); signed."""
    return minute_number(end) - minute_number(start)


def surrogate_key(*cols: Column | str, null_marker: str = "_null_") -> Column:
    """32-character MD5 hex of the columns' text joined by '-', NULL written as ``null_marker``.

    Pass timestamps through ``epoch_micros`` first so the text does not depend on how an engine
    prints fractions of a second.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_marker)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def timestamp_digits(ts: Column | str) -> Column:
    """The timestamp as yyyyMMddHHmmss, read from its text so no zone rule can shift it."""
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), "[^0-9]", "")


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Readable id: the parts' text joined by ``sep``, a NULL part written as empty text."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.concat(*parts)


def truncate_month(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def map_codes(c: Column | str, mapping: Mapping[object, str]) -> Column:
    """Label for each listed code; NULL for any other code."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def vendor_name(c: Column | str) -> Column:
    """Vendor name for a vendor code (1, 2 and 4 are named; any other code is NULL)."""
    return map_codes(c, VENDOR_NAMES)


def base_code(c: Column | str) -> Column:
    """Encode a dispatching base number such as 'B02884' as 's/b44'.

    Drop the first character, read the rest as a decimal integer (surrounding spaces allowed),
    write it in lower-case hexadecimal padded to three digits, and prefix 's/' when it is
    divisible by 7, else 'e/'. NULL or unreadable text gives NULL.
    """
    n = F.substring(_col(c), 2, 1 << 30).try_cast("bigint")
    digits = F.when(n >= 0, F.format_string("%03x", n)).otherwise(
        F.concat(F.lit("-"), F.format_string("%02x", -n)))
    prefix = F.when(n % 7 == 0, F.lit("s/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, digits))


def encode_base(text: str | None) -> str | None:
    """``base_code`` as plain Python, for one base number."""
    try:
        n = int((text or "")[1:])
    except ValueError:
        return None
    return f"{'e/' if n % 7 else 's/'}{n:03x}"


def ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point quotient; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def scalar_udf(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a Python function as an Arrow-batched row function."""
    return F.udf(fn, return_type, useArrow=True)


def in_window(c: Column | str, start=None, end=None) -> Column:
    """Half-open window test ``start <= c < end``; a missing end is unbounded."""
    c = _col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _bound(start))
    if end is not None:
        cond = cond & (c < _bound(end))
    return cond


def _bound(value) -> Column:
    """A window bound as a literal; ISO text becomes a wall-clock timestamp."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (datetime.date, datetime.datetime)):
        value = value.isoformat()
    if isinstance(value, str):
        return F.lit(value).cast(T.TimestampNTZType())
    return F.lit(value)


def date_between(c: Column | str, d1, d2) -> Column:
    """Calendar date of ``c`` within [d1, d2], both ends included."""
    return F.to_date(_col(c)).between(F.lit(d1), F.lit(d2))
