"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str, places: int = 6) -> list[str]:
    """Problems found; empty when the two results agree as multisets of rows."""
    names, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {names}")
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        only_spark = list((a - b).elements())[:3]
        only_sql = list((b - a).elements())[:3]
        problems.append(f"rows differ: {len(got)} vs {len(expected)}; spark-only {only_spark}; sql-only {only_sql}")
    return problems
