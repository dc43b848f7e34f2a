"""Generic DataFrame transforms: lookups, de-duplication and unions.

These take column names and know nothing about taxis; the jobs in ``meterline.plans`` pass
the names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lowercase_columns(df: DataFrame) -> DataFrame:
    """The frame with every column name lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit, which also trims each
    key to one row before the shuffle; a key holding a large share of rows is cut down on the
    map side instead of landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def lookup(df: DataFrame, dim: DataFrame, left_key: Column, right_key: str,
           columns: dict[str, Column], how: str = "left") -> DataFrame:
    """Left join a small lookup on an expression, adding ``columns`` computed from it.

    ``columns`` maps output names to expressions over the lookup's columns (use ``F.col``).
    Spark broadcasts the lookup if it is below its byte threshold.
    """
    key = "__lookup_key"
    d = dim.select(F.col(right_key).alias(key), *[e.alias(n) for n, e in columns.items()])
    out = df.withColumn(key, left_key).join(d, key, how)
    return out.drop(key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; every input must have the same columns."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_fill_missing(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union by name; a column absent from an input is NULL for its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unpivot_roles(df: DataFrame, roles: dict[str, str], value_name: str,
                  keep: Sequence[str]) -> DataFrame:
    """One row per input row and role: ``roles`` maps a role label to the column holding it."""
    parts = [df.select(*keep, F.lit(role).alias("role"), F.col(c).alias(value_name))
             for role, c in roles.items()]
    return union_all(parts)
