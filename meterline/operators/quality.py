"""Declarative data-quality checks.

Column checks return rows of ``(target, column_name, failures, status)``. Checks on one table
that only count rows (not NULL, positive, non-negative, accepted values) are fused into a single
aggregate pass and then unpivoted, so a suite of twenty column checks costs one scan, not twenty.
Uniqueness and relationship checks need a shuffle or a join each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import epoch_micros, ratio

RESULT_SCHEMA = "target string, column_name string, failures bigint, status string"


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _unpivot(one_row: DataFrame, target: str, labels: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of failure counts (columns f0..fn) into one result row per label."""
    pairs = [F.struct(F.lit(label).alias("column_name"), F.col(f"f{i}").cast("bigint").alias("failures"))
             for i, label in enumerate(labels)]
    exploded = one_row.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
    return exploded.select(F.lit(target).alias("target"), "column_name",
                           F.coalesce("failures", F.lit(0)).alias("failures"),
                           _status(F.coalesce("failures", F.lit(0))).alias("status"))


def count_failures(df: DataFrame, target: str, rules: dict[str, Column]) -> DataFrame:
    """Count, in one pass, the rows failing each rule; ``rules`` maps a label to a failure predicate."""
    labels = list(rules)
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"f{i}") for i, pred in enumerate(rules.values())]
    return _unpivot(df.agg(*aggs), target, labels)


def check_not_null(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column; a floating NaN is a value."""
    cols = list(cols) if cols is not None else df.columns
    return count_failures(df, target, {c: F.col(c).isNull() for c in cols})


def check_positive(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Values that are zero or negative; NULL passes."""
    return count_failures(df, target, {c: F.col(c) <= 0 for c in cols})


def check_non_negative(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Negative values; NULL and zero pass."""
    return count_failures(df, target, {c: F.col(c) < 0 for c in cols})


def check_accepted_values(df: DataFrame, target: str, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes."""
    c = F.col(col)
    return count_failures(df, target, {col: c.isNotNull() & ~c.isin(list(values))})


def check_unique_combination(df: DataFrame, target: str, cols: Sequence[str],
                             skip_nulls: bool = False) -> DataFrame:
    """Distinct combinations held by more than one row. NULL parts compare as values unless
    ``skip_nulls``, which ignores rows with a NULL part (the single-column rule)."""
    cols = list(cols)
    src = df.select(*cols)
    if skip_nulls:
        src = src.dropna(how="any", subset=cols)
    repeated = src.groupBy(*cols).count().where(F.col("count") > 1)
    failures = repeated.agg(F.count(F.lit(1)).alias("f0"))
    return _unpivot(failures, target, [",".join(cols)])


def check_unique(df: DataFrame, target: str, col: str) -> DataFrame:
    """Distinct non-NULL values held by more than one row; text compared exactly."""
    return check_unique_combination(df, target, [col], skip_nulls=True)


def check_relationships(df: DataFrame, target: str, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).distinct()
    child = df.select(F.col(col).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    # Count per key first so the anti join sees each distinct key once.
    per_key = child.groupBy("__parent_key").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(keys, "__parent_key", "left_anti")
    return _unpivot(orphans.agg(F.sum("n").alias("f0")), target, [col])


def run_custom_checks(spark: SparkSession, tables: dict[str, str], checks: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Run callers' checks ``(name, query text, expected number)`` over stored tables; one row each.

    Queries name the tables by the keys of ``tables``, which gives their locations, and return one
    value; true counts as 1 and false as 0. A query that fails or gives NULL fails its check and no
    other. Only queries can run, so no check changes a table; their views stay out of the caller's session.
    """
    from meterline.operators.writers import read_table
    own = spark.newSession()
    for name, path in tables.items():
        read_table(own, path).createOrReplaceTempView(name)
    results = []
    for name, query, expected in checks:
        try:
            row = own.sql(f"SELECT * FROM (\n{query}\n)").first()
            value = None if row is None else row[0]
            results.append((name, None if value is None else int(value), expected, "pass" if value == expected else "fail"))
        except Exception as error:  # whatever a caller's query does wrong
            print(f"check {name} could not run: {str(error).splitlines()[0]}")
            results.append((name, None, expected, "fail"))
    return spark.createDataFrame(results, "check_name string, observed bigint, expected bigint, status string")


def check_custom_sql(spark: SparkSession, sql: str, expected, params: dict | None = None,
                     name: str = "custom") -> DataFrame:
    """A scalar SQL query (named parameters bound safely) must return ``expected``."""
    value = spark.sql(sql, args=params or {}).first()
    got = None if value is None else value[0]
    return spark.createDataFrame([(name, str(got), str(expected), "pass" if got == expected else "fail")],
                                 "check string, value string, expected string, status string")


def check_window_duplicates(df: DataFrame, key: str) -> DataFrame:
    """``rows == distinct non-NULL keys``: a NULL or repeated key fails; no rows passes."""
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_ids"))
            .withColumn("status", F.when(F.col("rows") == F.col("distinct_ids"), "pass").otherwise("fail")))


def check_coverage(df: DataFrame, predicate: Column, threshold: float = 0.95,
                   named: str = "named") -> DataFrame:
    """Share of rows meeting ``predicate`` must be strictly above ``threshold``; no rows passes."""
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias(named))
    share = F.when(F.col("rows") > 0, ratio(named, "rows"))
    return (out.withColumn("share", share)
            .withColumn("status", F.when((F.col("rows") == 0) | (F.col("share") > F.lit(threshold)), "pass")
                        .otherwise("fail")))


def check_all_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Every row meets ``predicate``; a NULL result fails; no rows passes."""
    out = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.coalesce(predicate, F.lit(False))).alias("failing"))
    return out.withColumn("status", F.when(F.col("failing") == 0, "pass").otherwise("fail"))


def check_freshness(sources: dict[str, tuple[DataFrame, str]], now: str,
                    warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of each source's newest row against ``now``: pass, warn or error.

    ``sources`` maps a name to (frame, loaded-at column). An empty source has no age and is an
    error. ``now`` is an argument; no clock is read.
    """
    now_col = F.lit(now).cast(T.TimestampNTZType())
    parts = []
    for name, (df, col) in sources.items():
        newest = df.agg(F.max(col).alias("newest"))
        parts.append(newest.select(F.lit(name).alias("source"), F.lit(col).alias("loaded_at_column"), "newest"))
    out = reduce(DataFrame.unionByName, parts)
    out = out.withColumn("age_hours", _hours_between(F.col("newest"), now_col))
    return out.withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error"),
    )


def _hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` on wall-clock values, as a double."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(3_600_000_000.0)


def _type_name(dt: T.DataType) -> str:
    return {
        T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double", T.StringType: "string",
        T.TimestampNTZType: "timestamp_ntz", T.TimestampType: "timestamp", T.DateType: "date",
        T.BooleanType: "boolean", T.FloatType: "float", T.ShortType: "smallint", T.ByteType: "tinyint",
    }.get(type(dt), dt.simpleString())


def contract_differences(spark: SparkSession, actual: T.StructType, declared: T.StructType) -> DataFrame:
    """Every difference between a frame's schema and its declared schema; reads no rows.

    Names compare ignoring case. Rows: (column_name, expected_type, actual_type, problem) with
    problem 'missing', 'type' or 'extra'.
    """
    have = {f.name.lower(): _type_name(f.dataType) for f in actual.fields}
    want = {f.name.lower(): _type_name(f.dataType) for f in declared.fields}
    rows = []
    for name, t in want.items():
        if name not in have:
            rows.append((name, t, None, "missing"))
        elif have[name] != t:
            rows.append((name, t, have[name], "type"))
    rows += [(name, None, t, "extra") for name, t in have.items() if name not in want]
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, problem string")


class ContractError(ValueError):
    """A frame's columns do not match its declared schema."""


def enforce_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Raise before any write if names (ignoring case) or types differ from ``declared``."""
    have = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    want = [(f.name.lower(), f.dataType) for f in declared.fields]
    if have != want:
        missing = sorted(set(n for n, _ in want) - set(n for n, _ in have))
        extra = sorted(set(n for n, _ in have) - set(n for n, _ in want))
        typed = sorted(n for n, t in have if (n, t) not in want and n not in extra)
        raise ContractError(f"schema differs from contract: missing={missing} extra={extra} type={typed}")
    return df


def row_count_status(source_rows: Column, loaded_rows: Column) -> Column:
    """'match' when the two counts are equal, else 'mismatch'."""
    return F.when(source_rows == loaded_rows, "match").otherwise("mismatch")


@dataclass
class Check:
    """One declared check: ``kind`` names a function above; ``args`` are its extra arguments."""

    target: str
    kind: str
    args: dict = field(default_factory=dict)


def run_checks(tables: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Run a declared suite; one result row per (target, column) check.

    Row-count checks on the same table are merged into one aggregate before running.
    """
    checks = list(checks)
    fused: dict[str, dict[str, Column]] = {}
    others: list[DataFrame] = []
    for ch in checks:
        df = tables[ch.target]
        if ch.kind == "not_null":
            for c in ch.args["columns"]:
                fused.setdefault(ch.target, {})[f"not_null:{c}"] = F.col(c).isNull()
        elif ch.kind == "positive":
            for c in ch.args["columns"]:
                fused.setdefault(ch.target, {})[f"positive:{c}"] = F.col(c) <= 0
        elif ch.kind == "non_negative":
            for c in ch.args["columns"]:
                fused.setdefault(ch.target, {})[f"non_negative:{c}"] = F.col(c) < 0
        elif ch.kind == "accepted_values":
            c = F.col(ch.args["column"])
            fused.setdefault(ch.target, {})[f"accepted_values:{ch.args['column']}"] = (
                c.isNotNull() & ~c.isin(list(ch.args["values"])))
        elif ch.kind == "unique":
            others.append(_with_check(check_unique(df, ch.target, ch.args["column"]), "unique"))
        elif ch.kind == "unique_combination":
            others.append(_with_check(check_unique_combination(df, ch.target, ch.args["columns"]),
                                      "unique_combination"))
        elif ch.kind == "relationships":
            others.append(_with_check(check_relationships(df, ch.target, ch.args["column"],
                                                          tables[ch.args["parent"]], ch.args["field"]),
                                      "relationships"))
        else:
            raise ValueError(f"unknown check kind {ch.kind!r}")
    for target, rules in fused.items():
        res = count_failures(tables[target], target, rules)
        parts = F.split(F.col("column_name"), ":", 2)
        others.append(res.select(F.col("target"), parts[0].alias("check"), parts[1].alias("column_name"),
                                 "failures", "status"))
    return reduce(DataFrame.unionByName, others)


def _with_check(df: DataFrame, name: str) -> DataFrame:
    return df.select("target", F.lit(name).alias("check"), "column_name", "failures", "status")
