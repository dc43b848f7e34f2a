"""What repeated extracts did to the landing table: an account per extract, and trips' amounts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import composite_key, int_of, timestamp_digits, truncate_month
from meterline.operators import writers as w
from meterline.operators.transforms import dedup_keep_first, union_fill_missing
from meterline.plans.interval import REQUIRED, TRIP_KEYS, latest_extract_order, valid_landed

# A trip needs a value above 0 in each of these.
POSITIVE = ["passenger_count", "trip_distance", "total_amount"]

HISTORY_COLUMNS = ["trip_id", "version", "tip_amount", "total_amount", "valid_from", "valid_to"]


def broken_rules() -> Column:
    """Names of the validation rules that a landing row breaks; empty for valid rows."""
    missing = [F.when(F.col(c).isNull(), f"{c} missing") for c in REQUIRED]
    low = [F.when(F.col(c) <= 0, f"{c} not positive") for c in POSITIVE]
    return F.array_compact(F.array(*missing, *low))


def quarantine_rejected(landed: DataFrame, path: str) -> DataFrame:
    """Store the rejected landing rows unchanged, with ``broken_rules``, and return the stored table."""
    w.overwrite(landed.withColumn("broken_rules", broken_rules()).where(F.size("broken_rules") > 0), path)
    return w.read_table(landed.sparkSession, path)


def extract_row_audit(landed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per extract: rows landed, kept in staging, superseded by another row of the trip, and rejected."""
    def with_rule(ending: str) -> Column:
        return F.count_if(F.exists("broken_rules", lambda rule: rule.endswith(ending)))

    rows = F.count(F.lit(1))
    kept = dedup_keep_first(valid_landed(landed), TRIP_KEYS, latest_extract_order())
    parts = union_fill_missing([
        landed.groupBy("extracted_at").agg(rows.alias("landed_rows")),
        kept.groupBy("extracted_at").agg(rows.alias("kept_rows")),
        quarantine.groupBy("extracted_at").agg(
            rows.alias("rejected_rows"), with_rule(" missing").alias("missing_value_rows"),
            with_rule(" not positive").alias("non_positive_rows")),
    ])
    names = ["landed_rows", "kept_rows", "rejected_rows", "missing_value_rows", "non_positive_rows"]
    total = parts.groupBy("extracted_at").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    superseded = F.col("landed_rows") - F.col("kept_rows") - F.col("rejected_rows")
    return total.select("extracted_at", "landed_rows", "kept_rows", superseded.alias("superseded_rows"), *names[2:])


def _sightings(landed: DataFrame) -> DataFrame:
    """The amounts that each valid landing row shows for its trip."""
    valid = valid_landed(landed)
    trip_id = composite_key(int_of(valid, "vendorid"), timestamp_digits("tpep_pickup_datetime"), int_of(valid, "passenger_count"))
    return valid.select(trip_id.alias("trip_id"), truncate_month("tpep_pickup_datetime").alias("pickup_month"), "extracted_at",
                        F.struct(F.col("total_amount").cast("double").alias("total_amount"),
                                 F.col("tip_amount").cast("double").alias("tip_amount")).alias("amounts"))


def _versions(sightings: DataFrame) -> DataFrame:
    """Versions of each trip's amounts, each with all extracts that showed them (``seen_at``)."""
    shown = sightings.groupBy("trip_id", "pickup_month", "extracted_at").agg(F.max("amounts").alias("amounts"))
    trip = Window.partitionBy("trip_id", "pickup_month").orderBy("extracted_at")
    opens = ~F.col("amounts").eqNullSafe(F.lag("amounts").over(trip))
    numbered = (shown.withColumn("opens", opens.cast("int")).withColumn("version", F.sum("opens").over(trip).cast("int"))
                .groupBy("trip_id", "pickup_month", "version")
                .agg(F.first("amounts").alias("amounts"), F.sort_array(F.collect_list("extracted_at")).alias("seen_at"))
                .withColumn("valid_from", F.col("seen_at")[0]))
    until = F.lead("valid_from").over(Window.partitionBy("trip_id", "pickup_month").orderBy("version"))
    return numbered.select("trip_id", "version", F.col("amounts.tip_amount").alias("tip_amount"),
                           F.col("amounts.total_amount").alias("total_amount"), "valid_from", until.alias("valid_to"),
                           "seen_at", "pickup_month")


def add_to_amount_history(spark: SparkSession, landed: DataFrame, path: str) -> None:
    """Bring newly landed rows into the stored history of trips' tips and totals.

    Only the pickup months that the rows touch are read and replaced. Stored versions know every
    extract that showed them, so a late extract can split an older version, and one that lands
    twice changes nothing. Of a trip's rows in one extract, the one with the largest total counts.
    """
    new = _sightings(landed)
    months = [r[0] for r in new.select("pickup_month").distinct().collect()]
    stored = w.read_table(spark, path)
    if stored is not None:
        earlier = stored.where(F.col("pickup_month").isin(months)).select(
            "trip_id", "pickup_month", F.explode("seen_at").alias("extracted_at"),
            F.struct("total_amount", "tip_amount").alias("amounts"))
        new = new.unionByName(earlier)
    w.replace_partitions(spark, _versions(new), path, "pickup_month", months)
