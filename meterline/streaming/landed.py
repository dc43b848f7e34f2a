"""Keep staging trips and the daily report current from the landing table read as a stream.

Each micro-batch is merged into stored tables partitioned by trip month (the calendar month of
the pickup time in the trip key), so a batch of one month's extract rewrites about two months:

1. ``state``: per trip key the valid landing row with the latest extract. The batch's rows are
   unioned with the stored rows of the months it touches, de-duplicated again, and those month
   partitions are replaced. A key always falls in one month, so late rows, whatever their
   pickup time, still replace their trip.
2. ``staging``: the clean trips of the touched months, rebuilt from ``state``.
3. ``report`` (optional): the touched months of the daily report, recomputed from ``staging``,
   so a replaced trip's earlier contribution is withdrawn rather than added to. (The report
   groups by the date of ``pickup_datetime``, which the landing table copies from the pickup.)

Every step replaces whole partitions with values computed from stored data, so re-running a
micro-batch after a failure gives the same tables; progress lives in the stream checkpoint, and
a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions import truncate_month
from meterline.operators import writers as w
from meterline.operators.transforms import dedup_keep_first
from meterline.plans import interval as iv

TRIP_MONTH = "trip_month"
REPORT_MONTH = "report_month"


@dataclass(frozen=True)
class LandedTargets:
    state: str
    staging: str
    report: str | None = None


def merge_batch(spark: SparkSession, batch: DataFrame, payments: DataFrame, targets: LandedTargets) -> None:
    """Merge one batch of landing rows into the stored state, staging and report tables."""
    batch = batch.persist()
    try:
        _merge(spark, batch, payments, targets)
    finally:
        batch.unpersist()


def _merge(spark: SparkSession, batch: DataFrame, payments: DataFrame, targets: LandedTargets) -> None:
    fresh = iv.valid_landed(batch).withColumn(TRIP_MONTH, truncate_month("tpep_pickup_datetime"))
    months = w._values(fresh, TRIP_MONTH)
    if not months:
        return
    stored = w.read_table(spark, targets.state)
    rows = fresh if stored is None else stored.where(F.col(TRIP_MONTH).isin(months)).unionByName(
        fresh, allowMissingColumns=True)
    latest = dedup_keep_first(rows, list(iv.TRIP_KEYS), iv.latest_extract_order())
    w.replace_partitions(spark, latest, targets.state, TRIP_MONTH, months)

    state = w.read_table(spark, targets.state).where(F.col(TRIP_MONTH).isin(months))
    clean = iv.shape_clean(state, payments).withColumn(TRIP_MONTH, truncate_month("tpep_pickup_datetime"))
    w.replace_partitions(spark, clean, targets.staging, TRIP_MONTH, months)

    if targets.report:
        staged = w.read_table(spark, targets.staging).where(F.col(TRIP_MONTH).isin(months)).drop(TRIP_MONTH)
        report = (iv.daily_trip_report(staged).withColumn(REPORT_MONTH, truncate_month("pickup_date"))
                  .where(F.col(REPORT_MONTH).isin(months)))
        w.replace_partitions(spark, report, targets.report, REPORT_MONTH, months)


def start(spark: SparkSession, landed_stream: DataFrame, payments: DataFrame, targets: LandedTargets,
          checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = (landed_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: merge_batch(spark, df, payments, targets)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staging(spark: SparkSession, targets: LandedTargets) -> DataFrame | None:
    """The stored clean trips in their declared columns, or None."""
    t = w.read_table(spark, targets.staging)
    return None if t is None else t.select(*iv.CLEAN_COLUMNS)


def read_report(spark: SparkSession, targets: LandedTargets) -> DataFrame | None:
    """The stored daily report in its declared columns, or None."""
    t = w.read_table(spark, targets.report) if targets.report else None
    return None if t is None else t.select(*iv.REPORT_COLUMNS)
