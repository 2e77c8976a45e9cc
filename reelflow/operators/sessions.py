"""Gap-based sessionization that stays balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key in one
task. Here rows are windowed per (key, clock hour) instead, and only one
summary row per (key, hour) is windowed per key to stitch sessions across hour
boundaries, so a key's work is bounded by the hours it is active in, not its
row count. The result is exact: a session may span any number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros_between(earlier, later):
    return F.timestamp_diff("MICROSECOND", earlier, later)


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """Add ``session_start``: the first timestamp of the row's session within its ``key``.

    A new session starts at a key's first row and at every row whose ``ts`` is
    more than ``gap_minutes`` after the previous row's. Rows with equal ``ts``
    share a session; input order does not matter.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = df.withColumn("_bucket", F.date_trunc("hour", F.col(ts)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    rows = rows.withColumn("_prev", F.lag(ts).over(in_bucket))
    rows = rows.withColumn(
        "_gap_start", F.col("_prev").isNotNull() & (_micros_between(F.col("_prev"), F.col(ts)) > gap))
    rows = rows.withColumn(
        "_run_start",
        F.max(F.when(F.col("_gap_start"), F.col(ts))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    per_bucket = rows.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(F.when(F.col("_gap_start"), F.col(ts))).alias("_last_gap_start"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(across))
    first_starts = F.col("_prev_last").isNull() | (_micros_between(F.col("_prev_last"), F.col("_first")) > gap)
    per_bucket = (
        per_bucket.withColumn("_first_starts", first_starts)
        .withColumn("_end_start", F.coalesce("_last_gap_start", F.when(F.col("_first_starts"), F.col("_first"))))
        .withColumn("_carry", F.last("_end_start", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)))
        .select(key, "_bucket",
                F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carry")).alias("_bucket_start"))
    )
    return (
        rows.join(per_bucket, [key, "_bucket"])
        .withColumn("session_start", F.coalesce("_run_start", "_bucket_start"))
        .drop("_bucket", "_prev", "_gap_start", "_run_start", "_bucket_start")
    )
