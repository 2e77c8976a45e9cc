"""Daily revenue maintained from the payment table read as a stream, each payment counted once.

A payment can be delivered twice, far apart in time, so copies are removed
with streaming deduplication on ``payment_id`` without a watermark: the state
store keeps every id seen (RocksDB-backed state scales this to billions of
ids, spread over the state partitions). The daily totals that follow are one
row per day; each micro-batch writes the complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import job_dir
from reelflow.streaming.common import file_version, parquet_stream, run_until_caught_up
from reelflow.tables import SCHEMAS, table_path


def daily_revenue(payments: DataFrame) -> DataFrame:
    """``(day, revenue, payments)`` over distinct payment ids (batch or streaming input)."""
    return (
        payments.dropDuplicates(["payment_id"])
        .groupBy(F.to_date("payment_date").alias("day"))
        .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


def run_payment_daily_revenue(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, once: bool = True):
    """Stream the payment files at ``source`` into the daily-revenue table at ``out_path``."""
    revenue = daily_revenue(parquet_stream(spark, source, SCHEMAS["payment"], max_files_per_trigger))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = revenue.writeStream.outputMode("complete").foreachBatch(publish)
    return run_until_caught_up(writer, checkpoint, once=once)


def payment_stream_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "payment_revenue_stream", root, file_version(spark, table_path(root, "payment")))
    run_payment_daily_revenue(spark, table_path(root, "payment"), f"{base}/revenue", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/revenue")


PAYMENT_STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(payment_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1
"""
