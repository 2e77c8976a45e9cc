"""Rentals per clock hour, maintained from the rental table read as a stream.

No watermark: rows may arrive months after their rental time and are still
counted in their own hour. The state is one counter per hour window, so it
grows with the calendar, not with the data. Each micro-batch writes the
complete result (complete output mode), which makes a replayed batch
harmless: it rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import job_dir
from reelflow.streaming.common import file_version, parquet_stream, run_until_caught_up
from reelflow.tables import SCHEMAS, table_path


def hourly_counts(rentals: DataFrame) -> DataFrame:
    """``(window_start, window_end, rentals)`` over whole clock hours (batch or streaming input)."""
    return (
        rentals.groupBy(F.window("rental_date", "1 hour"))
        .agg(F.count(F.lit(1)).alias("rentals"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rentals")
    )


def run_rental_hourly_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, once: bool = True):
    """Stream the rental files at ``source`` into the hourly-count table at ``out_path``."""
    counts = hourly_counts(parquet_stream(spark, source, SCHEMAS["rental"], max_files_per_trigger))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return run_until_caught_up(writer, checkpoint, once=once)


def rental_stream_hourly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "rental_hourly_stream", root, file_version(spark, table_path(root, "rental")))
    run_rental_hourly_counts(spark, table_path(root, "rental"), f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts")


RENTAL_STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', rental_date) AS window_start,
       date_trunc('hour', rental_date) + INTERVAL 1 HOUR AS window_end, count(*) AS rentals
FROM rental GROUP BY 1, 2
"""
