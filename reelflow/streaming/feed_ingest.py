"""Keeping the feed landing area current as responses arrive.

The feed log is read as a stream. Each micro-batch picks, per (feed, store,
day), its best valid response, merges it with what is already landed for the
days it touches (latest arrival wins, ties to the larger response id) and
rewrites only those days' folders. Invalid responses never reach the merge,
so they cannot remove or change a landed day. Replaying a batch after a
failure reproduces the same folders, and the checkpoint keeps restarts from
reading a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.dedup import latest_per_key
from reelflow.plans.stock import LANDING_KEYS, landed_responses
from reelflow.session import job_dir
from reelflow.sources.landing import ENVELOPE_COLUMNS, read_landing, write_landing
from reelflow.streaming.common import file_version, parquet_stream, run_until_caught_up
from reelflow.tables import SCHEMAS, table_path


def merge_into_landing(batch: DataFrame, landing_root: str) -> None:
    """Merge one batch of raw responses into the landing area, touching only its days.

    The days a batch touches are bounded by the calendar (one per requested
    date), so they are gathered to the driver to prune the landing area to
    those folders.
    """
    spark = batch.sparkSession
    candidates = landed_responses(batch)
    days = [r[0] for r in candidates.select("fetch_date").distinct().collect()]
    if not days:
        return
    landed = read_landing(spark, landing_root).where(F.col("fetch_date").isin(days))
    merged = latest_per_key(
        landed.select(*ENVELOPE_COLUMNS).unionByName(candidates.select(*ENVELOPE_COLUMNS)),
        LANDING_KEYS, ["received_at", "response_id"], ["response_id", "status", "body", "received_at"],
    )
    write_landing(merged, landing_root)


def run_feed_ingest(spark: SparkSession, source: str, landing_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, once: bool = True):
    """Stream the feed log files at ``source`` into the landing area at ``landing_root``."""
    responses = parquet_stream(spark, source, SCHEMAS["stock_feed"], max_files_per_trigger)
    writer = responses.writeStream.foreachBatch(lambda batch, epoch: merge_into_landing(batch, landing_root))
    return run_until_caught_up(writer, checkpoint, once=once)


def feed_incremental_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "feed_ingest_stream", root, file_version(spark, table_path(root, "stock_feed")))
    run_feed_ingest(spark, table_path(root, "stock_feed"), f"{base}/landing", f"{base}/checkpoint")
    return read_landing(spark, f"{base}/landing").drop("received_at")
