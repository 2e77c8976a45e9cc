"""Landing the out-of-stock feed: one day, a backfill range, or every day filed by feed and store.

Each job picks the landed response per (feed, store, day) from the feed log,
writes the envelopes to a landing area (replacing only the days or folders it
writes) and returns what the landing area now holds for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.stock import LANDED_SQL, extract_items, feed_response_validation, landed_responses
from reelflow.session import job_dir
from reelflow.sources.landing import (
    landed_days,
    landed_folders,
    read_landing,
    write_keyed_landing,
    write_landing,
)
from reelflow.tables import read_table

DEFAULT_LAND_DAY = "2025-12-10"
RESULT_COLUMNS = ["feed", "store_id", "fetch_date", "response_id", "status", "body"]
DEFAULT_BACKFILL = ("2025-12-01", "2026-01-01")


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def feed_day_land(stock_feed: DataFrame, landing_root: str, day: str | None = None) -> DataFrame:
    """Land one day (default: today, UTC) and return that day's envelopes from the landing area."""
    day = day or dt.datetime.now(dt.timezone.utc).date().isoformat()
    return feed_range_backfill(stock_feed, landing_root, day, _next_day(day))


def feed_range_backfill(stock_feed: DataFrame, landing_root: str, start: str, end: str) -> DataFrame:
    """Land every day in ``[start, end)`` in one job; an empty or reversed range writes nothing."""
    spark = stock_feed.sparkSession
    if dt.date.fromisoformat(end) <= dt.date.fromisoformat(start):
        return spark.createDataFrame([], "feed STRING, store_id BIGINT, fetch_date DATE, response_id BIGINT, "
                                         "status INT, body STRING")
    landed = landed_days(landed_responses(stock_feed), start, end)
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("fetch_date"))
    return write_landing(landed, landing_root, days).select(*RESULT_COLUMNS)


FEED_DAY_LAND_SQL = f"SELECT * FROM ({LANDED_SQL}) WHERE fetch_date = DATE '{DEFAULT_LAND_DAY}'"
FEED_RANGE_BACKFILL_SQL = (f"SELECT * FROM ({LANDED_SQL}) WHERE fetch_date >= DATE '{DEFAULT_BACKFILL[0]}' "
                           f"AND fetch_date < DATE '{DEFAULT_BACKFILL[1]}'")


def feed_day_land_job(spark: SparkSession, root: str, day: str = DEFAULT_LAND_DAY) -> DataFrame:
    landing = job_dir(spark, "feed_day_land", root)
    return feed_day_land(read_table(spark, root, "stock_feed"), landing, day)


def feed_range_backfill_job(spark: SparkSession, root: str, start: str = DEFAULT_BACKFILL[0],
                            end: str = DEFAULT_BACKFILL[1]) -> DataFrame:
    landing = job_dir(spark, "feed_range_backfill", root)
    return feed_range_backfill(read_table(spark, root, "stock_feed"), landing, start, end)


# --------------------------------------------------------------------------

def feed_keyed_landing(stock_feed: DataFrame, landing_root: str, feed: str | None = None,
                       store_id: int | None = None) -> DataFrame:
    """Land all days filed as ``feed=/store_id=/fetch_date=``; optionally one feed and/or store only.

    Only folders whose rows changed are written. Returns ``(feed, store_id,
    fetch_date, body)`` of all envelopes landed, from the rows themselves, so the
    result needs no reading of what can be millions of small folders; use
    :func:`reelflow.sources.landing.read_keyed_landing` to read the area.
    """
    source, spark = stock_feed, stock_feed.sparkSession
    before = landed_folders(spark, landing_root, "feed STRING, store_id BIGINT, fetch_date DATE")
    if feed is not None:
        source = source.where(F.col("feed") == feed)
        before = before.where(F.col("feed") == feed)
    if store_id is not None:
        source = source.where(F.col("store_id") == store_id)
        before = before.where(F.col("store_id") == store_id)
    landed = landed_responses(source).checkpoint(eager=True)
    write_keyed_landing(landed, landing_root, replaced=before)
    return landed.select("feed", "store_id", "fetch_date", "body")


FEED_KEYED_LANDING_SQL = f"SELECT feed, store_id, fetch_date, body FROM ({LANDED_SQL})"


def feed_keyed_landing_job(spark: SparkSession, root: str, feed: str | None = None,
                           store_id: str | None = None) -> DataFrame:
    landing = job_dir(spark, "feed_keyed_landing", root)
    return feed_keyed_landing(read_table(spark, root, "stock_feed"), landing, feed, store_id and int(store_id))


# --------------------------------------------------------------------------

def land_all_days(stock_feed: DataFrame, landing_root: str) -> DataFrame:
    """Land every day the feed log has a valid response for; returns the landing area."""
    spark = stock_feed.sparkSession
    before = landed_folders(spark, landing_root, "fetch_date DATE").checkpoint(eager=True)
    write_landing(landed_responses(stock_feed), landing_root, before)
    return read_landing(spark, landing_root)


def feed_items_extract(landing: DataFrame) -> DataFrame:
    """Typed out-of-stock item rows from a landing area read with its declared schema."""
    return extract_items(landing)


def feed_items_extract_job(spark: SparkSession, root: str) -> DataFrame:
    landing = job_dir(spark, "feed_all_days", root)
    return feed_items_extract(land_all_days(read_table(spark, root, "stock_feed"), landing)).checkpoint()


def feed_response_validation_job(spark: SparkSession, root: str) -> DataFrame:
    quarantine = job_dir(spark, "feed_quarantine", root)
    return feed_response_validation(read_table(spark, root, "stock_feed"), quarantine)
