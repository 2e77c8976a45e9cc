"""Landing the daily feed straight from its REST API: a backfill range, every new finished day, or recorded runs.

The first two land one envelope per day under ``fetch_date=<day>`` of a landing
area (see :mod:`reelflow.sources.landing`), replacing only this feed and store on the days fetched.
A "no items" reply is landed as that day's envelope, so a day that became
empty on a rerun loses its old items. A day that cannot be fetched fails the
job before the commit, leaving the landing area as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import job_dir
from reelflow.sources.landing import ENVELOPE_COLUMNS, merge_landing, write_keyed_landing
from reelflow.sources.rest_feed import FeedClient, FetchFailed, RecordedReplies, register
from reelflow.streaming.common import run_until_caught_up
from reelflow.tables import read_table

FORMAT = "reelflow_daily_feed"


def _as_envelopes(fetched: DataFrame, store_id: int | None) -> DataFrame:
    return fetched.select(
        "feed",
        F.lit(store_id).cast("bigint").alias("store_id"),
        "fetch_date",
        F.lit(None).cast("bigint").alias("response_id"),
        "status",
        "body",
        "received_at",
    ).select(*ENVELOPE_COLUMNS)


def fetch_days(spark: SparkSession, start: str, end: str, options: dict[str, str]) -> DataFrame:
    """The API's replies for every day in ``[start, end)``, fetched on executors."""
    register(spark)
    return spark.read.format(FORMAT).options(**options, start=start, end=end).load()


def backfill_from_api(spark: SparkSession, landing_root: str, start: str, end: str,
                      options: dict[str, str], store_id: int | None = None) -> int:
    """Fetch and land every day in ``[start, end)`` in one job; returns the days landed.

    An empty or reversed range fetches and writes nothing.
    """
    if dt.date.fromisoformat(end) <= dt.date.fromisoformat(start):
        return 0
    fetched = fetch_days(spark, start, end, options).checkpoint(eager=True)
    merge_landing(_as_envelopes(fetched, store_id), landing_root)
    return fetched.count()


def ingest_new_days(spark: SparkSession, landing_root: str, checkpoint: str, start: str,
                    options: dict[str, str], store_id: int | None = None, once: bool = True):
    """Land every finished day since ``start`` not landed by an earlier run (checkpointed offsets)."""
    register(spark)
    stream = spark.readStream.format(FORMAT).options(**options, start=start).load()

    def land(batch: DataFrame, epoch: int) -> None:
        merge_landing(_as_envelopes(batch.checkpoint(eager=True), store_id), landing_root)  # fetched once

    return run_until_caught_up(stream.writeStream.foreachBatch(land), checkpoint, once=once)


# --------------------------------------------------------------------------

RUN = ("feed", "store_id", "fetch_date")
REPLAYED = ("feed string, store_id long, fetch_date date, landed boolean, logins int, requests int, reply_id long, "
            "body string")


def replay_runs(replies: DataFrame) -> DataFrame:
    """What the REST client makes of recorded replies: one row for each (feed, store, day), a run of its own.

    ``replies`` has ``feed, store_id, request_date``, ``login`` (whether it answered
    a login or a request for the day), ``attempt``, ``reply_id``, ``status`` and
    ``body``. Every run has its own client and login. ``logins`` and ``requests``
    count the replies that it used; ``reply_id`` and ``body`` are null when the day
    could not be fetched with them. A task holds one run at a time, and clients
    never wait between replies.
    """
    options = {"retries": str(1 << 30), "backoff_seconds": "0"}  # a recording ends by itself

    def replay(run: tuple, rows: Iterator[tuple]) -> tuple:
        recorded: tuple[list, list] = ([], [])
        for row in rows:
            recorded[not row[3]].append(row[4:])
        logins, requests = recorded
        transport = RecordedReplies([r[1:] for r in logins], [r[1:] for r in requests])
        try:
            FeedClient(options, transport).fetch(run[2])
        except FetchFailed:
            return *run, False, *transport.used, None, None
        reply_id, _, body = requests[transport.used[1] - 1]
        return *run, True, *transport.used, reply_id, body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.date32(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
        names = [column.split()[0] for column in REPLAYED.split(", ")]
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in part.columns), strict=True)
            for batch in batches for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)))
        done = []
        for key, own in groupby(rows, itemgetter(0, 1, 2)):
            done.append(replay(key, own))
            if len(done) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    ordered = replies.withColumnRenamed("request_date", "fetch_date").repartition(*RUN).sortWithinPartitions(
        *RUN, "login", "attempt", "reply_id")
    return ordered.select(*RUN, "login", "reply_id", "status", "body").mapInArrow(run, REPLAYED)


def feed_api_replay(replies: DataFrame, landing_root: str) -> DataFrame:
    """Replay recorded runs through the REST client and land their days by feed, store and day.

    Days of failed runs keep what was landed earlier. Returns ``replay_runs``.
    """
    runs = replay_runs(replies).checkpoint(eager=True)
    write_keyed_landing(runs.where("landed").select(
        "feed", "store_id", "fetch_date", F.col("reply_id").alias("response_id"), F.lit(200).alias("status"), "body",
        F.lit(None).cast("timestamp_ntz").alias("received_at")), landing_root)
    return runs


def feed_api_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_api_replay(read_table(spark, root, "api_replies"), job_dir(spark, "feed_api_replay", root))
