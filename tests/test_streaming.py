"""Streaming jobs: several micro-batches, a restart with new files, and a rerun with nothing new."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelflow.plans.stock import LANDED_SQL
from reelflow.sources.landing import read_landing
from reelflow.streaming import feed_ingest, payment_revenue, rental_hourly
from reelflow.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of


def _arrive_in_two_waves(table_df, src, split_col):
    """Write a table as two waves of files; the second wave lands only when returned callable runs."""
    first = table_df.where(F.xxhash64(split_col) % 3 != 0)
    second = table_df.where(F.xxhash64(split_col) % 3 == 0)
    first.repartition(3).write.mode("append").parquet(src)
    return lambda: second.repartition(2).write.mode("append").parquet(src)


def _bag(df):
    return sorted(rows_of(df), key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_counts_across_restart(spark, scratch, which):
    root = data_dir(which)
    rental = read_table(spark, root, "rental")
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    more = _arrive_in_two_waves(rental, src, "rental_id")
    rental_hourly.run_rental_hourly_counts(spark, src, out, ck, max_files_per_trigger=1)
    more()
    rental_hourly.run_rental_hourly_counts(spark, src, out, ck, max_files_per_trigger=1)
    assert_same(spark.read.parquet(out), duck(root), rental_hourly.RENTAL_STREAM_HOURLY_COUNTS_SQL)
    before = _bag(spark.read.parquet(out))
    rental_hourly.run_rental_hourly_counts(spark, src, out, ck)
    assert _bag(spark.read.parquet(out)) == before


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_revenue_counts_repeats_once_across_restart(spark, scratch, which):
    root = data_dir(which)
    payment = read_table(spark, root, "payment")
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    more = _arrive_in_two_waves(payment, src, "payment_id")
    payment_revenue.run_payment_daily_revenue(spark, src, out, ck, max_files_per_trigger=1)
    more()
    # a repeated delivery of already-seen payments in a later file
    payment.limit(50).write.mode("append").parquet(src)
    payment_revenue.run_payment_daily_revenue(spark, src, out, ck, max_files_per_trigger=2)
    assert_same(spark.read.parquet(out), duck(root), payment_revenue.PAYMENT_STREAM_DAILY_REVENUE_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_ingest_lands_latest_valid_response(spark, scratch, which):
    root = data_dir(which)
    feed = read_table(spark, root, "stock_feed")
    src, landing, ck = (os.path.join(scratch, p) for p in ("src", "landing", "ck"))
    more = _arrive_in_two_waves(feed, src, "response_id")
    feed_ingest.run_feed_ingest(spark, src, landing, ck, max_files_per_trigger=1)
    more()
    feed_ingest.run_feed_ingest(spark, src, landing, ck, max_files_per_trigger=1)
    got = read_landing(spark, landing).drop("received_at")
    assert_same(got, duck(root), LANDED_SQL)
    before = _bag(got)
    feed_ingest.run_feed_ingest(spark, src, landing, ck)
    assert _bag(read_landing(spark, landing).drop("received_at")) == before


def test_registered_stream_jobs_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(rental_hourly.rental_stream_hourly_counts_job(spark, sf001), con,
                rental_hourly.RENTAL_STREAM_HOURLY_COUNTS_SQL)
    assert_same(payment_revenue.payment_stream_daily_revenue_job(spark, sf001), con,
                payment_revenue.PAYMENT_STREAM_DAILY_REVENUE_SQL)
    assert_same(feed_ingest.feed_incremental_ingest_job(spark, sf001), con, LANDED_SQL)


def test_ingest_without_a_valid_response_and_replaced_tables(spark, scratch, sf001):
    from reelflow.streaming.feed_ingest import feed_incremental_ingest_job
    from reelflow.streaming.payment_revenue import payment_stream_daily_revenue_job

    feed, payment = (pd.read_parquet(f"{sf001}/{name}.parquet") for name in ("stock_feed", "payment"))
    os.makedirs(root := f"{scratch}/tables")
    feed[feed.status != 200].to_parquet(f"{root}/stock_feed.parquet", coerce_timestamps="us")
    assert feed_incremental_ingest_job(spark, root).count() == 0
    totals = []
    for rows in (payment.head(50), payment):
        rows.to_parquet(f"{root}/payment.parquet", coerce_timestamps="us")
        totals.append([tuple(r) for r in payment_stream_daily_revenue_job(spark, root).collect()])
    assert len(totals[1]) > len(totals[0]) > 0
