"""Feed checks, landing jobs and stock-out analytics against plain SQL on DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelflow.functions.feed import body_kind
from reelflow.plans import feed_landing, stock
from reelflow.functions.feed import body_kind
from reelflow.sources.landing import merge_landing, read_keyed_landing, read_landing
from reelflow.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (stock.feed_request_date_check_job, stock.FEED_REQUEST_DATE_CHECK_SQL),
    (feed_landing.feed_response_validation_job, stock.FEED_RESPONSE_VALIDATION_SQL),
    (stock.feed_missing_days_job, stock.FEED_MISSING_DAYS_SQL),
    (stock.feed_request_plan_job, stock.FEED_REQUEST_PLAN_SQL),
    (stock.daily_stockout_counts_job, stock.DAILY_STOCKOUT_COUNTS_SQL),
    (stock.product_stockout_streaks_job, stock.PRODUCT_STOCKOUT_STREAKS_SQL),
    (stock.top_stockout_products_job, stock.TOP_STOCKOUT_PRODUCTS_SQL),
    (feed_landing.feed_day_land_job, feed_landing.FEED_DAY_LAND_SQL),
    (feed_landing.feed_range_backfill_job, feed_landing.FEED_RANGE_BACKFILL_SQL),
    (feed_landing.feed_keyed_landing_job, feed_landing.FEED_KEYED_LANDING_SQL),
    (feed_landing.feed_items_extract_job, stock.FEED_ITEMS_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, job, sql, which):
    root = data_dir(which)
    assert_same(job(spark, root), duck(root), sql)


def test_request_date_rules(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2024-02-30",), ("2024-13-01",), ("2024-2-3",),
            ("2024/02/03",), (" 2024-02-03",), ("2024-02-03 ",), ("1999-12-31",), ("2100-01-01",),
            ("",), (None,), ("2024-02-03\n",)]
    df = spark.createDataFrame(rows, "request_date string")
    got = {r.request_date: r.is_valid for r in stock.feed_request_date_check(df).collect()}
    assert got["2024-02-29"] is True
    assert [k for k, v in got.items() if v] == ["2024-02-29"]


def test_item_typing(spark):
    # a made-up body mixing every item shape the typing rules distinguish
    body = ('[{"date":"2024-01-01","product_id":69},{"date":"2024-02-30","product_id":"12"},'
            '{"product_id":-5},{"product_id":"-5"},{"product_id":1.0},{"product_id":null},{},7,'
            '{"product_id":"007","warehouse":"x"}]')
    landed = spark.createDataFrame([("f", 1, "2024-01-01", body)], "feed string, store_id long, fetch_date string, body string")
    landed = landed.withColumn("fetch_date", F.to_date("fetch_date"))
    got = [(r.item_date and r.item_date.isoformat(), r.product_id) for r in stock.extract_items(landed).collect()]
    assert got == [("2024-01-01", 69), (None, 12), (None, -5), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (None, 7)]


def test_day_land_rerun_replaces_only_that_day(spark, scratch, sf001):
    feed = read_table(spark, sf001, "stock_feed")
    root = os.path.join(scratch, "landing")
    feed_landing.feed_range_backfill(feed, root, "2025-12-01", "2025-12-05")
    before = read_landing(spark, root).where(F.col("fetch_date") != "2025-12-03").collect()
    # Rerun one day with that day's responses removed from the log except one store.
    one_store = feed.where((F.col("request_date") != "2025-12-03") | (F.col("store_id") == 1))
    feed_landing.feed_day_land(one_store, root, "2025-12-03")
    after = read_landing(spark, root)
    assert sorted(after.where(F.col("fetch_date") != "2025-12-03").collect()) == sorted(before)
    assert {r.store_id for r in after.where(F.col("fetch_date") == "2025-12-03").collect()} <= {1}


def test_reversed_range_writes_nothing(spark, scratch, sf001):
    feed = read_table(spark, sf001, "stock_feed")
    root = os.path.join(scratch, "landing")
    assert feed_landing.feed_range_backfill(feed, root, "2025-12-05", "2025-12-01").count() == 0
    assert not os.path.exists(root)


def test_quarantine_holds_unlandable_responses(spark, scratch, sf001):
    feed = read_table(spark, sf001, "stock_feed")
    q = os.path.join(scratch, "quarantine")
    verdicts = stock.feed_response_validation(feed, q)
    bad = verdicts.where(F.col("verdict").isin(*stock.QUARANTINE_VERDICTS)).count()
    assert spark.read.json(q).count() == bad > 0


def test_keyed_landing_layout_and_single_store_rerun(spark, scratch, sf001):
    from reelflow.sources.landing import read_keyed_landing

    feed = read_table(spark, sf001, "stock_feed")
    root = os.path.join(scratch, "keyed")
    feed_landing.feed_keyed_landing(feed, root)
    assert_same(read_keyed_landing(spark, root).select("feed", "store_id", "fetch_date", "body"), duck(sf001),
                feed_landing.FEED_KEYED_LANDING_SQL)
    some = read_keyed_landing(spark, root).select("feed", "store_id").distinct().orderBy("feed", "store_id").first()
    assert os.path.isdir(os.path.join(root, f"feed={some.feed}", f"store_id={some.store_id}"))
    others_before = sorted(rows_of(read_keyed_landing(spark, root).where(
        (F.col("feed") != some.feed) | (F.col("store_id") != some.store_id))), key=repr)
    # rerun one feed and store from a log that lost that store's later days
    shrunk = feed.where((F.col("feed") != some.feed) | (F.col("store_id") != some.store_id)
                        | (F.col("request_date") < "2025-06-01"))
    feed_landing.feed_keyed_landing(shrunk, root, feed=some.feed, store_id=some.store_id)
    after = read_keyed_landing(spark, root)
    assert sorted(rows_of(after.where((F.col("feed") != some.feed) | (F.col("store_id") != some.store_id))),
                  key=repr) == others_before


def test_failed_day_land_leaves_landing_unchanged(spark, scratch, sf001):
    feed = read_table(spark, sf001, "stock_feed")
    root = os.path.join(scratch, "landing")
    feed_landing.feed_range_backfill(feed, root, "2025-12-01", "2025-12-05")
    before = sorted(rows_of(read_landing(spark, root)), key=repr)
    # a log whose bodies fail to load mid-job (made-up failure)
    broken = feed.withColumn("body", F.when(F.col("store_id") > 0, F.raise_error(F.lit("made-up failure")))
                             .otherwise(F.col("body")).cast("string"))
    with pytest.raises(Exception):
        feed_landing.feed_day_land(broken, root, "2025-12-03")
    assert sorted(rows_of(read_landing(spark, root)), key=repr) == before


def test_keyed_landing_by_another_request_parameter(spark, scratch, sf001):
    from reelflow.sources.landing import write_keyed_landing

    landed = stock.landed_responses(read_table(spark, sf001, "stock_feed"))
    root = os.path.join(scratch, "by_status")
    write_keyed_landing(landed, root, key="status")
    feeds = sorted(os.listdir(root))
    assert feeds and all(f.startswith("feed=") or f.startswith("_") for f in feeds)
    first = os.path.join(root, next(f for f in feeds if f.startswith("feed=")))
    assert os.listdir(first) == ["status=200"]


def test_only_whole_json_values_are_taken(spark):
    # made-up bodies: trailing text, repeated keys, a null message and other odd values
    kinds = {"[]": "array", ' [{"a":1,"a":2}] ': "array", '{"message":null}': "message", '{"message":"a","message":"b"}': "message",
             "{}": "other", '"[1]"': "other", "7": "other", "[1] x": None, "[] []": None, '{"message":"a"}}': None, "[1],": None,
             "[1": None, "{'message':1}": None, "[NaN]": None, "": None, "<html>": None}
    df = spark.createDataFrame([(k,) for k in kinds], "body string").select("body", body_kind("body").alias("kind"))
    assert {r.body: r.kind for r in df.collect()} == kinds


def test_a_day_without_valid_responses_loses_its_old_rows(spark, scratch, sf001):
    feed, root = read_table(spark, sf001, "stock_feed"), os.path.join(scratch, "landing")
    first = feed_landing.feed_range_backfill(feed, root, "2025-12-01", "2025-12-05")
    n = first.where("fetch_date = '2025-12-03'").count()
    assert n > 0
    again = feed_landing.feed_range_backfill(feed.where("request_date <> '2025-12-03'"), root, "2025-12-01", "2025-12-05")
    assert again.where("fetch_date = '2025-12-03'").count() == 0 < again.count() == first.count() - n
    assert {f"fetch_date=2025-12-0{d}" for d in range(1, 5)} <= set(os.listdir(root))


def test_a_keyed_rerun_loses_days_that_dropped_out(spark, scratch, sf001):
    feed, root = read_table(spark, sf001, "stock_feed"), os.path.join(scratch, "keyed")
    feed_landing.feed_keyed_landing(feed, root)
    keys = lambda: {(r.feed, r.store_id, str(r.fetch_date)) for r in read_keyed_landing(spark, root).collect()}
    before = keys()
    feed_name, store, day = max(before, key=str)
    feed_landing.feed_keyed_landing(feed.where(F.col("request_date") != day), root, feed=feed_name, store_id=store)
    assert keys() == before - {(feed_name, store, day)}


def test_stores_landed_from_the_api_stay_side_by_side(spark, scratch):
    row = lambda store, body: spark.createDataFrame(
        [("f", store, None, 200, body)], "feed string, store_id long, response_id long, status int, body string"
    ).selectExpr("*", "timestamp_ntz'2025-01-02 00:00:00' as received_at", "date'2025-01-01' as fetch_date")
    for store, body in ((1, "[]"), (2, "[1]"), (None, "[3]"), (1, "[2]"), (None, "[4]")):
        merge_landing(row(store, body), scratch + "/api")
    assert {(r.store_id, r.body) for r in read_landing(spark, scratch + "/api").collect()} == {(1, "[2]"), (2, "[1]"), (None, "[4]")}


def test_landing_jobs_leave_each_others_results_readable(spark, sf001):
    day, month = feed_landing.feed_day_land_job(spark, sf001), feed_landing.feed_range_backfill_job(spark, sf001)
    again = feed_landing.feed_day_land_job(spark, sf001)
    assert day.count() == again.count() > 0 and month.count() > 0


def test_text_after_the_json_value_is_not_a_body(spark):
    bodies = ["[]", '[],"end-of-body"] x', "[] x", '[{"product_id": 1}]  ', '{"message": "none"}', '{"message": "none"},1', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r[0] for r in rows.orderBy("i").select(body_kind()).collect()] == ["array", None, None, "array", "message", None, None]
