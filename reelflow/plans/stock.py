"""The out-of-stock feed: response checks, the landed response per day, and stock-out analytics.

The feed log (``stock_feed``) holds one row per HTTP response. A response is
*valid* when its status is 200, its request date is a strict ``yyyy-mm-dd`` in
2000-2099 and its body is a JSON array or a ``{"message": ...}`` object. For each
(feed, store, day) the *landed* response is the valid one received last (ties
to the larger response id); later re-fetches supersede earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.dates import date_range_days, iso_date, is_iso_date
from reelflow.functions.feed import body_array, body_kind, is_valid_response, item_date, item_product_id
from reelflow.operators.dedup import latest_per_key
from reelflow.operators.topk import top_k
from reelflow.tables import read_tables

LANDING_KEYS = ["feed", "store_id", "fetch_date"]
ENVELOPE = ["response_id", "status", "body", "received_at"]
OUT_OF_STOCK = "out_of_stock"


def valid_responses(stock_feed: DataFrame) -> DataFrame:
    """Valid responses with their ``fetch_date`` (the requested day)."""
    return (
        stock_feed.where(is_valid_response())
        .withColumn("fetch_date", iso_date("request_date"))
    )


def landed_responses(stock_feed: DataFrame) -> DataFrame:
    """``(feed, store_id, fetch_date, response_id, status, body, received_at)``: the landed response per day.

    Picked with a ``max_by`` aggregate on (received_at, response_id), which
    merges on the map side, so exact duplicate deliveries and heavily re-fetched
    days never pile up in one task.
    """
    return latest_per_key(valid_responses(stock_feed), LANDING_KEYS, ["received_at", "response_id"], ENVELOPE)


# JSON checks in SQL terms, shared by the statements below.
_VALID_SQL = """(status = 200
   AND regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
   AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL
   AND json_valid(body)
   AND (json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
        OR (json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
            AND json_exists(CASE WHEN json_valid(body) THEN body END, '$.message'))))"""

LANDED_SQL = f"""
SELECT feed, store_id, fetch_date, response_id, status, body FROM (
  SELECT *, CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS fetch_date,
         row_number() OVER (PARTITION BY feed, store_id, request_date
                            ORDER BY received_at DESC, response_id DESC) AS rn
  FROM stock_feed WHERE {_VALID_SQL}) d
WHERE rn = 1
"""

# The items of landed array bodies, one row per element; product ids typed as in the feed rules.
_LANDED_ITEMS_SQL = f"""
SELECT l.feed, l.store_id, l.fetch_date, e AS item,
       CASE WHEN json_type(e, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(e->>'$.product_id' AS BIGINT)
            WHEN json_type(e, '$.product_id') = 'VARCHAR' AND regexp_full_match(e->>'$.product_id', '[0-9]+')
              THEN TRY_CAST(e->>'$.product_id' AS BIGINT) END AS product_id
FROM ({LANDED_SQL}) l, unnest(json_extract(l.body, '$[*]')) AS u(e)
WHERE json_type(l.body) = 'ARRAY'
"""


# --------------------------------------------------------------------------

def feed_request_date_check(stock_feed: DataFrame) -> DataFrame:
    """Each distinct request-date text, whether it is a strict ISO day, and that day."""
    return stock_feed.select("request_date").distinct().select(
        "request_date", is_iso_date("request_date").alias("is_valid"), iso_date("request_date").alias("parsed_date"))


FEED_REQUEST_DATE_CHECK_SQL = """
SELECT request_date, coalesce(ok, false) AS is_valid, CASE WHEN ok THEN d END AS parsed_date
FROM (SELECT request_date,
             regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
               AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL AS ok,
             CAST(try_strptime(request_date, '%Y-%m-%d') AS DATE) AS d
      FROM (SELECT DISTINCT request_date FROM stock_feed))
"""


def feed_request_date_check_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_request_date_check(read_tables(spark, root, "stock_feed")["stock_feed"])


# --------------------------------------------------------------------------

def classify_responses(stock_feed: DataFrame) -> DataFrame:
    """Every distinct response with its verdict and item count.

    Verdicts, first that applies: ``bad_date``, ``http_error``, ``bad_body``,
    ``empty`` (message object or ``[]``), ``items``.
    """
    kind = body_kind("body")
    n = F.size(body_array("body"))
    verdict = (
        F.when(~is_iso_date("request_date"), "bad_date")
        .when(F.col("status").isNull() | (F.col("status") != 200), "http_error")
        .when(F.coalesce(~kind.isin("array", "message"), F.lit(True)), "bad_body")
        .when((kind == "message") | (n == 0), "empty")
        .otherwise("items")
    )
    return (
        stock_feed.dropDuplicates(["response_id"])
        .withColumn("verdict", verdict)
        .withColumn("item_count", F.when(F.col("verdict") == "items", n)
                    .when(F.col("verdict") == "empty", F.lit(0)).cast("int"))
        .select("response_id", "feed", "store_id", "request_date", "status", "verdict", "item_count")
    )


QUARANTINE_VERDICTS = ("bad_date", "http_error", "bad_body")


def feed_response_validation(stock_feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Classify every response; when ``quarantine_path`` is given, write the unlandable ones there.

    Quarantined rows keep the whole response (body included) plus its verdict,
    written as JSON partitioned by verdict, replacing the previous quarantine.
    """
    verdicts = classify_responses(stock_feed)
    if quarantine_path is not None:
        bad = (
            stock_feed.dropDuplicates(["response_id"])
            .join(verdicts.select("response_id", "verdict").where(F.col("verdict").isin(*QUARANTINE_VERDICTS)),
                  "response_id")
        )
        bad.write.mode("overwrite").partitionBy("verdict").json(quarantine_path)
    return verdicts


FEED_RESPONSE_VALIDATION_SQL = """
SELECT response_id, feed, store_id, request_date, status, verdict,
       CAST(CASE verdict WHEN 'items' THEN json_array_length(body) WHEN 'empty' THEN 0 END AS INTEGER) AS item_count
FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN status IS NULL OR status <> 200 THEN 'http_error'
    WHEN NOT json_valid(body) THEN 'bad_body'
    WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
         AND json_exists(CASE WHEN json_valid(body) THEN body END, '$.message') THEN 'empty'
    WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN 'bad_body'
    WHEN json_array_length(CASE WHEN json_valid(body) THEN body END) = 0 THEN 'empty'
    ELSE 'items' END AS verdict
  FROM (SELECT DISTINCT * FROM stock_feed))
"""


# --------------------------------------------------------------------------

def _days(start: str, end: str) -> Column:
    return date_range_days(F.lit(start).cast("date"), F.lit(end).cast("date"))


def feed_missing_days(stock_feed: DataFrame, feed: str = OUT_OF_STOCK, start: str = "2023-01-01",
                      end: str = "2026-01-01") -> DataFrame:
    """Per store of ``feed``, the days in ``[start, end)`` with no valid response for that day.

    Each store's calendar is generated from its own row (no join of stores
    against days), then valid (store, day) pairs are removed with an anti join.
    """
    rows = stock_feed.where(F.col("feed") == feed)
    calendar = rows.select("store_id").distinct().select("store_id", F.explode(_days(start, end)).alias("missing_day"))
    landed = valid_responses(rows).select("store_id", F.col("fetch_date").alias("missing_day")).distinct()
    return calendar.join(landed, ["store_id", "missing_day"], "left_anti")


FEED_MISSING_DAYS_SQL = f"""
WITH stores AS (SELECT DISTINCT store_id FROM stock_feed WHERE feed = 'out_of_stock'),
days AS (SELECT CAST(d AS DATE) AS missing_day
         FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
ok AS (SELECT DISTINCT store_id, CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS missing_day
       FROM stock_feed WHERE feed = 'out_of_stock' AND {_VALID_SQL})
SELECT s.store_id, d.missing_day FROM stores s, days d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.store_id IS NOT DISTINCT FROM s.store_id
                  AND ok.missing_day = d.missing_day)
"""


def feed_missing_days_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_missing_days(read_tables(spark, root, "stock_feed")["stock_feed"])


def feed_request_plan(stock_feed: DataFrame, start: str = "2025-12-01", end: str = "2026-01-01") -> DataFrame:
    """Fetches still needed: one ``{"date": day}`` request body per (feed, store, unlanded day)."""
    pairs = stock_feed.select("feed", "store_id").distinct()
    wanted = pairs.select("feed", "store_id", F.explode(_days(start, end)).alias("fetch_date"))
    have = valid_responses(stock_feed).select(*LANDING_KEYS).distinct()
    todo = wanted.join(have, LANDING_KEYS, "left_anti")
    body = F.to_json(F.struct(F.date_format("fetch_date", "yyyy-MM-dd").alias("date")))
    return todo.select(*LANDING_KEYS, body.alias("request_body"))


FEED_REQUEST_PLAN_SQL = f"""
WITH pairs AS (SELECT DISTINCT feed, store_id FROM stock_feed),
days AS (SELECT CAST(d AS DATE) AS fetch_date
         FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
ok AS (SELECT DISTINCT feed, store_id, CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS fetch_date
       FROM stock_feed WHERE {_VALID_SQL})
SELECT p.feed, p.store_id, d.fetch_date,
       '{{"date":"' || strftime(d.fetch_date, '%Y-%m-%d') || '"}}' AS request_body
FROM pairs p, days d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.feed IS NOT DISTINCT FROM p.feed
                  AND ok.store_id IS NOT DISTINCT FROM p.store_id AND ok.fetch_date = d.fetch_date)
"""


def feed_request_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_request_plan(read_tables(spark, root, "stock_feed")["stock_feed"])


# --------------------------------------------------------------------------

def daily_stockout_counts(stock_feed: DataFrame) -> DataFrame:
    """Per landed (feed, store, day): items in the body (repeats counted) and distinct products.

    Counted with array functions on each landed body, so no item row is created.
    """
    items = body_array("body")
    ids = F.filter(F.transform(items, item_product_id), lambda x: x.isNotNull())
    return landed_responses(stock_feed).select(
        *LANDING_KEYS,
        F.coalesce(F.array_size(items), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.array_size(F.array_distinct(ids)), F.lit(0)).cast("bigint").alias("distinct_products"),
    )


DAILY_STOCKOUT_COUNTS_SQL = f"""
SELECT l.feed, l.store_id, l.fetch_date,
       CAST(coalesce(CASE WHEN json_type(l.body) = 'ARRAY' THEN json_array_length(l.body) END, 0) AS BIGINT) AS items,
       (SELECT count(DISTINCT product_id) FROM ({_LANDED_ITEMS_SQL}) i
        WHERE i.feed = l.feed AND i.store_id = l.store_id AND i.fetch_date = l.fetch_date) AS distinct_products
FROM ({LANDED_SQL}) l
"""


def daily_stockout_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_stockout_counts(read_tables(spark, root, "stock_feed")["stock_feed"])


def stockout_days(stock_feed: DataFrame, feed: str = OUT_OF_STOCK) -> DataFrame:
    """Distinct ``(store_id, product_id, day)`` a product was among a landed day's items."""
    landed = landed_responses(stock_feed.where(F.col("feed") == feed))
    ids = F.filter(F.transform(body_array("body"), item_product_id), lambda x: x.isNotNull())
    return landed.select("store_id", F.col("fetch_date").alias("day"),
                         F.explode(F.array_distinct(ids)).alias("product_id")).distinct()


def product_stockout_streaks(stock_feed: DataFrame, feed: str = OUT_OF_STOCK) -> DataFrame:
    """Maximal runs of consecutive days each product was out of stock at each store.

    Gaps-and-islands: within a (store, product) the day minus its row number is
    constant along a run. A window partition holds at most one row per
    calendar day, however many bodies list the product.
    """
    days = stockout_days(stock_feed, feed)
    w = Window.partitionBy("store_id", "product_id").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w))
    return (
        days.withColumn("_island", island)
        .groupBy("store_id", "product_id", "_island")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .select("store_id", "product_id", "first_day", "last_day",
                (F.datediff("last_day", "first_day") + 1).alias("days"))
    )


_STOCKOUT_DAYS_SQL = f"""
SELECT DISTINCT store_id, product_id, fetch_date AS day FROM ({_LANDED_ITEMS_SQL}) i
WHERE feed = 'out_of_stock' AND product_id IS NOT NULL
"""

PRODUCT_STOCKOUT_STREAKS_SQL = f"""
SELECT store_id, product_id, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY day) AS INTEGER) AS grp
      FROM ({_STOCKOUT_DAYS_SQL}))
GROUP BY store_id, product_id, grp
"""


def product_stockout_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return product_stockout_streaks(read_tables(spark, root, "stock_feed")["stock_feed"])


def top_stockout_products(stock_feed: DataFrame, k: int = 20, feed: str = OUT_OF_STOCK) -> DataFrame:
    """The ``k`` products out of stock on the most store-days (ties to the smaller id)."""
    counts = stockout_days(stock_feed, feed).groupBy("product_id").agg(F.count(F.lit(1)).alias("store_days"))
    best = top_k(counts, [F.desc("store_days"), F.asc("product_id")], k)
    ranked = best.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("store_days"), F.asc("product_id"))))
    return ranked.select("product_id", "store_days", "rank_no")


TOP_STOCKOUT_PRODUCTS_SQL = f"""
SELECT product_id, store_days, CAST(row_number() OVER (ORDER BY store_days DESC, product_id) AS INTEGER) AS rank_no
FROM (SELECT product_id, count(*) AS store_days FROM ({_STOCKOUT_DAYS_SQL}) GROUP BY product_id)
ORDER BY store_days DESC, product_id
LIMIT 20
"""


def top_stockout_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_stockout_products(read_tables(spark, root, "stock_feed")["stock_feed"])


# --------------------------------------------------------------------------

def extract_items(landed: DataFrame) -> DataFrame:
    """Typed item rows from landed envelopes: one per element of an array body, repeats kept."""
    return (
        landed.select(*LANDING_KEYS, F.explode(body_array("body")).alias("_item"))
        .select(*LANDING_KEYS, item_date("_item").alias("item_date"),
                item_product_id("_item").alias("product_id"))
    )


FEED_ITEMS_EXTRACT_SQL = f"""
SELECT feed, store_id, fetch_date,
       CASE WHEN json_type(item, '$.date') = 'VARCHAR'
                 AND regexp_full_match(item->>'$.date', '20[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(item->>'$.date', '%Y-%m-%d') AS DATE) END AS item_date,
       product_id
FROM ({_LANDED_ITEMS_SQL})
"""


# --------------------------------------------------------------------------

def feed_refetch_changes(stock_feed: DataFrame) -> DataFrame:
    """Days fetched again with a different answer: products added and removed by the landed response.

    For every (feed, store, day) with two or more distinct valid responses,
    the landed (latest) response is compared with the one it superseded (the
    next latest). Each day's responses are ranked inside their own small
    window; product sets are compared with anti joins on exploded ids.
    """
    valid = valid_responses(stock_feed).dropDuplicates(["response_id"])
    w = Window.partitionBy(*LANDING_KEYS).orderBy(F.desc("received_at"), F.desc("response_id"))
    ranked = valid.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2)
    ids = F.array_distinct(F.filter(F.transform(body_array("body"), item_product_id), lambda x: x.isNotNull()))
    products = ranked.select(*LANDING_KEYS, "_pos", "response_id", F.explode_outer(ids).alias("product_id"))
    landed = products.where(F.col("_pos") == 1)
    before = products.where(F.col("_pos") == 2)
    pair = (
        landed.select(*LANDING_KEYS, F.col("response_id").alias("landed_response_id")).distinct()
        .join(before.select(*LANDING_KEYS, F.col("response_id").alias("superseded_response_id")).distinct(),
              LANDING_KEYS)
    )
    keys = [*LANDING_KEYS, "product_id"]
    added = (landed.where(F.col("product_id").isNotNull()).select(*keys)
             .join(before.select(*keys), keys, "left_anti").groupBy(*LANDING_KEYS).agg(F.count(F.lit(1)).alias("added")))
    removed = (before.where(F.col("product_id").isNotNull()).select(*keys)
               .join(landed.select(*keys), keys, "left_anti").groupBy(*LANDING_KEYS).agg(F.count(F.lit(1)).alias("removed")))
    return (
        pair.join(added, LANDING_KEYS, "left").join(removed, LANDING_KEYS, "left")
        .select(*LANDING_KEYS, "superseded_response_id", "landed_response_id",
                F.coalesce("added", F.lit(0)).alias("added"), F.coalesce("removed", F.lit(0)).alias("removed"))
    )


_VALID_ITEMS_SQL = f"""
SELECT v.feed, v.store_id, v.fetch_date, v.response_id, v.pos,
       CASE WHEN json_type(e, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(e->>'$.product_id' AS BIGINT)
            WHEN json_type(e, '$.product_id') = 'VARCHAR' AND regexp_full_match(e->>'$.product_id', '[0-9]+')
              THEN TRY_CAST(e->>'$.product_id' AS BIGINT) END AS product_id
FROM (SELECT *, row_number() OVER (PARTITION BY feed, store_id, fetch_date
                                   ORDER BY received_at DESC, response_id DESC) AS pos
      FROM (SELECT DISTINCT *, CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS fetch_date
            FROM stock_feed WHERE {_VALID_SQL})) v,
     unnest(CASE WHEN json_type(v.body) = 'ARRAY' THEN json_extract(v.body, '$[*]') ELSE [] END) AS u(e)
WHERE v.pos <= 2
"""

FEED_REFETCH_CHANGES_SQL = f"""
WITH resp AS (
  SELECT feed, store_id, fetch_date, response_id,
         row_number() OVER (PARTITION BY feed, store_id, fetch_date ORDER BY received_at DESC, response_id DESC) AS pos
  FROM (SELECT DISTINCT *, CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS fetch_date
        FROM stock_feed WHERE {_VALID_SQL})),
items AS (SELECT DISTINCT feed, store_id, fetch_date, pos, product_id FROM ({_VALID_ITEMS_SQL}) WHERE product_id IS NOT NULL)
SELECT a.feed, a.store_id, a.fetch_date, b.response_id AS superseded_response_id, a.response_id AS landed_response_id,
       (SELECT count(*) FROM items x WHERE x.feed = a.feed AND x.store_id = a.store_id AND x.fetch_date = a.fetch_date
          AND x.pos = 1 AND NOT EXISTS (SELECT 1 FROM items y WHERE y.feed = x.feed AND y.store_id = x.store_id
                                        AND y.fetch_date = x.fetch_date AND y.pos = 2 AND y.product_id = x.product_id)) AS added,
       (SELECT count(*) FROM items x WHERE x.feed = a.feed AND x.store_id = a.store_id AND x.fetch_date = a.fetch_date
          AND x.pos = 2 AND NOT EXISTS (SELECT 1 FROM items y WHERE y.feed = x.feed AND y.store_id = x.store_id
                                        AND y.fetch_date = x.fetch_date AND y.pos = 1 AND y.product_id = x.product_id)) AS removed
FROM resp a JOIN resp b ON a.feed = b.feed AND a.store_id = b.store_id AND a.fetch_date = b.fetch_date
WHERE a.pos = 1 AND b.pos = 2
"""


def feed_refetch_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_refetch_changes(read_tables(spark, root, "stock_feed")["stock_feed"])
