"""Trends over months: how categories gain or lose share, and how well each store's copies are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.dates import month_start
from reelflow.plans.revenue import category_links
from reelflow.tables import read_tables


def category_share_by_month(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Per month and category name: rentals, share of the month's category rentals, change in share.

    A rental counts once per film/category link of its film (as in the other
    category reports). ``share_change`` is this month's share minus the
    category's share in the previous calendar month (NULL when the category had
    no rentals then). Rentals are counted per (month, copy) and per
    (month, film) before the category fan-out.
    """
    per_film = (
        rental.groupBy(month_start("rental_date").alias("month"), "inventory_id").agg(F.count(F.lit(1)).alias("n"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("month", "film_id").agg(F.sum("n").alias("n"))
    )
    per_name = (
        per_film.join(category_links(film_category, category), "film_id")
        .groupBy("month", "name").agg(F.sum(F.col("n") * F.col("links")).alias("rentals"))
    )
    shares = per_name.withColumn(
        "share", F.col("rentals") / F.sum("rentals").over(Window.partitionBy("month")))
    prev = shares.select(F.add_months("month", 1).alias("month"), "name", F.col("share").alias("prev_share"))
    return (
        shares.join(prev, ["month", "name"], "left")
        .select("month", "name", "rentals", "share", (F.col("share") - F.col("prev_share")).alias("share_change"))
    )


CATEGORY_SHARE_BY_MONTH_SQL = """
WITH per_name AS (
  SELECT CAST(date_trunc('month', r.rental_date) AS DATE) AS month, c.name, count(*) AS rentals
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY 1, 2),
shares AS (SELECT *, rentals / sum(rentals) OVER (PARTITION BY month) AS share FROM per_name)
SELECT s.month, s.name, s.rentals, s.share, s.share - p.share AS share_change
FROM shares s LEFT JOIN shares p ON p.name = s.name AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
"""


def category_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film_category", "category")
    return category_share_by_month(t["rental"], t["inventory"], t["film_category"], t["category"])


def store_copy_utilization(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and month with rentals: copies owned, rentals, copies rented, idle copies, rentals per copy.

    Copies owned are the store's inventory rows (the inventory has no dates,
    so ownership is taken as constant over the months).
    """
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    per_copy = (
        rental.groupBy(month_start("rental_date").alias("month"), "inventory_id").agg(F.count(F.lit(1)).alias("n"))
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
    )
    per_store = per_copy.groupBy("store_id", "month").agg(
        F.sum("n").alias("rentals"), F.count(F.lit(1)).alias("copies_rented"))
    return (
        per_store.join(copies, "store_id")
        .select("store_id", "month", "copies", "rentals", "copies_rented",
                (F.col("copies") - F.col("copies_rented")).alias("idle_copies"),
                (F.col("rentals") / F.col("copies")).alias("rentals_per_copy"))
    )


STORE_COPY_UTILIZATION_SQL = """
WITH copies AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id),
per_store AS (
  SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals,
         count(DISTINCT r.inventory_id) AS copies_rented
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT p.store_id, p.month, c.copies, p.rentals, p.copies_rented, c.copies - p.copies_rented AS idle_copies,
       p.rentals / c.copies AS rentals_per_copy
FROM per_store p JOIN copies c ON c.store_id = p.store_id
"""


def store_copy_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory")
    return store_copy_utilization(t["rental"], t["inventory"])


def staff_weekly_workload(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per staff member and week (starting Monday): rentals handled, distinct payments taken and their sum.

    Rentals and payments are counted per (staff, week) separately, each with
    map-side partial aggregation, and the two small results are joined, so a
    busy staff member never gathers raw rows in one task.
    """
    rentals = rental.groupBy("staff_id", F.date_trunc("week", "rental_date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("rentals"))
    taken = (
        payment.dropDuplicates(["payment_id"])
        .groupBy("staff_id", F.date_trunc("week", "payment_date").cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("taken"))
    )
    return (
        rentals.join(taken, ["staff_id", "week"], "full")
        .select("staff_id", "week",
                F.coalesce("rentals", F.lit(0)).alias("rentals"),
                F.coalesce("payments", F.lit(0)).alias("payments"),
                F.coalesce("taken", F.lit(0).cast("decimal(15,2)")).alias("taken"))
    )


STAFF_WEEKLY_WORKLOAD_SQL = """
WITH r AS (SELECT staff_id, CAST(date_trunc('week', rental_date) AS DATE) AS week, count(*) AS rentals
           FROM rental GROUP BY 1, 2),
p AS (SELECT staff_id, CAST(date_trunc('week', payment_date) AS DATE) AS week, count(*) AS payments,
             CAST(sum(amount) AS DECIMAL(15,2)) AS taken
      FROM (SELECT DISTINCT * FROM payment) GROUP BY 1, 2)
SELECT coalesce(r.staff_id, p.staff_id) AS staff_id, coalesce(r.week, p.week) AS week,
       coalesce(r.rentals, 0) AS rentals, coalesce(p.payments, 0) AS payments,
       coalesce(p.taken, CAST(0 AS DECIMAL(15,2))) AS taken
FROM r FULL JOIN p ON r.staff_id = p.staff_id AND r.week = p.week
"""


def staff_weekly_workload_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "payment")
    return staff_weekly_workload(t["rental"], t["payment"])
