"""Revenue and rentals broken down by category, month, store and city.

Money always flows payment -> rental -> copy -> film -> category. Payments are
made unique and summed per rental once (:func:`payments_per_rental`), then
summed again at each hop, so every join sees pre-aggregated rows. A film's
categories are joined last with their multiplicity (``links``), which keeps
"counts in full for every category" exact without repeating payment rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.dates import month_start
from reelflow.operators.links import film_category_names, payments_per_rental, renter_cities, unique_payments
from reelflow.operators.topk import first_per_group
from reelflow.tables import read_tables

MONEY = "decimal(15,2)"


def category_links(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``(film_id, name, links)``: distinct film/category rows per film and category name."""
    return (
        film_category_names(film_category, category)
        .groupBy("film_id", "name").agg(F.count(F.lit(1)).alias("links"))
    )


def _to_films(per_rental: DataFrame, rental: DataFrame, inventory: DataFrame, keys: list[str],
              sums: list[str]) -> DataFrame:
    """Roll per-rental figures up to ``(film_id, *keys)`` through rental and inventory."""
    agg = [F.sum(c).alias(c) for c in sums]
    per_copy = (
        per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", *keys).agg(*agg)
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", *keys).agg(*agg)
    )


# --------------------------------------------------------------------------

def revenue_by_category_month(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                              film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Monthly revenue and distinct payments per category name."""
    dated = payment.withColumn("month", month_start("payment_date"))
    per_film = _to_films(payments_per_rental(dated, "month"), rental, inventory, ["month"],
                         ["amount", "payments"])
    return (
        per_film.join(category_links(film_category, category), "film_id")
        .groupBy("month", "name")
        .agg(F.sum(F.col("amount") * F.col("links")).cast(MONEY).alias("revenue"),
             F.sum("payments").alias("payments"))
    )


REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, c.name,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(DISTINCT p.payment_id) AS payments
FROM (SELECT DISTINCT * FROM payment) p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""


def revenue_by_category_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payment", "rental", "inventory", "film_category", "category")
    return revenue_by_category_month(t["payment"], t["rental"], t["inventory"], t["film_category"],
                                     t["category"])


# --------------------------------------------------------------------------

def revenue_by_store_day(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily revenue and payments per store of the rented copy."""
    dated = payment.withColumn("day", F.to_date("payment_date"))
    per_copy = (
        payments_per_rental(dated, "day")
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", "day").agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "day")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.sum("payments").alias("payments"))
    )


REVENUE_BY_STORE_DAY_SQL = """
SELECT i.store_id, CAST(p.payment_date AS DATE) AS day,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM (SELECT DISTINCT * FROM payment) p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""


def revenue_by_store_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payment", "rental", "inventory")
    return revenue_by_store_day(t["payment"], t["rental"], t["inventory"])


# --------------------------------------------------------------------------

def city_revenue_rank(payment: DataFrame, rental: DataFrame, renter: DataFrame, address: DataFrame,
                      city: DataFrame) -> DataFrame:
    """City names ranked by the revenue of their renters' rentals (competition rank)."""
    per_customer = (
        payments_per_rental(payment)
        .join(rental.select("rental_id", "customer_id"), "rental_id")
        .groupBy("customer_id").agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
    )
    per_city = (
        per_customer.join(renter_cities(renter, address, city), "customer_id")
        .groupBy("city")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.sum("payments").alias("payments"))
    )
    return per_city.withColumn("rank", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("bigint"))


CITY_REVENUE_RANK_SQL = """
SELECT city, revenue, payments, CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank
FROM (SELECT ci.city, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
      FROM (SELECT DISTINCT * FROM payment) p
      JOIN rental r ON r.rental_id = p.rental_id
      JOIN renter c ON c.customer_id = r.customer_id
      JOIN address a ON a.address_id = c.address_id
      JOIN city ci ON ci.city_id = a.city_id
      GROUP BY ci.city)
"""


def city_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payment", "rental", "renter", "address", "city")
    return city_revenue_rank(t["payment"], t["rental"], t["renter"], t["address"], t["city"])


# --------------------------------------------------------------------------

def _city_category_rentals(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                           rental: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame,
                           payment: DataFrame | None = None) -> DataFrame:
    """``(city, name, rentals[, revenue])`` counting (rental, film_category row) pairs."""
    homes = renter_cities(renter, address, city).select("customer_id", "city")
    rentals = rental.select("rental_id", "customer_id", "inventory_id").join(homes, "customer_id")
    sums = [F.count(F.lit(1)).alias("rentals")]
    if payment is not None:
        paid = payments_per_rental(payment).select("rental_id", "amount")
        rentals = rentals.join(paid, "rental_id", "left")
        sums.append(F.sum("amount").alias("amount"))
    per_copy = rentals.groupBy("city", "inventory_id").agg(*sums)
    film_sums = [F.sum("rentals").alias("rentals")] + ([F.sum("amount").alias("amount")] if payment is not None else [])
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city", "film_id").agg(*film_sums)
    )
    out = [F.sum(F.col("rentals") * F.col("links")).alias("rentals")]
    if payment is not None:
        out.append(F.coalesce(F.sum(F.col("amount") * F.col("links")), F.lit(0)).cast(MONEY).alias("revenue"))
    return per_film.join(category_links(film_category, category), "film_id").groupBy("city", "name").agg(*out)


def category_rentals_by_city(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                             rental: DataFrame, payment: DataFrame, renter: DataFrame,
                             address: DataFrame, city: DataFrame) -> DataFrame:
    """Rentals and revenue for every (city name, category name) pair with rentals."""
    return _city_category_rentals(category, film_category, inventory, rental, renter, address, city, payment)


CATEGORY_RENTALS_BY_CITY_SQL = """
WITH rc AS (
  SELECT ci.city, c.name, r.rental_id
  FROM rental r
  JOIN renter cu ON cu.customer_id = r.customer_id
  JOIN address a ON a.address_id = cu.address_id
  JOIN city ci ON ci.city_id = a.city_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id),
pr AS (SELECT rental_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment)
       WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT rc.city, rc.name, count(*) AS rentals,
       CAST(coalesce(sum(pr.amount), 0) AS DECIMAL(15,2)) AS revenue
FROM rc LEFT JOIN pr ON pr.rental_id = rc.rental_id
GROUP BY rc.city, rc.name
"""


def category_rentals_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "category", "film_category", "inventory", "rental", "payment", "renter",
                    "address", "city")
    return category_rentals_by_city(t["category"], t["film_category"], t["inventory"], t["rental"],
                                    t["payment"], t["renter"], t["address"], t["city"])


def top_category_every_city(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                            rental: DataFrame, renter: DataFrame, address: DataFrame,
                            city: DataFrame) -> DataFrame:
    """For every city name, its most rented category (ties by name) and that category's share."""
    pairs = _city_category_rentals(category, film_category, inventory, rental, renter, address, city)
    with_total = pairs.withColumn("_total", F.sum("rentals").over(Window.partitionBy("city")))
    best = first_per_group(with_total, ["city"], [F.desc("rentals"), F.asc("name")])
    return best.select("city", "name", "rentals", (F.col("rentals") / F.col("_total")).alias("share"))


TOP_CATEGORY_EVERY_CITY_SQL = """
WITH pairs AS (
  SELECT ci.city, c.name, count(*) AS rentals
  FROM rental r
  JOIN renter cu ON cu.customer_id = r.customer_id
  JOIN address a ON a.address_id = cu.address_id
  JOIN city ci ON ci.city_id = a.city_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY ci.city, c.name),
ranked AS (
  SELECT *, sum(rentals) OVER (PARTITION BY city) AS total,
         row_number() OVER (PARTITION BY city ORDER BY rentals DESC, name) AS rn
  FROM pairs)
SELECT city, name, rentals, CAST(rentals AS DOUBLE) / total AS share FROM ranked WHERE rn = 1
"""


def top_category_every_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "category", "film_category", "inventory", "rental", "renter", "address",
                    "city")
    return top_category_every_city(t["category"], t["film_category"], t["inventory"], t["rental"],
                                   t["renter"], t["address"], t["city"])


# --------------------------------------------------------------------------

def payment_quantiles(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                      film_category: DataFrame, category: DataFrame,
                      quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per category name, the payment amounts at the given quantile ranks (exact).

    Amounts have few distinct values, so payments are counted per
    ``(film, amount)`` and per ``(name, amount)`` instead of being gathered; a
    running count over each name's distinct amounts then finds, for quantile q,
    the smallest amount whose cumulative count reaches ``ceil(q * n)``. No group
    of raw payments is ever collected in one place.
    """
    per_rental = (
        unique_payments(payment.where(F.col("rental_id").isNotNull()))
        .groupBy("rental_id", "amount").agg(F.count(F.lit(1)).alias("payments"))
    )
    per_film = _to_films(per_rental, rental, inventory, ["amount"], ["payments"])
    per_name = (
        per_film.join(category_links(film_category, category), "film_id")
        .groupBy("name", "amount").agg(F.sum(F.col("payments") * F.col("links")).alias("n"))
    )
    by_amount = Window.partitionBy("name").orderBy("amount")
    cum = (
        per_name.withColumn("cum", F.sum("n").over(by_amount.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy("name")))
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(Decimal(str(q)))), F.col("amount")))
        .alias(f"q{i}")
        for i, q in enumerate(quantiles)
    ]
    return cum.groupBy("name").agg(*picks)


def approx_payment_quantiles(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                             film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile payment amount per category name (exact ranks)."""
    q = payment_quantiles(payment, rental, inventory, film_category, category, (0.5, 0.9, 0.99))
    return q.select("name", F.col("q0").cast("decimal(5,2)").alias("p50"),
                    F.col("q1").cast("decimal(5,2)").alias("p90"),
                    F.col("q2").cast("decimal(5,2)").alias("p99"))


APPROX_PAYMENT_QUANTILES_SQL = """
WITH pc AS (
  SELECT c.name, p.amount
  FROM (SELECT DISTINCT * FROM payment) p
  JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id),
counts AS (SELECT name, amount, count(*) AS n FROM pc GROUP BY name, amount),
cum AS (
  SELECT name, amount,
         sum(n) OVER (PARTITION BY name ORDER BY amount ROWS UNBOUNDED PRECEDING) AS c,
         sum(n) OVER (PARTITION BY name) AS total
  FROM counts)
SELECT name,
       CAST(min(amount) FILTER (WHERE c >= ceil(total * 0.5)) AS DECIMAL(5,2)) AS p50,
       CAST(min(amount) FILTER (WHERE c >= ceil(total * 0.9)) AS DECIMAL(5,2)) AS p90,
       CAST(min(amount) FILTER (WHERE c >= ceil(total * 0.99)) AS DECIMAL(5,2)) AS p99
FROM cum GROUP BY name
"""


def approx_payment_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payment", "rental", "inventory", "film_category", "category")
    return approx_payment_quantiles(t["payment"], t["rental"], t["inventory"], t["film_category"],
                                    t["category"])
