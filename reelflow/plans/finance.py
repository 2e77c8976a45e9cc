"""Money checks: expected versus collected revenue per film, and how long payments lag rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.dates import month_start
from reelflow.operators.links import payments_per_rental, unique_payments
from reelflow.tables import read_tables

MONEY = "decimal(15,2)"


def expected_vs_paid_by_film(film: DataFrame, inventory: DataFrame, rental: DataFrame,
                             payment: DataFrame) -> DataFrame:
    """Per rented film: rentals, expected revenue (rental rate x rentals), payments collected, the gap.

    Payments are made unique and summed per rental, then per copy and per film,
    so the comparison never joins payment rows to film rows directly.
    """
    per_rental = (
        rental.select("rental_id", "inventory_id")
        .join(payments_per_rental(payment).select("rental_id", "amount"), "rental_id", "left")
    )
    per_copy = per_rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"),
                                                      F.sum("amount").alias("paid"))
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("rentals").alias("rentals"), F.sum("paid").alias("paid"))
    )
    expected = (F.col("rental_rate") * F.col("rentals")).cast(MONEY)
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY)
    return (
        per_film.join(film.select("film_id", "title", "rental_rate"), "film_id")
        .select("film_id", "title", "rentals", expected.alias("expected"), paid.alias("paid"),
                (expected - paid).cast(MONEY).alias("gap"))
    )


EXPECTED_VS_PAID_BY_FILM_SQL = """
WITH pr AS (SELECT rental_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment)
            WHERE rental_id IS NOT NULL GROUP BY rental_id),
per_film AS (
  SELECT i.film_id, count(*) AS rentals, sum(pr.amount) AS paid
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN pr ON pr.rental_id = r.rental_id
  GROUP BY i.film_id)
SELECT f.film_id, f.title, p.rentals, CAST(f.rental_rate * p.rentals AS DECIMAL(15,2)) AS expected,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid,
       CAST(CAST(f.rental_rate * p.rentals AS DECIMAL(15,2)) - CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS DECIMAL(15,2)) AS gap
FROM per_film p JOIN film f ON f.film_id = p.film_id
"""


def expected_vs_paid_by_film_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film", "inventory", "rental", "payment")
    return expected_vs_paid_by_film(t["film"], t["inventory"], t["rental"], t["payment"])


def payment_lag_by_month(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per month of rental: paid rentals and how many days their first payment came after the rental.

    ``same_day``, ``within_week`` (1-7 days) and ``later`` (over 7 days) split
    the paid rentals by the days from rental day to first payment day;
    payments recorded before the rental day count as ``same_day``.
    """
    first_paid = (
        unique_payments(payment.where(F.col("rental_id").isNotNull()))
        .groupBy("rental_id").agg(F.min("payment_date").alias("first_payment"))
    )
    lag = F.greatest(F.datediff(F.to_date("first_payment"), F.to_date("rental_date")), F.lit(0))
    return (
        rental.select("rental_id", "rental_date").join(first_paid, "rental_id")
        .withColumn("lag", lag)
        .groupBy(month_start("rental_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("paid_rentals"),
             F.count_if(F.col("lag") == 0).alias("same_day"),
             F.count_if((F.col("lag") >= 1) & (F.col("lag") <= 7)).alias("within_week"),
             F.count_if(F.col("lag") > 7).alias("later"),
             F.avg("lag").alias("avg_days"))
    )


PAYMENT_LAG_BY_MONTH_SQL = """
WITH fp AS (SELECT rental_id, min(payment_date) AS first_payment FROM (SELECT DISTINCT * FROM payment)
            WHERE rental_id IS NOT NULL GROUP BY rental_id),
l AS (SELECT r.rental_date,
             greatest(datediff('day', CAST(r.rental_date AS DATE), CAST(fp.first_payment AS DATE)), 0) AS lag
      FROM rental r JOIN fp ON fp.rental_id = r.rental_id)
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS paid_rentals,
       count(*) FILTER (WHERE lag = 0) AS same_day, count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (WHERE lag > 7) AS later, avg(lag) AS avg_days
FROM l GROUP BY 1
"""


def payment_lag_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "payment")
    return payment_lag_by_month(t["rental"], t["payment"])
