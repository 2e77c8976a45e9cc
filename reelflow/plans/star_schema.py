"""The reporting tables of the rental business: a fact for each rental, and tables describing films, renters and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.links import film_category_names, payments_per_rental
from reelflow.session import job_dir
from reelflow.tables import read_tables

TABLES = ("rental", "inventory", "film", "film_category", "category", "renter", "address", "city", "payment")


def rental_facts(rental: DataFrame, inventory: DataFrame, renter: DataFrame, address: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per rental with its day, film, store, the renter's city, and its payments; unknown links are NULL.

    Payments are summed per rental first, each ``payment_id`` once, so no join
    multiplies rentals. Rentals without payments have 0 and 0.00.
    """
    copies = inventory.select("inventory_id", "film_id", "store_id")
    cities = renter.select("customer_id", "address_id").join(address.select("address_id", "city_id"), "address_id")
    return (
        rental.select("rental_id", F.to_date("rental_date").alias("rental_day"), "customer_id", "inventory_id")
        .join(copies, "inventory_id", "left")
        .join(cities.select("customer_id", "city_id"), "customer_id", "left")
        .join(payments_per_rental(payment), "rental_id", "left")
        .select("rental_id", "rental_day", "customer_id", "film_id", "store_id", "city_id",
                F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("paid"))
    )


def film_dimension(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """One row per film with its title and the sorted names of its categories."""
    names = film_category_names(film_category, category).groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))
    return film.select("film_id", "title").join(names, "film_id", "left").withColumn(
        "categories", F.coalesce("categories", F.array().cast("array<string>")))


def rental_star_schema(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write ``rental_fact``, ``film_dim``, ``renter_dim`` and ``city_dim`` under ``folder``; returns the facts as written.

    Descriptions are written before the facts, so that the facts never name
    something that is not described yet.
    """
    t = tables
    stars = {
        "film_dim": film_dimension(t["film"], t["film_category"], t["category"]),
        "renter_dim": t["renter"].select("customer_id", "store_id", "first_name", "last_name", "active", "create_date"),
        "city_dim": t["city"].select("city_id", "city", "country_id"),
        "rental_fact": rental_facts(t["rental"], t["inventory"], t["renter"], t["address"], t["payment"]),
    }
    for name, rows in stars.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{folder}/{name}")
    facts = stars["rental_fact"]
    return facts.sparkSession.read.schema(facts.schema).parquet(f"{folder}/rental_fact")


RENTAL_STAR_SCHEMA_SQL = """
SELECT r.rental_id, CAST(r.rental_date AS DATE) AS rental_day, r.customer_id, i.film_id, i.store_id, a.city_id,
       count(p.payment_id) AS payments, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15, 2)) AS paid
FROM rental r
LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN renter c ON c.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
LEFT JOIN (SELECT DISTINCT payment_id, rental_id, amount FROM payment) p ON p.rental_id = r.rental_id
GROUP BY ALL
"""


def rental_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_star_schema(read_tables(spark, root, *TABLES), job_dir(spark, "star_schema", root))
