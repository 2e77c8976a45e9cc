"""The join paths of the rental data model.

::

    category <- film_category -> film <- film_actor -> actor
                                  ^
         payment -> rental -> inventory
                      |
                      v
                   renter -> address -> city

Bridge tables (``film_category``, ``film_actor``) may hold exact copies of a
row; every path here removes them first. Facts are aggregated to the join key
before they meet a bridge, so a fan-out multiplies counts, not rows.
Only the fixed-size lookups (``category``, ``city``) are broadcast by hint;
everything else is left to adaptive execution, which broadcasts a side only
after measuring it below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.dedup import distinct_on

#: Payments that one task makes unique and sums, about; its memory grows with them.
TASK_PAYMENTS = 500_000


def film_category_pairs(film_category: DataFrame) -> DataFrame:
    """Distinct ``(film_id, category_id)`` rows."""
    return distinct_on(film_category, ["film_id", "category_id"])


def film_actor_pairs(film_actor: DataFrame) -> DataFrame:
    """Distinct ``(actor_id, film_id)`` rows."""
    return distinct_on(film_actor, ["actor_id", "film_id"])


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id`` (repeated rows are exact copies)."""
    return payment.dropDuplicates(["payment_id"])


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``(film_id, category_id, name)`` for every distinct film/category link."""
    cats = F.broadcast(category.select("category_id", "name"))
    return film_category_pairs(film_category).join(cats, "category_id")


def renter_cities(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """``(customer_id, active, city_id, city)`` for renters whose address chain resolves."""
    addr = address.select("address_id", "city_id").where(F.col("city_id").isNotNull())
    cities = F.broadcast(city.select("city_id", "city"))
    return (
        renter.select("customer_id", "address_id", "active")
        .join(addr, "address_id")
        .join(cities, "city_id")
        .select("customer_id", "active", "city_id", "city")
    )


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, rentals)``: rental rows counted per film of their inventory copy.

    Rentals are first counted per copy, so the join with ``inventory`` sees one
    row per copy rather than one per rental.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def payments_per_rental(payment: DataFrame, *extra_keys: str) -> DataFrame:
    """``(rental_id, *extra_keys, amount, payments)`` over distinct payments tied to a rental id.

    Payments are repartitioned once by ``rental_id``; the copy removal (keyed
    on rental and payment id) and the per-rental sum then both run inside that
    partitioning, so the largest table is shuffled a single time. Adaptive
    execution merges partitions by their compressed size, millions of payments
    to a task; tables of more than ``TASK_PAYMENTS`` get a fixed number of tasks.
    """
    keys = ["rental_id", *extra_keys]
    tasks = -(-payment.count() // TASK_PAYMENTS)
    fixed = [max(tasks, int(payment.sparkSession.conf.get("spark.sql.shuffle.partitions")))] if tasks > 1 else []
    return (
        payment.where(F.col("rental_id").isNotNull())
        .select(*keys, "payment_id", "amount")
        .repartition(*fixed, "rental_id")
        .dropDuplicates(["rental_id", "payment_id"])
        .groupBy(*keys)
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))
    )
