"""Rental activity: film and copy popularity, store days, monthly renters, cohorts, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.dates import month_start
from reelflow.operators.links import rentals_per_film, unique_payments
from reelflow.operators.sessions import sessionize
from reelflow.operators.topk import top_k
from reelflow.tables import read_tables


# --------------------------------------------------------------------------

def top_films_by_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                         k: int | None = 10) -> DataFrame:
    """The ``k`` most rented films (ties to the smaller id) with their titles."""
    counts = rentals_per_film(rental, inventory)
    best = top_k(counts, [F.desc("rentals"), F.asc("film_id")], k)
    titled = best.join(film.select("film_id", "title"), "film_id", "left")
    return titled.select("film_id", "title", "rentals").orderBy(F.desc("rentals"), F.asc("film_id"))


TOP_FILMS_BY_RENTALS_SQL = """
SELECT i.film_id, min(f.title) AS title, count(*) AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
GROUP BY i.film_id
ORDER BY rentals DESC, i.film_id
LIMIT 10
"""


def top_films_by_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film")
    return top_films_by_rentals(t["rental"], t["inventory"], t["film"])


# --------------------------------------------------------------------------

def inventory_rental_counts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with its rental count (0 if never rented) and latest rental time."""
    per_copy = rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental_date"))
    return (
        inventory.select("inventory_id", "film_id", "store_id")
        .join(per_copy, "inventory_id", "left")
        .select("inventory_id", "film_id", "store_id",
                F.coalesce("rentals", F.lit(0)).alias("rentals"), "last_rental_date")
    )


INVENTORY_RENTAL_COUNTS_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals,
       max(r.rental_date) AS last_rental_date
FROM inventory i LEFT JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id
"""


def inventory_rental_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "inventory", "rental")
    return inventory_rental_counts(t["inventory"], t["rental"])


# --------------------------------------------------------------------------

def store_daily_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals and distinct renters per store (of the copy) and calendar day."""
    return (
        rental.select("inventory_id", "customer_id", F.to_date("rental_date").alias("day"))
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "day")
        .agg(F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("distinct_renters"))
    )


STORE_DAILY_RENTALS_SQL = """
SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS distinct_renters
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""


def store_daily_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory")
    return store_daily_rentals(t["rental"], t["inventory"])


# --------------------------------------------------------------------------

def monthly_active_renters(rental: DataFrame) -> DataFrame:
    """Distinct renters and rentals per calendar month of the rental time."""
    return (
        rental.groupBy(month_start("rental_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("active_renters"), F.count(F.lit(1)).alias("rentals"))
    )


MONTHLY_ACTIVE_RENTERS_SQL = """
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month,
       count(DISTINCT customer_id) AS active_renters, count(*) AS rentals
FROM rental GROUP BY 1
"""


def monthly_active_renters_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_renters(read_tables(spark, root, "rental")["rental"])


# --------------------------------------------------------------------------

def renter_cohort_retention(rental: DataFrame) -> DataFrame:
    """Renters of each first-rental-month cohort still renting ``months_since`` months later.

    Each renter is reduced to its active months first (a map-side combined
    aggregate), so a renter with very many rentals costs no more than one with few.
    """
    active = rental.select("customer_id", month_start("rental_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("renters"))
        .join(F.broadcast(sizes), "cohort_month")
        .select("cohort_month", "months_since", "renters", "cohort_size",
                (F.col("renters") / F.col("cohort_size")).alias("retention"))
    )


RENTER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS renters, min(s.cohort_size) AS cohort_size,
       count(*) / min(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
"""


def renter_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return renter_cohort_retention(read_tables(spark, root, "rental")["rental"])


# --------------------------------------------------------------------------

def customer_lifetime_value(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: rentals, total paid (distinct payments by that renter), first and last rental."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    # Copies are removed keyed on payment_id (evenly spread) before summing per
    # renter, whose partial sums absorb a renter holding a large share of rows.
    paid = (
        unique_payments(payment.select("payment_id", "customer_id", "amount"))
        .groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    )
    return (
        renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).alias("rentals"),
            F.coalesce("total_paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid"),
            "first_rental",
            "last_rental",
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH r AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental,
                  max(rental_date) AS last_rental FROM rental GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS total_paid FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id)
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals,
       CAST(coalesce(p.total_paid, 0) AS DECIMAL(15,2)) AS total_paid, r.first_rental, r.last_rental
FROM renter c LEFT JOIN r USING (customer_id) LEFT JOIN p USING (customer_id)
"""


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "rental", "payment")
    return customer_lifetime_value(t["renter"], t["rental"], t["payment"])


# --------------------------------------------------------------------------

def approx_distinct_renters_per_film(rental: DataFrame, inventory: DataFrame,
                                     precision: int = 12) -> DataFrame:
    """Per rented film, a HyperLogLog estimate of its distinct renters from ``2**precision`` registers.

    Sketches merge on the map side, so a film rented millions of times sends
    one sketch per partition through the shuffle, and a film with few renters
    one of a few bytes.
    """
    return (
        rental.select("inventory_id", "customer_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(1)).cast("bigint")
             .alias("renters_estimate"))
    )


def approx_distinct_renters_per_film_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory")
    return approx_distinct_renters_per_film(t["rental"], t["inventory"])


# exact figures the estimate is tested against
DISTINCT_RENTERS_PER_FILM_SQL = """
SELECT i.film_id, count(DISTINCT r.customer_id) AS renters
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.film_id
"""


# --------------------------------------------------------------------------

def renter_visit_sessions(rental: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each renter's rentals grouped into visits split by gaps longer than ``gap_minutes``."""
    sessions = sessionize(rental.select("customer_id", "rental_date"), "customer_id", "rental_date",
                          gap_minutes)
    return (
        sessions.groupBy("customer_id", "session_start")
        .agg(F.max("rental_date").alias("session_end"), F.count(F.lit(1)).alias("rentals"))
    )


RENTER_VISIT_SESSIONS_SQL = """
WITH r AS (
  SELECT customer_id, rental_date,
         lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS prev
  FROM rental),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR rental_date - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY rental_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r)
SELECT customer_id, min(rental_date) AS session_start, max(rental_date) AS session_end,
       count(*) AS rentals
FROM s GROUP BY customer_id, sid
"""


def renter_visit_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return renter_visit_sessions(read_tables(spark, root, "rental")["rental"])



# --------------------------------------------------------------------------

def renter_rfm_segments(rental: DataFrame, payment: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and spend scores (1-5, 5 best) per renter with rentals, and the segment.

    Recency is days from the renter's last rental to the latest rental in the
    data (fewer is better), frequency the number of rentals, spend the total of
    the renter's distinct payments. Quintile edges come from
    ``percentile_approx`` sketches, which merge on the map side: no global
    sort, and the edges' rank error is at most 1/``accuracy`` of the renters.
    A score is 1 plus the number of edges the value exceeds (recency: the number
    it stays below); ``segment`` concatenates the three scores, e.g. ``"545"``.
    """
    ref = F.lit(rental.agg(F.max("rental_date")).collect()[0][0]).cast("timestamp_ntz")
    per = rental.groupBy("customer_id").agg(
        F.datediff(F.to_date(ref), F.to_date(F.max("rental_date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("rentals"),
    )
    paid = unique_payments(payment.select("payment_id", "customer_id", "amount")).groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(15,2)").alias("paid"))
    renters = per.join(paid, "customer_id", "left").withColumn(
        "paid", F.coalesce("paid", F.lit(0).cast("decimal(15,2)")))
    qs = [0.2, 0.4, 0.6, 0.8]
    # The edges are one row of twelve numbers, read back as plain values.
    edges = renters.agg(
        F.percentile_approx("recency_days", qs, accuracy).alias("r"),
        F.percentile_approx("rentals", qs, accuracy).alias("f"),
        F.percentile_approx(F.col("paid").cast("double"), qs, accuracy).alias("m"),
    ).collect()[0]

    def score(value, cuts, higher_is_better=True):
        if cuts is None:
            return F.lit(1)
        hits = [(value > F.lit(c)) if higher_is_better else (value < F.lit(c)) for c in cuts]
        return 1 + sum(F.when(h, 1).otherwise(0) for h in hits)

    return renters.select(
        "customer_id", "recency_days", "rentals", "paid",
        score(F.col("recency_days"), edges["r"], higher_is_better=False).cast("int").alias("r_score"),
        score(F.col("rentals"), edges["f"]).cast("int").alias("f_score"),
        score(F.col("paid").cast("double"), edges["m"]).cast("int").alias("m_score"),
    ).withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def renter_rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "payment")
    return renter_rfm_segments(t["rental"], t["payment"])
