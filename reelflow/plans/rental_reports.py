"""The eleven classic rental reports.

Each report is a function of DataFrames with its parameters as keyword
arguments, plus a ``*_job(spark, root)`` that reads the tables under ``root``.
Two readings of several questions exist side by side: one keyed by actor id
with "last first" names, one merging namesakes under "first last" names; one
counting the activity flag strictly, one summing it raw.

Shared rules: exact copies in ``film_category``, ``film_actor`` and
``payment`` count once; ties are broken explicitly; money is summed as
DECIMAL, never as floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.names import first_last, last_first
from reelflow.operators.links import (
    film_actor_pairs,
    film_category_names,
    film_category_pairs,
    payments_per_rental,
    renter_cities,
    rentals_per_film,
)
from reelflow.operators.topk import first_per_group, rank_at_most, top_k
from reelflow.tables import read_tables

# Segment labels of the duration-by-segment report, exactly as published
# (the second one ends in a blank).
SEGMENT_BEGIN_A = "City begin A"
SEGMENT_HYPHEN = 'City has symbol "-" '


# --------------------------------------------------------------------------
# films per category

def films_per_category(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category name, largest first; categories without films are absent."""
    return (
        film_category_names(film_category, category)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("count_films"))
        .orderBy(F.desc("count_films"), F.asc("name"))
    )


def films_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film_category", "category")
    return films_per_category(t["film_category"], t["category"])


# --------------------------------------------------------------------------
# actors whose films were rented most

def _actor_rent_counts(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                       rental: DataFrame) -> DataFrame:
    """``(actor_id, first_name, last_name, count_rent)``: rentals of the actor's films.

    Rentals are counted per film before meeting the cast list, so the fan-out
    through ``film_actor`` multiplies a count instead of rental rows.
    """
    per_film = rentals_per_film(rental, inventory)
    per_actor = (
        film_actor_pairs(film_actor)
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("count_rent"))
    )
    return per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")


def top_actors_by_rentals(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                          rental: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` actors (by id) whose films were rented most; name is "last first"."""
    counted = _actor_rent_counts(actor, film_actor, inventory, rental).select(
        "actor_id", last_first().alias("actor_name"), "count_rent")
    return top_k(counted, [F.desc("count_rent"), F.asc("actor_id")], k)


def top_actors_by_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor", "inventory", "rental")
    return top_actors_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"])


def top_actor_names_by_rentals(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                               rental: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` "first last" names whose films were rented most; namesakes merge."""
    counted = (
        _actor_rent_counts(actor, film_actor, inventory, rental)
        .groupBy(first_last().alias("actor_name"))
        .agg(F.sum("count_rent").alias("count_rent"))
    )
    return top_k(counted, [F.desc("count_rent"), F.asc_nulls_last("actor_name")], k)


def top_actor_names_by_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor", "inventory", "rental")
    return top_actor_names_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"])


# --------------------------------------------------------------------------
# category with the largest revenue

def category_revenue(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                     rental: DataFrame, payment: DataFrame) -> DataFrame:
    """``(name, sum_payment)``: payments summed per category name of the rented film.

    A payment counts in full for each category of its film. Money is summed per
    rental, then per copy, then per film before the category fan-out.
    """
    per_rental = payments_per_rental(payment)
    per_copy = (
        per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    )
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("amount").alias("amount"))
    )
    return (
        film_category_names(film_category, category)
        .join(per_film, "film_id")
        .groupBy("name")
        .agg(F.sum("amount").cast("decimal(15,2)").alias("sum_payment"))
    )


def top_category_by_revenue(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                            rental: DataFrame, payment: DataFrame, k: int | None = 1) -> DataFrame:
    """The ``k`` category names with the largest payment totals (ties by name)."""
    totals = category_revenue(category, film_category, inventory, rental, payment)
    return top_k(totals, [F.desc_nulls_last("sum_payment"), F.asc("name")], k)


def top_category_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "category", "film_category", "inventory", "rental", "payment")
    return top_category_by_revenue(t["category"], t["film_category"], t["inventory"],
                                   t["rental"], t["payment"])


# --------------------------------------------------------------------------
# films with no copy in inventory

def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no inventory copy; each film row gives its own row."""
    stocked = inventory.select("film_id").distinct()
    return film.join(stocked, "film_id", "left_anti").select("title")


def films_not_in_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film", "inventory")
    return films_not_in_inventory(t["film"], t["inventory"])


def films_not_in_inventory_count(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row: the number of film rows with no inventory copy."""
    return films_not_in_inventory(film, inventory).agg(F.count(F.lit(1)).alias("films_missing"))


def films_not_in_inventory_count_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film", "inventory")
    return films_not_in_inventory_count(t["film"], t["inventory"])


# --------------------------------------------------------------------------
# actors with most films in one category

def _actor_category_counts(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                           category: DataFrame, category_name: str) -> DataFrame:
    """``(actor_id, first_name, last_name, count_frequency)`` within one category name."""
    wanted = F.broadcast(category.where(F.col("name") == category_name).select("category_id"))
    links_per_film = (
        film_category_pairs(film_category).join(wanted, "category_id")
        .groupBy("film_id").agg(F.count(F.lit(1)).alias("links"))
    )
    per_actor = (
        film_actor_pairs(film_actor).join(links_per_film, "film_id")
        .groupBy("actor_id").agg(F.sum("links").alias("count_frequency"))
    )
    return per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                           category: DataFrame, category_name: str = "Children",
                           max_rank: int = 3) -> DataFrame:
    """Actors (by id) with most films in the category, every actor ranked <= ``max_rank`` kept."""
    counted = _actor_category_counts(actor, film_actor, film_category, category, category_name)
    ranked = rank_at_most(counted, [F.desc("count_frequency")], max_rank)
    return ranked.select("actor_id", last_first().alias("actor_name"), "count_frequency")


def top_actors_in_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor", "film_category", "category")
    return top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])


def top_actor_names_in_category(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                                category: DataFrame, category_name: str = "Children",
                                max_rank: int = 3) -> DataFrame:
    """"first last" names ranked by films in the category (namesakes merge), with the rank."""
    counted = (
        _actor_category_counts(actor, film_actor, film_category, category, category_name)
        .groupBy(first_last().alias("actor_name"))
        .agg(F.sum("count_frequency").alias("count_frequency"))
    )
    return rank_at_most(counted, [F.desc("count_frequency")], max_rank)


def top_actor_names_in_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor", "film_category", "category")
    return top_actor_names_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])


# --------------------------------------------------------------------------
# renter activity per city

def customer_activity_by_city(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Per city name: renters flagged 1, and renters flagged otherwise (NULL is in neither)."""
    return (
        renter_cities(renter, address, city)
        .groupBy("city")
        .agg(F.count_if(F.col("active") == 1).alias("active_clients"),
             F.count_if(F.col("active") != 1).alias("not_active"))
        .orderBy(F.desc("not_active"), F.asc("city"))
    )


def customer_activity_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "address", "city")
    return customer_activity_by_city(t["renter"], t["address"], t["city"])


def customer_flag_totals_by_city(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Per city name: the raw sum of flags, and renters not flagged exactly 1 (NULL included)."""
    return (
        renter_cities(renter, address, city)
        .groupBy("city")
        .agg(F.sum("active").cast("bigint").alias("sum_active"),
             F.count_if(~F.col("active").eqNullSafe(1)).alias("not_active"))
        .orderBy(F.desc("not_active"), F.asc("city"))
    )


def customer_flag_totals_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "address", "city")
    return customer_flag_totals_by_city(t["renter"], t["address"], t["city"])


# --------------------------------------------------------------------------
# summed rental duration per category, by city segment or city

def _rental_copies_by_customer_group(rental: DataFrame, customer_groups: DataFrame,
                                     group_col: str) -> DataFrame:
    """``(group_col, inventory_id, rentals)``: rentals counted per customer group and copy."""
    return (
        rental.select("customer_id", "inventory_id")
        .join(customer_groups, "customer_id")
        .groupBy(group_col, "inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def _duration_by_group_and_category(rental_counts: DataFrame, group_col: str,
                                    category: DataFrame, film_category: DataFrame,
                                    film: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(group_col, name, sum_rental_duration)`` from per-copy rental counts."""
    per_film = (
        rental_counts.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy(group_col, "film_id").agg(F.sum("rentals").alias("rentals"))
    )
    durations = film.select("film_id", "rental_duration")
    return (
        per_film.join(durations, "film_id")
        .join(film_category_names(film_category, category), "film_id")
        .groupBy(group_col, "name")
        .agg(F.sum(F.col("rental_duration") * F.col("rentals")).cast("bigint").alias("sum_rental_duration"))
    )


def city_segments(city_name) -> F.Column:
    """The segment labels of a city name: begins with 'a' (after lower-casing), contains '-'."""
    labels = F.array(
        F.when(F.lower(city_name).startswith("a"), F.lit(SEGMENT_BEGIN_A)),
        F.when(city_name.contains("-"), F.lit(SEGMENT_HYPHEN)),
    )
    return F.filter(labels, lambda x: x.isNotNull())


def category_duration_by_segment(category: DataFrame, film_category: DataFrame, film: DataFrame,
                                 inventory: DataFrame, rental: DataFrame, renter: DataFrame,
                                 address: DataFrame, city: DataFrame, pick: str = "min") -> DataFrame:
    """Per city segment, the category with the smallest (``pick="max"``: largest) summed duration.

    Each city is tagged with its segment labels once, so the eight-table join
    runs a single time for both segments; a city can be in both.
    """
    if pick not in ("min", "max"):
        raise ValueError("pick must be 'min' or 'max'")
    segments = (
        renter_cities(renter, address, city)
        .select("customer_id", F.explode(city_segments(F.col("city"))).alias("segment"))
    )
    counts = _rental_copies_by_customer_group(rental, segments, "segment")
    sums = _duration_by_group_and_category(counts, "segment", category, film_category, film, inventory)
    by_sum = F.asc_nulls_last("sum_rental_duration") if pick == "min" else F.desc_nulls_last("sum_rental_duration")
    best = first_per_group(sums, ["segment"], [by_sum, F.asc("name")])
    return best.select("name", "sum_rental_duration", "segment")


def category_duration_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "category", "film_category", "film", "inventory", "rental",
                    "renter", "address", "city")
    return category_duration_by_segment(t["category"], t["film_category"], t["film"], t["inventory"],
                                        t["rental"], t["renter"], t["address"], t["city"])


def top_category_by_city(category: DataFrame, film_category: DataFrame, film: DataFrame,
                         inventory: DataFrame, rental: DataFrame, renter: DataFrame,
                         address: DataFrame, city: DataFrame) -> DataFrame:
    """For each city name starting with 'a' or containing '-', the category with the largest sum."""
    qualifies = F.lower(F.col("city")).startswith("a") | F.col("city").contains("-")
    homes = renter_cities(renter, address, city.where(qualifies)).select("customer_id", "city")
    counts = _rental_copies_by_customer_group(rental, homes, "city")
    sums = _duration_by_group_and_category(counts, "city", category, film_category, film, inventory)
    best = first_per_group(sums, ["city"], [F.desc_nulls_last("sum_rental_duration"), F.asc("name")])
    return best.select("city", "name", "sum_rental_duration")


def top_category_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "category", "film_category", "film", "inventory", "rental",
                    "renter", "address", "city")
    return top_category_by_city(t["category"], t["film_category"], t["film"], t["inventory"],
                                t["rental"], t["renter"], t["address"], t["city"])


# --------------------------------------------------------------------------
# all eleven, with their default parameters

REPORTS = (
    "films_per_category",
    "top_actors_by_rentals",
    "top_actor_names_by_rentals",
    "top_category_by_revenue",
    "films_not_in_inventory",
    "top_actors_in_category",
    "top_actor_names_in_category",
    "customer_activity_by_city",
    "customer_flag_totals_by_city",
    "category_duration_by_segment",
    "top_category_by_city",
)


def all_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report over one set of input DataFrames, keyed by report name."""
    return {
        "films_per_category": films_per_category(t["film_category"], t["category"]),
        "top_actors_by_rentals": top_actors_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"]),
        "top_actor_names_by_rentals": top_actor_names_by_rentals(
            t["actor"], t["film_actor"], t["inventory"], t["rental"]),
        "top_category_by_revenue": top_category_by_revenue(
            t["category"], t["film_category"], t["inventory"], t["rental"], t["payment"]),
        "films_not_in_inventory": films_not_in_inventory(t["film"], t["inventory"]),
        "top_actors_in_category": top_actors_in_category(
            t["actor"], t["film_actor"], t["film_category"], t["category"]),
        "top_actor_names_in_category": top_actor_names_in_category(
            t["actor"], t["film_actor"], t["film_category"], t["category"]),
        "customer_activity_by_city": customer_activity_by_city(t["renter"], t["address"], t["city"]),
        "customer_flag_totals_by_city": customer_flag_totals_by_city(t["renter"], t["address"], t["city"]),
        "category_duration_by_segment": category_duration_by_segment(
            t["category"], t["film_category"], t["film"], t["inventory"], t["rental"],
            t["renter"], t["address"], t["city"]),
        "top_category_by_city": top_category_by_city(
            t["category"], t["film_category"], t["film"], t["inventory"], t["rental"],
            t["renter"], t["address"], t["city"]),
    }


REPORT_TABLES = ("category", "film_category", "film", "actor", "film_actor", "inventory",
                 "rental", "payment", "renter", "address", "city")

