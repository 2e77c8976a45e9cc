"""Loans over time: days on loan, copies out per day, due dates, lateness and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.dates import date_range_days
from reelflow.operators.links import film_category_names
from reelflow.tables import read_tables

DEFAULT_OVERDUE_AS_OF = "2026-01-01 00:00:00"
DEFAULT_AVAILABILITY_AS_OF = "2025-07-01 00:00:00"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


# --------------------------------------------------------------------------

def rental_days_on_loan(rental: DataFrame) -> DataFrame:
    """One row per rental and calendar day its copy was out: rental day <= day < return day."""
    days = date_range_days(F.to_date("rental_date"), F.to_date("return_date"))
    return rental.select("rental_id", "inventory_id", F.explode(days).alias("day"))


RENTAL_DAYS_ON_LOAN_SQL = """
SELECT rental_id, inventory_id, CAST(d AS DATE) AS day
FROM (SELECT rental_id, inventory_id,
             unnest(generate_series(CAST(rental_date AS DATE), CAST(return_date AS DATE) - 1,
                                    INTERVAL 1 DAY)) AS d
      FROM rental
      WHERE return_date IS NOT NULL AND CAST(return_date AS DATE) > CAST(rental_date AS DATE))
"""


def rental_days_on_loan_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_days_on_loan(read_tables(spark, root, "rental")["rental"])


# --------------------------------------------------------------------------

def daily_copies_out(rental: DataFrame) -> DataFrame:
    """Per calendar day: rentals out and distinct copies out.

    Counted with difference arrays rather than by expanding each loan into
    days: a loan adds +1 on its first day and -1 on its return day, and a
    running sum over the calendar gives the count. Copies are counted the same
    way after each copy's overlapping loans are folded together; that fold
    windows per copy over at most two rows per day, so a heavily rented copy
    costs no more than the length of the calendar.
    """
    loans = (
        rental.select("inventory_id", F.to_date("rental_date").alias("s"), F.to_date("return_date").alias("e"))
        .where(F.col("e") > F.col("s"))
    )
    edges = loans.select("inventory_id", F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        loans.select("inventory_id", F.col("e").alias("day"), F.lit(-1).alias("d")))
    rental_delta = edges.groupBy("day").agg(F.sum("d").alias("rd"))

    per_copy_day = edges.groupBy("inventory_id", "day").agg(F.sum("d").alias("d"))
    by_copy = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    covered = per_copy_day.withColumn("cov", F.sum("d").over(by_copy)).withColumn("prev", F.col("cov") - F.col("d"))
    copy_delta = (
        covered.select("day", (F.when((F.col("prev") == 0) & (F.col("cov") > 0), 1)
                               .when((F.col("prev") > 0) & (F.col("cov") == 0), -1)
                               .otherwise(0)).alias("cd"))
        .groupBy("day").agg(F.sum("cd").alias("cd"))
    )

    calendar = loans.agg(F.min("s").alias("lo"), F.max("e").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    over_time = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(rental_delta, "day", "left").join(copy_delta, "day", "left")
        .select("day",
                F.sum(F.coalesce("rd", F.lit(0))).over(over_time).cast("bigint").alias("rentals_out"),
                F.sum(F.coalesce("cd", F.lit(0))).over(over_time).cast("bigint").alias("copies_out"))
        .where(F.col("rentals_out") > 0)
    )


DAILY_COPIES_OUT_SQL = """
SELECT day, count(*) AS rentals_out, count(DISTINCT inventory_id) AS copies_out
FROM (""" + RENTAL_DAYS_ON_LOAN_SQL + """) GROUP BY day
"""


def daily_copies_out_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_copies_out(read_tables(spark, root, "rental")["rental"])


# --------------------------------------------------------------------------

def _rentals_with_duration(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                           how: str = "left") -> DataFrame:
    """Rentals with ``film_id`` and the film's ``rental_duration`` (via the inventory copy)."""
    return (
        rental.join(inventory.select("inventory_id", "film_id"), "inventory_id", how)
        .join(film.select("film_id", "rental_duration"), "film_id", how)
    )


def _due(rental_duration="rental_duration", rental_date="rental_date"):
    return F.timestamp_add("DAY", F.col(rental_duration), F.col(rental_date))


def rental_due_status(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Every rental's due time, days out and whether it came back after its due time."""
    r = _rentals_with_duration(rental, inventory, film).withColumn("due_date", _due())
    return r.select(
        "rental_id",
        "due_date",
        F.datediff(F.to_date("return_date"), F.to_date("rental_date")).alias("days_out"),
        (F.col("return_date") > F.col("due_date")).alias("is_late"),
    )


RENTAL_DUE_STATUS_SQL = """
SELECT r.rental_id, r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date,
       CAST(datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) AS INTEGER) AS days_out,
       r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY AS is_late
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
"""


def rental_due_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film")
    return rental_due_status(t["rental"], t["inventory"], t["film"])


def overdue_unreturned(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                       as_of: str = DEFAULT_OVERDUE_AS_OF) -> DataFrame:
    """Unreturned rentals whose due time is before ``as_of``, with whole days overdue."""
    open_loans = rental.where(F.col("return_date").isNull())
    r = (
        _rentals_with_duration(open_loans, inventory, film, "inner")
        .where(F.col("rental_duration").isNotNull())
        .withColumn("due_date", _due())
        .where(F.col("due_date") < _ts(as_of))
    )
    return r.select(
        "rental_id", "customer_id", "film_id", "due_date",
        F.datediff(F.to_date(_ts(as_of)), F.to_date("due_date")).alias("days_overdue"),
    )


OVERDUE_UNRETURNED_SQL = """
SELECT rental_id, customer_id, film_id, due_date,
       CAST(datediff('day', CAST(due_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_overdue
FROM (SELECT r.rental_id, r.customer_id, i.film_id,
             r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date
      FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
      JOIN film f ON f.film_id = i.film_id
      WHERE r.return_date IS NULL AND f.rental_duration IS NOT NULL)
WHERE due_date < TIMESTAMP '2026-01-01 00:00:00'
"""


def overdue_unreturned_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film")
    return overdue_unreturned(t["rental"], t["inventory"], t["film"])


# --------------------------------------------------------------------------

def late_returns_by_category(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                             film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per category name: judged returns, late returns and the late share.

    Judged and late counts are formed per film before the category fan-out.
    """
    judged = (
        _rentals_with_duration(rental.where(F.col("return_date").isNotNull()), inventory, film, "inner")
        .where(F.col("rental_duration").isNotNull())
    )
    per_film = judged.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if(F.col("return_date") > _due()).alias("late"),
    )
    per_name = (
        film_category_names(film_category, category).join(per_film, "film_id")
        .groupBy("name").agg(F.sum("returned").alias("returned"), F.sum("late").alias("late"))
    )
    return per_name.select("name", "returned", "late",
                           (F.col("late") / F.col("returned")).cast("double").alias("late_share"))


LATE_RETURNS_BY_CATEGORY_SQL = """
WITH j AS (
  SELECT i.film_id, r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY AS is_late
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL)
SELECT c.name, count(*) AS returned, count(*) FILTER (WHERE is_late) AS late,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_share
FROM j JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = j.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
"""


def late_returns_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film", "film_category", "category")
    return late_returns_by_category(t["rental"], t["inventory"], t["film"], t["film_category"], t["category"])


# --------------------------------------------------------------------------

def film_availability_asof(inventory: DataFrame, rental: DataFrame,
                           as_of: str = DEFAULT_AVAILABILITY_AS_OF) -> DataFrame:
    """Per stocked film at ``as_of``: copies owned, distinct copies out, copies available."""
    moment = _ts(as_of)
    out_copies = (
        rental.where((F.col("rental_date") <= moment)
                     & (F.col("return_date").isNull() | (F.col("return_date") > moment)))
        .select("inventory_id").distinct()
        .withColumn("is_out", F.lit(1))
    )
    return (
        inventory.select("inventory_id", "film_id")
        .join(out_copies, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("is_out").alias("copies_out"))
        .withColumn("available", F.col("copies") - F.col("copies_out"))
    )


FILM_AVAILABILITY_ASOF_SQL = """
WITH out_copies AS (
  SELECT DISTINCT inventory_id FROM rental
  WHERE rental_date <= TIMESTAMP '2025-07-01 00:00:00'
    AND (return_date IS NULL OR return_date > TIMESTAMP '2025-07-01 00:00:00'))
SELECT i.film_id, count(*) AS copies, count(o.inventory_id) AS copies_out,
       count(*) - count(o.inventory_id) AS available
FROM inventory i LEFT JOIN out_copies o ON o.inventory_id = i.inventory_id
GROUP BY i.film_id
"""


def film_availability_asof_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "inventory", "rental")
    return film_availability_asof(t["inventory"], t["rental"])


# --------------------------------------------------------------------------

def store_film_shortages(inventory: DataFrame, rental: DataFrame, until: str = "2026-01-01 00:00:00") -> DataFrame:
    """How often and how long each store had every copy of a film out: where more copies are needed.

    Overlapping rentals of a copy are merged into the times it was out. Copies that
    leave and return are then steps of a running count for each store and film,
    and the film is sold out while the count equals its number of copies.
    """
    end = F.lit(until).cast("timestamp_ntz")
    copies = inventory.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    loans = rental.select("inventory_id", F.col("rental_date").alias("start"), F.least(F.coalesce("return_date", end), end).alias("stop"))
    before = Window.partitionBy("inventory_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    loans = loans.where("stop > start").withColumn("covered", F.max("stop").over(before))
    # each loan adds the time that earlier loans of the copy don't cover
    loans = loans.select("inventory_id", F.greatest("start", "covered").alias("start"), "stop").where("stop > start")
    steps = loans.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id").select(
        "store_id", "film_id", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                                F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("store_id", "film_id", "at").agg(F.sum("step").alias("step"))
    film = Window.partitionBy("store_id", "film_id").orderBy("at")
    counted = steps.join(copies, ["store_id", "film_id"]).withColumns({
        "full": F.sum("step").over(film) == F.col("copies"), "next": F.lead("at").over(film)})
    spans = counted.withColumn("begins", (F.col("full") & ~F.coalesce(F.lag("full").over(film), F.lit(False))).cast("int"))
    spans = spans.withColumn("spell", F.sum("begins").over(film)).where("full")
    days = F.expr("cast(cast(next - at as interval second) as decimal(18, 6))") / 86400
    spells = spans.groupBy("store_id", "film_id", "spell").agg(F.sum(days).cast("double").alias("days"))
    found = spells.groupBy("store_id", "film_id").agg(
        F.count("*").alias("spells"), F.sum("days").alias("days_out"), F.max("days").alias("longest_days"))
    return copies.join(found, ["store_id", "film_id"], "left").fillna({"spells": 0, "days_out": 0.0, "longest_days": 0.0})


def store_film_shortages_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "inventory", "rental")
    return store_film_shortages(t["inventory"], t["rental"])


# --------------------------------------------------------------------------

def loan_length_fit(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per film, returned rentals kept shorter than, as long as and longer than its ``rental_duration``, and the mean days.

    Rentals are counted per copy and number of days first, so a popular film is a
    few rows when it meets its duration. Rentals not returned, returned before they
    began, or of films without a duration are not judged.
    """
    days = F.date_diff(F.to_date("return_date"), F.to_date("rental_date"))
    kept = (
        rental.where("return_date >= rental_date")
        .groupBy("inventory_id", days.alias("days")).agg(F.count(F.lit(1)).alias("n"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", "days").agg(F.sum("n").alias("n"))
    )
    judged = film.select("film_id", "rental_duration").join(kept, "film_id", "left")
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("bigint")
    set_to = F.col("rental_duration")
    return judged.groupBy("film_id", "rental_duration").agg(
        count(F.col("days") < set_to).alias("shorter"), count(F.col("days") == set_to).alias("as_set"),
        count(F.col("days") > set_to).alias("longer"),
        F.when(set_to.isNotNull(), F.sum(F.col("days") * F.col("n")) / F.sum("n")).cast("double").alias("mean_days"))


LOAN_LENGTH_FIT_SQL = """
SELECT f.film_id, f.rental_duration,
       count(*) FILTER (WHERE j.days < f.rental_duration) AS shorter,
       count(*) FILTER (WHERE j.days = f.rental_duration) AS as_set,
       count(*) FILTER (WHERE j.days > f.rental_duration) AS longer,
       avg(j.days) FILTER (WHERE f.rental_duration IS NOT NULL) AS mean_days
FROM film f
LEFT JOIN (SELECT i.film_id, date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) AS days
           FROM rental r JOIN inventory i USING (inventory_id) WHERE r.return_date >= r.rental_date) j USING (film_id)
GROUP BY f.film_id, f.rental_duration
"""


def loan_length_fit_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film")
    return loan_length_fit(t["rental"], t["inventory"], t["film"])
