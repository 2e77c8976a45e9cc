"""Small everyday questions, one per basic operation the reports are made of.

Each shows one operation on the real tables (projection, a filter, a join
type, an aggregate, a window, a sort, a set operation or a scalar function)
with its semantics spelled out, and each has plain SQL stating the same
result. They double as living documentation of how NULLs, ties and text are
treated across the package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.feed import body_message
from reelflow.functions.dates import date_range_days, iso_date
from reelflow.functions.names import first_last
from reelflow.operators.links import film_category_names, unique_payments
from reelflow.operators.topk import first_per_group, rank_at_most, top_k
from reelflow.plans.rental_reports import SEGMENT_BEGIN_A
from reelflow.tables import read_table, read_tables

DEFAULT_AS_OF_DAY = "2026-01-01"


# --------------------------------------------------------------------------
# projections, filters and predicates

def project_alias(renter: DataFrame) -> DataFrame:
    """Renter contact list with renamed columns."""
    return renter.select(F.col("customer_id").alias("renter_id"), F.col("first_name").alias("given_name"),
                         F.col("last_name").alias("family_name"), "email")


PROJECT_ALIAS_SQL = ("SELECT customer_id AS renter_id, first_name AS given_name, last_name AS family_name, email "
                     "FROM renter")


def project_alias_job(spark: SparkSession, root: str) -> DataFrame:
    return project_alias(read_table(spark, root, "renter"))


def derived_column(rental: DataFrame) -> DataFrame:
    """Each rental with an appended ``days_out`` (return day minus rental day; NULL if not back)."""
    return rental.withColumn(
        "days_out", F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    ).select("rental_id", "customer_id", "days_out")


DERIVED_COLUMN_SQL = """
SELECT rental_id, customer_id,
       CAST(datediff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) AS INTEGER) AS days_out
FROM rental
"""


def derived_column_job(spark: SparkSession, root: str) -> DataFrame:
    return derived_column(read_table(spark, root, "rental"))


def filter_compare(renter: DataFrame) -> DataFrame:
    """Renters whose flag is set and is not 1 (a NULL flag satisfies no comparison)."""
    return renter.where(F.col("active") != 1).select("customer_id", "active")


FILTER_COMPARE_SQL = "SELECT customer_id, active FROM renter WHERE active <> 1"


def filter_compare_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_compare(read_table(spark, root, "renter"))


def filter_is_null(rental: DataFrame) -> DataFrame:
    """Rentals with no return recorded."""
    return rental.where(F.col("return_date").isNull()).select("rental_id", "customer_id", "rental_date")


FILTER_IS_NULL_SQL = "SELECT rental_id, customer_id, rental_date FROM rental WHERE return_date IS NULL"


def filter_is_null_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_is_null(read_table(spark, root, "rental"))


def filter_like(city: DataFrame) -> DataFrame:
    """Cities whose lower-cased name begins with 'a' (a prefix match)."""
    return city.where(F.lower("city").like("a%")).select("city_id", "city")


FILTER_LIKE_SQL = "SELECT city_id, city FROM city WHERE lower(city) LIKE 'a%'"


def filter_like_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_like(read_table(spark, root, "city"))


def filter_and_or(city: DataFrame) -> DataFrame:
    """Cities in exactly one of the two segments: begins with 'a' or contains '-', not both."""
    a = F.lower("city").like("a%")
    dash = F.col("city").like("%-%")
    return city.where((a | dash) & ~(a & dash)).select("city_id", "city")


FILTER_AND_OR_SQL = """
SELECT city_id, city FROM city
WHERE (lower(city) LIKE 'a%' OR city LIKE '%-%') AND NOT (lower(city) LIKE 'a%' AND city LIKE '%-%')
"""


def filter_and_or_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_and_or(read_table(spark, root, "city"))


def derived_table(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Cities where renters not flagged 1 outnumber flagged ones (filtering an aggregated subquery)."""
    per_city = (
        renter.join(address.select("address_id", "city_id"), "address_id")
        .join(F.broadcast(city.select("city_id", "city")), "city_id")
        .groupBy("city")
        .agg(F.count_if(F.col("active") == 1).alias("active_clients"),
             F.count_if(F.col("active") != 1).alias("not_active"))
    )
    return per_city.where(F.col("not_active") > F.col("active_clients"))


DERIVED_TABLE_SQL = """
SELECT * FROM (
  SELECT ci.city, count(*) FILTER (WHERE r.active = 1) AS active_clients,
         count(*) FILTER (WHERE r.active <> 1) AS not_active
  FROM renter r JOIN address a ON a.address_id = r.address_id JOIN city ci ON ci.city_id = a.city_id
  GROUP BY ci.city) d
WHERE not_active > active_clients
"""


def derived_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "address", "city")
    return derived_table(t["renter"], t["address"], t["city"])


def validate_iso_date(stock_feed: DataFrame) -> DataFrame:
    """Every feed response flagged by whether its request date is a strict ISO day in 2000-2099."""
    return stock_feed.dropDuplicates(["response_id"]).select(
        "response_id", "request_date", iso_date("request_date").isNotNull().alias("is_valid"))


VALIDATE_ISO_DATE_SQL = """
SELECT DISTINCT response_id, request_date,
       coalesce(regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL, false) AS is_valid
FROM stock_feed
"""


def validate_iso_date_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_iso_date(read_table(spark, root, "stock_feed"))


def date_range_source(stock_feed: DataFrame) -> DataFrame:
    """Every day of each (feed, store)'s half-open span ``[first, last + 1)`` of well-formed request days.

    A table of ranges expanded into days with a guarded ``sequence``: a range
    whose end is not after its start gives no days.
    """
    days = iso_date("request_date")
    spans = (
        stock_feed.where(days.isNotNull())
        .groupBy("feed", "store_id")
        .agg(F.min(days).alias("start"), F.date_add(F.max(days), 1).alias("end"))
    )
    return spans.select("feed", "store_id", F.explode(date_range_days("start", "end")).alias("day"))


DATE_RANGE_SOURCE_SQL = """
WITH spans AS (
  SELECT feed, store_id, min(CAST(strptime(request_date, '%Y-%m-%d') AS DATE)) AS start,
         max(CAST(strptime(request_date, '%Y-%m-%d') AS DATE)) + 1 AS "end"
  FROM stock_feed
  WHERE regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY feed, store_id)
SELECT feed, store_id, CAST(d AS DATE) AS day
FROM spans, generate_series(start, "end" - 1, INTERVAL 1 DAY) t(d)
"""


def date_range_source_job(spark: SparkSession, root: str) -> DataFrame:
    return date_range_source(read_table(spark, root, "stock_feed"))


# --------------------------------------------------------------------------
# joins

def join_inner(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Each distinct film/category link with the category's name."""
    return film_category_names(film_category, category).select("film_id", "category_id", "name")


JOIN_INNER_SQL = """
SELECT fc.film_id, fc.category_id, c.name
FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc JOIN category c ON c.category_id = fc.category_id
"""


def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film_category", "category")
    return join_inner(t["film_category"], t["category"])


def join_multiway(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                  category: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Every rental with its film title, each of the film's category names and the renter's city."""
    homes = (
        renter.select("customer_id", "address_id")
        .join(address.select("address_id", "city_id"), "address_id")
        .join(F.broadcast(city.select("city_id", "city")), "city_id")
    )
    return (
        rental.select("rental_id", "inventory_id", "customer_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "title"), "film_id")
        .join(film_category_names(film_category, category), "film_id")
        .join(homes, "customer_id")
        .select("rental_id", "title", "name", "city")
    )


JOIN_MULTIWAY_SQL = """
SELECT r.rental_id, f.title, c.name, ci.city
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
JOIN renter cu ON cu.customer_id = r.customer_id
JOIN address a ON a.address_id = cu.address_id
JOIN city ci ON ci.city_id = a.city_id
"""


def join_multiway_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film", "film_category", "category", "renter",
                    "address", "city")
    return join_multiway(t["rental"], t["inventory"], t["film"], t["film_category"], t["category"],
                         t["renter"], t["address"], t["city"])


def join_with_predicate(film_category: DataFrame, category: DataFrame, name: str = "Children") -> DataFrame:
    """Films linked to a category of the given exact name (the name test sits in the join)."""
    wanted = F.broadcast(category.where(F.col("name") == name).select("category_id"))
    return film_category.select("film_id", "category_id").distinct().join(wanted, "category_id").select("film_id")


JOIN_WITH_PREDICATE_SQL = """
SELECT fc.film_id FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
JOIN category c ON c.category_id = fc.category_id AND c.name = 'Children'
"""


def join_with_predicate_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film_category", "category")
    return join_with_predicate(t["film_category"], t["category"])


def join_left_outer(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every film with each of its copies; films without copies appear once with NULLs."""
    return (
        film.select("film_id", "title")
        .join(inventory.select("film_id", "inventory_id", "store_id"), "film_id", "left")
    )


JOIN_LEFT_OUTER_SQL = """
SELECT f.film_id, f.title, i.inventory_id, i.store_id FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id
"""


def join_left_outer_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film", "inventory")
    return join_left_outer(t["film"], t["inventory"])


def join_left_anti(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies that were never rented."""
    rented = rental.select("inventory_id").distinct()
    return inventory.join(rented, "inventory_id", "left_anti").select("inventory_id", "film_id", "store_id")


JOIN_LEFT_ANTI_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
"""


def join_left_anti_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "inventory", "rental")
    return join_left_anti(t["inventory"], t["rental"])


# --------------------------------------------------------------------------
# aggregations

def group_count_rows(rental: DataFrame) -> DataFrame:
    """Rentals handled per staff member."""
    return rental.groupBy("staff_id").agg(F.count(F.lit(1)).alias("rentals"))


GROUP_COUNT_ROWS_SQL = "SELECT staff_id, count(*) AS rentals FROM rental GROUP BY staff_id"


def group_count_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return group_count_rows(read_table(spark, root, "rental"))


def group_count_column(rental: DataFrame) -> DataFrame:
    """Returned rentals per staff member: ``count(return_date)`` skips NULLs."""
    return rental.groupBy("staff_id").agg(F.count("return_date").alias("returned"))


GROUP_COUNT_COLUMN_SQL = "SELECT staff_id, count(return_date) AS returned FROM rental GROUP BY staff_id"


def group_count_column_job(spark: SparkSession, root: str) -> DataFrame:
    return group_count_column(read_table(spark, root, "rental"))


def group_sum(payment: DataFrame) -> DataFrame:
    """Distinct payments summed per staff member (exact decimals), with the count of payments."""
    return (
        unique_payments(payment).groupBy("staff_id")
        .agg(F.sum("amount").cast("decimal(15,2)").alias("amount"), F.count(F.lit(1)).alias("payments"))
    )


GROUP_SUM_SQL = """
SELECT staff_id, CAST(sum(amount) AS DECIMAL(15,2)) AS amount, count(*) AS payments
FROM (SELECT DISTINCT * FROM payment) GROUP BY staff_id
"""


def group_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return group_sum(read_table(spark, root, "payment"))


def group_conditional_sum(renter: DataFrame) -> DataFrame:
    """Per home store: renters flagged 1, flagged 0, flagged otherwise and unflagged, in one pass."""
    a = F.col("active")
    return renter.groupBy("store_id").agg(
        F.count_if(a == 1).alias("flag_1"), F.count_if(a == 0).alias("flag_0"),
        F.count_if(~a.isin(0, 1)).alias("flag_other"), F.count_if(a.isNull()).alias("flag_null"))


GROUP_CONDITIONAL_SUM_SQL = """
SELECT store_id, count(*) FILTER (WHERE active = 1) AS flag_1, count(*) FILTER (WHERE active = 0) AS flag_0,
       count(*) FILTER (WHERE active NOT IN (0, 1)) AS flag_other, count(*) FILTER (WHERE active IS NULL) AS flag_null
FROM renter GROUP BY store_id
"""


def group_conditional_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return group_conditional_sum(read_table(spark, root, "renter"))


def group_composite_key(rental: DataFrame) -> DataFrame:
    """Rentals per staff member and calendar year of the rental (a column and an expression)."""
    return rental.groupBy("staff_id", F.year("rental_date").alias("year")).agg(F.count(F.lit(1)).alias("rentals"))


GROUP_COMPOSITE_KEY_SQL = """
SELECT staff_id, CAST(year(rental_date) AS INTEGER) AS year, count(*) AS rentals FROM rental GROUP BY 1, 2
"""


def group_composite_key_job(spark: SparkSession, root: str) -> DataFrame:
    return group_composite_key(read_table(spark, root, "rental"))


def count_all(rental: DataFrame) -> DataFrame:
    """One row: the number of rentals never returned."""
    return rental.where(F.col("return_date").isNull()).agg(F.count(F.lit(1)).alias("rows"))


COUNT_ALL_SQL = "SELECT count(*) AS rows FROM rental WHERE return_date IS NULL"


def count_all_job(spark: SparkSession, root: str) -> DataFrame:
    return count_all(read_table(spark, root, "rental"))


# --------------------------------------------------------------------------
# windows

def window_rank(rental: DataFrame, max_rank: int = 10) -> DataFrame:
    """Renters ranked by number of rentals (competition rank, ties kept) up to ``max_rank``."""
    per = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    return rank_at_most(per, [F.desc("rentals")], max_rank)


WINDOW_RANK_SQL = """
SELECT * FROM (SELECT customer_id, count(*) AS rentals,
                      CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rank
               FROM rental GROUP BY customer_id) WHERE rank <= 10
"""


def window_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return window_rank(read_table(spark, root, "rental"))


def window_row_number(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """The category name with the fewest films (ties to the smaller name): row number 1 ascending."""
    per = film_category_names(film_category, category).groupBy("name").agg(F.count(F.lit(1)).alias("films"))
    w = Window.orderBy(F.asc("films"), F.asc("name"))
    return per.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn")


WINDOW_ROW_NUMBER_SQL = """
SELECT name, films FROM (
  SELECT c.name, count(*) AS films, row_number() OVER (ORDER BY count(*), c.name) AS rn
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc JOIN category c USING (category_id)
  GROUP BY c.name) WHERE rn = 1
"""


def window_row_number_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film_category", "category")
    return window_row_number(t["film_category"], t["category"])


def window_top_per_group(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each store's most rented film (ties to the smaller film id)."""
    per = (
        rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .groupBy("store_id", "film_id").agg(F.sum("n").alias("rentals"))
    )
    return first_per_group(per, ["store_id"], [F.desc("rentals"), F.asc("film_id")])


WINDOW_TOP_PER_GROUP_SQL = """
SELECT store_id, film_id, rentals FROM (
  SELECT i.store_id, i.film_id, count(*) AS rentals,
         row_number() OVER (PARTITION BY i.store_id ORDER BY count(*) DESC, i.film_id) AS rn
  FROM rental r JOIN inventory i USING (inventory_id) GROUP BY 1, 2) WHERE rn = 1
"""


def window_top_per_group_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory")
    return window_top_per_group(t["rental"], t["inventory"])


# --------------------------------------------------------------------------
# sorts and top-k

def sort_desc(payment: DataFrame) -> DataFrame:
    """Every paying renter, largest total paid first (ties by id)."""
    per = unique_payments(payment).groupBy("customer_id").agg(F.sum("amount").cast("decimal(15,2)").alias("paid"))
    return per.orderBy(F.desc("paid"), F.asc("customer_id"))


SORT_DESC_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(15,2)) AS paid FROM (SELECT DISTINCT * FROM payment)
GROUP BY customer_id ORDER BY paid DESC, customer_id
"""


def sort_desc_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_desc(read_table(spark, root, "payment"))


def top_k_renters(rental: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` renters with most rentals, ties cut by the smaller id."""
    per = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    return top_k(per, [F.desc("rentals"), F.asc("customer_id")], k)


TOP_K_SQL = """
SELECT customer_id, count(*) AS rentals FROM rental GROUP BY customer_id
ORDER BY rentals DESC, customer_id LIMIT 10
"""


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_renters(read_table(spark, root, "rental"))


# --------------------------------------------------------------------------
# set operations

def union_distinct(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Every customer id that rented or paid, once."""
    return rental.select("customer_id").union(payment.select("customer_id")).distinct()


UNION_DISTINCT_SQL = "SELECT customer_id FROM rental UNION SELECT customer_id FROM payment"


def union_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "payment")
    return union_distinct(t["rental"], t["payment"])


# --------------------------------------------------------------------------
# scalar functions

def string_concat(renter: DataFrame) -> DataFrame:
    """Renter full names, first then last, exactly as stored; NULL when a part is NULL."""
    return renter.select("customer_id", first_last().alias("full_name"))


STRING_CONCAT_SQL = "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM renter"


def string_concat_job(spark: SparkSession, root: str) -> DataFrame:
    return string_concat(read_table(spark, root, "renter"))


def string_lower(renter: DataFrame) -> DataFrame:
    """Renter e-mail addresses lower-cased."""
    return renter.select("customer_id", F.lower("email").alias("email"))


STRING_LOWER_SQL = "SELECT customer_id, lower(email) AS email FROM renter"


def string_lower_job(spark: SparkSession, root: str) -> DataFrame:
    return string_lower(read_table(spark, root, "renter"))


def case_when(rental: DataFrame) -> DataFrame:
    """A label per rental: 'out' (no return), 'inconsistent' (returned before rented), else 'returned'."""
    label = (
        F.when(F.col("return_date").isNull(), "out")
        .when(F.col("return_date") < F.col("rental_date"), "inconsistent")
        .otherwise("returned")
    )
    return rental.select("rental_id", label.alias("status"))


CASE_WHEN_SQL = """
SELECT rental_id, CASE WHEN return_date IS NULL THEN 'out' WHEN return_date < rental_date THEN 'inconsistent'
                       ELSE 'returned' END AS status FROM rental
"""


def case_when_job(spark: SparkSession, root: str) -> DataFrame:
    return case_when(read_table(spark, root, "rental"))


def literal_column(city: DataFrame) -> DataFrame:
    """Cities of the 'begins with a' segment, tagged with the segment's label."""
    return filter_like(city).withColumn("segment", F.lit(SEGMENT_BEGIN_A))


LITERAL_COLUMN_SQL = "SELECT city_id, city, 'City begin A' AS segment FROM city WHERE lower(city) LIKE 'a%'"


def literal_column_job(spark: SparkSession, root: str) -> DataFrame:
    return literal_column(read_table(spark, root, "city"))


def date_arithmetic(rental: DataFrame) -> DataFrame:
    """Per rental: whole days between rental and return day, and the rental day plus three days."""
    return rental.select(
        "rental_id",
        F.datediff(F.to_date("return_date"), F.to_date("rental_date")).alias("days_between"),
        F.date_add(F.to_date("rental_date"), 3).alias("plus_three"),
    )


DATE_ARITHMETIC_SQL = """
SELECT rental_id, CAST(datediff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) AS INTEGER) AS days_between,
       CAST(CAST(rental_date AS DATE) + INTERVAL 3 DAY AS DATE) AS plus_three
FROM rental
"""


def date_arithmetic_job(spark: SparkSession, root: str) -> DataFrame:
    return date_arithmetic(read_table(spark, root, "rental"))


def date_parse_format(stock_feed: DataFrame) -> DataFrame:
    """Distinct valid request dates parsed to dates and written back as ``yyyy-MM-dd`` text."""
    parsed = stock_feed.select(iso_date("request_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    return parsed.select("day", F.date_format("day", "yyyy-MM-dd").alias("day_text"))


DATE_PARSE_FORMAT_SQL = """
SELECT DISTINCT CAST(strptime(request_date, '%Y-%m-%d') AS DATE) AS day,
       strftime(CAST(strptime(request_date, '%Y-%m-%d') AS DATE), '%Y-%m-%d') AS day_text
FROM stock_feed
WHERE regexp_full_match(request_date, '20[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL
"""


def date_parse_format_job(spark: SparkSession, root: str) -> DataFrame:
    return date_parse_format(read_table(spark, root, "stock_feed"))


def date_default_today(stock_feed: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each response's requested day, or ``as_of`` (default: today) when the request date is unusable."""
    fallback = F.lit(as_of).cast("date") if as_of else F.current_date()
    return stock_feed.dropDuplicates(["response_id"]).select(
        "response_id", F.coalesce(iso_date("request_date"), fallback).alias("day"))


DATE_DEFAULT_TODAY_SQL = f"""
SELECT DISTINCT response_id,
       CASE WHEN regexp_full_match(request_date, '20[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL
            THEN CAST(strptime(request_date, '%Y-%m-%d') AS DATE) ELSE DATE '{DEFAULT_AS_OF_DAY}' END AS day
FROM stock_feed
"""


def date_default_today_job(spark: SparkSession, root: str) -> DataFrame:
    return date_default_today(read_table(spark, root, "stock_feed"), DEFAULT_AS_OF_DAY)


def json_encode(renter: DataFrame) -> DataFrame:
    """Each renter's contact record serialised as a JSON object (NULL fields written as null)."""
    record = F.struct("customer_id", "first_name", "last_name", "email")
    return renter.select("customer_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))


JSON_ENCODE_SQL = """
SELECT customer_id, CAST(json_object('customer_id', customer_id, 'first_name', first_name,
                                     'last_name', last_name, 'email', email) AS VARCHAR) AS record
FROM renter
"""


def json_encode_job(spark: SparkSession, root: str) -> DataFrame:
    return json_encode(read_table(spark, root, "renter"))


def json_decode(stock_feed: DataFrame) -> DataFrame:
    """The ``message`` text of every distinct response whose body is a JSON object carrying one."""
    return (
        stock_feed.dropDuplicates(["response_id"])
        .select("response_id", body_message("body").alias("message"))
        .where(F.col("message").isNotNull())
    )


JSON_DECODE_SQL = """
SELECT DISTINCT response_id, json_extract_string(body, '$.message') AS message
FROM stock_feed
WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.message') IS NOT NULL
"""


def json_decode_job(spark: SparkSession, root: str) -> DataFrame:
    return json_decode(read_table(spark, root, "stock_feed"))


# name -> (job, sql), in the order of the operations above
BLOCKS = {
    "project_alias": (project_alias_job, PROJECT_ALIAS_SQL),
    "derived_column": (derived_column_job, DERIVED_COLUMN_SQL),
    "filter_compare": (filter_compare_job, FILTER_COMPARE_SQL),
    "filter_is_null": (filter_is_null_job, FILTER_IS_NULL_SQL),
    "filter_like": (filter_like_job, FILTER_LIKE_SQL),
    "filter_and_or": (filter_and_or_job, FILTER_AND_OR_SQL),
    "derived_table": (derived_table_job, DERIVED_TABLE_SQL),
    "validate_iso_date": (validate_iso_date_job, VALIDATE_ISO_DATE_SQL),
    "date_range_source": (date_range_source_job, DATE_RANGE_SOURCE_SQL),
    "join_inner": (join_inner_job, JOIN_INNER_SQL),
    "join_multiway": (join_multiway_job, JOIN_MULTIWAY_SQL),
    "join_with_predicate": (join_with_predicate_job, JOIN_WITH_PREDICATE_SQL),
    "join_left_outer": (join_left_outer_job, JOIN_LEFT_OUTER_SQL),
    "join_left_anti": (join_left_anti_job, JOIN_LEFT_ANTI_SQL),
    "group_count_rows": (group_count_rows_job, GROUP_COUNT_ROWS_SQL),
    "group_count_column": (group_count_column_job, GROUP_COUNT_COLUMN_SQL),
    "group_sum": (group_sum_job, GROUP_SUM_SQL),
    "group_conditional_sum": (group_conditional_sum_job, GROUP_CONDITIONAL_SUM_SQL),
    "group_composite_key": (group_composite_key_job, GROUP_COMPOSITE_KEY_SQL),
    "count_all": (count_all_job, COUNT_ALL_SQL),
    "window_rank": (window_rank_job, WINDOW_RANK_SQL),
    "window_row_number": (window_row_number_job, WINDOW_ROW_NUMBER_SQL),
    "window_top_per_group": (window_top_per_group_job, WINDOW_TOP_PER_GROUP_SQL),
    "sort_desc": (sort_desc_job, SORT_DESC_SQL),
    "top_k": (top_k_job, TOP_K_SQL),
    "union_distinct": (union_distinct_job, UNION_DISTINCT_SQL),
    "string_concat": (string_concat_job, STRING_CONCAT_SQL),
    "string_lower": (string_lower_job, STRING_LOWER_SQL),
    "case_when": (case_when_job, CASE_WHEN_SQL),
    "literal_column": (literal_column_job, LITERAL_COLUMN_SQL),
    "date_arithmetic": (date_arithmetic_job, DATE_ARITHMETIC_SQL),
    "date_parse_format": (date_parse_format_job, DATE_PARSE_FORMAT_SQL),
    "date_default_today": (date_default_today_job, DATE_DEFAULT_TODAY_SQL),
    "json_encode": (json_encode_job, JSON_ENCODE_SQL),
    "json_decode": (json_decode_job, JSON_DECODE_SQL),
}

ORDERED = {"sort_desc", "top_k"}
