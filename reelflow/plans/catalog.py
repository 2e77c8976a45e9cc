"""Film catalog documents and per-category cast rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.names import first_last
from reelflow.operators.links import film_actor_pairs, film_category_names
from reelflow.operators.topk import rank_at_most
from reelflow.plans.revenue import category_links
from reelflow.tables import read_tables


def film_catalog_documents(film: DataFrame, film_category: DataFrame, category: DataFrame,
                           film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """One JSON document per film: title, rental_duration, sorted categories and sorted cast.

    Lists are built per film (their size is the document's own content) and
    sorted by code point; a film with no categories or cast gets ``[]``, and a
    NULL duration is written as ``null`` rather than dropped.
    """
    cats = (
        film_category_names(film_category, category)
        .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))
    )
    cast = (
        film_actor_pairs(film_actor)
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy("film_id").agg(F.array_sort(F.collect_set(first_last())).alias("actors"))
    )
    empty = F.array().cast("array<string>")
    doc = F.struct(
        F.col("title"),
        F.col("rental_duration"),
        F.coalesce("categories", empty).alias("categories"),
        F.coalesce("actors", empty).alias("actors"),
    )
    return (
        film.select("film_id", "title", "rental_duration")
        .join(cats, "film_id", "left")
        .join(cast, "film_id", "left")
        .select("film_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))
    )


FILM_CATALOG_DOCUMENTS_SQL = """
WITH cats AS (
  SELECT fc.film_id, list_sort(list(DISTINCT c.name)) AS categories
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
  JOIN category c ON c.category_id = fc.category_id GROUP BY fc.film_id),
cast_ AS (
  SELECT fa.film_id, list_sort(list(DISTINCT a.first_name || ' ' || a.last_name)) AS actors
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
  JOIN actor a ON a.actor_id = fa.actor_id
  WHERE a.first_name IS NOT NULL AND a.last_name IS NOT NULL
  GROUP BY fa.film_id)
SELECT f.film_id,
       CAST(json_object('title', f.title, 'rental_duration', f.rental_duration,
                        'categories', coalesce(cats.categories, []::VARCHAR[]),
                        'actors', coalesce(cast_.actors, []::VARCHAR[])) AS VARCHAR) AS doc
FROM film f LEFT JOIN cats USING (film_id) LEFT JOIN cast_ USING (film_id)
"""


def film_catalog_documents_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "film", "film_category", "category", "film_actor", "actor")
    return film_catalog_documents(t["film"], t["film_category"], t["category"], t["film_actor"], t["actor"])


def top_actors_per_category(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                            category: DataFrame, max_rank: int = 3) -> DataFrame:
    """Within every category name, actors ranked by films in it (competition rank <= ``max_rank``).

    Film/category links are counted per film first; the rank filter on a
    literal lets Spark cut each category to its leading rows before the
    window's shuffle.
    """
    per_actor = (
        film_actor_pairs(film_actor).join(category_links(film_category, category), "film_id")
        .groupBy("name", "actor_id").agg(F.sum("links").alias("films"))
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    )
    ranked = rank_at_most(per_actor, [F.desc("films")], max_rank, partition_by=["name"])
    return ranked.select("name", "actor_id", first_last().alias("actor_name"), "films", "rank")


TOP_ACTORS_PER_CATEGORY_SQL = """
SELECT name, actor_id, actor_name, films, rank FROM (
  SELECT c.name, a.actor_id, a.first_name || ' ' || a.last_name AS actor_name, count(*) AS films,
         CAST(rank() OVER (PARTITION BY c.name ORDER BY count(*) DESC) AS BIGINT) AS rank
  FROM actor a
  JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.actor_id = a.actor_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = fa.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY c.name, a.actor_id, a.first_name, a.last_name) d
WHERE rank <= 3
"""


def top_actors_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor", "film_category", "category")
    return top_actors_per_category(t["actor"], t["film_actor"], t["film_category"], t["category"])
