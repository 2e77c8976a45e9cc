"""The co-star network: actors linked when some film lists both.

Components and distances run on the actor -> film membership list, never on
actor pairs. The most frequent pairs are found exactly while enumerating only
pairs that can still reach the top list (see :func:`actor_costar_pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.graph import connected_components, hop_distances
from reelflow.operators.links import film_actor_pairs
from reelflow.operators.topk import top_k
from reelflow.tables import read_tables

PAIR_PROBE_ACTORS = 200


def _pair_counts(memberships: DataFrame) -> DataFrame:
    a = memberships.select(F.col("actor_id").alias("actor_a"), "film_id")
    b = memberships.select(F.col("actor_id").alias("actor_b"), "film_id")
    return (
        a.join(b, "film_id").where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared_films"))
    )


def actor_costar_pairs(film_actor: DataFrame, k: int = 100,
                       probe_actors: int = PAIR_PROBE_ACTORS) -> DataFrame:
    """The ``k`` actor pairs sharing the most films (ties by actor_a, then actor_b).

    Exact with pruning. Two actors share at most min(their film counts) films.
    A probe over the ``probe_actors`` busiest actors yields real pair counts; the
    ``k``-th largest of them, ``t``, is a lower bound for the ``k``-th largest
    over all pairs. Only actors in at least ``t`` films can then be in the
    answer, so pairs are enumerated among those alone.
    """
    members = film_actor_pairs(film_actor).checkpoint(eager=True)
    degree = members.groupBy("actor_id").agg(F.count(F.lit(1)).alias("deg"))
    busiest = top_k(degree, [F.desc("deg"), F.asc("actor_id")], probe_actors).select("actor_id")
    probe = _pair_counts(members.join(F.broadcast(busiest), "actor_id"))
    kth = (
        top_k(probe, [F.desc("shared_films")], k)
        .agg(F.count(F.lit(1)).alias("n"), F.min("shared_films").alias("t"))
        .collect()[0]
    )
    threshold = kth["t"] if kth["n"] == k else 1
    eligible = degree.where(F.col("deg") >= threshold).select("actor_id")
    counts = _pair_counts(members.join(eligible, "actor_id")).where(F.col("shared_films") >= threshold)
    return top_k(counts, [F.desc("shared_films"), F.asc("actor_a"), F.asc("actor_b")], k)


ACTOR_COSTAR_PAIRS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2
ORDER BY shared_films DESC, actor_a, actor_b
LIMIT 100
"""


def actor_costar_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_pairs(read_tables(spark, root, "film_actor")["film_actor"])


# --------------------------------------------------------------------------

def actor_costar_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Every actor's co-star component (smallest reachable actor id) and the component's size."""
    nodes = actor.select("actor_id").unionByName(film_actor.select("actor_id")).distinct()
    comp = connected_components(nodes, film_actor_pairs(film_actor), "actor_id", "film_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("actor_id", "component_id", "component_size")


ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
nodes AS (SELECT actor_id FROM actor UNION SELECT actor_id FROM fa),
edges AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
reach(node, other) AS (
  SELECT actor_id, actor_id FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
comp AS (SELECT node AS actor_id, min(other) AS component_id FROM reach GROUP BY node)
SELECT actor_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""


def actor_costar_components_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "actor", "film_actor")
    return actor_costar_components(t["actor"], t["film_actor"])


# --------------------------------------------------------------------------

def actor_costar_distance(film_actor: DataFrame, source_actor: int = 1) -> DataFrame:
    """Co-star hops from ``source_actor`` to every actor reachable through shared films."""
    return hop_distances(film_actor_pairs(film_actor), "actor_id", "film_id", source_actor)


ACTOR_COSTAR_DISTANCE_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
edges AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
bfs(actor_id, hops) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.actor_id
  WHERE b.hops < (SELECT count(DISTINCT actor_id) FROM fa))
SELECT actor_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY actor_id
"""


def actor_costar_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_distance(read_tables(spark, root, "film_actor")["film_actor"])
