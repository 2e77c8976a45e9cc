"""Catalog documents, per-category cast ranks and the co-star network against DuckDB."""

from __future__ import annotations

import json

import pytest

from reelflow.operators.graph import connected_components, hop_distances
from reelflow.plans import catalog, costar
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (catalog.top_actors_per_category_job, catalog.TOP_ACTORS_PER_CATEGORY_SQL, False),
    (costar.actor_costar_pairs_job, costar.ACTOR_COSTAR_PAIRS_SQL, True),
    (costar.actor_costar_components_job, costar.ACTOR_COSTAR_COMPONENTS_SQL, False),
    (costar.actor_costar_distance_job, costar.ACTOR_COSTAR_DISTANCE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, ordered, which):
    root = data_dir(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_catalog_documents_equal_as_json(spark, which):
    root = data_dir(which)
    got = {r.film_id: json.loads(r.doc) for r in catalog.film_catalog_documents_job(spark, root).collect()}
    want = {f: json.loads(d) for f, d in duck(root).execute(catalog.FILM_CATALOG_DOCUMENTS_SQL).fetchall()}
    assert got == want
    assert all(list(d) == ["title", "rental_duration", "categories", "actors"] for d in got.values())


def test_components_and_distances_on_a_small_graph(spark):
    # actors 1-2 share film 10, 2-3 share film 11, 4-5 share film 12, 6 is alone
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 12)], "actor_id long, film_id long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "actor_id long")
    comp = dict(connected_components(nodes, edges, "actor_id", "film_id").collect())
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    hops = dict(hop_distances(edges, "actor_id", "film_id", 3).collect())
    assert hops == {3: 0, 2: 1, 1: 2}
    assert dict(hop_distances(edges, "actor_id", "film_id", 6).collect()) == {6: 0}


def test_pairs_pruning_matches_brute_force(spark):
    # one busy pair (1, 2) in every film, many others in one film each
    rows = [(a, f) for f in range(30) for a in (1, 2)] + [(100 + f, f) for f in range(30)] + [(7, 3), (8, 3), (7, 4), (8, 4)]
    fa = spark.createDataFrame(rows + rows[:5], "actor_id long, film_id long")
    got = [tuple(r) for r in costar.actor_costar_pairs(fa, k=3, probe_actors=2).collect()]
    assert got == [(1, 2, 30), (1, 7, 2), (1, 8, 2)]


def test_a_long_chain_is_one_component_and_has_all_distances(spark):
    n = 1100  # each film links an actor to the next one
    chain = spark.createDataFrame([(i + k, i) for i in range(n) for k in (0, 1)], "actor long, film long")
    found = connected_components(chain.select("actor"), chain, "actor", "film").collect()
    assert len(found) == n + 1 and {r.component_id for r in found} == {0}
    hops = {r.actor: r.hops for r in hop_distances(chain.where("film < 60"), "actor", "film", 20).collect()}
    assert hops == {i: abs(i - 20) for i in range(61)}
