"""Learned jobs: held-out accuracy against simple baselines and exact exclusion rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.plans import models
from reelflow.tables import read_tables
from tests.conftest import data_dir


def _auc(scores_labels):
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf0.1", "sf0.01"])
def test_activity_model_ranks_held_out_renters(spark, which):
    t = read_tables(spark, data_dir(which), "renter", "rental", "payment")
    scored = models.renter_activity_model(t["renter"], t["rental"], t["payment"])
    rows = scored.join(t["renter"].select("customer_id", "active"), "customer_id").collect()
    assert all(r.customer_id % 5 == 0 and r.active in (0, 1) and 0.0 <= r.p_active <= 1.0 for r in rows)
    labelled = t["renter"].where((F.col("customer_id") % 5 == 0) & F.col("active").isin(0, 1)).count()
    assert len(rows) == labelled
    pairs = [(r.p_active, r.active) for r in rows]
    if min(sum(y == 1 for _, y in pairs), sum(y == 0 for _, y in pairs)) >= 20:
        assert _auc(pairs) >= 0.75


def test_demand_forecast_beats_naive_on_held_out_month(spark):
    t = read_tables(spark, data_dir("sf0.1"), "rental", "inventory", "film")
    feats, last = models.monthly_film_series(t["rental"], t["inventory"], t["film"])
    held_out = last.isoformat()
    truth = {r.film_id: r.rentals for r in feats.where(F.col("month") == F.lit(held_out).cast("date")).collect()}
    fc = models.film_demand_forecast(t["rental"], t["inventory"], t["film"],
                                     until_month=(last.replace(day=1) - __import__("datetime").timedelta(days=1)).replace(day=1).isoformat())
    got = {r.film_id: (r.forecast_rentals, r.last_month_rentals) for r in fc.collect()}
    common = [f for f in got if f in truth]
    assert len(common) > 0.9 * len(got)
    model_err = sum(abs(got[f][0] - truth[f]) for f in common) / len(common)
    naive_err = sum(abs(got[f][1] - truth[f]) for f in common) / len(common)
    assert model_err < naive_err


def test_recommendations_exclude_rented_films(spark):
    # made-up histories: renter 1 rented films 1-4, renter 2 only film 1, renter 3 everything
    rental = spark.createDataFrame(
        [(i, c, f) for i, (c, f) in enumerate([(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 1)]
                                               + [(3, f) for f in range(1, 9)] + [(4, 5), (4, 6), (5, 7)])],
        "rental_id long, customer_id long, inventory_id long")
    inventory = spark.createDataFrame([(f, f) for f in range(1, 9)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(f,) for f in range(1, 9)], "film_id long")
    renter = spark.createDataFrame([(1,), (6,), (1 << 40,)], "customer_id long")
    recs = models.film_recommendations(rental, inventory, film, renter, k=5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.customer_id, []).append(r)
    rented = {1: {1, 2, 3, 4}, 2: {1}, 3: set(range(1, 9)), 4: {5, 6}, 5: {7}, 6: set(), 1 << 40: set()}
    for user, films in rented.items():
        got = by_user.get(user, [])
        assert len(got) == min(5, 8 - len(films))
        assert not {r.film_id for r in got} & films
        assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    # films by rentals: 1 (3 times), 5, 6 and 7 and 2 to 4 (twice), 8 (once)
    assert [r.film_id for r in sorted(by_user[2], key=lambda r: r.rank)] == [2, 3, 4, 5, 6]


def test_recommendations_hit_held_out_rentals(spark):
    """Hold out each renter's latest rental; the recommender must do at least about as well as
    recommending the most rented unseen films (computed here by brute force) and far better
    than chance."""
    from collections import Counter

    t = read_tables(spark, data_dir("sf0.01"), "rental", "inventory", "film", "renter")
    rental = t["rental"]
    last = rental.groupBy("customer_id").agg(F.max("rental_id").alias("rental_id"))
    held = rental.join(last, ["customer_id", "rental_id"])
    train = rental.join(held.select("rental_id"), "rental_id", "left_anti")
    recs = models.film_recommendations(train, t["inventory"], t["film"], t["renter"])
    held_film = dict(held.join(t["inventory"], "inventory_id").select("customer_id", "film_id").collect())

    films = {r.film_id for r in t["film"].collect()}
    copy_film = dict(t["inventory"].select("inventory_id", "film_id").collect())
    seen, pop = {}, Counter()
    for r in train.select("customer_id", "inventory_id").collect():
        f = copy_film.get(r.inventory_id)
        if f in films:
            seen.setdefault(r.customer_id, set()).add(f)
            pop[f] += 1
    ranked = sorted(pop, key=lambda f: (-pop[f], f))
    baseline_hits = sum(held_film.get(u) in [f for f in ranked if f not in s][:5] for u, s in seen.items())

    got = {}
    for r in recs.collect():
        got.setdefault(r.customer_id, set()).add(r.film_id)
    hits = sum(held_film.get(u) in fs for u, fs in got.items())
    assert set(got) >= set(seen) and set(got) == {r[0] for r in t["renter"].select("customer_id").union(train.select("customer_id")).distinct().collect()}
    assert hits >= 0.95 * baseline_hits
    assert hits / len(got) > 3 * 5 / len(films)


def test_every_film_has_a_forecast(spark):
    t = read_tables(spark, data_dir("sf0.01"), "rental", "inventory", "film")
    forecast = models.film_demand_forecast(t["rental"], t["inventory"], t["film"]).collect()
    assert sorted(r.film_id for r in forecast) == sorted(r[0] for r in t["film"].select("film_id").distinct().collect())
    assert all(r.forecast_rentals >= 0 for r in forecast)
