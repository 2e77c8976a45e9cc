"""The rental reports on a tiny hand-built data set whose answers are worked out by hand.

The rows are made up to exercise ties, NULL names, namesakes, a film in two
categories, two payments for one rental, and a city in both segments.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from reelflow.plans import rental_reports as rr


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "category": df([(1, "Children"), (2, "Drama"), (3, "Empty")], "category_id long, name string"),
        "film": df([(1, "ALPHA", 3), (2, "BETA", 5), (3, "GAMMA", 7), (4, "GAMMA", 4), (5, "DELTA", 7)],
                   "film_id long, title string, rental_duration int"),
        "film_category": df([(1, 1), (1, 2), (2, 2), (3, 1), (4, 1), (5, 1), (5, 1)], "film_id long, category_id long"),
        "actor": df([(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", "KIM"), (4, "CY", None), (5, "DI", "ROY")],
                    "actor_id long, first_name string, last_name string"),
        "film_actor": df([(1, 1), (1, 3), (1, 4), (2, 1), (2, 5), (3, 2), (3, 3), (3, 4), (4, 3), (4, 5), (5, 4), (5, 4)],
                         "actor_id long, film_id long"),
        "inventory": df([(10, 1), (20, 2), (50, 5)], "inventory_id long, film_id long"),
        "rental": df([(1, 10, 1), (2, 20, 2), (3, 50, 3), (4, 20, 4)], "rental_id long, inventory_id long, customer_id long"),
        "payment": df([(1, 1, Decimal("2.99")), (2, 1, Decimal("1.00")), (3, 2, Decimal("4.99")), (4, 3, Decimal("0.99")),
                       (4, 3, Decimal("0.99"))], "payment_id long, rental_id long, amount decimal(5,2)"),
        "renter": df([(1, 1, 1), (2, 2, 0), (3, 3, None), (4, 4, 2), (5, 4, 1)], "customer_id long, address_id long, active int"),
        "address": df([(1, 1), (2, 2), (3, 3), (4, 4)], "address_id long, city_id long"),
        "city": df([(1, "Aden"), (2, "al-Ain"), (3, "Saint-Denis"), (4, "Oslo")], "city_id long, city string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category(t):
    assert rows(rr.films_per_category(t["film_category"], t["category"])) == [("Children", 4), ("Drama", 2)]


def test_top_actors_by_rentals(t):
    got = rows(rr.top_actors_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"]))
    assert got == [(2, "LEE ANN", 2), (3, "KIM BO", 2), (1, "LEE ANN", 1), (4, None, 1)]


def test_top_actor_names_by_rentals(t):
    got = rows(rr.top_actor_names_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"]))
    assert got == [("ANN LEE", 3), ("BO KIM", 2), (None, 1)]


def test_top_category_by_revenue(t):
    got = rows(rr.top_category_by_revenue(t["category"], t["film_category"], t["inventory"], t["rental"], t["payment"]))
    assert got == [("Drama", Decimal("8.98"))]


def test_films_not_in_inventory(t):
    assert sorted(rows(rr.films_not_in_inventory(t["film"], t["inventory"]))) == [("GAMMA",), ("GAMMA",)]
    assert rows(rr.films_not_in_inventory_count(t["film"], t["inventory"])) == [(2,)]


def test_top_actors_in_category_keeps_ties(t):
    got = sorted(rows(rr.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])))
    assert got == [(1, "LEE ANN", 3), (2, "LEE ANN", 2), (3, "KIM BO", 2), (4, None, 2)]


def test_top_actor_names_in_category_rank_gaps(t):
    got = sorted(rows(rr.top_actor_names_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])),
                 key=repr)
    assert got == sorted([("ANN LEE", 5, 1), ("BO KIM", 2, 2), (None, 2, 2)], key=repr)


def test_customer_activity_by_city(t):
    got = rows(rr.customer_activity_by_city(t["renter"], t["address"], t["city"]))
    assert got == [("Oslo", 1, 1), ("al-Ain", 0, 1), ("Aden", 1, 0), ("Saint-Denis", 0, 0)]


def test_customer_flag_totals_by_city(t):
    got = rows(rr.customer_flag_totals_by_city(t["renter"], t["address"], t["city"]))
    assert got == [("Oslo", 3, 1), ("Saint-Denis", None, 1), ("al-Ain", 0, 1), ("Aden", 1, 0)]


def test_category_duration_by_segment(t):
    args = [t[n] for n in ("category", "film_category", "film", "inventory", "rental", "renter", "address", "city")]
    got = sorted(rows(rr.category_duration_by_segment(*args)), key=lambda r: r[2])
    assert got == [("Children", 3, "City begin A"), ("Drama", 5, 'City has symbol "-" ')]


def test_top_category_by_city(t):
    args = [t[n] for n in ("category", "film_category", "film", "inventory", "rental", "renter", "address", "city")]
    got = sorted(rows(rr.top_category_by_city(*args)))
    assert got == [("Aden", "Children", 3), ("Saint-Denis", "Children", 7), ("al-Ain", "Drama", 5)]
