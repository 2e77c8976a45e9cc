"""Times at which a store had no copy of a film left."""

from reelflow.plans.loans import store_film_shortages


def test_spells_without_a_copy(spark):
    # made-up loans: (copy, out, back), in January 2025
    loans = [(1, 1, 5), (1, 3, 8), (2, 4, 6), (2, 6, 7), (2, 10, 9), (1, 20, None), (2, 22, 24), (2, 24, 25), (3, 31, None), (9, 1, 2)]
    day = lambda d: None if d is None else f"2025-01-{d:02} 00:00:00"
    rental = spark.createDataFrame([(i, day(a), day(b)) for i, a, b in loans], "inventory_id long, a string, b string").selectExpr(
        "inventory_id", "cast(a as timestamp_ntz) rental_date", "cast(b as timestamp_ntz) return_date")
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, 8, 2)], "inventory_id long, film_id long, store_id long")
    rows = store_film_shortages(inventory, rental, "2025-02-01 12:00:00").collect()
    assert {(r.store_id, r.film_id): (r.copies, r.spells, r.days_out, r.longest_days) for r in rows} == {
        (1, 7): (2, 2, 6.0, 3.0), (1, 8): (1, 1, 1.5, 1.5), (2, 8): (1, 0, 0.0, 0.0)}
