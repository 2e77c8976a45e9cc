"""Plan properties the jobs rely on for scale, read from Spark's executed plans."""

from __future__ import annotations

import re

from reelflow.operators import links
from reelflow.plans import rental_reports as rr
from reelflow.plans import revenue, table_jobs
from reelflow.tables import read_tables, table_path
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_keeps_only_k_rows_per_partition(spark):
    t = read_tables(spark, data_dir("sf0.01"), "actor", "film_actor", "inventory", "rental")
    plan = executed_plan(rr.top_actors_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"]))
    assert "TakeOrderedAndProject" in plan


def test_rank_filter_is_cut_before_the_single_partition_shuffle(spark):
    t = read_tables(spark, data_dir("sf0.01"), "actor", "film_actor", "film_category", "category")
    plan = executed_plan(rr.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"]))
    assert plan.count("WindowGroupLimit") >= 2


def test_missing_films_use_an_anti_join(spark):
    t = read_tables(spark, data_dir("sf0.01"), "film", "inventory")
    plan = executed_plan(rr.films_not_in_inventory(t["film"], t["inventory"]))
    assert "LeftAnti" in plan and "LeftOuter" not in plan


def test_key_ranges_reach_the_scan(spark):
    df = table_jobs.rental_source_scan(spark, table_path(data_dir("sf0.01"), "rental"))
    plan = executed_plan(df)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert len(pushed) == 8 and all("rental_id" in p for p in pushed)


def test_projection_prunes_scanned_columns(spark):
    t = read_tables(spark, data_dir("sf0.01"), "film", "inventory")
    plan = executed_plan(rr.films_not_in_inventory(t["film"], t["inventory"]))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("description" not in s and "special_features" not in s for s in schemas)


def _ancestors(plan: str, needle: str) -> list[str]:
    """Operator names from the line containing ``needle`` up to the plan's root."""
    lines = plan.splitlines()
    idx = next(i for i, line in enumerate(lines) if needle in line)

    def depth(line: str) -> int:
        m = re.search(r"[+*]-|\w", line)
        return m.start() if m else 0

    chain, level = [], depth(lines[idx])
    for line in reversed(lines[:idx]):
        d = depth(line)
        if d < level:
            chain.append(line.strip(" :+-*"))
            level = d
    return chain


def test_payments_are_shuffled_once_for_copy_removal_and_sums(spark):
    t = read_tables(spark, data_dir("sf0.01"), "category", "film_category", "inventory", "rental", "payment")
    df = rr.category_revenue(t["category"], t["film_category"], t["inventory"], t["rental"], t["payment"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    chain = _ancestors(plan, "payment.parquet")
    below_join = chain[: next(i for i, op in enumerate(chain) if "Join" in op)]
    assert sum(op.startswith("Exchange") for op in below_join) == 1
    assert sum(op.startswith("HashAggregate") for op in below_join) == 4


def test_tasks_that_sum_payments_keep_their_size_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(links, "TASK_PAYMENTS", 50)
    payments = spark.range(2000).selectExpr("id as payment_id", "id div 2 as rental_id", "cast(1 as decimal(5,2)) as amount")
    sizes = links.payments_per_rental(payments).rdd.mapPartitions(lambda rows: [sum(r.payments for r in rows)]).collect()
    assert sum(sizes) == 2000 and len(sizes) == 40 and max(sizes) < 150


def test_daily_store_revenue_is_the_same_from_many_small_tasks(spark, sf001, monkeypatch):
    t = read_tables(spark, sf001, "payment", "rental", "inventory")
    whole = revenue.revenue_by_store_day(t["payment"], t["rental"], t["inventory"])
    monkeypatch.setattr(links, "TASK_PAYMENTS", 1000)
    parts = revenue.revenue_by_store_day(t["payment"], t["rental"], t["inventory"])
    assert "REPARTITION_BY_NUM" in executed_plan(parts)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_hot_key_counts_combine_before_the_shuffle(spark):
    from reelflow.plans.activity import customer_lifetime_value

    t = read_tables(spark, data_dir("sf0.01"), "renter", "rental", "payment")
    plan = executed_plan(customer_lifetime_value(t["renter"], t["rental"], t["payment"]))
    # every exchange on customer_id is fed by a partial aggregate, never by raw rows
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(customer_id" in line]
    assert exchanges
    for i in exchanges:
        child = next(x for x in lines[i + 1:] if x.strip(" :+-*"))
        assert "HashAggregate" in child and "partial_" in child, child
