"""Analytics jobs against plain SQL on DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from reelflow.plans import activity, integrity, loans, revenue
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (integrity.orphan_payments_job, integrity.ORPHAN_PAYMENTS_SQL, False),
    (integrity.unpaid_rentals_job, integrity.UNPAID_RENTALS_SQL, False),
    (integrity.renters_without_rentals_job, integrity.RENTERS_WITHOUT_RENTALS_SQL, False),
    (integrity.referential_integrity_report_job, integrity.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
    (integrity.table_quality_report_job, integrity.TABLE_QUALITY_REPORT_SQL, False),
    (integrity.payment_dedup_job, integrity.PAYMENT_DEDUP_SQL, False),
    (activity.top_films_by_rentals_job, activity.TOP_FILMS_BY_RENTALS_SQL, True),
    (activity.inventory_rental_counts_job, activity.INVENTORY_RENTAL_COUNTS_SQL, False),
    (activity.store_daily_rentals_job, activity.STORE_DAILY_RENTALS_SQL, False),
    (activity.monthly_active_renters_job, activity.MONTHLY_ACTIVE_RENTERS_SQL, False),
    (activity.renter_cohort_retention_job, activity.RENTER_COHORT_RETENTION_SQL, False),
    (activity.customer_lifetime_value_job, activity.CUSTOMER_LIFETIME_VALUE_SQL, False),
    (activity.renter_visit_sessions_job, activity.RENTER_VISIT_SESSIONS_SQL, False),
    (loans.rental_days_on_loan_job, loans.RENTAL_DAYS_ON_LOAN_SQL, False),
    (loans.daily_copies_out_job, loans.DAILY_COPIES_OUT_SQL, False),
    (loans.rental_due_status_job, loans.RENTAL_DUE_STATUS_SQL, False),
    (loans.overdue_unreturned_job, loans.OVERDUE_UNRETURNED_SQL, False),
    (loans.late_returns_by_category_job, loans.LATE_RETURNS_BY_CATEGORY_SQL, False),
    (loans.film_availability_asof_job, loans.FILM_AVAILABILITY_ASOF_SQL, False),
    (revenue.revenue_by_category_month_job, revenue.REVENUE_BY_CATEGORY_MONTH_SQL, False),
    (revenue.revenue_by_store_day_job, revenue.REVENUE_BY_STORE_DAY_SQL, False),
    (revenue.city_revenue_rank_job, revenue.CITY_REVENUE_RANK_SQL, False),
    (revenue.category_rentals_by_city_job, revenue.CATEGORY_RENTALS_BY_CITY_SQL, False),
    (revenue.top_category_every_city_job, revenue.TOP_CATEGORY_EVERY_CITY_SQL, False),
    (revenue.approx_payment_quantiles_job, revenue.APPROX_PAYMENT_QUANTILES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, ordered, which):
    root = data_dir(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_renter_estimates_within_tolerance(spark, which):
    root = data_dir(which)
    got = {r.film_id: r.renters_estimate for r in activity.approx_distinct_renters_per_film_job(spark, root).collect()}
    exact = dict(duck(root).execute(activity.DISTINCT_RENTERS_PER_FILM_SQL).fetchall())
    assert set(got) == set(exact)
    close = sum(1 for f, n in exact.items() if abs(got[f] - n) <= 0.1 * n)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_approximate_profile_is_close(spark):
    from reelflow.plans.integrity import table_quality_report
    from reelflow.tables import read_tables

    t = read_tables(spark, data_dir("sf0.01"), "rental", "payment")
    exact = {(r.table_name, r.column_name): r for r in table_quality_report(t).collect()}
    approx = {(r.table_name, r.column_name): r for r in table_quality_report(t, approx_rsd=0.01).collect()}
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.nulls) == (e.row_count, e.nulls)
        assert abs(a.distinct_values - e.distinct_values) <= max(2, 0.05 * e.distinct_values)


def test_rfm_scores_follow_quintiles(spark):
    from reelflow.plans.activity import renter_rfm_segments
    from reelflow.tables import read_tables

    t = read_tables(spark, data_dir("sf0.1"), "rental", "payment")
    rows = renter_rfm_segments(t["rental"], t["payment"]).collect()
    assert len(rows) == t["rental"].select("customer_id").distinct().count()
    # brute force: a renter's frequency score is 1 + the number of exact quintile edges its count exceeds,
    # within the sketch's rank error, so scores are monotone in the measure and roughly balanced
    by_f = sorted(rows, key=lambda r: r.rentals)
    assert all(a.f_score <= b.f_score for a, b in zip(by_f, by_f[1:]))
    by_r = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_r, by_r[1:]))
    by_m = sorted(rows, key=lambda r: r.paid)
    assert all(a.m_score <= b.m_score for a, b in zip(by_m, by_m[1:]))
    share_top_spend = sum(r.m_score == 5 for r in rows) / len(rows)
    assert 0.15 <= share_top_spend <= 0.25
    assert all(r.segment == f"{r.r_score}{r.f_score}{r.m_score}" for r in rows)


def test_rfm_on_odd_rows_scores_every_renter(spark):
    from reelflow.plans.activity import renter_rfm_segments
    from reelflow.tables import read_tables

    t = read_tables(spark, data_dir("odd"), "rental", "payment")
    rows = renter_rfm_segments(t["rental"], t["payment"]).collect()
    assert len(rows) == t["rental"].select("customer_id").distinct().count()
    assert all(1 <= s <= 5 for r in rows for s in (r.r_score, r.f_score, r.m_score))
