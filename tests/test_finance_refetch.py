"""Added money checks and feed re-fetch changes against plain SQL on DuckDB."""

from __future__ import annotations

import pytest

from reelflow.plans import finance, stock
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (finance.expected_vs_paid_by_film_job, finance.EXPECTED_VS_PAID_BY_FILM_SQL),
    (finance.payment_lag_by_month_job, finance.PAYMENT_LAG_BY_MONTH_SQL),
    (stock.feed_refetch_changes_job, stock.FEED_REFETCH_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    root = data_dir(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trends_match_sql(spark, which):
    from reelflow.plans import trends

    root = data_dir(which)
    assert_same(trends.category_share_by_month_job(spark, root), duck(root), trends.CATEGORY_SHARE_BY_MONTH_SQL)
    assert_same(trends.store_copy_utilization_job(spark, root), duck(root), trends.STORE_COPY_UTILIZATION_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_staff_workload_matches_sql(spark, which):
    from reelflow.plans import trends

    root = data_dir(which)
    assert_same(trends.staff_weekly_workload_job(spark, root), duck(root), trends.STAFF_WEEKLY_WORKLOAD_SQL)
