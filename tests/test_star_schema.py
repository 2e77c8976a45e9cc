"""The reporting tables and loan lengths against plain SQL."""

from __future__ import annotations

import pytest

from reelflow.plans import loans, star_schema
from reelflow.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [(star_schema.rental_star_schema_job, star_schema.RENTAL_STAR_SCHEMA_SQL), (loans.loan_length_fit_job, loans.LOAN_LENGTH_FIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    assert_same(job(spark, data_dir(which)), duck(data_dir(which)), sql)


def test_descriptions_have_one_row_each(spark, sf0001, scratch):
    tables = read_tables(spark, sf0001, *star_schema.TABLES)
    facts = star_schema.rental_star_schema(tables, scratch)
    assert facts.count() == tables["rental"].count()
    for name, table, key in (("film_dim", "film", "film_id"), ("renter_dim", "renter", "customer_id"), ("city_dim", "city", "city_id")):
        rows = spark.read.parquet(f"{scratch}/{name}")
        assert rows.count() == rows.select(key).distinct().count() == tables[table].count()
