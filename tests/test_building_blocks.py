"""Each basic operation against plain SQL on DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from reelflow.plans.building_blocks import BLOCKS, ORDERED
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", list(BLOCKS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_block_matches_sql(spark, name, which):
    job, sql = BLOCKS[name]
    root = data_dir(which)
    assert_same(job(spark, root), duck(root), sql, ordered=name in ORDERED)
