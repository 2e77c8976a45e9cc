"""Top-k, ranking and first-per-group building blocks.

Ties are always broken explicitly (never left to row order) except for
``rank``, where ties are the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows, sorted, when ``k`` is None).

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    partition keeps its own top k and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_at_most(df: DataFrame, order: Sequence[Column], max_rank: int,
                 partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Standard competition rank (ties share, next rank skips), keeping ``rank <= max_rank``.

    Filtering on a literal lets Spark insert a ``WindowGroupLimit`` before the
    window's exchange, so only each partition's leading rows are shuffled.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("bigint")).where(F.col(rank_col) <= max_rank)


def first_per_group(df: DataFrame, group_by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (a total order: add tie-breaks)."""
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
