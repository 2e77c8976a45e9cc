"""Removing repeated rows and picking the winning row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_on(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``, keeping ``columns`` (default: ``keys``).

    Use only where rows equal in ``keys`` are exact copies, so which copy is
    kept does not matter. Runs as a hash aggregate with a map-side pre-merge,
    so a key repeated many times never lands in one task as raw rows.
    """
    cols = list(columns) if columns is not None else list(keys)
    return df.select(*cols).dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """For each ``keys`` group keep the ``values`` of the row with the largest ``order`` tuple.

    ``order`` compares as a struct, left to right (so ``["received_at",
    "response_id"]`` means latest time, ties to the larger id). Implemented as
    ``max_by`` aggregation: partial per partition, so hot keys stay cheap and no
    sort of whole groups is needed.
    """
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_pick")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])
