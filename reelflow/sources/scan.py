"""Reading a source table in parallel key ranges.

The ranges always cover every key: the first range is open below (and also
takes NULL keys), the last is open above, so values outside the given bounds
are neither lost nor read twice. Bounds only balance the work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``num_ranges`` disjoint ranges that cover all rows."""
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    if num_ranges == 1 or upper <= lower:
        return ["1 = 1"]
    step = max((upper - lower) // num_ranges, 1)
    cuts = sorted({lower + i * step for i in range(1, num_ranges)})
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def scan_in_key_ranges(read_range: Callable[[str], DataFrame], predicates: list[str]) -> DataFrame:
    """Union of one read per predicate; each read pushes its range down to the source."""
    parts = [read_range(p) for p in predicates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_range_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    num_ranges: int, user_env: str, password_env: str, fetchsize: int = 10_000,
                    driver: str | None = None) -> DataFrame:
    """Read a database table over JDBC in ``num_ranges`` parallel key ranges.

    Credentials are taken from the environment variables named by
    ``user_env`` and ``password_env`` on the calling process, so they never
    appear in code, options text or query plans.
    """
    props = {"user": os.environ[user_env], "password": os.environ[password_env], "fetchsize": str(fetchsize)}
    if driver:
        props["driver"] = driver
    predicates = key_range_predicates(column, lower, upper, num_ranges)
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)
