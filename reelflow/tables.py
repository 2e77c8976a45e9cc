"""Declared schemas of the rental and stock-feed tables, and their loaders.

Tables live as Parquet under one root folder, one ``<name>.parquet`` per table.
Reading with the declared schema (never inferred) keeps column types stable
across sources: Parquet, CSV backups and snapshots all come back identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types of the twelve business tables, in stored column order.
SCHEMAS: dict[str, str] = {
    "category": "category_id BIGINT, name STRING, last_update TIMESTAMP_NTZ",
    "city": "city_id BIGINT, city STRING, country_id BIGINT, last_update TIMESTAMP_NTZ",
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, "
        "language_id BIGINT, rental_duration INT, rental_rate DECIMAL(4,2), length INT, "
        "replacement_cost DECIMAL(5,2), rating STRING, special_features ARRAY<STRING>, "
        "last_update TIMESTAMP_NTZ"
    ),
    "film_category": "film_id BIGINT, category_id BIGINT, last_update TIMESTAMP_NTZ",
    "actor": "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP_NTZ",
    "film_actor": "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP_NTZ",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "address": (
        "address_id BIGINT, address STRING, address2 STRING, district STRING, city_id BIGINT, "
        "postal_code STRING, phone STRING, last_update TIMESTAMP_NTZ"
    ),
    "renter": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "address_id BIGINT, active INT, create_date DATE, last_update TIMESTAMP_NTZ"
    ),
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
    ),
    "payment": (
        "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, "
        "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"
    ),
    "stock_feed": (
        "response_id BIGINT, feed STRING, store_id BIGINT, request_date STRING, status INT, "
        "received_at TIMESTAMP_NTZ, body STRING"
    ),
}

# All business tables, in the order backups and snapshots process them.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The fixed-size lookup tables; only these are broadcast without a runtime check.
LOOKUP_TABLES = ("category", "city")


def schema_of(name: str) -> T.StructType:
    """The declared ``StructType`` of a business table (needs an active session)."""
    return T.DataType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Column names of a business table, in stored order."""
    return [field.split(" ", 1)[0] for field in SCHEMAS[name].split(", ")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema (if it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables from ``root``; returns ``{name: DataFrame}``."""
    return {name: read_table(spark, root, name) for name in names}


def validate_table_names(names) -> list[str]:
    """Return ``names`` as a list, rejecting any that is not a known table."""
    names = list(names)
    unknown = [n for n in names if n not in SCHEMAS]
    if unknown:
        raise ValueError(f"unknown table name(s): {unknown}; known: {list(TABLE_NAMES)}")
    return names
