"""Dated table snapshots: ``<root>/<table>/snapshot_date=<yyyy-mm-dd>/``.

A snapshot of a date is written with dynamic partition overwrite, so
rerunning a date replaces that date alone and earlier dates stay readable.
Reading a date prunes to its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, root: str, table: str, snapshot_date: str) -> int:
    """Write ``df`` as the ``snapshot_date`` snapshot of ``table``; returns the rows written."""
    dated = df.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(f"{root.rstrip('/')}/{table}")
    )
    # Counted from the written snapshot; Parquet answers a count from file footers.
    return read_snapshot(df.sparkSession, root, table, snapshot_date).count()


def read_snapshot(spark: SparkSession, root: str, table: str, snapshot_date: str,
                  schema: str | None = None) -> DataFrame:
    """The rows of ``table`` as of ``snapshot_date`` (without the partition column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, snapshot_date DATE")
    df = reader.parquet(f"{root.rstrip('/')}/{table}")
    return df.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).drop("snapshot_date")
