"""Whole-table jobs: CSV backups and restores, dated snapshots, key-range scans, upserts, publishing."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.dedup import latest_per_key
from reelflow.plans.rental_reports import REPORT_TABLES, REPORTS, all_reports
from reelflow.session import job_dir
from reelflow.sources.csv_backup import read_csv_table, write_csv_table
from reelflow.sources.scan import key_range_predicates, scan_in_key_ranges
from reelflow.sources.snapshot import read_snapshot, write_snapshot
from reelflow.tables import SCHEMAS, TABLE_NAMES, read_table, read_tables, table_path, validate_table_names

DEFAULT_SNAPSHOT_DATE = "2026-01-01"
DEFAULT_MERGE_CUTOFF = "2025-07-01 00:00:00"


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _each_table(names: list[str], work: Callable[[str], int], concurrency: int) -> list[tuple[str, int]]:
    """Run ``work`` for every table as independent Spark jobs, ``concurrency`` at a time.

    Jobs submitted from several driver threads share the cluster, so many
    small tables do not wait for each other; the first failure is raised once
    the running jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(names)))) as pool:
        counts = list(pool.map(work, names))
    return list(zip(names, counts))


# --------------------------------------------------------------------------
# CSV backups

def backup_tables(tables: dict[str, DataFrame], backup_root: str, names=None, concurrency: int = 4) -> DataFrame:
    """Export each named table to ``<backup_root>/<name>`` as CSV; ``(table_name, row_count)``.

    Any table can be exported under any name that is safe as a folder's; names
    are checked before anything is written. Each table is exported as its own
    job, whole (every row and column), replacing its previous export.
    """
    names = list(names if names is not None else tables)
    unsafe = [n for n in names if n not in tables or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", n)]
    if unsafe:
        raise ValueError(f"unknown table or unsafe export name: {unsafe}")
    spark = next(iter(tables.values())).sparkSession
    rows = _each_table(names, lambda n: write_csv_table(tables[n], f"{backup_root.rstrip('/')}/{n}"), concurrency)
    return _counts_frame(spark, rows, "table_name string, row_count bigint")


def restore_table(spark: SparkSession, backup_root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a table's CSV export back with its column types, by default those declared for the name."""
    return read_csv_table(spark, f"{backup_root.rstrip('/')}/{name}", schema or SCHEMAS[name])


def rental_tables_backup_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "csv_backup", root)
    return backup_tables(read_tables(spark, root, *TABLE_NAMES), target, TABLE_NAMES)


#: The shop database's tables by export name, and the tables that hold them.
SHOP_TABLES = {"aisles": "nation", "clients": "customer", "departments": "region", "orders": "orders", "products": "part"}


def shop_tables_backup_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, table) for name, table in SHOP_TABLES.items()}
    return backup_tables(tables, job_dir(spark, "shop_backup", root))


RENTAL_TABLES_BACKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES)


def csv_backup_restore_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "csv_restore", root)
    backup_tables({"film": read_table(spark, root, "film")}, target, ["film"])
    return restore_table(spark, target, "film")


CSV_BACKUP_RESTORE_SQL = "SELECT * FROM film"


# --------------------------------------------------------------------------
# dated snapshots

def snapshot_tables(tables: dict[str, DataFrame], snapshot_root: str, snapshot_date: str,
                    names=None, concurrency: int = 4) -> DataFrame:
    """Write each named table's snapshot for ``snapshot_date``; ``(table_name, snapshot_date, row_count)``."""
    names = validate_table_names(names if names is not None else list(tables))
    spark = next(iter(tables.values())).sparkSession
    counts = _each_table(names, lambda n: write_snapshot(tables[n], snapshot_root, n, snapshot_date), concurrency)
    rows = [(n, snapshot_date, c) for n, c in counts]
    return (
        _counts_frame(spark, rows, "table_name string, snapshot_date string, row_count bigint")
        .withColumn("snapshot_date", F.to_date("snapshot_date"))
    )


def read_table_snapshot(spark: SparkSession, snapshot_root: str, name: str, snapshot_date: str) -> DataFrame:
    return read_snapshot(spark, snapshot_root, name, snapshot_date, SCHEMAS[name])


def rental_table_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "snapshots", root)
    return snapshot_tables(read_tables(spark, root, *TABLE_NAMES), target, DEFAULT_SNAPSHOT_DATE, TABLE_NAMES)


RENTAL_TABLE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, DATE '{DEFAULT_SNAPSHOT_DATE}' AS snapshot_date, count(*) AS row_count FROM {n}"
    for n in TABLE_NAMES)


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, shown: str) -> DataFrame:
    """Rows of two snapshots that differ: ``(<key>, change, old_<shown>, new_<shown>)``.

    ``change`` is 'added', 'removed' or 'changed'; null equals null.
    """
    columns = [c for c in old.columns if c != key]
    side = lambda df, name: df.select(key, F.struct(*columns).alias(name))
    both = side(old, "o").join(side(new, "n"), key, "full").where(~F.col("o").eqNullSafe(F.col("n")))
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    return both.select(key, change.alias("change"), F.col(f"o.{shown}").alias(f"old_{shown}"), F.col(f"n.{shown}").alias(f"new_{shown}"))


def snapshot_changes_job(spark: SparkSession, root: str, day: str = "2025-12-01") -> DataFrame:
    """What happened to rentals since ``day``: the table as it stood then against the table without impossible returns."""
    rental, folder = read_table(spark, root, "rental").drop("last_update"), job_dir(spark, "rental_snapshots", root)
    moment = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    then = rental.where(F.col("rental_date") < moment).withColumn(
        "return_date", F.when(F.col("return_date") < moment, F.col("return_date")))
    now = rental.where("return_date is null or return_date >= rental_date")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rental.schema)
    for date, rows in ((day, then), (DEFAULT_SNAPSHOT_DATE, now)):
        write_snapshot(rows, folder, "rental", date)
    old, new = (read_snapshot(spark, folder, "rental", date, schema).select(*rental.columns) for date in (day, DEFAULT_SNAPSHOT_DATE))
    return snapshot_changes(old, new, "rental_id", "return_date")


SNAPSHOT_CHANGES_SQL = """
WITH o AS (SELECT * REPLACE (CASE WHEN return_date < TIMESTAMP '2025-12-01' THEN return_date END AS return_date) FROM rental
           WHERE rental_date < TIMESTAMP '2025-12-01'),
     n AS (SELECT * FROM rental WHERE return_date IS NULL OR return_date >= rental_date)
SELECT coalesce(o.rental_id, n.rental_id) AS rental_id,
       CASE WHEN o.rental_id IS NULL THEN 'added' WHEN n.rental_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.return_date AS old_return_date, n.return_date AS new_return_date
FROM o FULL JOIN n ON o.rental_id = n.rental_id
WHERE o.rental_id IS NULL OR n.rental_id IS NULL OR o.return_date IS DISTINCT FROM n.return_date
"""


# --------------------------------------------------------------------------
# parallel key-range scan

def rental_source_scan(spark: SparkSession, path: str, lower: int | None = None, upper: int | None = None,
                       num_ranges: int = 8) -> DataFrame:
    """Read the rental table at ``path`` in ``num_ranges`` parallel ranges of ``rental_id``.

    The same predicates drive :func:`reelflow.sources.scan.jdbc_range_scan`
    against a database; here each range is a filtered Parquet read whose range
    is pushed down to the scan. Tables written in key order (ids grow with
    time) let row-group and page statistics confine each range to its own
    part of the files; for a Parquet table in no key order a plain read is
    already split in parallel and is the cheaper choice.
    """
    if lower is None or upper is None:  # from the files' statistics
        ids = spark.read.schema(SCHEMAS["rental"]).parquet(path).agg(F.min("rental_id"), F.max("rental_id")).first()
        lower, upper = (bound if given is None else given for bound, given in zip((ids[0] or 0, ids[1] or 0), (lower, upper)))
    preds = key_range_predicates("rental_id", lower, upper, num_ranges)
    return scan_in_key_ranges(lambda p: spark.read.schema(SCHEMAS["rental"]).parquet(path).where(p), preds)


def rental_source_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_source_scan(spark, table_path(root, "rental"))


RENTAL_SOURCE_SCAN_SQL = "SELECT * FROM rental"


# --------------------------------------------------------------------------
# upsert into a stored copy

def _range_start(key: str, width: int):
    return (F.floor(F.col(key) / width) * width).cast("long")


def write_ranged_table(df: DataFrame, path: str, key: str, width: int) -> None:
    """(Re)create a stored table in parts of ``width`` neighbouring values of ``key``."""
    (
        df.withColumn("_from", _range_start(key, width))
        .repartition("_from")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("_from").parquet(path)
    )


def read_ranged_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_from")


def upsert_by_key(changes: DataFrame, path: str, key: str, version: str, width: int) -> None:
    """Upsert ``changes`` into the stored table at ``path``: per ``key`` the latest ``version`` wins.

    Only the key ranges that changes touch are read, merged and rewritten
    (dynamic partition overwrite). Keys that grow with time keep recent changes
    together, so a small sync rewrites few parts. The merged rows are
    checkpointed first so the rewrite never reads the files it replaces. On equal
    versions the change wins, so rerunning the same changes leaves the table
    unchanged.
    """
    spark = changes.sparkSession
    tagged = changes.withColumn("_from", _range_start(key, width))
    touched = [r[0] for r in tagged.select("_from").distinct().collect()]
    if not touched:
        return
    current = spark.read.parquet(path)
    current = current.where(F.col("_from").isin([x for x in touched if x is not None]) | (F.col("_from").isNull() & F.lit(None in touched)))
    columns = [c for c in changes.columns]
    both = (
        current.select(*columns, "_from", F.lit(0).alias("_prio"))
        .unionByName(tagged.select(*columns, "_from", F.lit(1).alias("_prio")))
    )
    merged = latest_per_key(both, [key], [version, "_prio"], [c for c in columns if c != key] + ["_from"])
    merged = merged.checkpoint(eager=True)
    (
        merged.select(*columns, "_from")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_from").parquet(path)
    )


def rental_incremental_merge(rental: DataFrame, target_path: str, cutoff: str = DEFAULT_MERGE_CUTOFF,
                             parts: int = 64) -> DataFrame:
    """Build the target from rows up to ``cutoff``, upsert the later rows, return the target."""
    moment = F.lit(cutoff).cast("timestamp_ntz")
    first, last = rental.agg(F.min("rental_id"), F.max("rental_id")).first()
    width = ((last or 0) - (first or 0)) // parts + 1
    write_ranged_table(rental.where(F.col("last_update") <= moment), target_path, "rental_id", width)
    upsert_by_key(rental.where(F.col("last_update") > moment), target_path, "rental_id", "last_update", width)
    return read_ranged_table(rental.sparkSession, target_path).select(*rental.columns)


def rental_incremental_merge_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "rental_merge", root) + "/rental"
    return rental_incremental_merge(read_table(spark, root, "rental"), target)


RENTAL_INCREMENTAL_MERGE_SQL = "SELECT * FROM rental"


# --------------------------------------------------------------------------
# publish all reports

def publish_reports(tables: dict[str, DataFrame], out_root: str, concurrency: int = 4) -> DataFrame:
    """Compute all eleven reports from one set of inputs and publish them together.

    Every run writes to a folder of its own. Only when all reports are there is
    the run's name added to ``current``, which readers go by, so whatever
    fails or breaks off before leaves the earlier tables as they were. Reports are
    computed as concurrent jobs, ``concurrency`` at a time.
    """
    spark = next(iter(tables.values())).sparkSession
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    folder = f"{out_root.rstrip('/')}/runs/{run}"
    reports = all_reports(tables)
    try:
        counts = _each_table(list(REPORTS), lambda n: _write_counted(reports[n], f"{folder}/{n}"), concurrency)
        _make_current(spark, out_root, run)
    except BaseException:
        _remove_own_folder(spark, folder)
        raise
    return _counts_frame(spark, counts, "report string, row_count bigint")


def _make_current(spark: SparkSession, out_root: str, run: str) -> None:
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/current")


def read_published(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A report as the latest complete run published it."""
    out_root = out_root.rstrip("/")
    run = spark.read.schema("run string").parquet(f"{out_root}/current").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{out_root}/runs/{run}/{name}")


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` and count the written rows (from file footers)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (the staging area), through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def rental_reports_publish_job(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "published_reports", root)
    return publish_reports(read_tables(spark, root, *REPORT_TABLES), out)
