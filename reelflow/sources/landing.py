"""The feed landing area: one folder per fetched day, holding one JSON envelope per feed and store.

Layout ``<root>/fetch_date=<yyyy-mm-dd>/part-*.json`` (or, keyed,
``<root>/feed=<name>/store_id=<id>/fetch_date=<day>/``). Envelopes keep the
response body byte for byte as a JSON string, with the response id, status
and arrival time (used to let a later re-fetch supersede an earlier one). Writes use dynamic partition
overwrite: only the folders of the days being written are replaced, and they
are swapped in when the job commits, so a failed run leaves the landed data
as it was. A day that is replaced but has no response any more gets a folder
with an empty object, which readers skip.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import any_path, mounted_path, path_exists

# Declared schema of a landed envelope; the partition column comes last.
LANDING_SCHEMA = (
    "feed STRING, store_id BIGINT, response_id BIGINT, status INT, body STRING, received_at TIMESTAMP_NTZ, "
    "fetch_date DATE"
)
KEYED_LANDING_SCHEMA = (
    "response_id BIGINT, status INT, body STRING, received_at TIMESTAMP_NTZ, feed STRING, store_id BIGINT, "
    "fetch_date DATE"
)
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ENVELOPE_COLUMNS = ["feed", "store_id", "fetch_date", "response_id", "status", "body", "received_at"]


#: Bodies that one file of a day may hold, in characters; a longer day is written as several files.
FILE_CHARS = 64_000_000
#: Folder of a keyed landing area with a digest of each folder's rows; Spark's readers skip it.
LEDGER = "_landed"
#: Characters that Spark writes as %XX in the folder name of a partition value, and the name it gives to no value.
ESCAPED = {c: f"%{c:02X}" for c in (*range(1, 32), *b"\"#%'*/:=?\\{[]^", 127)}
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def writer_tasks(spark: SparkSession) -> int:
    """Writer tasks for a landing write: the session's shuffle partition count.

    The count is explicit so adaptive execution does not merge a small landing
    with many folders into a single writer.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Writers hash on a computed key rather than on the folder columns themselves:
# an upstream aggregate on those columns already partitions by them, and Spark
# would then merge the two exchanges into one that adaptive execution may
# shrink to a single writer for a byte-light but folder-heavy landing.


def _folder_values(root: str, levels: int) -> list[tuple[str | None, ...]]:
    """The partition values of every folder that holds a file ``levels`` below ``root``, as text."""
    if not levels:
        return [()] if any(name[0] not in "._" for name in os.listdir(root)) else []
    found = []
    for name in os.listdir(root):
        if "=" in name and name[0] not in "._":
            value = name.split("=", 1)[1]
            value = None if value == NO_VALUE else unquote(value)
            found += [(value, *rest) for rest in _folder_values(f"{root}/{name}", levels - 1)]
    return found


def landed_folders(spark: SparkSession, root: str, keys: str) -> DataFrame:
    """The distinct partition values of a landing area, from its folders' names; no file is opened.

    ``keys`` declares the partition columns, as in ``"fetch_date DATE"``.
    """
    if not any_path(spark, f"{root}/*=*"):
        return spark.createDataFrame([], keys)
    if mounted := mounted_path(spark, root):  # Spark's listing would start a job for each folder of many folders
        kinds = spark.createDataFrame([], keys).schema
        names = _folder_values(mounted, len(kinds))
        table = pa.table([pa.array(column, pa.string()) for column in (zip(*names, strict=True) if names else [[]] * len(kinds))], kinds.names)
        return spark.createDataFrame(table).select(*(F.col(k.name).cast(k.dataType).alias(k.name) for k in kinds))
    files = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    listing = spark.read.format("binaryFile").schema(f"{files}, {keys}").load(root)
    return listing.select(*listing.columns[4:]).distinct()


def write_landing(landed: DataFrame, root: str, days: DataFrame | None = None) -> DataFrame:
    """Write envelopes under ``root/fetch_date=<day>``, replacing the days present and those in ``days``.

    A day is one file, or one for every ``FILE_CHARS`` of its bodies. The rows are
    fixed before anything is replaced, so they may come from the landing area
    itself; they are returned.
    """
    fixed = landed.select(*ENVELOPE_COLUMNS).checkpoint(eager=True)
    chars = F.sum(F.coalesce(F.length("body"), F.lit(0)))
    files = fixed.groupBy("fetch_date").agg(F.greatest(F.lit(1), F.ceil(chars / FILE_CHARS)).alias("files"))
    # one row for each day of the calendar
    rows = fixed.join(F.broadcast(files), "fetch_date").withColumn(
        "file", F.pmod(F.xxhash64("feed", "store_id", "response_id"), F.col("files"))).drop("files")
    if days is not None:
        gone = days.select("fetch_date").distinct().join(F.broadcast(files), "fetch_date", "left_anti")
        rows = rows.unionByName(gone, allowMissingColumns=True)
    (
        rows.repartition(writer_tasks(landed.sparkSession), F.xxhash64("fetch_date", "file"))
        .select(*ENVELOPE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date")
        .option("timestampNTZFormat", TS_FORMAT)
        .json(root)
    )
    return fixed


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing area with its declared schema (never inferred); one that doesn't exist yet is empty."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], LANDING_SCHEMA).select(*ENVELOPE_COLUMNS)
    landing = spark.read.schema(LANDING_SCHEMA).option("timestampNTZFormat", TS_FORMAT).json(root)
    return landing.where("body is not null").select(*ENVELOPE_COLUMNS)


def merge_landing(fetched: DataFrame, root: str) -> None:
    """Land ``fetched``, replacing only its own feeds and stores on its days; others on those days stay."""
    old = read_landing(fetched.sparkSession, root).join(fetched.select("fetch_date").distinct(), "fetch_date", "left_semi")
    same = [old[c].eqNullSafe(fetched[c]) for c in ("feed", "store_id", "fetch_date")]
    kept = old.join(fetched, same[0] & same[1] & same[2], "left_anti")
    write_landing(kept.unionByName(fetched.select(*ENVELOPE_COLUMNS)), root)


def _ledger(spark: SparkSession, root: str, keys: list[str], kinds: str) -> DataFrame:
    """The digest last noted for each folder, null while its write has not ended, and the number of that note."""
    if not path_exists(spark, f"{root}/{LEDGER}"):
        return spark.createDataFrame([], f"{kinds}, digest BIGINT, note BIGINT")
    notes = spark.read.schema(f"{kinds}, digest BIGINT, note BIGINT").parquet(f"{root}/{LEDGER}")
    last = notes.groupBy(*keys).agg(F.max(F.struct("note", "digest")).alias("last"))
    return last.select(*keys, "last.digest", "last.note")


def _move_into(source: str, target: str) -> None:
    """Move what is in one folder to another; folders that both have are merged, all others moved whole."""
    for name in os.listdir(source):
        old, new = f"{source}/{name}", f"{target}/{name}"
        if os.path.isdir(new):
            _move_into(old, new)
        else:
            os.replace(old, new)


def create_folders(rows: DataFrame, root: str, folders: list[str]) -> None:
    """Write rows as JSON to partition folders that ``root``, on a mounted file system, doesn't have yet.

    The layout is that of Spark's own writer, which starts a ``chmod`` process for
    every file and folder on such file systems and takes longest where folders are
    many and small. The tasks write to a hidden folder, whose contents are moved
    into place when all of them have ended.
    """
    hidden = f"{root}/_new-{uuid4().hex}"
    os.makedirs(f"{hidden}/rows")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = f"{hidden}/{uuid4().hex}"  # a task may run twice
        lines = chain.from_iterable(zip(*(column.to_pylist() for column in part.columns), strict=True)
                                    for batch in batches for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)))
        for values, own in groupby(lines, lambda line: line[:-1]):
            with open(unfinished, "wb") as file:
                file.writelines(line[-1] + b"\n" for line in own)
            names = (f"{key}={value.translate(ESCAPED) if value else NO_VALUE}" for key, value in zip(folders, values, strict=True))
            folder = "/".join((hidden, "rows", *names))
            os.makedirs(folder, exist_ok=True)
            os.replace(unfinished, f"{folder}/part-0.json")
        yield from ()

    envelope = F.to_json(F.struct(*(c for c in rows.columns if c not in folders)), {"timestampNTZFormat": TS_FORMAT})
    try:
        (
            rows.repartition(writer_tasks(rows.sparkSession), F.xxhash64(*folders))
            .select(*(F.col(c).cast("string").alias(c) for c in folders), F.encode(envelope, "utf-8").alias("line"))
            .sortWithinPartitions(*folders)
            .mapInArrow(write, "done boolean")
            .write.format("noop").mode("overwrite").save()
        )
        _move_into(f"{hidden}/rows", root)
    finally:
        shutil.rmtree(hidden, ignore_errors=True)


def write_keyed_landing(landed: DataFrame, root: str, key: str = "store_id", replaced: DataFrame | None = None) -> DataFrame:
    """Write envelopes under ``root/feed=<name>/<key>=<value>/fetch_date=<day>``; returns the folders written.

    ``key`` is the request parameter a feed varies on (the store by default).
    The (feed, key, day) folders present in ``landed`` and those in ``replaced``
    are replaced, so a rerun for one feed and key value leaves every other folder
    untouched. A ledger of digests tells which of them hold the same rows already;
    these are left alone and no old body is read. A folder is noted as unknown
    before it is written, so that a run that fails in between is made up for by the next.
    """
    spark, folders = landed.sparkSession, ["feed", key, "fetch_date"]
    kinds = f"feed STRING, `{key}` {landed.schema[key].dataType.simpleString()}, fetch_date DATE"
    cols = [c for c in ENVELOPE_COLUMNS if c not in folders]
    rows = landed.select(*cols, *folders)
    if replaced is not None:
        rows = rows.unionByName(replaced.select(*folders).distinct().join(rows, folders, "left_anti"), allowMissingColumns=True)
    rows = rows.checkpoint(eager=True)
    digests = rows.groupBy(*folders).agg(F.xxhash64(F.bit_xor(F.xxhash64(*cols)), F.count("*")).alias("new"))
    notes = _ledger(spark, root, folders, kinds)
    found = landed_folders(spark, root, kinds)
    there = notes.join(found, folders, "left_semi")
    changed = digests.join(there, folders, "left").where("digest is null or digest <> new").select(*folders, "new").checkpoint(eager=True)
    if changed.isEmpty():
        return changed.drop("new")
    note = (notes.agg(F.max("note")).first()[0] or 0) + 1

    def write_down(digest: Column, number: int) -> None:
        changed.select(*folders, digest.cast("bigint").alias("digest"), F.lit(number).cast("bigint").alias("note")).coalesce(1).write.mode(
            "append").parquet(f"{root}/{LEDGER}")

    write_down(F.lit(None), note)
    fill, mounted = rows.join(changed, folders, "left_semi").select(*cols, *folders), mounted_path(spark, root)
    if mounted:
        found = found.checkpoint(eager=True)
        create_folders(fill.join(found, folders, "left_anti"), mounted, folders)
        fill = fill.join(found, folders, "left_semi")
    (
        fill.repartition(writer_tasks(spark), F.xxhash64(*folders))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .option("timestampNTZFormat", TS_FORMAT)
        .json(root)
    )
    write_down(F.col("new"), note + 1)
    return changed.drop("new")


def read_keyed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read a keyed landing area (filed by store); partition values keep their declared types."""
    return (
        spark.read.schema(KEYED_LANDING_SCHEMA)
        .option("basePath", root)
        .option("timestampNTZFormat", TS_FORMAT)
        .json(root)
        .where("body is not null")
        .select(*ENVELOPE_COLUMNS)
    )


def landed_days(landing: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of a landing area for days in ``[start, end)`` (pruned to those folders)."""
    return landing.where((F.col("fetch_date") >= F.lit(start).cast("date"))
                         & (F.col("fetch_date") < F.lit(end).cast("date")))
