"""Shared pieces of the streaming jobs: file-stream sources and run-to-completion triggers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_version(spark: SparkSession, path: str) -> str:
    """Length and time of a single file, empty for a folder.

    Streams expect that files only arrive. A table in one file is replaced by the
    next export under the same name, which a checkpoint takes for the file it has
    read; jobs keep a checkpoint for each version of such a file.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath) if fs.exists(hpath) else None
    return f"{status.getLen()}-{status.getModificationTime()}" if status and status.isFile() else ""


def watch_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders and globs as given, a single file as a glob of itself.

    File streams list a folder (or glob) for new files; a plain file path is
    rejected, so it is turned into a glob that matches exactly that file.
    """
    if _is_file(spark, path) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of the Parquet files under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, *, once: bool = True):
    """Start ``writer`` with ``checkpoint``; with ``once``, process what is available and stop.

    ``availableNow`` processes every file present at start, in as many batches
    as the source limits allow, then ends; a later run resumes from the
    checkpoint and only sees new files.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


BatchFn = Callable[[DataFrame, int], None]
