"""Session helpers: a tuned local/cluster session and the shared work folder.

Jobs that write (landing areas, backups, snapshots, stream checkpoints) keep
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ...) so that any executor
can read what another wrote and so that lost executors do not lose state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from reelflow import __version__

# Settings that suit every job in the package; callers may override them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # iterative jobs checkpoint every round; drop those files once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Additional sizing for large clusters: start every shuffle wide and let
# adaptive execution merge partitions towards the advisory size, so one setting
# serves both a small dimension shuffle and a multi-terabyte fact shuffle
# without spilling; read files in 256 MB splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "reelflow",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the package defaults (and ``CLUSTER_CONF`` when ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``. Raises
    when neither is set: writing jobs never fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job's output under the shared folder.

    ``keys`` (typically the input location) and the library version are hashed
    into the path, so reruns over the same input reuse the folder (landing
    areas, stream checkpoints), different inputs never mix, and a new version
    never resumes a checkpoint written by an older one.
    """
    digest = hashlib.sha1("\0".join((__version__, *keys)).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/reelflow/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set.

    Meant for tests and local runs; on a cluster ``spark.checkpoint.dir`` is set.
    """
    sc = spark.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(fallback)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir"))
    return shared_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (HDFS, S3, local, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches the glob ``pattern`` in the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on every machine open it, or None if it isn't on a mounted file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hpath).toUri().getPath() if files.getUri().getScheme() == "file" else None
