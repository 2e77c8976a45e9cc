"""Work-folder helpers: stable per input, separate across inputs, under the shared folder."""

from __future__ import annotations

from reelflow import __version__
from reelflow.session import CLUSTER_CONF, DEFAULT_CONF, job_dir, path_exists, shared_dir


def test_job_dirs_are_stable_and_separate(spark):
    base = shared_dir(spark)
    a = job_dir(spark, "feed_landing", "/data/a")
    assert a == job_dir(spark, "feed_landing", "/data/a")
    assert a != job_dir(spark, "feed_landing", "/data/b")
    assert a != job_dir(spark, "snapshots", "/data/a")
    assert a.startswith(f"{base}/reelflow/feed_landing/")
    assert __version__


def test_path_exists(spark, scratch):
    assert path_exists(spark, scratch)
    assert not path_exists(spark, scratch + "/missing")


def test_cluster_sizing_keeps_adaptive_execution_on():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) >= 1000
