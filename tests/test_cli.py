"""The command line, run in-process against the test session."""

from __future__ import annotations

import json
import os

import pytest

from reelflow.__main__ import main
from reelflow.jobs import JOBS
from reelflow.sources.landing import read_landing


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "films_per_category" in names and len(names) == len(JOBS)


def test_runs_a_job_to_csv(spark, scratch, sf001):
    out = os.path.join(scratch, "fpc")
    assert main(["run", "films_per_category", "--root", sf001, "--out", out, "--format", "csv"], spark=spark) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["name", "count_films"] and back.count() > 0


def test_unknown_job_is_refused(spark, sf001):
    assert main(["run", "no_such_job", "--root", sf001], spark=spark) == 2


def test_jobs_take_parameters(spark, scratch, sf001):
    args = ["run", "feed_day_land", "--root", sf001, "--out", f"{scratch}/day", "--set"]
    assert main([*args, "day=2025-12-12"], spark=spark) == 0
    assert {str(r.fetch_date) for r in spark.read.parquet(f"{scratch}/day").collect()} == {"2025-12-12"}
    assert main([*args, "month=12"], spark=spark) == 2


def test_fetch_lands_a_range_from_saved_replies(spark, scratch):
    # made-up login and replies served from a folder
    api = os.path.join(scratch, "api")
    os.makedirs(api)
    with open(os.path.join(api, "login.json"), "w") as f:
        f.write(json.dumps({"access_token": "made-up-token"}))
    for day in ("2024-02-28", "2024-02-29"):
        with open(os.path.join(api, f"{day}.json"), "w") as f:
            f.write('[{"date": "%s", "product_id": 7}]' % day)
    landing = os.path.join(scratch, "landing")
    args = ["fetch", "--landing", landing, "--start", "2024-02-28", "--end", "2024-03-01",
            "--url", "https://feed.invalid/data", "--auth-url", "https://feed.invalid/auth",
            "--user-env", "REELFLOW_TEST_FEED_USER", "--password-env", "REELFLOW_TEST_FEED_PASSWORD",
            "--transport", f"tests.folder_transport:FolderTransport:{api}"]
    assert main(args, spark=spark) == 0
    assert read_landing(spark, landing).count() == 2


def test_fetch_rejects_malformed_dates(spark, scratch):
    with pytest.raises(SystemExit):
        main(["fetch", "--landing", scratch, "--start", "2021-02-31", "--url", "u", "--auth-url", "a",
              "--user-env", "U", "--password-env", "P"], spark=spark)
