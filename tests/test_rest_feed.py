"""The REST feed source and its landing jobs, against canned replies in a folder.

Every reply, token and credential here is made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans import feed_api
from reelflow.sources.landing import read_landing


def _canned(folder, days):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "login.json"), "w") as f:
        f.write(json.dumps({"access_token": "made-up-token"}))
    for day, (body, statuses) in days.items():
        with open(os.path.join(folder, f"{day}.json"), "w") as f:
            f.write(body)
        if statuses:
            with open(os.path.join(folder, f"{day}.status"), "w") as f:
                f.write(statuses)


def _options(folder, **extra):
    return {"url": "https://feed.invalid/out_of_stock", "auth_url": "https://feed.invalid/auth",
            "user_env": "REELFLOW_TEST_FEED_USER", "password_env": "REELFLOW_TEST_FEED_PASSWORD",
            "transport": f"tests.folder_transport:FolderTransport:{folder}", "backoff_seconds": "0", "max_partitions": "3", **extra}


def _log(folder):
    with open(os.path.join(folder, "requests.log")) as f:
        return [json.loads(line) for line in f]


ITEMS = '[{"date": "2024-02-28", "product_id": 69}, {"date": "2024-02-28", "product_id": 69}]'
EMPTY = '{"message": "No items out of stock on this date"}'


def test_backfill_lands_half_open_range(spark, scratch):
    api = os.path.join(scratch, "api")
    _canned(api, {"2024-02-28": (ITEMS, None), "2024-02-29": (EMPTY, None), "2024-03-01": ("[]", None)})
    landing = os.path.join(scratch, "landing")
    assert feed_api.backfill_from_api(spark, landing, "2024-02-28", "2024-03-01", _options(api)) == 2
    got = {r.fetch_date.isoformat(): r.body for r in read_landing(spark, landing).collect()}
    assert got == {"2024-02-28": ITEMS, "2024-02-29": EMPTY}
    gets = [r for r in _log(api) if r["method"] == "GET"]
    assert sorted(r["body"]["date"] for r in gets) == ["2024-02-28", "2024-02-29"]
    assert all(r["headers"]["Authorization"] == "JWT made-up-token" for r in gets)
    logins = [r for r in _log(api) if r["method"] == "POST"]
    assert logins and all(r["body"] == {"username": "made-up-user", "password": "made-up-password"} for r in logins)


def test_reversed_range_fetches_nothing(spark, scratch):
    api = os.path.join(scratch, "api")
    _canned(api, {})
    landing = os.path.join(scratch, "landing")
    assert feed_api.backfill_from_api(spark, landing, "2024-03-01", "2024-02-28", _options(api)) == 0
    assert not os.path.exists(landing) and not os.path.exists(os.path.join(api, "requests.log"))


def test_rerun_empties_a_day_and_keeps_others(spark, scratch):
    api = os.path.join(scratch, "api")
    landing = os.path.join(scratch, "landing")
    _canned(api, {"2024-02-28": (ITEMS, None), "2024-02-29": (ITEMS, None)})
    feed_api.backfill_from_api(spark, landing, "2024-02-28", "2024-03-01", _options(api))
    _canned(api, {"2024-02-29": (EMPTY, None)})
    feed_api.backfill_from_api(spark, landing, "2024-02-29", "2024-03-01", _options(api))
    got = {r.fetch_date.isoformat(): r.body for r in read_landing(spark, landing).collect()}
    assert got == {"2024-02-28": ITEMS, "2024-02-29": EMPTY}


def test_unauthorised_then_success_logs_in_again(spark, scratch):
    api = os.path.join(scratch, "api")
    _canned(api, {"2024-02-28": (ITEMS, "401,200")})
    landing = os.path.join(scratch, "landing")
    feed_api.backfill_from_api(spark, landing, "2024-02-28", "2024-02-29", _options(api))
    assert read_landing(spark, landing).count() == 1
    assert [r["method"] for r in _log(api)] == ["POST", "GET", "POST", "GET"]


@pytest.mark.parametrize("body,statuses", [(ITEMS, "500"), ("<html>maintenance</html>", None)])
def test_failed_day_leaves_landing_untouched(spark, scratch, body, statuses):
    api = os.path.join(scratch, "api")
    landing = os.path.join(scratch, "landing")
    _canned(api, {"2024-02-28": (ITEMS, None)})
    feed_api.backfill_from_api(spark, landing, "2024-02-28", "2024-02-29", _options(api))
    before = read_landing(spark, landing).collect()
    _canned(api, {"2024-02-28": (EMPTY, None), "2024-02-29": (body, statuses)})
    with pytest.raises(Exception):
        feed_api.backfill_from_api(spark, landing, "2024-02-28", "2024-03-01", _options(api, retries="1"))
    assert read_landing(spark, landing).collect() == before


def test_stream_fetches_only_new_finished_days(spark, scratch):
    api = os.path.join(scratch, "api")
    days = {f"2024-01-{d:02d}": (EMPTY if d % 7 == 0 else ITEMS, None) for d in range(1, 31)}
    _canned(api, days)
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    feed_api.ingest_new_days(spark, landing, ck, "2024-01-01", _options(api, until="2024-01-10"))
    assert read_landing(spark, landing).count() == 10
    feed_api.ingest_new_days(spark, landing, ck, "2024-01-01", _options(api, until="2024-01-20"))
    feed_api.ingest_new_days(spark, landing, ck, "2024-01-01", _options(api, until="2024-01-20"))
    fetched = [r["body"]["date"] for r in _log(api) if r["method"] == "GET"]
    assert sorted(fetched) == [f"2024-01-{d:02d}" for d in range(1, 21)]
    landed = read_landing(spark, landing)
    assert landed.count() == 20
    assert landed.where(F.col("body") == EMPTY).count() == 2


def test_a_dropped_connection_counts_as_no_answer(monkeypatch):
    from reelflow.sources import rest_feed

    def drop(*_, **__):
        raise TimeoutError("made-up timeout")

    monkeypatch.setattr(rest_feed.urllib.request, "urlopen", drop)
    assert rest_feed.HttpTransport(1).request("GET", "https://feed.invalid", {}, {}) == (rest_feed.NO_ANSWER, "")
