"""Recorded runs of the feed's REST API. All replies and tokens here are made up for the tests."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from reelflow.plans import feed_api
from reelflow.sources import landing
from reelflow.sources.landing import read_keyed_landing, read_landing
from reelflow.sources.rest_feed import FeedClient, FetchFailed, RecordedReplies

TOKEN, ITEMS, EMPTY = '{"access_token": "made-up"}', '[{"product_id": 1}]', '{"message": "none"}'
SEQUENCES = {  # logins, requests, (landed, logins used, requests used)
    "plain": ([(200, TOKEN)], [(200, ITEMS)], (True, 1, 1)),
    "repeated login": ([(503, "<html>"), (None, None), (200, '{"error": 1}'), (200, '{"access_token": 5}'), (200, TOKEN)],
                       [(200, EMPTY)], (True, 5, 1)),
    "never logs in": ([(500, ""), (None, None)], [(200, ITEMS)], (False, 2, 0)),
    "expired token": ([(200, TOKEN), (500, ""), (200, TOKEN)], [(401, '{"error": "expired"}'), (200, ITEMS)], (True, 3, 2)),
    "second 401": ([(200, TOKEN)] * 3, [(401, ""), (503, ""), (401, ""), (200, ITEMS)], (False, 2, 3)),
    "no second login": ([(200, TOKEN)], [(401, ""), (200, ITEMS)], (False, 1, 1)),
    "unusable bodies": ([(200, TOKEN)], [(200, "[1"), (200, "<html>"), (200, "{}"), (404, ITEMS), (None, None), (200, "[NaN]"), (200, "[]")],
                        (True, 1, 7)),
    "missing reply": ([(200, TOKEN)], [(500, "")], (False, 1, 1)),
    "nothing recorded": ([], [(200, ITEMS)], (False, 0, 0)),
}


def recorded(spark, sequences):
    rows = [(feed, 1, login, i + 1, *reply) for feed, (logins, requests, _) in sequences.items()
            for login, replies in ((True, logins), (False, requests)) for i, reply in enumerate(replies)]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(reversed(rows))],
                                 "reply_id long, feed string, store_id long, login boolean, attempt int, status int, body string"
                                 ).selectExpr("*", "date'2025-01-02' as request_date").repartition(3)


def test_reply_sequences(spark, scratch):
    found = {r.feed: r for r in feed_api.feed_api_replay(recorded(spark, SEQUENCES), scratch).collect()}
    assert {k: (r.landed, r.logins, r.requests) for k, r in found.items()} == {k: v[2] for k, v in SEQUENCES.items()}
    bodies = {k: v[1][v[2][2] - 1][1] for k, v in SEQUENCES.items() if v[2][0]}
    assert {k: r.body for k, r in found.items() if r.landed} == bodies
    assert {r.feed: r.body for r in read_keyed_landing(spark, scratch).collect()} == bodies
    assert os.path.exists(f"{scratch}/feed=plain/store_id=1/fetch_date=2025-01-02")


def test_failed_run_keeps_the_earlier_landing_and_equal_replies_write_nothing(spark, scratch):
    runs = {"a": SEQUENCES["plain"], "b": SEQUENCES["expired token"]}
    feed_api.feed_api_replay(recorded(spark, runs), scratch)
    files = lambda: {(os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(scratch) for f in names}
    before = files()
    feed_api.feed_api_replay(recorded(spark, runs), scratch)
    assert files() == before
    feed_api.feed_api_replay(recorded(spark, {"a": SEQUENCES["missing reply"], "b": ([(200, TOKEN)], [(200, EMPTY)], None)}), scratch)
    assert {r.feed: r.body for r in read_keyed_landing(spark, scratch).collect()} == {"a": ITEMS, "b": EMPTY}
    assert {f for f in files() if "feed=a" in f[0]} == {f for f in before if "feed=a" in f[0]}


def test_requests_carry_the_day_and_the_latest_token():
    import datetime as dt

    sent = []

    class Listening(RecordedReplies):
        def request(self, method, url, body, headers):
            sent.append((method, body, headers))
            return super().request(method, url, body, headers)

    replies = Listening([(200, TOKEN), (200, '{"access_token": "made-up-2"}')], [(401, ""), (200, ITEMS)])
    assert FeedClient({"backoff_seconds": "0"}, replies).fetch(dt.date(2025, 1, 2)) == (200, ITEMS)
    assert [s for s in sent if s[0] == "GET"] == [("GET", {"date": "2025-01-02"}, {"Authorization": f"JWT {t}"}) for t in ("made-up", "made-up-2")]
    with pytest.raises(FetchFailed, match="status 500"):
        FeedClient({"backoff_seconds": "0", "retries": "2"}, RecordedReplies([(500, "")] * 9, [])).fetch(dt.date(2025, 1, 2))


def plain_replay(logins, requests):
    """The same rules, one reply at a time."""
    def value(body):
        try:
            return json.loads(body or "")
        except ValueError:
            return None

    logins, used, state, expired, last = iter(logins), [0, 0], "login", 0, None
    requests = iter(requests)
    while state in ("login", "day"):
        last = next(logins if state == "login" else requests, None)
        if last is None:
            return False, *used, None, None
        used[state == "day"] += 1
        body = value(last[2]) if last[1] == 200 else None
        if state == "login":
            state = "day" if isinstance(body, dict) and isinstance(body.get("access_token"), str) else state
        elif isinstance(body, list) or (isinstance(body, dict) and "message" in body):
            state = "landed"
        elif last[1] == 401:
            expired += 1
            state = "login" if expired == 1 else "failed"
    return (True, *used, last[0], last[2]) if state == "landed" else (False, *used, None, None)


def test_job_on_every_recorded_run(spark, sf001):
    runs = {}
    for r in sorted(pq.read_table(os.path.join(sf001, "api_replies.parquet")).to_pylist(), key=lambda r: (r["attempt"], r["reply_id"])):
        runs.setdefault((r["feed"], r["store_id"], r["request_date"]), ([], []))[not r["login"]].append((r["reply_id"], r["status"], r["body"]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in feed_api.feed_api_replay_job(spark, sf001).collect()}
    assert found == {run: plain_replay(*replies) for run, replies in runs.items()}


def test_files_of_a_day_follow_its_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "FILE_CHARS", 10_000)
    rows = spark.range(300).selectExpr(
        "'f' as feed", "id as store_id", "date'2025-01-01' + int(id % 3) as fetch_date", "id as response_id", "200 as status",
        "if(id % 3 = 0, repeat('x', 1000), '[]') as body", "cast(null as timestamp_ntz) as received_at")
    assert landing.write_landing(rows, scratch).count() == 300
    count = lambda day: len([f for f in os.listdir(f"{scratch}/fetch_date=2025-01-0{day}") if f.endswith(".json")])
    assert count(2) == count(3) == 1 and 4 <= count(1) <= 10
    assert read_landing(spark, scratch).count() == 300


def test_new_folders_are_laid_out_as_spark_does(spark, scratch):
    # made-up feed names with characters that folder names can't have
    feeds = ["plain", "a b", "a/b=c:d", "100%", "50%25", "é\"'#*?\\{[]^", "\x01\x7f", ""]
    rows = spark.createDataFrame([(i, 200, f"[{i}, \"é\n\"]", f, i % 3) for i, f in enumerate(feeds)] + [(9, None, None, "plain", 0)],
                                 "response_id long, status int, body string, feed string, store_id long")
    rows = rows.selectExpr("response_id", "status", "body", "timestamp_ntz'2025-01-02 03:04:05.678' as received_at", "feed", "store_id",
                           "date'2025-01-01' + int(response_id) as fetch_date")
    folders = ["feed", "store_id", "fetch_date"]
    rows.write.partitionBy(*folders).option("timestampNTZFormat", landing.TS_FORMAT).json(f"{scratch}/spark")
    landing.create_folders(rows.where("response_id < 4"), f"{scratch}/own", folders)
    landing.create_folders(rows.where("response_id >= 4"), f"{scratch}/own", folders)

    def files(root):
        return {os.path.relpath(at, root): [open(f"{at}/{n}", "rb").read() for n in names if n.endswith(".json")]
                for at, _, names in os.walk(root) if "fetch_date=" in at}

    assert files(f"{scratch}/own") == files(f"{scratch}/spark") and len(files(f"{scratch}/own")) == 9
    assert [n for n in os.listdir(f"{scratch}/own") if n.startswith("_")] == []
    found = landing.landed_folders(spark, f"{scratch}/own", "feed STRING, store_id BIGINT, fetch_date DATE")
    assert {tuple(r) for r in found.collect()} == {(r.feed or None, r.store_id, r.fetch_date) for r in rows.collect()}


def test_a_failed_landing_adds_no_folders(spark, scratch):
    rows = spark.range(50).selectExpr("id as response_id", "if(id = 49, string(raise_error('made-up failure')), '[]') as body", "'f' as feed")
    with pytest.raises(Exception, match="made-up failure"):
        landing.create_folders(rows, scratch, ["feed"])
    assert os.listdir(scratch) == []
