"""A Spark data source for a daily JSON feed behind an authenticated REST API.

The API takes a login (``POST`` of ``{"username", "password"}`` returning
``{"access_token"}``) and serves one day per request: a ``GET`` with the JSON
body ``{"date": "yyyy-mm-dd"}`` and the header ``Authorization: JWT <token>``.

``spark.read.format("reelflow_daily_feed")`` lists the days of a half-open
range ``[start, end)`` and spreads them over at most ``max_partitions`` tasks,
so fetching runs on executors and the API sees a bounded number of
concurrent clients. Each task logs in once, repeats what got no usable reply,
logs in again once on a 401, and fails the job if a day cannot be fetched,
before anything is written. Rows are envelopes ``(feed, fetch_date, status, body,
received_at)``; bodies are kept as text and typed later.

``spark.readStream.format("reelflow_daily_feed")`` offers the same days as
a stream whose offset is the next day to fetch; with ``availableNow`` it
fetches every finished day not seen before and stops.

Credentials never travel in options: ``user_env`` and ``password_env`` name
environment variables read where the fetch runs (set them on executors with
``spark.executorEnv.*``).
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import json
import os
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

#: Stands for the status of a request without a reply; retried like a server error.
NO_ANSWER = 599
FEED_SCHEMA = "feed STRING, fetch_date DATE, status INT, body STRING, received_at TIMESTAMP_NTZ"


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Days ``d`` with ``start <= d < end``; empty when ``end <= start``."""
    return [start + dt.timedelta(days=i) for i in range(max((end - start).days, 0))]


# --------------------------------------------------------------------------
# transports


class HttpTransport:
    """Plain ``urllib`` transport; ``timeout`` bounds every request."""

    def __init__(self, timeout: float):
        self.timeout = timeout

    def request(self, method: str, url: str, body: dict, headers: dict) -> tuple[int, str]:
        data = json.dumps(body).encode()
        req = urllib.request.Request(url, data=data, method=method,
                                     headers={"content-type": "application/json", **headers})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):  # timeouts and dropped connections
            return NO_ANSWER, ""


def make_transport(options: dict):
    """``http``, or ``module:Class:argument`` for a class of one's own with the method ``request``."""
    kind = options.get("transport", "http")
    if kind == "http":
        return HttpTransport(float(options.get("timeout", "30")))
    module, name, argument = kind.split(":", 2)
    return getattr(importlib.import_module(module), name)(argument)


# --------------------------------------------------------------------------
# fetching


class RecordedReplies:
    """A transport that answers logins and requests for a day from recorded replies, each in its order.

    ``logins`` and ``requests`` hold ``(status, body)``, both None when no answer
    came. ``used`` counts the replies given, logins first. ``MissingReply`` is
    raised when a reply is asked for that was not recorded.
    """

    def __init__(self, logins: list[tuple[int | None, str | None]], requests: list[tuple[int | None, str | None]]):
        self.replies, self.used = (logins, requests), [0, 0]

    def request(self, method: str, url: str, body: dict, headers: dict) -> tuple[int, str]:
        kind = int(method == "GET")
        if self.used[kind] == len(self.replies[kind]):
            raise MissingReply(f"no further reply to {method} was recorded")
        status, text = self.replies[kind][self.used[kind]]
        self.used[kind] += 1
        return NO_ANSWER if status is None else status, text or ""


class FetchFailed(RuntimeError):
    """A login or a day that the API did not answer as it should."""


class MissingReply(FetchFailed):
    """A recording that ends too early."""


class FeedClient:
    """Logs in and fetches days.

    A login or request without a usable reply is repeated up to ``retries`` times.
    A 401 to a request means that the token has expired: the client logs in again,
    once for each day.
    """

    def __init__(self, options: dict, transport=None):
        self.options = options
        self.transport = transport or make_transport(options)
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1"))
        self.token: str | None = None

    def _wait(self, attempt: int) -> None:
        time.sleep(self.backoff * 2 ** min(attempt, 10))

    def login(self) -> None:
        names = {"username": self.options.get("user_env"), "password": self.options.get("password_env")}
        creds = {field: os.environ[name] if name else "" for field, name in names.items()}
        for attempt in range(self.retries + 1):
            status, body = self.transport.request("POST", self.options.get("auth_url", ""), creds, {})
            reply = parse_json(body) if status == 200 else None
            if isinstance(reply, dict) and isinstance(reply.get("access_token"), str):
                self.token = reply["access_token"]
                return
            if attempt < self.retries:
                self._wait(attempt)
        raise FetchFailed(f"login failed with status {status}")

    def fetch(self, day: dt.date) -> tuple[int, str]:
        if self.token is None:
            self.login()
        attempt, expired = 0, False
        while True:
            headers = {"Authorization": f"JWT {self.token}"}
            status, body = self.transport.request("GET", self.options.get("url", ""), {"date": day.isoformat()}, headers)
            if status == 200 and is_landable(body):
                return status, body
            if status == 401 and not expired:
                expired = True
                self.login()
                continue
            if status == 401 or attempt == self.retries:
                raise FetchFailed(f"day {day} could not be fetched: status {status}")
            self._wait(attempt)
            attempt += 1


def parse_json(text: str):
    """The value of a JSON text, or None if it isn't one (``NaN`` and ``Infinity`` are not JSON)."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        return json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None


def is_landable(body: str) -> bool:
    """Whether a body is a JSON array, or an object with a ``message``."""
    value = parse_json(body)
    return isinstance(value, list) or (isinstance(value, dict) and "message" in value)


class DayRange(InputPartition):
    def __init__(self, days: list[str]):
        self.days = days


def _split(days: list[dt.date], parts: int) -> list[DayRange]:
    parts = max(1, min(parts, len(days)))
    return [DayRange([d.isoformat() for d in days[i::parts]]) for i in range(parts)] if days else []


def _fetch_rows(options: dict, partition: DayRange):
    client = FeedClient(options)
    feed = options.get("feed", "out_of_stock")
    for day in partition.days:
        d = dt.date.fromisoformat(day)
        status, body = client.fetch(d)
        yield (feed, d, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


# --------------------------------------------------------------------------
# the data source


class DailyFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options["end"])
        return _split(days_between(start, end), int(self.options.get("max_partitions", "8")))

    def read(self, partition: DayRange):
        yield from _fetch_rows(self.options, partition)


class DailyFeedStreamReader(DataSourceStreamReader):
    """Offsets are ``{"next_day": "yyyy-mm-dd"}``: the first day not yet fetched.

    The latest offset is the day after ``until`` (default: yesterday, UTC), so
    only finished days are fetched and a day is never fetched twice.
    """

    def __init__(self, options: dict):
        self.options = options

    def _until(self) -> dt.date:
        if "until" in self.options:
            return dt.date.fromisoformat(self.options["until"])
        return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)

    def initialOffset(self) -> dict:
        return {"next_day": self.options["start"]}

    def latestOffset(self) -> dict:
        start = dt.date.fromisoformat(self.options["start"])
        return {"next_day": max(start, self._until() + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict):
        days = days_between(dt.date.fromisoformat(start["next_day"]), dt.date.fromisoformat(end["next_day"]))
        return _split(days, int(self.options.get("max_partitions", "8")))

    def read(self, partition: DayRange):
        yield from _fetch_rows(self.options, partition)

    def commit(self, end: dict) -> None:
        return None


class DailyFeedDataSource(DataSource):
    """``format("reelflow_daily_feed")``; options: url, auth_url, user_env, password_env, start, end."""

    @classmethod
    def name(cls) -> str:
        return "reelflow_daily_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema):
        return DailyFeedReader(dict(self.options))

    def streamReader(self, schema):
        return DailyFeedStreamReader(dict(self.options))


def register(spark) -> None:
    """Make ``reelflow_daily_feed`` available to ``spark.read`` / ``spark.readStream``."""
    spark.dataSource.register(DailyFeedDataSource)
