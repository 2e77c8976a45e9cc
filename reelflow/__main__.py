"""Command line: ``python -m reelflow <command>``.

* ``jobs`` lists the job names.
* ``run NAME --root DIR`` runs a job over the tables under ``DIR`` and shows
  its first rows, or writes the whole result with ``--out PATH``. Jobs that
  have parameters take them as ``--set name=value``.
* ``fetch --landing DIR ...`` lands the daily feed from its REST API: one day
  (``--start``, default today) or the half-open range ``[--start, --end)``.

Spark settings come from the usual places (``spark-submit`` flags,
``spark-defaults.conf``); ``--master`` and ``--cluster`` are conveniences.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import re
import sys

from reelflow.functions.dates import ISO_DATE_PATTERN

_ISO = ISO_DATE_PATTERN.replace("\\z", "$")


def _iso_day(text: str) -> str:
    try:
        if not re.match(_ISO, text):
            raise ValueError
        dt.date.fromisoformat(text)
    except ValueError as err:
        raise argparse.ArgumentTypeError(f"not a yyyy-mm-dd day in 2000-2099: {text!r}") from err
    return text


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m reelflow", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", help="Spark master (default: from the environment)")
    p.add_argument("--cluster", action="store_true", help="apply the large-cluster sizing defaults")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list job names")

    run = sub.add_parser("run", help="run a job")
    run.add_argument("name")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as day=2025-12-10")
    run.add_argument("--out", help="write the whole result here instead of showing rows")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--rows", type=int, default=20, help="rows to show when not writing")

    fetch = sub.add_parser("fetch", help="land feed days from the REST API")
    fetch.add_argument("--landing", required=True)
    fetch.add_argument("--start", type=_iso_day, help="first day (default: today, UTC)")
    fetch.add_argument("--end", type=_iso_day, help="day after the last (default: start + 1)")
    fetch.add_argument("--url", required=True, help="data endpoint")
    fetch.add_argument("--auth-url", required=True, help="login endpoint")
    fetch.add_argument("--user-env", required=True, help="environment variable holding the user name")
    fetch.add_argument("--password-env", required=True, help="environment variable holding the password")
    fetch.add_argument("--feed", default="out_of_stock")
    fetch.add_argument("--max-partitions", type=int, default=8, help="concurrent API clients at most")
    fetch.add_argument("--transport", default="http", help="'http', or module:Class:argument for another one")
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        from reelflow.jobs import JOBS

        print("\n".join(sorted(JOBS)))
        return 0

    if spark is None:
        from reelflow.session import build_session

        spark = build_session(args.master, cluster=args.cluster)

    if args.command == "run":
        from reelflow.jobs import JOBS

        if args.name not in JOBS:
            print(f"unknown job {args.name!r}; see `python -m reelflow jobs`", file=sys.stderr)
            return 2
        values, known = dict(x.partition("=")[::2] for x in args.set), list(inspect.signature(JOBS[args.name]).parameters)[2:]
        if not set(values) <= set(known):
            print(f"{args.name} takes these parameters: {', '.join(known) or 'none'}", file=sys.stderr)
            return 2
        result = JOBS[args.name](spark, args.root, **values)
        if args.out:
            writer = result.write.mode("overwrite")
            writer = writer.option("header", "true") if args.format == "csv" else writer
            getattr(writer, args.format)(args.out)
        else:
            result.show(args.rows, truncate=False)
        return 0

    from reelflow.plans.feed_api import backfill_from_api

    start = args.start or dt.datetime.now(dt.timezone.utc).date().isoformat()
    end = args.end or (dt.date.fromisoformat(start) + dt.timedelta(days=1)).isoformat()
    options = {"url": args.url, "auth_url": args.auth_url, "user_env": args.user_env,
               "password_env": args.password_env, "feed": args.feed, "max_partitions": str(args.max_partitions),
               "transport": args.transport}
    days = backfill_from_api(spark, args.landing, start, end, options)
    print(f"landed {days} day(s) in [{start}, {end})")
    return 0


if __name__ == "__main__":
    sys.exit(main())
