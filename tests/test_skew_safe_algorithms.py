"""Skew-safe algorithms against brute-force versions on hand-built tricky rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from reelflow.operators.sessions import sessionize
from reelflow.plans.activity import renter_visit_sessions
from reelflow.plans.loans import daily_copies_out


def brute_sessions(rows, gap_minutes):
    out = {}
    by_key = {}
    for k, ts in rows:
        by_key.setdefault(k, []).append(ts)
    for k, stamps in by_key.items():
        stamps.sort()
        start = prev = None
        n = 0
        for ts in stamps:
            if prev is None or (ts - prev) > dt.timedelta(minutes=gap_minutes):
                if start is not None:
                    out[(k, start)] = (prev, n)
                start, n = ts, 0
            n += 1
            prev = ts
        out[(k, start)] = (prev, n)
    return out


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 23, 0)
    rows = []
    # renter 1: a visit every 20 minutes for three days straight (one session across midnights)
    rows += [(1, base + dt.timedelta(minutes=20 * i)) for i in range(3 * 72)]
    # renter 2: exactly 30 minutes apart (same visit), then 30 minutes and 1 microsecond (new visit)
    t0 = dt.datetime(2024, 2, 1, 23, 45)
    rows += [(2, t0), (2, t0 + dt.timedelta(minutes=30)),
             (2, t0 + dt.timedelta(minutes=60, microseconds=1)), (2, t0 + dt.timedelta(minutes=60, microseconds=1))]
    # renter 3: a hot renter with many random rentals, repeated timestamps included
    rng = random.Random(5)
    stamps = [dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20)) for _ in range(3000)]
    rows += [(3, s) for s in stamps] + [(3, s) for s in stamps[:200]]
    # renter 4: one rental; renter 5: gaps just over a day apart
    rows += [(4, dt.datetime(2024, 5, 5, 0, 0))]
    rows += [(5, dt.datetime(2024, 6, 1, 23, 59) + dt.timedelta(days=i, minutes=i)) for i in range(5)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id long, rental_date timestamp_ntz")
    got = {(r.customer_id, r.session_start): (r.session_end, r.rentals)
           for r in renter_visit_sessions(df).collect()}
    assert got == brute_sessions(rows, 30)
    assert sessionize(df, "customer_id", "rental_date", 30).count() == len(rows)


def brute_copies(rows):
    per_day = {}
    for inv, start, end in rows:
        if end is None or end.date() <= start.date():
            continue
        d = start.date()
        while d < end.date():
            per_day.setdefault(d, []).append(inv)
            d += dt.timedelta(days=1)
    return {d: (len(v), len(set(v))) for d, v in per_day.items()}


def test_copies_out_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        inv = 1 if i % 3 == 0 else rng.randrange(2, 60)   # copy 1 is rented heavily, often overlapping
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 90))
        end = None if i % 41 == 0 else start + dt.timedelta(hours=rng.randrange(-30, 24 * 12))
        rows.append((inv, start, end))
    df = spark.createDataFrame([(i, inv, s, e) for i, (inv, s, e) in enumerate(rows)],
                               "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = {r.day: (r.rentals_out, r.copies_out) for r in daily_copies_out(df).collect()}
    assert got == brute_copies(rows)
