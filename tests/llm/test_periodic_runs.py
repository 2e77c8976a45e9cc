"""Periodic runs against a search of every period in plain Python, on small made-up rows."""

import random
import re

import numpy as np
import pytest

from reelflow.llm import periodic_runs
from reelflow.llm.jobs import run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every run as (start, length, period), found by trying all periods in turn."""
    found, values = {}, np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], values[:-period] == values[period:], [0]])))
        for start, end in edges.reshape(-1, 2).tolist():
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words):
    gone = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(n):
    draw = random.Random(7)
    for _ in range(n):
        words = [draw.choice(["a", "b", "é", "dd"][:draw.randrange(1, 5)]) for _ in range(draw.choice([0, 1, 11, 12, 60, 300]))]
        for _ in range(draw.randrange(4) if words else 0):
            start = draw.randrange(len(words))
            period, end = draw.randrange(1, len(words) - start + 1), draw.randrange(start, len(words) + 1)
            words[start:end] = [words[start + i % period] for i in range(end - start)]
        yield draw.choice(["", " "]) + draw.choice([" ", "\n", "\t "]).join(words)


@pytest.mark.parametrize("pairs", [3, periodic_runs.PAIRS])
def test_runs_equal_a_search_of_all_periods(monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    texts = [WORD.findall(t) for t in made_up_texts(150)]
    value = {w: v for w, v in zip(("a", "b", "é", "dd"), np.random.default_rng(1).integers(1, 2**63, 4, dtype=np.uint64), strict=True)}
    first = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs.find_runs(np.array([value[w] for t in texts for w in t], np.uint64), first)
    found = [[] for _ in texts]
    for start, length, period, text in zip(*(x.tolist() for x in runs), strict=True):
        found[text].append((start - int(first[text]), length, period))
    assert found == [runs_of(t) for t in texts] and any(found)


def test_table_with_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts(80))]
    rows += [(None, None), (5, ""), (5, "x y " * 30), (5, "x y " * 30), (6, "u v " * 20)]
    docs = spark.createDataFrame([(i, t, [1], "z") for i, t in rows], "doc_id int, text string, runs array<int>, id string").repartition(3)
    key = lambda r: (r[0] is None, r)
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    assert sorted(found, key=key) == sorted([(i, len(w), runs_of(w), collapsed(w)) for i, w in words], key=key)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    longest = run_digests(periodic_runs.periodic_runs(spark.createDataFrame([(1, "x y " * 30), (2, None)], "doc_id long, text string")))
    assert [r[:6] for r in longest.orderBy("doc_id").collect()] == [(1, 1, 0, 60, 2, 30000), (2, 0, None, None, None, None)]


def test_very_long_text(spark):
    text = "a " * 150_000 + "b " + "a " * 150_000 + "c d e " * 40_000
    row = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {tuple(r) for r in row.runs} >= {(0, 150_000, 1), (150_001, 150_000, 1), (300_001, 120_000, 3)}
    assert row.collapsed.endswith("c d e")
