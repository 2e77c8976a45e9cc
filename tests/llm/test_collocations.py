"""Collocations against counts and scores in plain Python."""

import os
import random
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelflow.llm import collocations
from reelflow.llm.jobs import collocations_job


def expected(rows, least=30, top=2000):
    found = []
    langs = {lang or "und" for lang, _ in rows}
    for lang in langs:
        counts, n = Counter(), 0
        for own, text in rows:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        counts = {tuple(p.split(" ")): a for p, a in counts.items() if a >= least}
        inside = Counter()
        for phrase, a in counts.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i:i + k]] = max(inside[phrase[i:i + k]], a)
        scored = []
        for phrase, a in counts.items():
            if len(phrase) > 1 and 100 * inside[phrase] < 80 * a:
                cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                score, (left, right) = min(((2_000_000 * a // (x + y), (x, y)) for x, y in cuts), key=lambda c: c[0])
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def made_up_texts(n):
    draw = random.Random(8)
    words = ["New", "york", "éa", "a", "the", "of", "x1", "-", " "]
    for i in range(n):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(draw.randrange(40)))
        yield draw.choice(["en", "de", None]), draw.choice([text, text.upper(), None if i % 9 == 0 else text])


@pytest.mark.parametrize("size", [50, 10**6])
def test_equal_plain_counts(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", size)
    rows = list(made_up_texts(900)) + [("fr", "le " * 500), ("it", ""), ("und", "a a a")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    counts = collocations.count_frequent(docs, str(tmp_path / uuid.uuid4().hex), 12)
    assert sorted(map(tuple, collocations.collocations(counts, 70).collect())) == expected(rows, 12, 70)


def test_texts_are_read_as_often_for_many_tries_as_for_one(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame(list(made_up_texts(300)), "lang string, text string")
    jobs = []
    for size in (3, 10**6):
        monkeypatch.setattr(collocations, "TRIE_PHRASES", size)
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "count phrases")
        collocations.count_frequent(docs, str(tmp_path / group), 5)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert abs(jobs[0] - jobs[1]) <= 2  # adaptive execution may split a query into a job more or less


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(collocations.count_frequent(docs, str(tmp_path / "none"))).count() == 0


def test_trie_finds_each_phrase_once():
    draw = np.random.default_rng(2)
    letters = draw.integers(1, 1 << 63, 300, dtype=np.uint64)
    phrases = sorted({tuple(np.minimum(draw.geometric(0.03, draw.integers(1, 5)), 299).tolist()) for _ in range(5000)})
    first = np.cumsum([0, *map(len, phrases)])
    hashes = letters[np.concatenate(phrases)]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    seen = collocations.build_trie(hashes, first).count(collocations.Places(None, hashes, left), len(phrases))
    counts = Counter(p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 1, len(p) + 1))
    assert seen.tolist() == [counts[p] for p in phrases]


def test_job_on_every_document(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["lang", "text"])
    assert sorted(map(tuple, collocations_job(spark, sf001).collect())) == expected(
        list(zip(*(c.to_pylist() for c in rows.columns), strict=True)))
