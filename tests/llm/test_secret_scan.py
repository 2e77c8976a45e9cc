"""Secrets in texts. All passwords, keys and tokens here are made up for the test."""

import hashlib
import os
import random
import re
import string

import pyarrow.parquet as pq

from reelflow.llm import secret_scan
from reelflow.llm.jobs import secret_scan_job

PATTERNS = {  # as a plain search over str, failing matches dropped
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
               lambda m: len(m[2]) >= 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16)}


def plain(text):
    found = [(m.start(), i, m.end()) for i, (pattern, long) in enumerate(PATTERNS.values()) for m in pattern.finditer(text or "") if long(m)]
    return [f"{list(PATTERNS)[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    rows = secret_scan.scan(docs, secret_scan.identifiers(docs), **options).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in row.secrets] for row in rows]


def test_patterns_equal_a_plain_search(spark):
    draw = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", "=", ": ", "abc123def456", "0123456789abcdef", "é",
             "AKIA", "AKIAMADEUP0123456", "ABCDEF", "x", "\n", "-_-", "deadbeef"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(600)] + [None, ""]
    got = [[f"{kind}:{a}:{b}" for kind, a, b in spans if kind != "novel"] for spans in found(spark, texts)]
    assert got == [plain(t) for t in texts]


def test_novel_strings_near_telling_words(spark):
    draw = random.Random(5)
    key = lambda: "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    secrets = [f'été client.auth_key({key()}, retries=3)' for _ in range(100)]
    plain_code = ["session timeout comes from application.properties.v2 on the server", "private folder /home/user/project1/settings",
                  "the key is your_api_key_here_123", "monkey " + key(), "no telling word before " + key(), "auth\n" + key()]
    spans = found(spark, secrets + plain_code)
    assert sum(s == [("novel", 20, 52)] for s in spans[:100]) >= 95 and not any(spans[100:])
    copies = found(spark, secrets[:1] * 300)  # copies of a leaked key don't make it a known identifier
    assert copies == [spans[0]] * 300


def test_names_that_many_strings_share_become_known(spark):
    draw = random.Random(6)
    docs = spark.createDataFrame([(f"auth module Qzvkwpjx{draw.randrange(10**6)}",) for _ in range(50)], "text string")
    assert b"Qzvkwpjx" in secret_scan.identifiers(docs) and b"Qzvkwpjx" not in secret_scan.identifiers(docs.limit(3))


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.scan(docs, secret_scan.identifiers(docs)).count() == 0
    text = "é word " * 400_000 + "token = abcdefabcdefabcd"
    assert found(spark, [text]) == [[("assign", 2_800_000, 2_800_024), ("hex", 2_800_008, 2_800_024)]]


def test_job_on_every_document(spark, sf001):
    rows = {r.doc_id: r for r in secret_scan_job(spark, sf001).collect()}
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    assert len(rows) == len(table)
    for row in table:
        base, got = plain(row["text"]), rows[row["doc_id"]]
        assert got.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (got.n_assign, got.n_access, got.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in PATTERNS)
        assert [s for s in got.spans.split(",") if s and not s.startswith("novel")] == base
