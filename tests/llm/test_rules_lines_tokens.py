"""Quality rules, line dedup and byte-level BPE against plain Python on small made-up rows."""

import re
import uuid

import numpy as np
import pytest

from reelflow.llm import byte_bpe, line_dedup, quality_rules

SPACES = " \t\n\x0b\x0c\r"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE = "This made-up line is long enough to count as a shared line"
TEXTS = [
    (1, "a b c a b c d\n\n a b c \nx # y"), (2, None), (3, ""), (4, " \t\n "), (4, " \t\n "), (None, "one two"),
    (5, "It's we'll  they'ven 'same x 漢字 é١٣ !?'s\r\n\x1c end "), (6, "word " * 30_000), (7, "z" * 50_000),
    *((i, f"  {LINE.upper()}\t\nown line {i}\n{LINE}") for i in range(10, 16)), (15, f"{LINE}\nagain"), (None, LINE),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(TEXTS)],
                                 "doc_id long, text string, words string, n_lines long").repartition(3)


@pytest.fixture
def folder(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


def expected_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {j for found in windows.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated))


def test_ledger_measures_every_text(docs):
    rows = quality_rules.ledger(docs).select(
        "row.n_lines", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words").collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == {k: expected_measures(t) for k, (_, t) in enumerate(TEXTS)}


def test_policies_and_ablations_agree_with_the_ledger(docs):
    book = quality_rules.ledger(docs)
    rows = book.select("failed", quality_rules.passes("v1").alias("v1"), quality_rules.passes("base").alias("base")).collect()
    assert all(row.v1 == (row.failed == 0) and row.base == (row.failed & 3 == 0) for row in rows)
    for row in quality_rules.ablations(book, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(row["rule"])
        assert row.n_failed == sum(bool(x.failed & bit) for x in rows)
        assert row.n_only == sum(x.failed == bit for x in rows)
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def expected_lines(texts, counted):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    documents = [{key(line) for line in (t or "").split("\n")} for _, t in counted]
    out = []
    for i, text in texts:
        kept = []
        for line in (text or "").split("\n"):
            k = key(line)
            holders = [-1 if j is None else j for j, t in texts if k in {key(x) for x in (t or "").split("\n")}]
            if len(k) < 40 or sum(k in own for own in documents) < 5 or (-1 if i is None else i) == max(holders):
                kept.append(line)
        out.append((i, text and "\n".join(kept)))
    return sorted(out, key=repr)


def test_line_dedup_drops_shared_lines_and_can_be_undone(docs, folder):
    index = line_dedup.LineIndex(docs, folder(), shards=3)
    result = index.dedup(docs)
    assert result.columns == ["doc_id", "text", "words", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text) for r in result.collect()), key=repr) == expected_lines(TEXTS, TEXTS)
    some = docs.where("doc_id in (10, 11, 12, 13)")
    index.delete(some)
    left = [(i, t) for i, t in TEXTS if i not in (10, 11, 12, 13)]
    assert sorted(((r.doc_id, r.text) for r in index.dedup(docs).collect()), key=repr) == expected_lines(TEXTS, left)
    index.insert(some)
    assert sorted(((r.doc_id, r.text) for r in index.dedup(docs).collect()), key=repr) == expected_lines(TEXTS, TEXTS)
    assert line_dedup.LineIndex(docs.limit(0), folder()).dedup(docs.limit(0)).count() == 0


def test_cuckoo_filter_holds_what_was_added_and_not_removed():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2)
    own = line_dedup.CuckooFilter.with_room(len(hashes) // 2)
    assert own.add(hashes[:10_000])
    assert own.holds(hashes[:10_000]).all() and own.holds(hashes[10_000:]).mean() < 0.01
    own.remove(hashes[:5_000])
    assert own.holds(hashes[5_000:10_000]).all() and own.holds(hashes[:5_000]).mean() < 0.01


def test_byte_bpe_matches_the_reference_encoder_and_decodes(spark, docs, folder):
    import tiktoken

    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks())
    encoder = tiktoken.Encoding("whole texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, folder()), ranks).collect()
    assert sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded)) for r in rows), key=repr) == sorted(
        ((i, encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t in TEXTS), key=repr)
    assert byte_bpe.encode(docs.limit(0), ranks, folder()).count() == 0
