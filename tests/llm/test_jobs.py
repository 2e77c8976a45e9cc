"""The digests that the corpus jobs return, against plain Python on a small made-up table."""

import random
import re
import struct
from hashlib import sha256

import pytest

from reelflow.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def made_up_documents():
    """Texts of shared and own lines in mixed case, with nulls, empty texts and exact copies."""
    draw = random.Random(8)
    line = lambda: " ".join("".join(draw.choices("abcdeéß漢", k=draw.randrange(1, 6))) for _ in range(draw.randrange(3, 30)))
    shared = [line() for _ in range(12)]
    texts = ["\n".join(draw.choice((str.upper, str.lower, "  {} \t".format))(draw.choice(shared)) if draw.random() < 0.7 else line()
                       for _ in range(draw.randrange(1, 12))) for _ in range(70)]
    return dict(enumerate([None, "", " \n", *texts, *texts[:9]]))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    docs, root = made_up_documents(), str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    return root, {i: text or "" for i, text in docs.items()}


def result(job, spark, root):
    rows = job(spark, root).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}


def test_byte_bpe_digests(spark, corpus):
    import tiktoken

    root, docs = corpus
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks())
    encoder = tiktoken.Encoding("whole texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = {i: encoder.encode_ordinary(text) for i, text in docs.items()}
    assert result(jobs.byte_bpe_job, spark, root) == {
        i: (len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(docs[i])) for i, ids in tokens.items()}


def test_line_dedup_digests(spark, corpus):
    root, docs = corpus
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    owners = {}
    for i, text in docs.items():
        for line in text.split("\n"):
            owners.setdefault(key(line), set()).add(i)
    expected = {}
    for i, text in docs.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(owners[key(x)]) < 5 or max(owners[key(x)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert result(jobs.line_dedup_job, spark, root) == expected and any(row[1] for row in expected.values())


@pytest.mark.parametrize(("job", "split", "join", "window", "earlier"), [
    (jobs.repeated_words_job, words_of, " ".join, 50, True), (jobs.repeated_bytes_job, str.encode, bytes, 400, False)])
def test_repeated_passage_digests(spark, corpus, job, split, join, window, earlier):
    root, docs = corpus
    texts = {i: split(text) for i, text in docs.items()}
    seen = {}
    for i, text in texts.items():
        for k in range(len(text) - window + 1):
            seen.setdefault(tuple(text[k:k + window]), []).append(i)
    expected = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for k in range(len(text) - window + 1):
            found = seen[tuple(text[k:k + window])]
            if found[0] < i if earlier else len(found) > 1:
                gone[k:k + window] = [True] * window
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        kept = join([x for x, out in zip(text, gone, strict=True) if not out])
        expected[i] = (len(text), sum(gone), *([] if earlier else [spans]), digest(kept))
    assert result(job, spark, root) == expected and any(row[1] for row in expected.values())
