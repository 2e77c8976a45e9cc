"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pre-tokens, and a word is encoded only once however often
the corpus holds it. Each block of texts lists its distinct words and, for every
place in its documents, the number of the word that stands there. The words are
shuffled by their hash, so that all copies of a word meet in one task, which
encodes it; the ids are joined back to the blocks and put in the places.
Decoding looks ids up in the table of token bytes, which has one row for each
rank and is the only thing that is broadcast.

Ids are kept as ``tokens BINARY``, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.blocks import Block, byte_values, prefix_sums, span_hashes, text_blocks
from reelflow.llm.shards import write_buckets

#: Text whose words are listed together. Larger blocks repeat fewer words and need more memory.
BLOCK_BYTES = 8_000_000
LETTER, NUMBER, SPACE = 1, 2, 3
#: Stands between words; the byte 255 is in no UTF-8 text.
BETWEEN = b"\xff"


def default_ranks() -> str:
    """The GPT-2 style rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and a rank in each line."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


@lru_cache(1)
def _classes() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or none of them."""
    import regex

    table = np.zeros(0x110000, np.uint8)
    known = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for value, kind in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(kind, known):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = value
    table[0xD800:0xE000] = 0
    return table


def split_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which pre-tokens of the block start, and how many each text has.

    Pre-tokens are English contractions, runs of letters, of numbers or of other
    characters, each with one blank before it, and white space that is left.
    Together they make up the text.
    """
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(block.offsets) - 1, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(at, block.offsets)] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    last = space[:-1] & ~space[1:] & ~edge[1:-1]  # white space before a word of the same text
    start[:-1] |= last
    start[1:] &= ~(last & (points[:-1] == 0x20))
    quotes = np.flatnonzero(start & (points == 0x27))
    if len(quotes):
        near = np.zeros((3, len(quotes)), np.uint32)  # the next characters of the same text
        inside = np.ones(len(quotes), bool)
        for k in (1, 2):
            inside &= ~edge[np.minimum(quotes + k, len(points))]
            near[k, inside] = points[quotes[inside] + k]
        one = np.isin(near[1], [ord(c) for c in "stmd"])
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (near[1] == ord(a)) & (near[2] == ord(b))
        start[quotes[one | two] + 1] = False
        ends = np.concatenate([quotes[one] + 2, quotes[two] + 3])
        start[ends[ends < len(points)]] = True
    starts = at[start]
    return starts, np.diff(np.searchsorted(starts, block.offsets))


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit values, the bytes of each weight together."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").reshape(-1)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for all i."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


SPLIT = "block long, ids array<long>, sizes binary, places binary, slices binary, words array<binary>"


def _split_texts(slices: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            kept, size = [], 0
            for block in text_blocks(batch):
                starts, sizes = split_words(block)
                ends = np.append(starts[1:], len(block.data))[:len(starts)]
                hashes = span_hashes(prefix_sums(byte_values(block.data)), starts, ends)
                kept.append((block, starts, ends, sizes, hashes))
                size += len(block.data)
                if size >= BLOCK_BYTES or block.last == len(batch):
                    yield row(batch, kept, (task << 32) + n)
                    kept, size, n = [], 0, n + 1

    def row(batch: pa.RecordBatch, kept: list, number: int) -> pa.RecordBatch:
        coded = pa.array(np.concatenate([x[4] for x in kept])).dictionary_encode()
        places, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        first = np.zeros(len(hashes), np.int64)
        first[places[::-1]] = np.arange(len(places))[::-1]
        words, base = [], 0
        order = np.argsort(first)
        for block, starts, ends, _, _ in kept:
            own = order[np.searchsorted(first[order], base):np.searchsorted(first[order], base + len(starts))]
            text = block.data.tobytes()
            words += [text[a:b] for a, b in zip(starts[first[own] - base].tolist(), ends[first[own] - base].tolist(), strict=True)]
            base += len(starts)
        of = (hashes % np.uint64(slices)).astype(np.int64)
        sliced = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[sliced], np.arange(slices + 1))
        sliced = sliced.tolist()
        blobs = [BETWEEN.join([words[i] for i in sliced[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ids = batch.column("id")[kept[0][0].first:kept[-1][0].last]
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([_pack(np.concatenate([x[3] for x in kept]))]), pa.array([_pack(places)]), pa.array([_pack(of)]),
            pa.array([[blob or None for blob in blobs]], pa.list_(pa.binary()))],
            ["block", "ids", "sizes", "places", "slices", "words"])

    return rows


class _Codes(dict):
    """Ids of words as bytes; a word is encoded when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        # the pattern takes a word whole: it is already split from its text
        self.encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = np.array(self.encoding.encode_ordinary(word.decode("utf-8")), "<u4").tobytes()
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens)`` for every row of ``docs``, without special tokens.

    A null text counts as empty and has no tokens. Rows with equal or null ids
    stay apart. The split corpus is written to ``folder``, which must not exist.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # in buckets, so that the places stay where they are when ids are joined to them
    blocks = write_buckets(texts.mapInArrow(_split_texts(slices), SPLIT), "block", folder)
    table = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes(table.value)
        for batch in batches:
            counts, ids = [], []
            for words in batch.column("words"):
                found = [codes[word] for word in words.as_py().split(BETWEEN)]
                counts.append(_pack(np.fromiter(map(len, found), np.int64, len(found)) // 4))
                ids.append(_pack(np.frombuffer(b"".join(found), "<u4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("slice"), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                ["block", "slice", "counts", "codes"])

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("sizes", "places", "slices")}
                sizes, places, of = (_unpack(x.as_py()).astype(np.int64) for x in row.values())
                found = sorted(batch.column("found")[i].as_py() or [], key=lambda x: x["slice"])
                rank = np.zeros(len(of), np.int64)
                rank[np.argsort(of, kind="stable")] = np.arange(len(of))
                counts = np.concatenate([_unpack(x["counts"]) for x in found] or [np.zeros(0, np.uint32)]).astype(np.int64)
                codes = np.concatenate([_unpack(x["codes"]) for x in found] or [np.zeros(0, np.uint32)])
                begins, words = np.cumsum(counts) - counts, rank[places]
                ends, ids = np.cumsum(sizes), batch.column("ids")[i].values
                for a in range(0, len(sizes), 1000):  # some documents at a time, for memory
                    own = words[ends[a] - sizes[a]:ends[min(a + 1000, len(sizes)) - 1]]
                    tokens = codes[_ragged(begins[own], counts[own])].tobytes()
                    upto = np.concatenate([[0], np.cumsum(counts[own])]) * 4
                    at = upto[np.concatenate([[0], np.cumsum(sizes[a:a + 1000])])].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [ids[a:a + 1000], pa.array([tokens[x:y] for x, y in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                        ["doc_id", "tokens"])

    words = blocks.select("block", F.posexplode("words").alias("slice", "words")).where("words is not null")
    found = words.repartition("slice").mapInArrow(encode_words, "block long, slice int, counts binary, codes binary")
    found = found.groupBy("block").agg(F.collect_list(F.struct("slice", "counts", "codes")).alias("found"))
    return blocks.drop("words").join(found, "block", "left").mapInArrow(put_back, "doc_id long, tokens binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the column ``decoded BINARY``, the bytes that the tokens stand for; null where they are null.

    An id that is not in the table fails the job.
    """
    size = max(ranks.values()) + 1
    names: list[bytes | None] = [None] * size
    for token, rank in ranks.items():
        names[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(names)
    columns = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*(f"`{c}`" for c in columns)).withColumn("decoded", F.lit(None).cast("binary")).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(table.value, pa.large_binary())
        for batch in batches:
            out = []
            for packed in batch.column(tokens_col):
                ids = np.frombuffer(packed.as_py() or b"", "<u4")
                found = tokens.take(pa.array(ids))
                if found.null_count:
                    raise ValueError("an id is not in the token table")
                out.append(None if not packed.is_valid else found.buffers()[2].to_pybytes() if len(ids) else b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*columns, "decoded"])

    return encoded.select(*(f"`{c}`" for c in columns)).mapInArrow(look_up, schema)
