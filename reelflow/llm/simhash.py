"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint is split into three segments of at most 23 bits. If two
fingerprints differ in at most five bits, at least two segments differ in at
most two bits each. The Golay code has a codeword within three bits of any
23-bit word; a word gets the indices of its nearest codewords (one, or six at
equal distance), and two words at most two bits apart always share one. So
near fingerprints share a pair of codeword indices, 24 bits of key, whatever
bits differ. Fingerprints that share a key are compared.

Only distinct fingerprints are compared, so copies cost nothing, and a key
yields the links that hold its fingerprints together, never all pairs. Keys are
dealt to groups of bounded size: where one holds too many fingerprints, they are
split into parts, and each two parts are compared in a group of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import find_words, text_blocks
from reelflow.operators.graph import link_components

#: The widest distance for which every link is found.
MAX_BITS = 5
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
#: Fingerprints of one key up to which all are compared with all at once.
SMALL = 32
#: Keys, 12 bytes each with its fingerprint, that one group compares at most, chance aside.
GROUP_KEYS = 4_000_000
#: Keys of a fingerprint on average: 5.3 codewords are nearest to a segment, and there are three pairs of segments.
KEYS_EACH = 85


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@lru_cache(1)
def _nearest() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error patterns that lead to the nearest codewords, and how many there are."""
    patterns, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(23), weight)])
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist(), strict=True):
            if weight < 4 or bin(patterns[syndrome, 0]).count("1") == 3:
                patterns[syndrome, counts[syndrome]] = error
                counts[syndrome] += 1
    return patterns, counts


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word a row of up to six 12-bit indices of its nearest codewords, and their number."""
    patterns, counts = _nearest()
    of = _syndromes(words)
    return (words.astype(np.int64)[:, None] ^ patterns[of]) >> 11, counts[of]


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the position of the fingerprint that each belongs to."""
    found = [codeword_indices((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)) for at, size in SEGMENTS]
    keys, owners = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        (one, n), (two, m) = found[a], found[b]
        used = (np.arange(6)[None, :, None] < n[:, None, None]) & (np.arange(6)[None, None, :] < m[:, None, None])
        key = (one[:, :, None] << 12 | two[:, None, :]) + (pair << 24)
        keys.append(key[used].astype(np.uint32))
        owners.append(np.repeat(np.arange(len(prints)), n * m))
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint LONG)`` for every row of ``docs``.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the
    text's ``shingle``-word sequences, repeats included. A shorter text is one
    sequence; a text without words, or null, has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash64 = xxhash.xxh64_intdigest
        for batch in batches:
            out = np.zeros(len(batch), np.uint64)
            for block in text_blocks(batch):
                words = find_words(block)
                data = block.data.copy()
                capital = (data >= 65) & (data <= 90)
                data[capital] += 32
                sizes = words.ends - words.starts
                upto = np.concatenate([[0], np.cumsum(sizes + 1)])  # of each word in the text joined by single blanks
                joined = np.full(upto[-1], 32, np.uint8)
                joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[
                    np.arange(sizes.sum()) + np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes)]
                joined, upto = joined.tobytes(), upto.tolist()
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    if a == b:
                        continue
                    size = min(shingle, b - a)
                    hashes = np.array([hash64(joined[x:y - 1], 42) for x, y in zip(upto[a:b - size + 1], upto[a + size:b + 1], strict=True)], "<u8")
                    out[block.first + i] = _majority(hashes)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, fingerprint long")


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    total = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 65536):
        total += np.unpackbits(hashes[a:a + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def _joined(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect those of ``prints`` that chains of at most ``bits`` differing bits connect.

    A fingerprint is compared with all others at once. Members of the largest
    group found so far need no turn of their own: what they are near to finds them.
    """
    group, done = np.arange(len(prints)), np.zeros(len(prints), bool)
    while True:
        largest = np.bincount(group).argmax()
        turn = np.flatnonzero(~done & (group != largest)) if done.any() else np.arange(1)
        if not len(turn):
            return
        at = turn[0]
        done[at] = True
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[at]) <= bits)
        groups, first = np.unique(group[near], return_index=True)
        new = groups != group[at]
        yield np.full(new.sum(), prints[at]), prints[near[first[new]]]
        group[np.isin(group, groups)] = group[at]


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Those of the links that are needed to connect what all of them connect, from small values to large."""
    pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
    nodes, ends = np.unique(pairs, return_inverse=True)
    up, kept = list(range(len(nodes))), []
    for i, (x, y) in enumerate(ends.reshape(-1, 2).tolist()):
        while up[x] != x:
            up[x] = x = up[up[x]]
        while up[y] != y:
            up[y] = y = up[up[y]]
        if x != y:
            up[max(x, y)] = min(x, y)
            kept.append(i)
    return pairs[kept]


def _slices(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(slices)).astype(np.int64)


def _dealt(keys: np.ndarray, prints: np.ndarray, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the groups that compare the keys, and the positions of the keys that go there.

    ``parts`` says into how many parts each slice of the keys is split by
    fingerprint. A slice of one part is a group; of more, each two parts are.
    """
    of = _slices(keys, len(parts))
    yield of[parts[of] == 1], np.flatnonzero(parts[of] == 1)
    split = np.flatnonzero(parts[of] > 1)
    of, n = of[split], parts[of[split]]
    part = (prints[split] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % n
    for other in range(n.max(initial=0)):
        at = np.flatnonzero((part != other) & (other < n))
        pair = np.minimum(part[at], other) * n[at] + np.maximum(part[at], other)
        yield of[at] + len(parts) * pair, split[at]


def links(prints: DataFrame, bits: int = 4, group_keys: int = GROUP_KEYS) -> DataFrame:
    """``(a, b)``: fingerprints at most ``bits`` apart, enough of them to connect all that such links connect.

    ``prints`` has distinct values in its column ``fingerprint``; it is read three times. The driver
    learns only which slices of the keys are over ``group_keys``, the most that a group compares.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"links are complete for distances up to {MAX_BITS} bits")
    slices = max(4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), prints.count() * KEYS_EACH // group_keys * 2)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slices, np.int64)
        for batch in batches:
            keys, _ = fuzzy_keys(batch.column("fingerprint").to_numpy().view(np.uint64))
            total += np.bincount(_slices(keys, slices), minlength=slices)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["slice", "n"])

    parts = np.ones(slices, np.int64)
    sizes = prints.select("fingerprint").mapInArrow(measure, "slice long, n long").groupBy("slice").agg(F.sum("n").alias("n"))
    for row in sizes.where(F.col("n") > group_keys).toLocalIterator():
        parts[row.slice] = -(-2 * row.n // group_keys)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            keys, owners = fuzzy_keys(own)
            own = own[owners]
            for groups, at in _dealt(keys, own, parts):
                order = np.argsort(groups, kind="stable")
                found, upto = np.unique(groups[order], return_index=True)
                upto, at = np.append(upto, len(order)).tolist(), at[order]
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(upto[:-1], upto[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(found), cut(keys[at]), cut(own[at])], ["slice", "keys", "prints"])

    def compare(table: pa.Table) -> pa.Table:
        keys, own = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
                     for name, kind in (("keys", np.uint32), ("prints", np.uint64)))
        order = np.argsort(keys, kind="stable")
        keys, own = keys[order], own[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        one, two = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        rest = np.repeat(np.where(sizes <= SMALL, sizes, 0), sizes) - (np.arange(len(keys)) - np.repeat(starts, sizes))
        for step in range(1, SMALL):
            at = np.flatnonzero(rest > step)
            near = at[np.bitwise_count(own[at] ^ own[at + step]) <= bits]
            one.append(own[near])
            two.append(own[near + step])
        for a, n in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
            for x, y in _joined(own[a:a + n], bits):
                one.append(x)
                two.append(y)
        pairs = _forest(np.concatenate(one), np.concatenate(two)).view(np.int64)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    packed = prints.select("fingerprint").mapInArrow(spread, "slice long, keys binary, prints binary")
    return packed.groupBy("slice").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, folder: str, shingle: int = 4, bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links between fingerprints at most
    ``bits`` apart lead to, the row's own included; null only if all of them are
    null. The fingerprints are written to ``folder``, which must not exist.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle, id_col, text_col).write.parquet(f"{folder}/rows")
    marked = spark.read.schema("id long, fingerprint long").parquet(f"{folder}/rows")
    marked.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("fingerprint long, first long").parquet(f"{folder}/distinct")
    groups = link_components(links(distinct, bits).checkpoint(), "a", "b")
    known = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component_id", "fingerprint").alias("group"))
    first = known.groupBy("group").agg(F.min("first").alias("component_id"))
    return marked.join(known.join(first, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id")
