"""Incremental removal of lines that many documents share.

``LineIndex`` keeps an exact table of how many documents hold each line, and
cuckoo filters, one for each shard of the key space, of the lines that enough
documents hold. Documents can be inserted and deleted again: counts go up or
down, and lines that cross the threshold enter or leave their filter, so any
update can be undone. ``dedup`` asks the filters first, so that only lines that
are almost surely frequent meet the exact table.

Counts are summed before they are shuffled, and documents meet frequent lines
in ordinary joins, so a line that most documents hold is no heavier for any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.edits import edit_texts

SPACE = b" \t\n\x0b\x0c\r"
SLOTS = 4
MOVES = 500


class CuckooFilter:
    """A set of 64-bit hashes that may find a few it doesn't hold, and allows removals."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def with_room(cls, n: int) -> CuckooFilter:
        """An empty filter for ``n`` hashes at a load of at most 80 %."""
        return cls(np.zeros((1 << max(1, int(np.ceil(np.log2((n + 1) / (0.8 * SLOTS))))), SLOTS), np.uint16))

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets; either bucket follows from the other and the fingerprint."""
        mark = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        mask = np.uint64(len(self.table) - 1)
        one = hashes & mask
        return mark, one.astype(np.int64), (one ^ (mark.astype(np.uint64) * np.uint64(0x5BD1E995) & mask)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> bool:
        """False if the filter is too full; it must then be made anew."""
        random = np.random.default_rng(len(self.table))
        for mark, one, two in zip(*self._marks(hashes), strict=True):
            for _ in range(MOVES):
                at = one if not self.table[one].all() else two
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
                slot = random.integers(SLOTS)
                mark, self.table[at, slot] = self.table[at, slot], mark
                one = two = at ^ (int(mark) * 0x5BD1E995 & (len(self.table) - 1))
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for mark, one, two in zip(*self._marks(hashes), strict=True):
            at = one if (self.table[one] == mark).any() else two
            self.table[at, np.flatnonzero(self.table[at] == mark)[0]] = 0

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, two = self._marks(hashes)
        return ((self.table[one] == mark[:, None]) | (self.table[two] == mark[:, None])).any(axis=1)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space, A-Z as a-z; None if it is shorter than ``min_chars``."""
    line = line.strip(SPACE)
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


COUNTS = "shard int, key binary, n_docs long"
FILTERS = "shard int, filter binary"


class LineIndex:
    """Lines of at least ``min_chars`` code points, frequent from ``min_docs`` documents on.

    ``folder`` gets a subfolder for each version; every update writes a new one.
    ``shards`` should grow with the corpus: a task holds the filter of one shard.
    """

    def __init__(self, docs: DataFrame, folder: str, min_docs: int = 5, min_chars: int = 40, shards: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text"):
        self.spark, self.folder, self.version = docs.sparkSession, folder, 0
        self.min_docs, self.min_chars, self.id_col, self.text_col = min_docs, min_chars, id_col, text_col
        self.shards = shards or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.insert(docs)

    def _table(self, name: str) -> DataFrame:
        schema = COUNTS if name == "counts" else FILTERS
        if not self.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{self.version}/{name}")

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``; each row is a document of its own."""
        self._update(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Undo the insertion of ``docs``."""
        self._update(docs, -1)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """``(shard, ids, keys)``: the distinct keys of each document's long lines, packed by shard."""
        min_chars, shards = self.min_chars, self.shards

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, keys = [], []
                for i, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                    own = {key for line in (text.as_py() or b"").split(b"\n") if (key := line_key(line, min_chars))}
                    keys += own
                    ids += [i] * len(own)
                of = _hashes(keys) % np.uint64(shards)
                order = np.argsort(of, kind="stable")
                found, upto = np.unique(of[order], return_index=True)
                upto = pa.array(np.append(upto, len(keys)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.astype(np.int32)), pa.ListArray.from_arrays(upto, pa.array(ids, pa.int64()).take(pa.array(order))),
                    pa.ListArray.from_arrays(upto, pa.array(keys, pa.binary()).take(pa.array(order)))], ["shard", "ids", "keys"])

        return docs.select(F.col(self.id_col).cast("long").alias("id"), F.col(self.text_col).cast("binary").alias("text")
                           ).mapInArrow(run, "shard int, ids array<long>, keys array<binary>")

    def _update(self, docs: DataFrame, sign: int) -> None:
        old, to, min_docs = self._table("counts"), f"{self.folder}/{self.version + 1}", self.min_docs
        change = self._lines(docs).select("shard", F.explode("keys").alias("key")).groupBy("shard", "key").agg(F.count("*").alias("n"))
        new = change.select("shard", "key", (F.col("n") * sign).alias("n_docs"), F.lit(0).cast("long").alias("before")).unionByName(
            old.select("shard", "key", "n_docs", F.col("n_docs").alias("before"))).groupBy("shard", "key").agg(
                F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
        new.where("n_docs > 0 or before > 0").write.parquet(f"{to}/counts")
        counts = self.spark.read.schema(f"{COUNTS}, before long").parquet(f"{to}/counts")
        frequent = counts.where((F.col("n_docs") >= min_docs) | (F.col("before") >= min_docs))

        def change_filter(shard: tuple, old: pa.Table, keys: pa.Table) -> pa.Table:
            hashes = _hashes(keys.column("key").to_pylist())
            now, before = (keys.column(name).to_numpy() >= min_docs for name in ("n_docs", "before"))
            done = False
            if len(old):
                table = np.frombuffer(old.column("filter")[0].as_py(), np.uint16).reshape(-1, SLOTS).copy()
                own = CuckooFilter(table)
                own.remove(hashes[before & ~now])
                done = own.add(hashes[now & ~before])
            room = int(now.sum())
            while not done:
                own, room = CuckooFilter.with_room(room), 2 * room + 1
                done = own.add(hashes[now])
            return pa.table([pa.array([shard[0].as_py()], pa.int32()), pa.array([own.table.tobytes()])], ["shard", "filter"])

        self._table("filters").groupBy("shard").cogroup(
            frequent.groupBy("shard")).applyInArrow(change_filter, FILTERS).write.parquet(f"{to}/filters")
        self.version += 1

    def _frequent_lines(self, docs: DataFrame) -> DataFrame:
        """``(id, key)`` of lines in ``docs`` that the filters hold."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, keys, table in zip(*(batch.column(name) for name in ("ids", "keys", "filter")), strict=True):
                    own = CuckooFilter(np.frombuffer(table.as_py(), np.uint16).reshape(-1, SLOTS))
                    found = pa.array(own.holds(_hashes(keys.values.to_pylist())))
                    yield pa.RecordBatch.from_arrays([ids.values.filter(found), keys.values.filter(found)], ["id", "key"])

        return self._lines(docs).join(self._table("filters"), "shard").select("ids", "keys", "filter").mapInArrow(
            run, "id long, key binary")

    def dedup(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that are frequent in the index, except in the largest id of ``docs`` that holds them.

        Adds ``n_lines`` (before) and ``n_dropped``, and replaces columns of these
        names. Lines that stay are joined by ``\\n``. A null or empty text is one
        empty line, and a null text stays null. Rows with equal ids keep and lose
        the same lines; a null id ranks below all others.
        """
        lines, min_chars = self._frequent_lines(docs), self.min_chars
        exact = self._table("counts").where(F.col("n_docs") >= self.min_docs).select("key")
        last = lines.groupBy("key").agg(F.max("id").alias("last")).join(exact, "key")
        drops = lines.join(last, "key").where("last is not null and (id is null or id < last)")
        drops = drops.groupBy("id").agg(F.collect_set("key").alias("mark"))

        def drop(text: bytes, keys: list[bytes] | None) -> tuple[bytes, int, int]:
            lines, known = text.split(b"\n"), set(keys or ())
            kept = [line for line in lines if line_key(line, min_chars) not in known] if known else lines
            return b"\n".join(kept), len(lines), len(lines) - len(kept)

        return edit_texts(docs, drops, {"id": F.col(self.id_col).cast("long")}, drop, ("n_lines", "n_dropped"), self.text_col)
