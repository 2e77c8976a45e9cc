"""Text quality by learned subword embeddings.

A text is the average of the vectors of its words and of the n-grams of 3 to 5
UTF-8 bytes inside them, each looked up by hash, and of a mark for every word
that follows itself; a softmax over two classes tells how likely the text is of
good quality. Vectors and softmax are trained
together by stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import Block, byte_values, find_words, prefix_sums, span_hashes, text_blocks

BUCKETS, SIZE, NGRAMS = 1 << 17, 16, (3, 4, 5)
#: The vector of a word that follows itself.
AGAIN = 0


class Model(NamedTuple):
    vectors: np.ndarray  # BUCKETS x SIZE
    weights: np.ndarray  # SIZE x 2
    bias: np.ndarray

    def probabilities(self, texts: np.ndarray) -> np.ndarray:
        """The probability of class 1 for averaged vectors."""
        logits = texts @ self.weights + self.bias
        return 1 / (1 + np.exp(np.clip(logits[..., 0] - logits[..., 1], -500, 500)))


def _subwords(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of the distinct word at every place, where texts begin, and the buckets of each distinct word."""
    words = find_words(block)
    sums = prefix_sums(byte_values(block.data))
    hashes, first, of = np.unique(span_hashes(sums, words.starts, words.ends), return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    owners, buckets = [np.arange(len(hashes))], [hashes % np.uint64(BUCKETS)]
    for n in NGRAMS:
        counts = np.maximum(sizes - n + 1, 0) * (sizes > n)
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners.append(np.repeat(np.arange(len(hashes)), counts))
        buckets.append(span_hashes(sums, at, at + n) % np.uint64(BUCKETS))
    return of, words.first, np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def _averages(block: Block, vectors: np.ndarray) -> np.ndarray:
    """The averaged vector of every text in the block; zero for a text without words."""
    of, first, owners, buckets = _subwords(block)
    words = np.zeros((owners.max(initial=-1) + 1, SIZE + 1), np.float32)
    order = np.argsort(owners, kind="stable")
    if len(order):
        starts = np.flatnonzero(np.append(True, np.diff(owners[order])))
        for a in range(0, len(starts), 50_000):  # some words at a time, for memory
            part = order[starts[a]:starts[a + 50_000] if a + 50_000 < len(starts) else None]
            words[a:a + 50_000, :SIZE] = np.add.reduceat(vectors[buckets[part]], starts[a:a + 50_000] - starts[a])
        words[:, SIZE] = np.bincount(owners)
    out = np.zeros((len(first) - 1, SIZE + 1))
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        out[i] = words[of[a:b]].sum(axis=0, dtype=np.float64)
        again = (of[a:b][1:] == of[a:b][:-1]).sum()
        out[i] += again * np.append(vectors[AGAIN], 1)
    return out[:, :SIZE] / np.maximum(out[:, SIZE:], 1)


def train(texts: list[str | None], labels: list[int], steps: int = 24_000, rate: float = 2.0, seed: int = 1) -> Model:
    """Learn from texts and their classes, 0 or 1; the same rows in the same order give the same model."""
    random = np.random.default_rng(seed)
    model = Model(random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32), np.zeros((SIZE, 2)), np.zeros(2))
    rows = []
    for block in text_blocks(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), size=1):
        of, _, owners, buckets = _subwords(block)
        found, place = np.unique(np.append(buckets, AGAIN), return_inverse=True)
        counts = np.bincount(place, np.append(np.bincount(of)[owners], (of[1:] == of[:-1]).sum()))
        rows.append((found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    for step in range(steps if rows else 0):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        i = order[step % len(rows)]
        found, shares = rows[i]
        text = shares @ model.vectors[found]
        error = model.probabilities(text) - labels[i]
        change, now = np.array([-error, error]), rate * (1 - step / steps)
        back = model.weights @ change
        model.weights[:] -= 0.1 * now * np.outer(text, change)
        model.bias[:] -= 0.01 * now * change
        model.vectors[found] -= (now * np.outer(shares, back)).astype(np.float32)
    return model


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of class 1 (replacing a column of this name).

    Null and empty texts get the score of a text about which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    columns = [c for c in docs.columns if c != "score"]
    schema = docs.select(*(f"`{c}`" for c in columns)).withColumn("score", F.lit(0.0)).schema
    rows = docs.select(F.col(f"`{text_col}`").alias("text"), *(F.col(f"`{c}`").alias(f"column {i}") for i, c in enumerate(columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            scores = [own.probabilities(_averages(block, own.vectors)) for block in text_blocks(batch)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*columns, "score"])

    return rows.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int = 4000, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[str | None], list[int]]:
    """Texts and labels of about ``most`` labelled documents, chosen by a hash of their ids.

    Only this sample, whose size is bounded, is broadcast and comes to the driver.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(id_col), "label").limit(most))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select(id_col, "text", "label")
    rows = sorted(rows.limit(2 * most).collect(), key=lambda row: (row[0], row["label"], row["text"] or ""))
    return [row["text"] for row in rows], [row["label"] for row in rows]
