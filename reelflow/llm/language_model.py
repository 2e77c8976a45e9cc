"""Document scores by masked pseudo-likelihood.

A small network predicts each token from the tokens around it, on both sides. A
text's score is the sum of the logarithms of the probabilities that it gives to
the text's own tokens, each one masked in turn.

The network knows the corpus's most frequent words, counted over all documents,
and for all other words a class by hash. Such a word's probability is that of its
class times the word's share of the class, from the counts of all words of the
corpus. That table grows with the corpus and stays distributed: only words above
a fixed share of the corpus are looked up next to the texts, and the others are
joined to it.

A token's probability is that of its group times its own within the group, so that
each place costs two short rows of scores in place of one for the whole vocabulary.

Training predicts every place of the corpus once. In every round each task trains
its own copy of the network in numpy, on the round's share of the places of its
own documents, and the copies are averaged by their number of places, in shuffled
slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reelflow.llm.blocks import Block, find_words, text_blocks, word_hashes

#: Frequent words; classes of the others, a power of two; size of the hidden layer; places that are looked at.
WORDS, CLASSES, HIDDEN, AROUND = 448, 64, 32, (-2, -1, 1, 2)
VOCABULARY = WORDS + CLASSES
#: Tokens of a group, which follow each other in the vocabulary, and the number of groups.
MEMBERS = 64
GROUPS = VOCABULARY // MEMBERS
#: Stands beyond the ends of a text.
EDGE = VOCABULARY
BATCH, RATE = 256, 0.5
#: Places that are scored at once.
SCORED = 4096
#: A word that is at least one in this many of the corpus is common. There are at most as many common words.
COMMON = 1 << 20


class Model(NamedTuple):
    known: np.ndarray  # sorted hashes of the frequent words
    context: np.ndarray  # what each token adds to the hidden layer, by its place: len(AROUND) x VOCABULARY + 1 x HIDDEN
    hidden: np.ndarray
    groups: np.ndarray  # HIDDEN + 1 x GROUPS; the last row, here and below, is added whatever the hidden layer
    members: np.ndarray  # GROUPS x HIDDEN + 1 x MEMBERS

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        rare = WORDS + (hashes & np.uint64(CLASSES - 1)).astype(np.int64)
        return np.where(self.known[at] == hashes, at, rare) if len(self.known) else rare

    def layers(self, near: np.ndarray, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hidden layer, with a column of ones, and the scores of all groups and of the members of each place's group.

        Exponentials of scores are in proportion to probabilities. ``spans`` is from ``group_spans``.
        """
        layer = np.ones((near.shape[1], HIDDEN + 1), np.float32)
        hidden = self.hidden + self.context[0].take(near[0], axis=0)
        for k in range(1, len(AROUND)):
            hidden += self.context[k].take(near[k], axis=0)
        np.tanh(hidden, out=layer[:, :HIDDEN])
        groups, members = layer @ self.groups, np.empty((len(layer), MEMBERS), np.float32)
        for group, a, b in spans:
            np.matmul(layer[a:b], self.members[group], out=members[a:b])
        for scores in (groups, members):
            if np.abs(scores).max() > 80:  # exponentials could overflow
                scores -= scores.max(axis=1, keepdims=True)
        return layer, groups, members

    def logs(self, tokens: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The logarithm of each token's probability."""
        out = np.zeros(len(tokens))
        for a in range(0, len(tokens), SCORED):
            order, spans = group_spans(tokens[a:a + SCORED])
            at = a + order
            _, *levels = self.layers(near[:, at], spans)
            for scores, own in zip(levels, np.divmod(tokens[at], MEMBERS), strict=True):
                out[at] += scores[np.arange(len(at)), own] - np.log(np.exp(scores).sum(axis=1))
        return out


class LanguageModel(NamedTuple):
    network: Model
    counts: DataFrame  # (word, n) of the whole corpus
    common: np.ndarray  # sorted hashes of the common words
    common_logs: np.ndarray  # logarithms of their counts
    class_logs: np.ndarray  # logarithms of the classes' counts, each with one place for words that the corpus doesn't have


def new_model(known: np.ndarray, shares: np.ndarray, seed: int = 1) -> Model:
    """An untrained network that expects each token as often as it occurs."""
    random = np.random.default_rng(seed)
    shares = np.maximum(shares, 1e-7).reshape(GROUPS, MEMBERS)
    context = random.normal(0, 0.1, (len(AROUND), VOCABULARY + 1, HIDDEN))
    groups, members = random.normal(0, 0.1, (HIDDEN + 1, GROUPS)), random.normal(0, 0.1, (GROUPS, HIDDEN + 1, MEMBERS))
    groups[-1], members[:, -1] = np.log(shares.sum(axis=1)), np.log(shares)
    return Model(np.sort(known), context.astype(np.float32), np.zeros(HIDDEN, np.float32), groups.astype(np.float32),
                 members.astype(np.float32))


def own_copy(arrays: tuple[np.ndarray, ...]) -> Model:
    """A model of its own from the arrays of a broadcast one, to be trained.

    Arrays that were sent to a task have a data type object of their own, with which
    numpy's ``subtract.at`` takes over ten times as long; ``copy`` would keep it.
    """
    return Model(*(x.astype(x.dtype.type) for x in arrays))


def group_spans(tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts the tokens of each group side by side, and ``(group, first, end)`` of each group in it."""
    groups = (tokens // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return np.argsort(groups, kind="stable"), [(g, a, b) for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]


def round_places(first: np.ndarray, number: int, rounds: int) -> np.ndarray:
    """The places of a block of texts that round ``number`` predicts: one in ``rounds`` of each text, others in each round."""
    places = np.arange(first[-1])
    return places[(places - np.repeat(first[:-1], np.diff(first))) % rounds == number]


def _near(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The tokens around each place of a block of texts, in the order of ``AROUND``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(AROUND), len(tokens)), EDGE)
    for k, step in enumerate(AROUND):
        to, of = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        out[k, to] = np.where(text[to] == text[of], tokens[of], EDGE)
    return out


def learn(model: Model, tokens: np.ndarray, near: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the given places; changes the model."""
    order, spans = group_spans(tokens)
    near = near[:, order]
    layer, *errors = model.layers(near, spans)
    for error, own in zip(errors, np.divmod(tokens[order], MEMBERS), strict=True):
        np.exp(error, out=error)
        error *= np.float32(rate / len(tokens)) / error.sum(axis=1, keepdims=True)
        error[np.arange(len(tokens)), own] -= np.float32(rate / len(tokens))
    groups, members = errors
    back = groups @ model.groups[:-1].T
    model.groups[:] -= layer.T @ groups
    for group, a, b in spans:
        back[a:b] += members[a:b] @ model.members[group, :-1].T
        model.members[group] -= layer[a:b].T @ members[a:b]
    back *= 1 - layer[:, :-1] ** 2
    model.hidden[:] -= back.sum(axis=0)
    back *= 4
    for k in range(len(AROUND)):
        np.subtract.at(model.context[k].reshape(-1), (near[k][:, None] * HIDDEN + np.arange(HIDDEN)).reshape(-1), back.reshape(-1))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: a hash of every word of the corpus and how often it occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words, counts = np.unique(word_hashes(block, find_words(block)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encoded(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and tokens of a block's words, and where each text's words begin."""
    words = find_words(block)
    hashes = word_hashes(block, words)
    return hashes, model.tokens(hashes), words.first


def train(docs: DataFrame, rounds: int = 2, text_col: str = "text", common: int = COMMON) -> LanguageModel:
    """A model trained on all texts; null texts have no words."""
    counts = word_counts(docs, text_col).persist(StorageLevel.DISK_ONLY)
    classes = np.zeros(CLASSES)
    for row in counts.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1)).cast("int").alias("class")).agg(F.sum("n").alias("n")).collect():
        classes[row["class"]] = row["n"]
    table = counts.where(F.col("n") >= classes.sum() / common).toArrow()
    words, n = table.column("word").to_numpy(), table.column("n").to_numpy()
    top = np.lexsort((words, -n))[:WORDS]
    words = words.view(np.uint64)
    top = top[np.argsort(words[top])]
    np.subtract.at(classes, (words[top] & np.uint64(CLASSES - 1)).astype(np.int64), n[top])
    total = np.ones(VOCABULARY)
    total[:len(top)] += n[top]
    total[WORDS:] += classes
    network = new_model(words[top], total / total.sum())
    for number in range(rounds):
        network = _round(docs.select(F.col(text_col).alias("text")), network, number, rounds)
    order = np.argsort(words)
    return LanguageModel(network, counts, words[order], np.log(n[order]), np.log(classes + 1))


def _round(texts: DataFrame, model: Model, number: int, rounds: int) -> Model:
    shared = texts.sparkSession.sparkContext.broadcast(tuple(model))
    parts = len(model) - 1

    def train_copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = own_copy(shared.value), 0
        random = np.random.default_rng(number)
        for batch in batches:
            for block in text_blocks(batch):
                _, tokens, first = _encoded(block, own)
                near, places = _near(tokens, first), random.permutation(round_places(first, number, rounds))
                for a in range(0, len(places), BATCH):
                    at = places[a:a + BATCH]
                    learn(own, tokens[at], near[:, at], RATE / (1 + number))
                seen += len(places)
        if seen:
            yield pa.RecordBatch.from_arrays([
                pa.array(range(parts), pa.int32()), pa.array([x.astype(np.float64).tobytes() for x in own[1:]], pa.binary()),
                pa.array([seen] * parts)], ["part", "weights", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = {}, {}
        for batch in batches:
            for part, weights, n in zip(*(batch.column(name) for name in ("part", "weights", "n")), strict=True):
                part, n = part.as_py(), n.as_py()
                sums[part] = sums.get(part, 0) + np.frombuffer(weights.as_py()) * n
                seen[part] = seen.get(part, 0) + n
        for part in sums:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums[part].tobytes()], pa.binary()),
                                              pa.array([seen[part]])], ["part", "weights", "n"])

    schema = "part int, weights binary, n long"
    rows = texts.mapInArrow(train_copy, schema).repartition("part").mapInArrow(add, schema).collect()
    new = {row["part"]: np.frombuffer(row["weights"]) / row["n"] for row in rows}
    return Model(model.known, *(new[i].reshape(x.shape).astype(np.float32) if i in new else x for i, x in enumerate(model[1:])))


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, log_likelihood)`` for every row of ``docs``; zeros for null texts and texts without words.

    A word that the corpus doesn't have counts as if it stood there once.
    """
    network, counts, *tables = model
    shared = docs.sparkSession.sparkContext.broadcast((tuple(network), *tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        weights, common, common_logs, class_logs = shared.value
        own, number = Model(*weights), TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch):
                hashes, tokens, first = _encoded(block, own)
                logs = np.zeros(len(tokens) + 1)
                logs[1:] = own.logs(tokens, _near(tokens, first))
                rare = np.flatnonzero(tokens >= WORDS)
                logs[rare + 1] -= class_logs[tokens[rare] - WORDS]
                at = np.searchsorted(common, hashes[rare])
                known = np.append(common, np.uint64(0))[at] == hashes[rare]
                known &= at < len(common)
                logs[rare[known] + 1] += common_logs[at[known]]
                sums, joined = np.cumsum(logs), rare[~known]
                # a row for each text, whose number stands in for a word, and one for each word to be joined
                rows = np.arange(number, number + len(first) - 1)
                number += len(rows)
                text = np.searchsorted(first, joined, "right") - 1
                none = pa.nulls(len(joined), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows, rows[text]])), pa.array(np.concatenate([rows, hashes[joined].view(np.int64)])),
                    pa.concat_arrays([batch.column("id")[block.first:block.last], none]),
                    pa.concat_arrays([pa.array(np.diff(first)), none]),
                    pa.concat_arrays([pa.array(sums[first[1:]] - sums[first[:-1]]), none.cast(pa.float64())])],
                    ["row", "word", "doc_id", "n_tokens", "log"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "row long, word long, doc_id long, n_tokens long, log double")
    return rows.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("log", F.log("n"))).alias("log_likelihood")).drop("row")
