"""Near duplicates, repeated passages and benchmark text against plain Python on small made-up rows."""

import random
import re
import uuid

import numpy as np
import pytest
import xxhash

from reelflow.llm import decontaminate, repeats, shards, simhash, suffix_trees
from reelflow.operators.graph import link_components


@pytest.fixture
def folder(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


def made_up_texts(n=250):
    """Texts pasted from a few passages, with periodic ones, nulls, empty ones and equal or missing ids."""
    draw = random.Random(3)
    base = ["".join(draw.choice("ab ") for _ in range(120)) for _ in range(6)]
    rows = []
    for _ in range(n):
        text = "".join(draw.choice(base)[(a := draw.randrange(60)):a + draw.randrange(5, 80)] for _ in range(draw.randrange(6)))
        text = "ab " * draw.randrange(1, 40) if draw.random() < 0.1 else text
        rows.append((draw.randrange(200) if draw.random() > 0.03 else None, text if draw.random() > 0.03 else None))
    return rows


def trees(docs, folder, window, words, earlier):
    return suffix_trees.drop_repeated_words(docs, folder, window).withColumnRenamed("n_words", "n_symbols")


@pytest.mark.parametrize(("words", "earlier", "window", "drop", "crowded"), [
    (True, True, 12, repeats.drop_repeats, None), (False, False, 40, repeats.drop_repeats, None),
    (True, True, 12, trees, 10_000), (True, True, 12, trees, 5), (True, True, 7, trees, 0)])
def test_repeated_passages(spark, folder, monkeypatch, words, earlier, window, drop, crowded):
    monkeypatch.setattr(shards, "SHARD_BYTES", 3000)
    monkeypatch.setattr(suffix_trees, "CROWDED", crowded)
    monkeypatch.setattr(suffix_trees, "TREE_WORDS", 500)
    rows = [*made_up_texts(), (500, "a b ab " * 4000), (501, "b ab a " * 3000)]  # these two are longer than a shard
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, shard int").repartition(4)
    number = lambda i: -1 if i is None else i
    found = sorted((number(r.doc_id), r.n_symbols, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in drop(docs, folder(), window, words, earlier).collect())
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) if words else (t or "").encode() for _, t in rows]
    seen = {}
    for (i, _), text in zip(rows, texts, strict=True):
        for k in range(len(text) - window + 1):
            seen.setdefault(text[k:k + window], []).append(number(i))
    expected = []
    for (i, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - window + 1):
            ids = seen[text[k:k + window]]
            if min(ids) < number(i) if earlier else len(ids) > 1:
                gone[k:k + window] = True
        kept = [x for x, out in zip(text, gone, strict=False) if not out]
        expected.append((number(i), len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()),
                         " ".join(kept).encode() if words else bytes(kept)))
    assert found == sorted(expected) and sum(row[2] for row in found)
    assert drop(docs.limit(0), folder(), window, words, earlier).count() == 0


def test_suffix_tree():
    draw = np.random.default_rng(2)
    sizes = draw.integers(1, 60, 40)
    words, stops = draw.integers(1, 3, sizes.sum()).astype(np.uint64), np.repeat(np.cumsum(sizes), sizes)
    tree = suffix_trees.suffix_tree(words, stops, np.arange(len(words)), 60)
    suffixes = [words[a:stops[a]].tolist() for a in tree.leaves]
    assert suffixes == sorted(suffixes)
    for a, b, common in zip(suffixes, suffixes[1:], tree.common, strict=False):
        assert a[:common] == b[:common] and a[common:common + 1] != b[common:common + 1] or a == b and common == len(a)


def test_near_fingerprints_always_share_a_key():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    changed = prints.copy()
    for i in range(len(changed)):
        for bit in draw.choice(64, simhash.MAX_BITS, replace=False):
            changed[i] ^= np.uint64(1 << int(bit))
    keys = [set() for _ in prints]
    for key, owner in zip(*simhash.fuzzy_keys(prints), strict=True):
        keys[owner].add(key)
    shared = {owner for key, owner in zip(*simhash.fuzzy_keys(changed), strict=True) if key in keys[owner]}
    assert len(shared) == len(prints)


def test_simhash_groups(spark, folder):
    draw = random.Random(5)
    rows = [(None, "x"), (3, None), (2, ""), (9, "x"), (9, "x")]
    for i in range(20, 320):
        words = [draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(1, 60))]
        rows += [(i, " ".join(words)), (i + 1000, " ".join(words).upper()), (i + 2000, " ".join([*words, "end"]))]
    prints = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group, values = list(range(len(rows))), np.array(prints, np.uint64)
    for i in range(len(rows)):
        near = {group[j] for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)}
        group = [min(near) if g in near else g for g in group]
    first = {g: min((i for (i, _), own in zip(rows, group, strict=True) if own == g and i is not None), default=None) for g in group}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [(r.id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs, folder()).collect()]
    assert sorted(found, key=repr) == sorted(((i, p, first[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)), key=repr)
    assert simhash.near_duplicates(docs.limit(0), folder()).count() == 0


def test_a_key_with_many_fingerprints_is_linked_without_all_pairs():
    prints = np.array([0b1111 << i for i in range(60)] + [1 << 63], np.uint64)
    links = [pair for a, b in simhash._joined(prints, 4) for pair in zip(a.tolist(), b.tolist(), strict=True)]
    connected = simhash._forest(*np.array(links, np.uint64).T)
    assert len(links) < 3 * len(prints) and len(np.unique(connected)) >= 60


def test_a_key_with_many_fingerprints_is_compared_in_parts(spark):
    draw = np.random.default_rng(2)
    prints = np.unique(np.concatenate([  # one crowd that shares keys, and others far from it
        np.uint64(5 << 40) ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 20, (400, 3), dtype=np.uint64), axis=1),
        draw.integers(0, 1 << 63, 200, dtype=np.uint64)]))
    keys, owners = simhash.fuzzy_keys(prints)
    parts = np.array([1, 3, 1, 5])
    groups = {}
    for numbers, at in simhash._dealt(keys, prints[owners], parts):
        for number, key, own in zip(numbers.tolist(), keys[at].tolist(), prints[owners[at]].tolist(), strict=True):
            groups.setdefault((number, key), set()).add(own)
    crowded = max(np.unique(keys).tolist(), key=lambda key: (keys == key).sum())
    together = {(a, b) for (_, key), own in groups.items() if key == crowded for a in own for b in own}
    assert len(together) == (keys == crowded).sum() ** 2

    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long").repartition(3)
    whole, split = ({tuple(r) for r in link_components(simhash.links(rows, 2, most), "a", "b").collect()} for most in (10 ** 6, 150))
    assert whole == split and len(whole) > 300


def test_benchmark_phrases_and_nearby_words(spark, folder):
    items = [(1, "One two three four five six seven eight nine ten eleven"), (2, "short item"), (3, None), (4, "!!")]
    phrase = "two three four five six seven eight nine ten eleven"
    rows = [(1, f"Start {phrase.upper()}, end"), (2, "one two three"), (3, None), (4, "a SHORT-item b"), (None, f"{phrase} short item"),
            (5, "short"), (6, "item")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, benchmark, folder()).collect()}
    assert found == {1: (12, 10, [1]), 2: (3, 0, []), 3: (0, 0, []), 4: (4, 2, [2]), None: (12, 12, [1, 2]), 5: (1, 0, []), 6: (1, 0, [])}
    near = spark.createDataFrame([(1, "short new item"), (2, "short a b c d item")], "doc_id long, text string")
    loose = decontaminate.contamination(near, benchmark, folder(), slop=1)
    assert {r.doc_id: r.contaminated for r in loose.collect()} == {1: True, 2: False}
    assert decontaminate.contamination(docs.limit(0), benchmark, folder()).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0), folder()).where("contaminated").count() == 0
