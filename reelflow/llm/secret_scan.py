"""Passwords, keys and tokens left in texts.

Three patterns find the usual forms: values assigned to a telling name, access
key ids and long hex strings. Other strings near a telling word are judged by
their novelty: how many bytes they add to the compressed text around them. The
compressor is primed with a dictionary of identifiers, so that names of settings,
paths and placeholders cost little, while a secret costs as much as noise of the
same letters. The dictionary has common words of code and, from the corpus, the
parts that many different strings in such places share. A leaked key that stands
in thousands of copies is one string and doesn't get into it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import byte_class, find_words, text_blocks

KINDS = ("assign", "access", "hex", "novel")
#: For lower-cased text; the value has 12 characters or more.
ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX, HEX_LENGTH = byte_class((0x30, 0x39), (0x61, 0x66)), 16

#: Words that announce a secret, for lower-cased text; ``ASSIGNED`` only matches where one of them stands.
TELLING = re.compile(rb"pass(?:word|wd|phrase|code)|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie")
#: A value begins at most so many bytes after the word, on the same line.
NEAR = 64
VALUE = re.compile(rb"[A-Za-z0-9+/_=~.-]{12,}")
AROUND = 256
NOVELTY = 0.85

CODE_WORDS = """
    access account address admin api application auth authentication authorization backend bearer bucket cache
    callback certificate changeme client cluster config configuration connection container cookie credentials
    customer database default deployment development directory document domain email endpoint environment error
    example expiration expires file folder function handler header host http https identifier image index insert
    instance interface internal key library local localhost login manager message method model module name number
    object option order package page parameter passphrase password path placeholder policy port private production
    profile project properties provider proxy public python query refresh region register release remote replace
    repository request required resource response result schema secret security select sequence server service
    session settings signature source staging status storage string system table target template test text timeout
    timestamp token transaction type update upload user username validation value variable version window your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz xxxxxxxxxxxxxxxx
    /etc/ssl/private/ /home/user/project /usr/local/lib/python3 /var/run/secrets/ https://www.example.com/
    user_profile_image_v1 your_api_key_here your-secret-key-here your_access_token
"""


class Span(NamedTuple):
    """A secret at bytes ``start`` to ``end`` (exclusive); ``kind`` is a position in ``KINDS``."""

    start: int
    kind: int
    end: int


def _free(start: int, end: int, spans: list[Span]) -> bool:
    return all(end <= s.start or start >= s.end for s in spans)


def _announced(text: bytes, lower: bytes, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Places of strings with letters and digits that follow a telling word and aren't in ``spans``."""
    done = 0
    for word in TELLING.finditer(lower):
        before = text[word.start() - 1:word.start()] if word.start() else b""
        if before.isalpha() and (before.isupper() or text[word.start():word.start() + 1].islower()):
            continue  # inside another word, as in "monkey"
        at, last = max(word.end(), done), word.end() + NEAR
        while (value := VALUE.search(text, at)) and value.start() < last and b"\n" not in text[word.end():value.start()]:
            start, end = value.start(), value.start() + len(value[0].rstrip(b".-"))
            at = done = value.end()
            string = text[start:end]
            if end - start >= 12 and re.search(rb"[0-9]", string) and re.search(rb"[A-Za-z]", string) and _free(start, end, spans):
                yield start, end


def _patterns(text: bytes, lower: bytes, telling: bool) -> list[Span]:
    """What the patterns find outside long hex strings."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(lower) if len(m[2]) >= 12] if telling else []
    return spans + [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]


class Novelty:
    """Compares what a string adds to the compressed text around it with what noise would add."""

    def __init__(self, identifiers: bytes):
        words = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        best = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=3 * AROUND, dict_size=len(identifiers), write_content_size=False)
        coder = zstandard.ZstdCompressor(dict_data=words, compression_params=best)
        self.size = lambda data: len(coder.compress(data))

    def __call__(self, text: bytes, start: int, end: int) -> float:
        """About 1 for random characters, less for what the surroundings or the dictionary explain."""
        string = text[start:end]
        around = (text[max(0, start - AROUND):start] + b"\n" + text[end:end + AROUND]).replace(string, b"") + b"\n"
        alone = self.size(around)
        return (self.size(around + string) - alone) / max(1, self.size(around + self.noise(string)) - alone)

    @staticmethod
    def noise(string: bytes) -> bytes:
        """Fixed noise as long as ``string``, of the kinds of letters that it has."""
        kinds = (b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        letters = b"".join(kind for kind in kinds if set(kind) & set(string))
        return bytes(letters[x % len(letters)] for x in hashlib.shake_128(b"noise").digest(len(string)))


def identifiers(docs: DataFrame, text_col: str = "text", strings: int = 5, words: int = 4000) -> bytes:
    """A dictionary for ``scan``: common words of code, and parts of the strings near telling words in all of ``docs``.

    A part is a run of four letters or more. It counts once for each different
    string; the ``words`` most frequent of those in at least ``strings`` are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                found = {text[a:b] for text in block.texts() if TELLING.search(lower := text.lower())
                         for a, b in _announced(text, lower, _patterns(text, lower, True))}
                yield pa.RecordBatch.from_arrays([pa.array([x.decode() for x in found], pa.string())], ["string"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "string string").distinct()
    parts = found.select(F.explode(F.array_distinct(F.expr("regexp_extract_all(string, '[A-Za-z]{4,40}', 0)"))).alias("part"))
    common = parts.groupBy("part").count().where(F.col("count") >= strings).orderBy(F.desc("count"), "part").limit(words)
    learned = [row.part for row in common.collect()]
    return " ".join([*reversed(learned), *CODE_WORDS.split()]).encode()  # what stands last is the cheapest to refer to


def scan(docs: DataFrame, known: bytes, novelty: float = NOVELTY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, secrets)`` for every row: the ``(kind, start, end)`` of each secret, in code points, by start and kind.

    ``known`` is the dictionary from ``identifiers``. The kinds are ``assign``,
    ``access`` and ``hex`` for the patterns, which may overlap, and ``novel`` for
    strings of at least ``novelty`` that none of them covers. Null and empty texts
    have no secrets. Rows are independent: repeated rows give repeated results,
    other columns of ``docs`` are not read, and an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Novelty(known)
        for batch in batches:
            for block in text_blocks(batch):
                runs = find_words(block, HEX)
                long = np.flatnonzero(runs.ends - runs.starts >= HEX_LENGTH)
                of = np.searchsorted(runs.first, long, "right") - 1
                hexes: dict[int, list[Span]] = {}
                for text, start, end in zip(of.tolist(), runs.starts[long].tolist(), runs.ends[long].tolist(), strict=True):
                    first = int(block.offsets[text])
                    hexes.setdefault(text, []).append(Span(start - first, 2, end - first))
                rows = []
                for i, text in enumerate(block.texts()):
                    lower = text.lower()
                    telling = TELLING.search(lower) is not None
                    spans = hexes.get(i, []) + _patterns(text, lower, telling)
                    if telling:
                        spans += [Span(a, 3, b) for a, b in _announced(text, lower, spans) if measure(text, a, b) >= novelty]
                    points = _points(text, sorted(spans)) if spans else []
                    rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in points])
                secrets = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([batch.column("id")[block.first:block.last], secrets], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, secrets array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def _points(text: bytes, spans: list[Span]) -> list[Span]:
    """The spans counted in code points instead of bytes."""
    before = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    return [Span(int(before[s.start]), s.kind, int(before[s.end])) for s in spans]
