"""Arrow batches of texts as byte arrays, and hashes of their words and n-grams.

The operators run their per-text work in ``mapInArrow``. They see a batch as a
few blocks of whole texts, each about ``BLOCK_BYTES`` long (a longer text makes
a block of its own), so that temporary arrays stay small for any batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
U64 = np.uint64


class Block(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``i`` in UTF-8."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            yield whole[a:b]


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column``, nulls as empty texts, in blocks of whole rows."""
    col = batch.column(column)
    if not len(col):
        return
    if col.null_count:
        col = pc.fill_null(col, b"" if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type) else "")
    wide = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
    _, offsets, data = col.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[col.offset:col.offset + len(col) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(col):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # idle workers would keep it


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in any of the closed ranges."""
    table = np.zeros(256, bool)
    for a, b in ranges:
        table[a:b + 1] = True
    return table


#: Words are runs of anything but blanks, tabs and line ends.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))

_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1024), base, U64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps, dtype=U64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of the 64-bit values."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``starts[i]:ends[i]``; equal contents have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def byte_values(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; ``fold`` takes A-Z as a-z."""
    return (_FOLDED if fold else _BYTES)[data]


class Words(NamedTuple):
    """Byte spans of a block's words, and ``first[i]:first[i + 1]``, the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(block: Block, inside: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes for which ``inside`` is true; no word crosses from one text to the next."""
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(block.offsets), np.int64))
    word = inside[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    finishes = word.copy()
    finishes[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, words: Words, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(prefix_sums(byte_values(block.data, fold)), words.starts, words.ends)


def join_words(block: Block, words: Words, kept: np.ndarray) -> pa.Array:
    """The text of each row made of the words that are ``kept``, joined by one blank."""
    left = np.flatnonzero(kept)
    text = np.searchsorted(words.first, left, "right")
    more = np.append(text[1:] == text[:-1], False)[:len(left)]
    edges = np.zeros(len(block.data) + 2, np.int8)
    edges[words.starts[left]] = 1
    edges[words.ends[left] + more] -= 1  # the byte after a word, if another one follows, becomes the blank
    keep = np.cumsum(edges[:len(block.data)], dtype=np.int8).astype(bool)
    data = block.data[keep]
    data[~NOT_SPACE[data]] = 0x20
    upto = np.append(0, np.cumsum(keep))[block.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(upto) - 1, [None, pa.py_buffer(upto), pa.py_buffer(data)]).cast(pa.string())
