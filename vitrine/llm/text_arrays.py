"""Words and shingles of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (0x09 to 0x0D and 0x20).
Hashes depend on the bytes alone, so they agree between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
"""Texts are worked on in blocks of about this many bytes, which bounds memory."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def arrow_column(function: Callable[..., pa.Array], returns: str, *columns: Column | str) -> Column:
    """A column computed from others by a function over Arrow arrays."""

    def apply(*arrays: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # of the batch before
        return function(*arrays)

    return F.arrow_udf(apply, returns)(*columns)


class Words(NamedTuple):
    """Words of a block of texts; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the texts joined by a
    newline after each.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, with the row of the first; a null is an empty text."""
    pa.default_memory_pool().release_unused()  # of the batch before
    block, size, first = [], 0, 0
    for row, text in enumerate(texts.cast(pa.binary())):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, row + 1
    if block:
        yield first, block


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``count`` of each or more."""
    return _powers(max(19, count.bit_length()))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(1 << bits, _BASE, np.uint64)
    inverse = np.full(1 << bits, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hashes`` takes the hash of any run of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of values; equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(texts: list[bytes], lower: bool = True) -> Words:
    """Hash every word; ``lower`` reads A to Z as a to z."""
    data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], ~_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(run_hashes(run_sums(data), starts, ends), bounds, starts, ends, data)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; none if there are fewer words."""
    count = max(0, len(hashes) - width + 1)
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = joined * _JOIN + hashes[k : k + count]
    return mix(joined + np.uint64(width))


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted.

    A text of fewer than ``width`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    every = windows(words.hashes, width)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(every[start : end - width + 1]))
        else:
            sets.append(windows(words.hashes[start:end], end - start) if end > start else every[:0])
    return sets
