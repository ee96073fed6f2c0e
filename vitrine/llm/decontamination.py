"""Find benchmark items inside documents, exact or lightly edited.

A document is read in windows of about the size of the items. Each window has a
SimHash of its words, 64 bits of which nearby texts share most, and so have the
first and the last window of each item, so that a copy may lack either end. An index over
blocks of 16 bits finds every item window within ``RADIUS`` bits of a window: of four
blocks, one must be within ``RADIUS // 4``. Candidates are verified by the exact
similarity of their shingles of five words, each weighted by how often it
occurs: the sum of lesser weights over the sum of greater ones.

Most texts share few shingles with any item, too few for that similarity. Windows
get a SimHash only in texts with enough shared shingles close together.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column, text_blocks, windows, word_hashes

SIMILARITY = 0.75
RADIUS = 11
SIZE_STEP = 1.25
"""Items whose sizes differ by less than this factor share one window size."""
ITEMS_AT_ONCE = 20_000
"""Items held by a task at a time; more are matched in further passes over the text."""

MATCHES = "array<struct<item_id: long, similarity: double, start_word: int, end_word: int>>"
_BITS = np.arange(4, dtype=np.uint64) * np.uint64(16)


def window_size(words: int) -> int:
    """The largest window size that fits into an item of so many words."""
    size = 1
    while (larger := max(size + 1, int(size * SIZE_STEP))) <= words:
        size = larger
    return size


def vote_sums(hashes: np.ndarray, largest: int) -> np.ndarray:
    """Running sums of the words' votes on each bit, for windows of up to ``largest`` words."""
    kind = np.int8 if largest < 128 else np.int32  # differences of less than 128 survive overflow
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)
    sums = np.zeros((len(hashes) + 1, 64), kind)
    np.cumsum(votes, axis=0, dtype=kind, out=sums[1:])
    return sums


def sim_hashes(sums: np.ndarray, size: int, step: int) -> np.ndarray:
    """SimHash of the windows of ``size`` words that start at every ``step``-th word."""
    return np.packbits(sums[size::step] - sums[: len(sums) - size : step] > 0, axis=1).view(np.uint64).reshape(-1)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the known ones, which are sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _near_blocks(radius: int) -> np.ndarray:
    """All 16-bit patterns with at most ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(16), n)], np.uint64)


class ItemIndex:
    """Item windows of one size, found by the blocks of their fingerprints."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        near = _near_blocks(RADIUS // 4)
        self.blocks = []
        for shift in _BITS:
            keys = (((marks >> shift) & np.uint64(0xFFFF))[:, None] ^ near).reshape(-1).astype(np.int64)
            order = np.argsort(keys, kind="stable")
            begin = np.searchsorted(keys[order], np.arange(0x10001))
            self.blocks.append((begin, order // len(near)))

    def near(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an indexed one whose fingerprints differ in at most ``RADIUS`` bits."""
        found = []
        for shift, (begin, entries) in zip(_BITS, self.blocks):
            keys = ((marks >> shift) & np.uint64(0xFFFF)).astype(np.int64)
            counts = begin[keys + 1] - begin[keys]
            window = np.repeat(np.arange(len(marks)), counts)
            entry = entries[np.arange(len(window)) + np.repeat(begin[keys] - np.cumsum(counts) + counts, counts)]
            close = np.bitwise_count(marks[window] ^ self.marks[entry]) <= RADIUS
            found.append(np.stack([window[close], entry[close]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


class Matcher:
    """Finds the items of a benchmark in blocks of texts."""

    def __init__(self, items: tuple[tuple[int, str], ...]) -> None:
        self.ids = [item for item, _ in items]
        hashes, bounds, *_ = word_hashes([text.encode() for _, text in items])
        self.sizes = np.diff(bounds)
        self.width = [min(5, int(size)) for size in self.sizes]
        words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.shingles = [windows(own, width) for own, width in zip(words, self.width)]
        self.held = [frozenset(own.tolist()) for own in self.shingles]
        self.slack = [max(2, int(size) // 8) for size in self.sizes]
        self.every = {width: np.unique(np.concatenate([own for own, w in zip(self.shingles, self.width) if w == width])) for width in {*self.width}}
        by_size: dict[int, list[int]] = {}
        for item, size in enumerate(self.sizes.tolist()):
            by_size.setdefault(window_size(size), []).append(item)
        self.indexes, self.known, self.least, self.reach = {}, {}, {}, {}
        for size, members in by_size.items():
            self.known[size] = np.unique(np.concatenate([self.shingles[item] for item in members]))
            self.least[size] = SIMILARITY * min(len(self.shingles[item]) for item in members)
            self.reach[size] = max(len(self.shingles[item]) + 2 * self.slack[item] for item in members)
            ends = [(item, at) for item in members for at in sorted({0, int(self.sizes[item]) - size})]
            marks = [sim_hashes(vote_sums(words[item][at : at + size], size), size, 1) for item, at in ends]
            self.indexes[size] = ends, ItemIndex(np.concatenate(marks))

    def best_place(self, item: int, shingles: np.ndarray, near: int) -> tuple[float, int, int]:
        """The greatest similarity of an item to the words around a place, with its span.

        ``shingles`` are all of the text's, of the item's width.
        """
        width, own, slack = self.width[item], self.shingles[item], self.slack[item]
        begin = max(0, near - slack)
        here = shingles[begin : max(0, near + len(own) + slack)]
        held = [*map(self.held[item].__contains__, here.tolist())]
        if sum(held) < SIMILARITY * len(own):
            return 0.0, 0, 0
        hits = np.concatenate([[0], np.cumsum(held)])
        weights, best = Counter(own.tolist()), (0.0, 0, 0)
        first, last = np.flatnonzero(np.diff(hits))[[0, -1]]
        for start in {int(first), *range(max(0, len(here) - len(own) + 1))}:
            stop = min(start + len(own), len(here)) if start != first else int(last) + 1
            if hits[stop] - hits[start] < SIMILARITY * len(own):
                continue
            found = Counter(here[start:stop].tolist())
            similarity = (found & weights).total() / (found | weights).total()
            best = max(best, (similarity, -(begin + start), begin + stop + width - 1))
        return best[0], -best[1], best[2]

    def likely_texts(self, size: int, shingles: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> list[int]:
        """Texts that can hold an item of a window size; ``places`` are those of the shingles that any item has.

        ``best_place`` wants ``least`` shingles of an item among ``reach`` in a row.
        """
        places = places[_among(shingles[places], self.known[size])]
        together = np.searchsorted(places, places + self.reach[size]) - np.arange(len(places))
        return np.unique(np.searchsorted(bounds, places[together >= self.least[size]], side="right") - 1).tolist()

    def __call__(self, texts: list[bytes]) -> list[list[dict]]:
        hashes, bounds, *_ = word_hashes(texts)
        best: list[dict[int, tuple[float, int, int]]] = [{} for _ in texts]
        shingles = {width: windows(hashes, width) for width in self.every}
        places = {width: np.flatnonzero(_among(shingles[width], known)) for width, known in self.every.items()}
        for size, (ends, index) in self.indexes.items():
            step, width = max(1, size // 10), min(5, size)
            starts, marks = [], []
            for owner in self.likely_texts(size, shingles[width], places[width], bounds):
                first = -(-int(bounds[owner]) // step) * step  # every step-th word of the block starts a window
                own = hashes[first : int(bounds[owner + 1]) - 1 + size]
                if len(own) >= size:
                    marks.append(sim_hashes(vote_sums(own, size), size, step))
                    starts.append(first + step * np.arange(len(marks[-1])))
            if not marks:
                continue
            window, entries = index.near(np.concatenate(marks))
            starts = np.concatenate(starts)[window]
            owners = np.searchsorted(bounds, starts, side="right") - 1
            tried: dict[tuple[int, int], int] = {}
            for start, owner, entry in zip(starts.tolist(), owners.tolist(), entries.tolist()):
                if start < tried.get((owner, entry), -1):
                    continue
                item, before = ends[entry]
                tried[owner, entry] = start + self.slack[item]
                width, (begin, end) = self.width[item], bounds[owner : owner + 2].tolist()
                found = self.best_place(item, shingles[width][begin : max(begin, end - width + 1)], start - before - begin)
                if found[0] >= SIMILARITY and found > best[owner].get(item, (0.0, 0, 0)):
                    best[owner][item] = found
        return [
            [{"item_id": self.ids[item], "similarity": s, "start_word": a, "end_word": b} for item, (s, a, b) in sorted(found.items())]
            for found in best
        ]


@lru_cache(maxsize=1)
def _matcher(items: tuple[tuple[int, str], ...]) -> Matcher:
    """The task's matcher, built at its first batch."""
    return Matcher(items)


def _match(texts: pa.Array, items: tuple[tuple[int, str], ...]) -> pa.Array:
    matcher = _matcher(items)
    fields = [("item_id", pa.int64()), ("similarity", pa.float64()), ("start_word", pa.int32()), ("end_word", pa.int32())]
    return pa.array([found for _, block in text_blocks(texts) for found in matcher(block)], pa.list_(pa.struct(fields)))


def benchmark_matches(text: Column | str, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """Items of a benchmark that a text holds, each at its best place, as an array of structs.

    ``start_word`` and ``end_word`` bound the place, counted from 0, the end
    exclusive. A null or empty text matches nothing; nor does an item without
    words or id. An item of fewer than five words must occur as a whole. Items
    are matched ``ITEMS_AT_ONCE`` at a time, so any number will do.
    """
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).rlike(r"[^\x20\x09-\x0D]"))
    items = items.select(F.col(item_col).cast("long"), item_text_col).distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE)
    numbered = items.withColumn("_pass", F.pmod(F.xxhash64(item_col, item_text_col), F.lit(max(1, passes))))
    found = []
    for at in range(passes):
        rows = numbered.where(F.col("_pass") == at).orderBy(item_col, item_text_col).collect()
        found.append(arrow_column(partial(_match, items=tuple((row[0], row[1]) for row in rows)), MATCHES, text))
    return reduce(F.concat, found) if found else F.from_json(F.lit("[]"), MATCHES)
