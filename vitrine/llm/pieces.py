"""Cut texts into the pieces that byte-level BPE merges within, side by side.

The cuts are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
A deterministic transducer reads character classes and marks where pieces start.
A block of texts is cut into chunks; each chunk's map from every entry state to
its exit state is found side by side, the maps are composed in a parallel prefix
scan, and each chunk then runs once from its true entry state.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from vitrine.llm.text_arrays import run_hashes, run_sums

CHUNK = 256

# Character classes. A letter that can end or begin a contraction has its own.
_LETTER, _STMD, _RV, _E, _L, _NUMBER, _SPACE, _WHITE, _QUOTE, _OTHER = range(10)
_FIRST = 10  # added to the class of a text's first character
# States: a finished piece; runs of letters, numbers, other characters; white space
# ending in a blank or in another space; an apostrophe that may begin a contraction,
# alone, after r or v, after l.
_DONE, _WORD, _DIGITS, _MARKS, _BLANK, _GAP, _APOSTROPHE, _HALF_RV, _HALF_L = range(9)
_HERE, _BEFORE = 16, 32  # marks: a piece starts at this character, at the one before


def _step(state: int, kind: int) -> int:
    """Next state plus marks."""
    if kind >= _FIRST:
        late = _BEFORE if state in (_HALF_RV, _HALF_L) else 0
        return _step(_DONE, kind - _FIRST) | late
    if state == _APOSTROPHE and kind in (_STMD, _RV, _L):
        return {_STMD: _DONE, _RV: _HALF_RV, _L: _HALF_L}[kind]
    if (state, kind) in ((_HALF_RV, _E), (_HALF_L, _L)):
        return _DONE
    if state in (_HALF_RV, _HALF_L):
        return _step(_WORD, kind) | _BEFORE
    if kind in (_SPACE, _WHITE):
        return (_BLANK if kind == _SPACE else _GAP) | (0 if state in (_BLANK, _GAP) else _HERE)
    if kind in (_QUOTE, _OTHER) and state in (_MARKS, _APOSTROPHE):
        return _MARKS
    run = _WORD if kind <= _L else _DIGITS if kind == _NUMBER else _MARKS
    if state == _BLANK:
        return run | _BEFORE
    if state == run:
        return run
    if kind == _QUOTE:
        run = _APOSTROPHE
    return run | _HERE | (_BEFORE if state == _GAP else 0)


_STEPS = np.array([_step(state, kind) for state in range(9) for kind in range(20)], np.uint8)


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _WHITE)):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    for characters, kind in (("stmd", _STMD), ("rv", _RV), ("e", _E), ("l", _L), (" ", _SPACE), ("'", _QUOTE)):
        kinds[[*map(ord, characters)]] = kind
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in a row of character classes, by chunks side by side."""
    chunks = -(-(len(kinds) + 1) // CHUNK)
    symbols = np.full(chunks * CHUNK, _FIRST + _OTHER, np.uint8)  # what follows the end begins a new text
    symbols[: len(kinds)] = kinds
    symbols = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(9, dtype=np.uint8), (chunks, 1))
    for row in symbols:
        maps = _STEPS[maps * np.uint8(20) + row[:, None]] & np.uint8(15)
    reach = 1
    while reach < chunks:  # maps[i] becomes the map from the start of chunk i + 1 - 2 * reach on
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([[_DONE], maps[:-1, _DONE]]).astype(np.uint8)
    marks = np.empty_like(symbols)
    for i, row in enumerate(symbols):
        marks[i] = _STEPS[state * np.uint8(20) + row]
        state = marks[i] & np.uint8(15)
    marks = marks.T.reshape(-1)
    starts = (marks[: len(kinds)] & _HERE) > 0
    starts |= (marks[1 : len(kinds) + 1] & _BEFORE) > 0
    return np.flatnonzero(starts)


class Pieces(NamedTuple):
    """The distinct pieces of some texts: a hash of each, where it first stands, and the order in the texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    order: np.ndarray
    first: np.ndarray
    points: np.ndarray

    def spell(self, i: int) -> str:
        return self.points[self.starts[i] : self.ends[i]].tobytes().decode("utf-32-le")


def distinct_pieces(texts: list[str]) -> Pieces:
    """Cut non-empty texts; text ``i`` begins with piece ``order[first[i]]``."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    begin = np.cumsum([0, *map(len, texts[:-1])])
    kinds = _classes()[points]
    kinds[begin] += _FIRST
    starts = piece_starts(kinds)
    ends = np.append(starts[1:], len(points))
    hashes, at, order = np.unique(run_hashes(run_sums(points), starts, ends), return_index=True, return_inverse=True)
    return Pieces(hashes, starts[at], ends[at], order, np.searchsorted(starts, begin), points)
