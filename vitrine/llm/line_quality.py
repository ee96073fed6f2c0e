"""Quality rules, lines first: remove the lines that are no prose, then judge what is left.

A line goes if it is boilerplate, navigation, strewn with symbols or lacks the
punctuation of a sentence. A document goes if too many of its words stood in such lines, if it is
short, or if it repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column, mix, text_blocks, windows, word_hashes

LEAST_WORDS = 20
MOST_REPEATED = 30
"""Per cent of a document's words that may stand in repeated windows of ``WINDOW`` words."""
WINDOW = 8
MOST_LOST = 50
"""Per cent of a document's words that the line rules may remove."""

# Phrases of notices that sites put around their text.
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "click here to",
    "skip to content",
)
_BOILERPLATE = re.compile("|".join(BOILERPLATE).encode(), re.IGNORECASE)
_SENTENCE_END = re.compile("[.!?:;]|…|。|！|？".encode())
_SEPARATORS = re.compile("(?:\\s[|>•·]\\s|»|→)".encode())
SYMBOLS = b"#*$%&|<>"
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[*SYMBOLS]] = True
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "words_lost")
STATISTICS = "struct<" + ", ".join(f"{name}: long" for name in _FIELDS) + ">"


def line_fails(line: bytes) -> bool:
    """Whether a line is boilerplate, navigation, strewn with symbols or has no sentence punctuation at all."""
    if _BOILERPLATE.search(line):
        return True
    if len(_SEPARATORS.findall(line)) >= 3:
        return True
    if 2 * (len(line) - len(line.translate(None, SYMBOLS))) > len(line.split()):
        return True
    return not _SENTENCE_END.search(line)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, how many of its words stand in a window that it holds twice or more."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    every = windows(hashes, WINDOW)
    inside = np.flatnonzero(owner[: len(every)] == owner[WINDOW - 1 :]) if len(every) else np.zeros(0, int)
    _, order, counts = np.unique(every[inside] ^ mix(owner[inside] + np.uint64(1)), return_inverse=True, return_counts=True)
    twice = inside[counts[order] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word that repeat an earlier line, and words in lines that fail a rule."""
    seen, repeats, lost = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            repeats += line in seen
            seen.add(line)
            if line_fails(line):
                lost += len(line.split())
    return repeats, lost


def _statistics(texts: pa.Array) -> pa.Array:
    columns = [[np.zeros(0, np.int64)] for _ in _FIELDS]
    for _, block in text_blocks(texts):
        hashes, bounds, *_ = word_hashes(block, lower=False)
        lines = np.array([_line_counts(text) for text in block], np.int64).reshape(-1, 2)
        data = np.frombuffer(b"".join(block), np.uint8)
        ends = np.cumsum([0, *map(len, block)])
        total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])
        in_words = ((data & 0xC0) != 0x80) & (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        found = (np.diff(bounds), total(in_words), total(_SYMBOLS[data]), lines[:, 0], _repeated_words(hashes, bounds), lines[:, 1])
        for column, values in zip(columns, found):
            column.append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in columns], list(_FIELDS))


def text_statistics(text: Column | str) -> Column:
    """Counts that the rules judge by, all 0 for a null or empty text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier one; ``n_repeat_words``, words in windows of eight that the text
    holds twice or more; ``words_lost``, words in lines that fail a line rule.
    """
    return arrow_column(_statistics, STATISTICS, text)


def _clean(texts: pa.Array) -> pa.Array:
    keep = lambda text: b"\n".join(line for line in text.split(b"\n") if not line.strip() or not line_fails(line))
    return pa.array([keep(text) for _, block in text_blocks(texts) for text in block], pa.binary()).cast(pa.string())


def remove_failing_lines(text: Column | str) -> Column:
    """The text without the lines that fail a line rule; empty for a null text."""
    return arrow_column(_clean, "string", text)


def base_failed(counts: str) -> Column:
    """Too short, or repeating itself, by the statistics in column ``counts``."""
    return F.expr(f"{counts}.n_words < {LEAST_WORDS} or 100 * {counts}.n_repeat_words > {MOST_REPEATED} * {counts}.n_words")


def loses_too_much(counts: str) -> Column:
    """Whether the line rules remove more than ``MOST_LOST`` per cent of the words."""
    return F.expr(f"100 * {counts}.words_lost > {MOST_LOST} * {counts}.n_words")
