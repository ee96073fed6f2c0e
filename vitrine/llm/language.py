"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of some labelled
text. A text is parsed greedily into the longest phrases that the automaton
knows; text of the same language needs few and long ones. By the count of
phrases, normalised by the logarithm of the training text's length, the cheapest
language wins.
"""

from __future__ import annotations

from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.text_arrays import arrow_column, text_blocks

SEGMENT = 256
"""Texts are parsed in segments of this many characters, side by side."""

TRAINING_CHARACTERS, TRAINING_TEXTS = 20_000, 60
"""Bounds on the labelled text a language's automaton is built from."""

UNKNOWN = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its lower case if that is one character."""
    every = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000)]
    lower = [c.lower() for c in every]
    return np.array([c.isalpha() for c in every]), np.array([ord(low if len(low) == 1 else c) for c, low in zip(every, lower)], np.uint32)


def _normal(points: np.ndarray) -> np.ndarray:
    """Lower case; whatever is no letter reads as a blank."""
    letters, lower = _letters()
    return np.where(letters[points], lower[points], np.uint32(32))


def suffix_automaton(codes: list[int], size: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: a row per state, 0 where there is none."""
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = state
            at = link[at]
        if at >= 0:
            to = steps[at][code]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                clone = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[state] = clone
                while at >= 0 and steps[at].get(code) == to:
                    steps[at][code] = clone
                    at = link[at]
        last = state
    table = np.zeros((len(steps), size), np.int32)
    for state, row in enumerate(steps):
        table[state, [*row]] = [*row.values()]
    return table


class CrossParser:
    """Counts the phrases of texts under each language's automaton."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.languages = [language for language, _ in samples]
        texts = [_normal(np.frombuffer(text.encode("utf-32-le"), np.uint32)) for _, text in samples]
        alphabet = np.unique(np.concatenate([*texts, np.array([32], np.uint32)]))
        size = len(alphabet) + 2  # 0 pads a segment, 1 is a letter no sample has
        self.code_of = np.ones(0x110000, np.uint16)
        self.code_of[alphabet] = np.arange(2, size)
        self.code_of = self.code_of[_normal(np.arange(0x110000))]
        self.size, self.tables = size, []
        for text in texts:
            table = suffix_automaton((np.searchsorted(alphabet, text) + 2).tolist(), size) * size
            # A missing step ends the phrase: it is marked by its sign, and the next phrase begins.
            table = np.where(table == 0, ~np.broadcast_to(table[0], table.shape), table)
            table[:, 0] = np.arange(len(table)) * size
            self.tables.append(table.reshape(-1))
        self.weights = np.log2([2 + len(text) for text in texts])

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits that each text needs under each language; a row per text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), parts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
        start, left = (np.cumsum(sizes) - sizes)[owner] + offset, sizes[owner] - offset
        at = start + np.arange(SEGMENT)[:, None]
        codes = np.where(np.arange(SEGMENT)[:, None] < left, self.code_of[points[np.minimum(at, len(points) - 1)]], 0).astype(np.int32)
        costs = np.empty((len(texts), len(self.tables)))
        for language, table in enumerate(self.tables):
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for row in codes:
                state = table[state + row]
                ended = state >> 31
                phrases -= ended
                state ^= ended
            costs[:, language] = np.bincount(owner, phrases, len(texts)) * self.weights[language]
        return costs


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The task's parser, built at its first batch."""
    return CrossParser(samples)


def _identify(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> pa.Array:
    parser, (letters, _) = _parser(samples), _letters()
    names, scores = [], []
    for _, block in text_blocks(texts):
        block = [text.decode("utf-8", "replace") for text in block]
        full = [any(map(str.isalpha, text)) for text in block]
        costs = iter(parser.costs([text for text, some in zip(block, full) if some])) if any(full) else iter(())
        for some in full:
            if some:
                bits = next(costs)
                best = int(bits.argmin())
                names.append(parser.languages[best])
                scores.append(float(1 / np.exp2(np.maximum((bits[best] - bits) / 8, -60)).sum()))
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def training_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Some text of each language, at most ``TRAINING_CHARACTERS`` of ``TRAINING_TEXTS`` rows.

    Rows come in the order of a hash of ``order_col``, so that no source or age
    is preferred. Rows without a language or text are passed over.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(order_col).alias("at"))
    rows = rows.where("lang is not null and length(trim(text)) > 0")
    share = TRAINING_CHARACTERS * 5 // TRAINING_TEXTS
    rows = rows.select("lang", "at", F.substring("text", 1, share).alias("text"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text")))
    texts: dict[str, list[str]] = {}
    for row in ranked.where(F.col("rank") <= TRAINING_TEXTS).orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((language, "\n".join(found)[:TRAINING_CHARACTERS]) for language, found in texts.items())


def identify_language(text: Column | str, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang``, one of the samples' languages, and ``score`` from 0 to 1.

    A null text and one without letters get ``und`` and 0. The score is the
    winner's share when every eight bits halve a language's chance.
    """
    if not samples:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return arrow_column(partial(_identify, samples=samples), "struct<lang: string, score: double>", text)
