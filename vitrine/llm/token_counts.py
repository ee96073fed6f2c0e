"""Token counts by finite-state transducers compiled from a BPE tokenizer file.

Two deterministic transducers do the work of the tokenizer without its merges.
The splitter (``pieces``) marks where pieces start. The counter reads the bytes
of a piece; each transition carries the change in the number of tokens emitted
so far. Its states are compiled when first reached, as there are far more of
them than any text visits.

The counter rests on a property of BPE: a sequence of tokens is what merging
yields exactly if each two neighbours are what merging yields for their own
bytes. So the last token at each position follows from the last tokens at
earlier ones, as far back as a token can reach.
"""

from __future__ import annotations

import json
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from vitrine.llm.byte_bpe import byte_characters
from vitrine.llm.pieces import distinct_pieces
from vitrine.llm.text_arrays import arrow_column, text_blocks

MOST_TRANSITIONS, MOST_PIECES = 500_000, 3_000_000
"""Transitions and counted pieces that a task keeps; beyond either, it starts that table anew."""


class PieceCounter:
    """The transducer from the bytes of a piece to its number of tokens.

    A state has one entry for each earlier position from which a later token may
    still start: where its bytes so far lead in the tree of all tokens, the last
    token before the position, and how many tokens were emitted there, relative
    to now. An entry is packed in one integer.
    """

    COUNT, TOKEN = 16, 20
    ZERO = 1 << COUNT - 1
    START = (1 << TOKEN) - 1  # stands for the last token where a piece starts

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        numbers = {bytes([byte]): byte for byte in range(256)}
        self.made, self.halves, self.ranks = [-1] * 256, [(0, 0)] * 256, {}
        for rank, (a, b) in enumerate(merges):
            pair = numbers[a], numbers[b]
            self.ranks[pair[0] << self.TOKEN | pair[1]] = rank
            if a + b not in numbers:
                numbers[a + b] = len(self.made)
                self.made.append(rank)
                self.halves.append(pair)
        self.tree, self.token_at = {}, [-1]
        for token, number in numbers.items():
            node = 0
            for byte in token:
                node = self.tree.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = number
        self.inner = {step >> 8 for step in self.tree}
        self.reset()

    def reset(self) -> None:
        start = (self.START << self.COUNT | self.ZERO,)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two tokens yields these two.

        Goes back in time along the seam: of the parts that touch there, the one
        made last is undone. The parts would have merged with each other if
        their own rule comes before what became of them; of equal rules, the
        one further left comes first.
        """
        if a == self.START:
            return True
        until = len(self.ranks)
        while True:
            if self.ranks.get(a << self.TOKEN | b, until) < until:
                return False
            left, right = self.made[a], self.made[b]
            if left < 0 and right < 0:
                return True
            if right >= left:
                until, b = right + 1, self.halves[b][0]
            else:
                until, a = left, self.halves[a][1]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        open_entries, last, emitted = [], -1, 0
        for entry in self.states[state]:
            node = self.tree.get(entry >> self.COUNT + self.TOKEN << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                open_entries.append(node << self.COUNT + self.TOKEN | entry & (1 << self.COUNT + self.TOKEN) - 1)
            token = self.token_at[node]
            if last < 0 <= token and self._stay_apart(entry >> self.COUNT & self.START, token):
                last, emitted = token, (entry & (1 << self.COUNT) - 1) - self.ZERO + 1
        after = (*(entry - emitted for entry in open_entries), last << self.COUNT | self.ZERO)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = number, emitted
        return number, emitted

    def __call__(self, piece: bytes) -> int:
        if len(self.steps) > MOST_TRANSITIONS:
            self.reset()
        state = total = 0
        for byte in piece:
            state, emitted = self.steps.get(state << 8 | byte) or self._compile(state, byte)
            total += emitted
        return total


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer in ``definition`` would."""

    def __init__(self, definition: str) -> None:
        form = json.loads(definition)
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        spell = lambda part: bytes(map(byte_of.__getitem__, part))
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in form["model"]["merges"])
        self.count = PieceCounter([(spell(a), spell(b)) for a, b in pairs])
        special = [token["content"] for token in form["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each text; the tokenizer's own special strings count as one each."""
        totals = np.zeros(len(texts), np.int64)
        parts, owners = [], []
        for i, text in enumerate(texts):
            text = text.decode("utf-8", "replace")
            if self.special and self.special.search(text):
                totals[i] = len(self.special.findall(text))
                found = [part for part in self.special.split(text) if part]
            else:
                found = [text] if text else []
            parts += found
            owners += [i] * len(found)
        if parts:
            np.add.at(totals, owners, self._count(parts))
        return totals

    def _count(self, parts: list[str]) -> np.ndarray:
        pieces = distinct_pieces(parts)
        place = np.searchsorted(self.hashes, pieces.hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != pieces.hashes
        new |= place == len(self.hashes)
        counts = np.append(self.counts, 0)[place]
        counts[new] = [self.count(pieces.spell(i).encode()) for i in np.flatnonzero(new)]
        if len(self.hashes) > MOST_PIECES:
            self.hashes, self.counts = pieces.hashes, counts
        else:
            self.hashes = np.insert(self.hashes, place[new], pieces.hashes[new])
            self.counts = np.insert(self.counts, place[new], counts[new])
        return np.add.reduceat(counts[pieces.order], pieces.first)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """The task's counter, built at its first batch."""
    return TokenCounter(definition)


def _count(texts: pa.Array, definition: str) -> pa.Array:
    counter = _counter(definition)
    found = [counter(block) for _, block in text_blocks(texts)]
    return pa.array(np.concatenate(found) if found else [], pa.int64())


def count_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text under a byte-level BPE tokenizer file; 0 for a null or empty text.

    No begin, end or padding tokens are counted. Special strings of the
    tokenizer that stand in a text count as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return arrow_column(partial(_count, definition=definition), "long", text)
