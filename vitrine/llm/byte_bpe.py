"""Byte-level BPE: texts to token ids and back, for any rank file.

The vocabulary comes as a rank file: base64 of a token's bytes and its id, one
token a line. The ``tokenizers`` library works on characters, so every byte
stands for one printable character; decoding reverses that table. Texts are cut
into pieces first (``pieces``), and each distinct piece is encoded once. Ids
travel as packed little-endian unsigned 32-bit integers, the form training files hold.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from vitrine.llm.pieces import distinct_pieces
from vitrine.llm.text_arrays import arrow_column, text_blocks

MOST_PIECES, PIECES_AT_ONCE = 600_000, 2_000
"""Pieces whose ids a task remembers, beyond which it starts anew, and that it encodes in one call."""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that merges by rank: any two neighbours that form a token, lowest id first."""
    characters = byte_characters()
    spell = lambda token: "".join(characters[byte] for byte in token)
    known = set(tokens)
    merges = [
        (spell(token[:cut]), spell(token[cut:]))
        for token in tokens
        for cut in range(1, len(token))
        if token[:cut] in known and token[cut:] in known
    ]
    tokenizer = Tokenizer(models.BPE({spell(token): i for i, token in enumerate(tokens) if token}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class _Encoder:
    """Encodes each distinct piece once and keeps its ids: those of piece ``i`` begin at ``begin[i]``."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        full = [text.decode("utf-8", "replace") for text in texts if text]
        if not full:
            return [b""] * len(texts)
        pieces = distinct_pieces(full)
        if len(self.hashes) > MOST_PIECES:
            self.forget()
        place = np.searchsorted(self.hashes, pieces.hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != pieces.hashes
        new |= place == len(self.hashes)
        found = []
        for some in batched(np.flatnonzero(new), PIECES_AT_ONCE):
            encodings = self.tokenizer.encode_batch_fast([pieces.spell(i) for i in some], add_special_tokens=False)
            found += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        begin = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate([self.ids, *found])
        self.hashes = np.insert(self.hashes, place[new], pieces.hashes[new])
        self.begin, self.sizes = np.insert(self.begin, place[new], begin), np.insert(self.sizes, place[new], sizes)

        at = np.searchsorted(self.hashes, pieces.hashes)[pieces.order]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[at] - ends + sizes, sizes)].astype("<u4")
        cuts = np.append(ends[pieces.first] - sizes[pieces.first], ends[-1]).tolist()
        packed = (ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))
        return [next(packed) if text else b"" for text in texts]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _Encoder:
    """The task's encoder, built at its first batch."""
    return _Encoder(tokenizer)


def _encode(texts: pa.Array, tokenizer: str) -> pa.Array:
    encode = _encoder(tokenizer)
    return pa.array([ids for _, block in text_blocks(texts) for ids in encode(block)], pa.binary())


def _decode(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    spell = tokens.__getitem__
    return pa.array([b"".join(map(spell, np.frombuffer(packed.as_py() or b"", "<u4").tolist())) for packed in ids], pa.binary())


def _round_trip(batches: Iterator[pa.RecordBatch], tokenizer: str, tokens: list[bytes], names: list[str]) -> Iterator[pa.RecordBatch]:
    encode = _encoder(tokenizer)
    for batch in batches:
        for first, texts in text_blocks(batch.column(batch.num_columns - 1)):
            ids = pa.array(encode(texts), pa.binary())
            others = [column.slice(first, len(texts)) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*others, ids, _decode(ids, tokens)], names)


def _starts(texts: pa.Array, ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    sizes = np.array([len(token) for token in tokens])
    found = []
    for text, packed in zip(texts.cast(pa.binary()), ids):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        ends = np.cumsum(sizes[np.frombuffer(packed.as_py() or b"", "<u4")])
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        found.append(character[np.concatenate([[0], ends[:-1]])] if len(ends) else np.zeros(0, int))
    return pa.array(found, pa.list_(pa.int32()))


def encode_text(text: Column | str, tokens: list[bytes]) -> Column:
    """Packed token ids of a text; none for a null or empty text. No special tokens are read or added."""
    return arrow_column(partial(_encode, tokenizer=build_tokenizer(tokens).to_str()), "binary", text)


def decode_ids(ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes that packed ids spell.

    Tokens are joined before anything reads them as characters, so a character
    split between tokens comes out whole. Cast the result to string for text; a
    sequence cut inside a character ends in an incomplete one.
    """
    return arrow_column(partial(_decode, tokens=tokens), "binary", ids)


def encode_and_decode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """The other columns of ``docs``, the packed ids of its texts, and the bytes that the ids spell.

    Does the work of ``encode_text`` and ``decode_ids`` in one pass that hands on
    a few texts at a time. Columns of the input with the two new names are left out.
    """
    others = [name for name in docs.columns if name not in (text_col, ids, decoded)]
    schema = StructType([*(docs.schema[name] for name in others), StructField(ids, BinaryType()), StructField(decoded, BinaryType())])
    work = partial(_round_trip, tokenizer=build_tokenizer(tokens).to_str(), tokens=tokens, names=schema.names)
    return docs.select(*others, text_col).mapInArrow(work, schema)


def token_starts(text: Column | str, ids: Column | str, tokens: list[bytes]) -> Column:
    """For every token, the position of the character that holds its first byte."""
    return arrow_column(partial(_starts, tokens=tokens), "array<int>", text, ids)
