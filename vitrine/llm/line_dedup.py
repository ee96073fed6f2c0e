"""Remove passages that an earlier document already holds, by winnowing over the hashes of lines.

Lines are cut further at sentence ends, so that a passage pasted into a longer
line is found too. How repeats are found:

1. The windows are the least runs of whole lines with ``LEAST_WORDS`` words, from
   every line on and up to every line. The line with the least hash of a window is
   its fingerprint. Equal windows have equal fingerprints, so every shared passage
   of that length shares one.
2. Fingerprints are joined with those that occur in more than one place. Most text
   has none of these and is done with.
3. From each such place the match is extended both ways, over the windows that chose
   the fingerprint. The first position of every window is all that has to be known:
   a line lies in a passage that stands earlier exactly if one of its windows does.
4. The later occurrences go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Words, arrow_column, run_hashes, run_sums, text_blocks, word_hashes
from vitrine.sources.storage import materialize

LEAST_WORDS = 20

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[*b".!?"]] = True


def line_starts(words: Words) -> np.ndarray:
    """The first word of every line or sentence of a block of texts."""
    breaks = np.concatenate([[0], np.cumsum(words.data == ord("\n"))])
    ended = _SENTENCE_END[words.data[words.ends[:-1] - 1]] | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    return np.concatenate([[0], np.flatnonzero(ended) + 1]) if len(words.starts) else np.zeros(0, int)


def least_runs(edges: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first line of every least run, and the line after its last.

    ``edges`` are the first words of all lines and the end of the last, and
    ``bounds`` those of the texts, which no run crosses.
    """
    line = np.arange(len(edges) - 1)
    text = np.searchsorted(bounds, edges[:-1], side="right")
    onward = edges[:-1] + LEAST_WORDS <= bounds[text]
    back = edges[1:] - LEAST_WORDS >= bounds[text - 1]
    starts = np.concatenate([line[onward], np.searchsorted(edges, edges[1:][back] - LEAST_WORDS, side="right") - 1])
    ends = np.concatenate([np.searchsorted(edges, edges[:-1][onward] + LEAST_WORDS), line[back] + 1])
    return np.divmod(np.unique(starts * len(edges) + ends), len(edges))


def fingerprints(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The line with the least hash of every run; of equal ones the first."""
    order = np.argsort(lines, kind="stable")
    rank = np.full(len(lines) + 1, len(lines))
    rank[order] = np.arange(len(lines))
    return order[np.minimum.reduceat(rank, np.stack([starts, ends], axis=1).reshape(-1))[::2]]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every fingerprint of a text, with the runs that chose it."""
    for batch in batches:
        for first, texts in text_blocks(batch.column(1)):
            words = word_hashes(texts, lower=False)
            begin = line_starts(words)
            if not len(begin):
                continue
            edges = np.append(begin, len(words.hashes))
            starts, ends = least_runs(edges, words.bounds)
            if not len(starts):
                continue
            lines = run_hashes(run_sums(words.hashes), begin, edges[1:])
            chosen = fingerprints(lines, starts, ends)
            order = np.argsort(chosen, kind="stable")
            starts, ends = starts[order], ends[order]
            marks, offsets = np.unique(chosen[order], return_index=True)
            before = np.searchsorted(begin, words.bounds)[np.searchsorted(words.bounds, begin[starts], side="right") - 1]
            runs = [
                pa.array(run_hashes(run_sums(lines), starts, ends).view(np.int64)),
                pa.array(starts - before, pa.int32()),
                pa.array(ends - starts, pa.int32()),
            ]
            runs = pa.StructArray.from_arrays(runs, ["hash", "at", "n_lines"])
            text = first + np.searchsorted(words.bounds, begin[marks], side="right") - 1
            columns = [
                pa.array(lines[marks].view(np.int64)),
                batch.column(0).take(pa.array(text)),
                pa.ListArray.from_arrays(pa.array(np.append(offsets, len(starts)), pa.int32()), runs),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "id", "runs"])


def cut_lines(text: bytes, gone: list[int]) -> bytes:
    """The text without some of its lines, and without white space at its end."""
    words = word_hashes([text], lower=False)
    edges = [0, *words.starts[line_starts(words)[1:]].tolist(), len(text)]
    dropped = set(gone)
    return b"".join(text[a:b] for line, (a, b) in enumerate(zip(edges, edges[1:])) if line not in dropped).rstrip()


def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.binary()), cuts)
    return pa.array([cut_lines(text.as_py() or b"", gone.as_py()) if gone.is_valid else None for text, gone in pairs], pa.binary()).cast(pa.string())


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with passages removed that stand earlier in the corpus, and ``lines_removed``.

    Earlier means a smaller id, or further up in the same text. White space at
    the end of a shortened text goes; other texts, null and empty ones included,
    stay as they are. Ids should be unique: rows that share one count as one
    document and lose the same lines. A row without an id stays as it is. A
    column ``lines_removed`` of the input is replaced.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    marks = texts.mapInArrow(_fingerprints, f"mark long, id {kind}, runs array<struct<hash: long, at: int, n_lines: int>>")
    # Both sides of the joins below come from tables or texts, not from sums, so that Spark can split a frequent key.
    repeated = materialize(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), spark, "fingerprints")
    runs = materialize(marks.join(repeated, "mark", "left_semi").select("id", F.inline("runs")), spark, "runs")
    firsts = runs.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = materialize(firsts.select("hash", "first"), spark, "first-runs")
    later = runs.join(firsts, "hash").where("id != first.id or at != first.at")
    gone = later.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(at, at + n_lines - 1)")))).alias("gone"))

    kept = [column for column in docs.columns if column != "lines_removed"]
    rows = docs.select(F.struct(*kept).alias("row"))  # so that no column of the input can clash
    rows = rows.join(gone, F.col("row")[id_col] == F.col("id"), "left")
    text = F.col("row")[text_col]
    shorter = F.when(F.col("gone").isNull(), text).otherwise(arrow_column(_cut, "string", text, "gone"))
    columns = [(shorter if column == text_col else F.col("row")[column]).alias(column) for column in kept]
    return rows.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
