"""Repair conversations so that turns alternate: the cheapest edits by weighted interval parsing.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn; an empty one is sound too. Each row is kept, given another role or
deleted, and empty turns may be inserted anywhere (``COSTS``). Blank rows and
repeats of an earlier row must go; a truncated row costs extra unless it goes.

The repair grammar is in Chomsky normal form. A symbol says that a span of rows,
once edited, leads from one state of the conversation to another; its rules are
``p>q -> p>r r>q`` and single edited rows, closed under insertion. Each span holds
the least (cost, audit) of every symbol. As any split of a span gives the same
result, spans are combined in pairs of doubling length, first within the segment
of rows that a task holds, then across the segments of a conversation, which may
lie on many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column
from vitrine.sources.storage import materialize

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
"""Keep, change the role, delete, insert."""
TRUNCATED_COST = 1

# States: 0 nothing yet, 1 after the system turn, 2 after a user, 3 after an assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_SOUND = (0, 3)
_ORDERLY = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def _combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    joined: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                if (p, q) not in joined or cost + more <= joined[p, q][0]:
                    _least(joined, (p, q), cost + more, audit + rest)
    return joined


def _inserted() -> Cell:
    """The cell of no rows: what insertions alone can do."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(2):
        for (p, r), (cost, audit) in list(cell.items()):
            for role in "ua":
                if (r, role) in _NEXT:
                    _least(cell, (p, _NEXT[r, role]), cost + COSTS["I"], audit + "I")
    return cell


_INSERTED = _inserted()


def _row_cell(code: str) -> Cell:
    """The cell of one row; ``code`` is the role's initial, in upper case if the row is truncated, or ``-`` if it must go."""
    cell: Cell = {(p, p): (COSTS["D"], "D") for p in range(4)}
    if code != "-":
        extra = TRUNCATED_COST if code.isupper() else 0
        for (p, role), q in _NEXT.items():
            if role == code.lower():
                _least(cell, (p, q), COSTS["K"] + extra, "K")
            if role != "s":
                _least(cell, (p, q), COSTS["R"] + extra, "R")
    return _combine(_combine(_INSERTED, cell), _INSERTED)


_ROWS = {code: _row_cell(code) for code in "suaoSUAO-"}


def parse_span(codes: str) -> Cell:
    """The cell of a run of rows, built from spans of doubling length."""
    cells = [_ROWS[code] for code in codes]
    while len(cells) > 1:
        pairs = [_combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else _INSERTED


class Repair(NamedTuple):
    """``edits`` has one text per row and segment: its edits and the roles they give."""

    cost: int
    audit: str
    edits: list[list[str]]


def repair_segments(segments: list[str], cells: list[Cell]) -> Repair:
    """The cheapest repair of a conversation, given the codes and cells of its segments."""
    best: dict[int, tuple[int, str, tuple]] = {0: (0, "", ())}
    for cell in cells:
        reached: dict[int, tuple[int, str, tuple]] = {}
        for r, (cost, audit, chain) in best.items():
            for (p, q), (more, rest) in cell.items():
                if p == r:
                    found = (cost + more, audit + rest, (chain, rest))
                    if q not in reached or found[:2] < reached[q][:2]:
                        reached[q] = found
        best = reached
    cost, audit, chain = min((best[q] for q in _SOUND if q in best), key=lambda found: found[:2])
    parts: list[str] = []
    while chain:
        chain, part = chain
        parts.append(part)
    state, edits = 0, []
    for codes, part in zip(segments, reversed(parts)):
        rows, row, text = [], 0, ""
        for edit in part:
            if edit == "D":
                role = ""
            elif edit == "K":
                role = codes[row].lower()
            else:
                role = "a" if state == 2 else "u"
            text += edit + (role if edit in "RI" else "")
            state = _NEXT[state, role] if role else state
            if edit != "I":
                rows.append(text)
                row, text = row + 1, ""
        if text:
            rows[-1] += text
        edits.append(rows)
    return Repair(cost, audit, edits)


def _parse(column: pa.Array) -> pa.Array:
    cells = [[{"from": p, "to": q, "cost": c, "audit": a} for (p, q), (c, a) in parse_span(codes).items()] for codes in column.to_pylist()]
    return pa.array(cells, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))


_CELLS = "array<struct<from: int, to: int, cost: long, audit: string>>"
_REPAIR = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("edits", pa.list_(pa.list_(pa.string())))])


def _repair(column: pa.Array) -> pa.Array:
    repairs = []
    for spans in column.to_pylist():
        codes = [span["codes"] for span in spans]
        cells = [{(c["from"], c["to"]): (c["cost"], c["audit"]) for c in span["cells"]} for span in spans]
        roles = "".join(span["roles"] for span in spans)
        illegal = sum(a + b not in _ORDERLY for a, b in zip(roles, roles[1:]))
        found = repair_segments(codes, cells)
        repairs.append({"cost": found.cost, "audit": found.audit, "illegal": illegal, "edits": found.edits})
    return pa.array(repairs, _REPAIR)


def find_faults(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Each row's place in its conversation and its first fault.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Adds ``segment`` and ``place``, by which rows are in order, and
    ``fault``: ``blank``, ``duplicate`` (of an earlier row), ``truncated`` (no end
    mark) or null. Rows follow their turn, those without one first; in one turn
    they follow role and text. Null roles and texts count as empty; rows of no
    conversation form one together.
    """
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Dealt by turn as well, so that one long conversation spreads over many tasks.
    dealt = given.repartitionByRange("conv_id", "turn").withColumn("segment", F.spark_partition_id())
    dealt = materialize(dealt, spark, "turns")
    order = Window.partitionBy("conv_id", "segment").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = dealt.withColumn("place", F.row_number().over(order))
    alike = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("segment", "place")
    written = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("repeat") > 1, "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return placed.withColumn("repeat", F.row_number().over(alike)).withColumn("fault", fault).drop("repeat")


def parse_conversations(faults: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``find_faults``.

    Gives ``conv_id``, ``cost``, ``audit`` (the initials of the edits in order; of
    equally cheap ones the first by letters), ``illegal`` (neighbouring rows whose
    roles may not follow each other) and ``edits`` by ``segments``.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), known.alias("role"))))
    text = lambda field: F.array_join(F.transform("rows", lambda row: row[field]), "")
    spans = faults.groupBy("conv_id", "segment").agg(rows.alias("rows")).select("conv_id", "segment", text("code").alias("codes"), text("role").alias("roles"))
    spans = spans.withColumn("cells", arrow_column(_parse, _CELLS, "codes"))
    whole = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "codes", "roles", "cells"))).alias("spans"))
    repair = arrow_column(_repair, "struct<cost: long, audit: string, illegal: long, edits: array<array<string>>>", "spans")
    return whole.select("conv_id", F.col("spans.segment").alias("segments"), repair.alias("repair")).select("conv_id", "segments", "repair.*")


def apply_repairs(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired rows: ``conv_id``, ``segment``, ``place``, ``step``, ``edit``, ``turn``, ``role``, ``text``.

    Deleted rows stay out. Rows are in order by segment, place and step; inserted
    ones have the turn of the row they stand next to.
    """
    by_segment = repairs.select("conv_id", F.explode(F.arrays_zip("segments", "edits")).alias("part"))
    by_row = by_segment.select("conv_id", F.col("part.segments").alias("segment"), F.posexplode("part.edits").alias("place", "edits"))
    by_row = by_row.withColumn("place", F.col("place") + 1).withColumnRenamed("conv_id", "conversation")
    same = F.col("conv_id").eqNullSafe(F.col("conversation"))
    edited = faults.join(by_row, [faults.segment == by_row.segment, faults.place == by_row.place, same]).drop(by_row.segment, by_row.place)
    steps = edited.select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("[KD]|[RI][ua]"), F.lit(0))).alias("step", "done"))
    edit = F.left("done", F.lit(1))
    given = F.when(F.right("done", F.lit(1)) == "u", "user").otherwise("assistant")
    return steps.where(edit != "D").select(
        "conv_id",
        "segment",
        "place",
        "step",
        edit.alias("edit"),
        "turn",
        F.when(edit == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``apply_repairs``, written as lines ``role:text``: ``conv_id``, ``sha256``.

    Rows are hashed as they stream by, so that no conversation is held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest, current = [], [], None, None
        for batch in batches:
            for conv_id, line in zip(*(batch[name].to_pylist() for name in ("conv_id", "line"))):
                if digest is None or conv_id != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    digest, current = hashlib.sha256(), conv_id
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pa.record_batch([pa.array(ids, batch["conv_id"].type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
            ids, digests = [], []
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select("conv_id", "segment", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place", "step")
    return ordered.select("conv_id", "line").mapInArrow(run, f"conv_id {kind}, sha256 string")
