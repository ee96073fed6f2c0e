"""Conversation repair against a search through all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from vitrine.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place string, segment string"


def _sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def _cheapest(codes: str) -> tuple[int, str]:
    """Try every edit of every row and every insertion of up to two turns between rows."""
    fills = [("", "")] + [("I" * n, "".join(r)) for n in (1, 2) for r in itertools.product("ua", repeat=n)]
    best = None
    choices = []
    for code in codes:
        cost = int(code.isupper())
        edits = [("D", "", 3)]
        if code != "-":
            edits += [("K", code.lower(), cost), ("R", "u", 2 + cost), ("R", "a", 2 + cost)]
        choices.append(edits)
    for edits in sorted(itertools.product(*choices), key=lambda edits: sum(e[2] for e in edits)):
        if best is not None and sum(e[2] for e in edits) > best[0]:
            break  # insertions only add to the cost
        for gaps in itertools.product(fills, repeat=len(codes) + 1):
            roles = gaps[0][1] + "".join(e[1] + g[1] for e, g in zip(edits, gaps[1:]))
            if _sound(roles):
                audit = gaps[0][0] + "".join(e[0] + g[0] for e, g in zip(edits, gaps[1:]))
                found = (sum(e[2] for e in edits) + 2 * audit.count("I"), audit)
                best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("length", [1, 2, 3])
def test_cheapest_edits(length):
    for codes in map("".join, itertools.product("suaoUA-", repeat=length)):
        found = cr.repair_segments([codes], [cr.parse_span(codes)])
        assert (found.cost, found.audit) == _cheapest(codes), codes


def test_segments_do_not_matter():
    codes = "suau-aUsoaAuuu-aasuaoU"
    whole = cr.repair_segments([codes], [cr.parse_span(codes)])
    for cut in range(1, len(codes)):
        parts = [codes[:cut], codes[cut:]]
        found = cr.repair_segments(parts, [cr.parse_span(p) for p in parts])
        assert (found.cost, found.audit) == (whole.cost, whole.audit)
        assert [len(rows) for rows in found.edits] == [len(p) for p in parts]


def test_repaired_rows(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Good day."),
        (2, 0, "user", "Anyone?"), (2, 1, "user", "No answer"), (2, 2, "assistant", " \t"),
        (3, None, None, None),
        (4, 0, "tool", "42."), (4, 1, "assistant", "It is 42."),
    ]
    faults = cr.find_faults(spark, spark.createDataFrame([(*t, None, None) for t in turns], SCHEMA))
    kinds = {(r.conv_id, r.turn): r.fault for r in faults.collect()}
    assert kinds[1, 2] == "duplicate" and kinds[2, 1] == "truncated" and kinds[2, 2] == kinds[3, None] == "blank" and kinds[4, 0] is None
    repairs = cr.parse_conversations(faults)
    found = {r.conv_id: (r.cost, r.audit, r.illegal) for r in repairs.collect()}
    assert found == {1: (3, "KKDK", 1), 2: (6, "KRD", 1), 3: (3, "D", 0), 4: (2, "RK", 1)}
    applied = cr.apply_repairs(faults, repairs)
    lines: dict[int, list[str]] = {}
    for r in applied.orderBy("conv_id", "segment", "place", "step").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:Anyone?", "assistant:No answer"] and lines[4] == ["user:42.", "assistant:It is 42."] and 3 not in lines
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(applied).collect()}
    assert digests == {c: hashlib.sha256("\n".join(text).encode()).hexdigest() for c, text in lines.items()}


def test_long_conversation_lies_on_many_tasks(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None, None) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # keeps small partitions apart
    try:
        faults = cr.find_faults(spark, spark.createDataFrame(turns, SCHEMA))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert faults.select("segment").distinct().count() > 1
    found = cr.parse_conversations(faults).first()
    assert (found.cost, found.audit, found.illegal) == (0, "K" * 3000, 0)


def test_no_rows(spark):
    faults = cr.find_faults(spark, spark.createDataFrame([], SCHEMA))
    repairs = cr.parse_conversations(faults)
    assert repairs.count() == 0 and cr.conversation_digests(cr.apply_repairs(faults, repairs)).count() == 0
