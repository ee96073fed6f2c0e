"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from vitrine.llm import neighbour_graph as ng

SCHEMA = "vec_id long, embedding array<float>, rank string, node string"


def _exact(rows, query, count=10):
    vectors = {i: np.asarray(v, np.float32).astype(float) for i, v in rows}
    far = sorted((float(np.sqrt(((vectors[query] - v) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return far[:count]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + 0.4 * rng.normal(size=24)).tolist()) for i in range(1500)]
    # A hub: a third of all vectors crowd around one of them.
    rows += [(i, (centres[0] + 0.01 * rng.normal(size=24)).tolist()) for i in range(1500, 2200)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found: dict[int, list] = {}
    for row in ng.nearest_vectors(spark, table, "id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.id))
    assert set(found) == {i for i, _ in rows if i % 50 == 0}
    hits = 0
    for query, near in found.items():
        exact = _exact(rows, query)
        assert len(near) == 10 and near == sorted(near)
        hits += len({i for _, i in near} & {i for _, i in exact})
        lengths = dict((i, d) for d, i in _exact(rows, query, len(rows)))
        assert all(abs(score - lengths[i]) < 1e-9 for score, i in near)
    assert hits >= 0.9 * 10 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0])]
    rows += [(6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)
    found = ng.nearest_vectors(spark, table, "id in (0, 4, 5)").orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert [round(r.score, 9) for r in found] == [0.0, 0.0, round(5**0.5, 9)]


def test_copies_fill_the_answer_by_id(spark):
    table = spark.createDataFrame([(i, [1.0, 1.0] if i else [1.0, 1.5], None, None) for i in range(300)], SCHEMA)
    found = ng.nearest_vectors(spark, table, "id = 5 or id = 0").orderBy("query_id", "rank").collect()
    assert [r.id for r in found if r.query_id == 5] == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    assert [r.id for r in found if r.query_id == 0] == list(range(1, 11))


def test_no_rows(spark):
    assert ng.nearest_vectors(spark, spark.createDataFrame([], SCHEMA), "id = 0").count() == 0
