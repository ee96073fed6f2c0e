"""Nearest-neighbour matching against NumPy brute force, ties and bounds included.

Vectors are random and made up for the tests, with exact duplicates planted so
that ties between gallery rows occur.
"""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.operators.matching import nearest_neighbours


def _frames(spark, seed: int, n_query: int, n_gallery: int, dim: int, groups=("a", "b")):
    rng = np.random.default_rng(seed)
    gal, qry = [], []
    for g in groups:
        centres = rng.normal(0, 4, size=(6, dim))
        vecs = (centres[rng.integers(0, 6, n_gallery)] + rng.normal(0, 1, (n_gallery, dim))).astype(np.float32)
        vecs[1] = vecs[0]  # two gallery rows at the same place: a tie for whoever is nearest
        for i, v in enumerate(vecs):
            gal.append((g, f"g{i:04d}", 1000 + i % 37, [float(x) for x in v]))
        qs = (centres[rng.integers(0, 6, n_query)] + rng.normal(0, 1, (n_query, dim))).astype(np.float32)
        qs[0] = vecs[0]
        for i, v in enumerate(qs):
            qry.append((g, f"q{i:04d}", 2000 + i, [float(x) for x in v]))
    q = spark.createDataFrame(qry, "backbone string, path string, label bigint, embedding array<float>")
    gdf = spark.createDataFrame(gal, "backbone string, path string, barcoded_product_id bigint, embedding array<float>")
    return q, gdf, qry, gal


def _brute(qry, gal):
    out = {}
    for g, path, label, qv in qry:
        best = None
        q = np.asarray(qv, dtype=np.float32).astype(np.float64)
        for gg, gpath, bar, gv in gal:
            if gg != g:
                continue
            d = np.asarray(gv, dtype=np.float32).astype(np.float64) - q
            d2 = 0.0
            for x in d:
                d2 += x * x
            if best is None or (d2, gpath) < (best[0], best[1]):
                best = (d2, gpath, bar)
        out[(g, path)] = (best[1], best[2], float(np.sqrt(best[0])))
    return out


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_exact_match_equals_brute_force(spark, block_rows):
    q, g, qry, gal = _frames(spark, 3, 40, 120, 8)
    got = nearest_neighbours(q, g, block_rows=block_rows, max_pivots=16).collect()
    want = _brute(qry, gal)
    assert len(got) == len(want)
    for r in got:
        path, bar, dist = want[(r["backbone"], r["path"])]
        assert r["match_path"] == path and r["prediction"] == bar
        assert r["distance"] == pytest.approx(dist, rel=1e-12, abs=1e-12)


def test_ties_go_to_the_smallest_gallery_path(spark):
    q, g, qry, gal = _frames(spark, 5, 5, 30, 4)
    got = {(r["backbone"], r["path"]): r for r in nearest_neighbours(q, g).collect()}
    assert got[("a", "q0000")]["match_path"] == "g0000" and got[("a", "q0000")]["distance"] == 0.0


def test_approximate_match_stays_within_its_bound(spark):
    q, g, qry, gal = _frames(spark, 11, 60, 200, 6)
    want = _brute(qry, gal)
    got = nearest_neighbours(q, g, slack=1.5, block_rows=16, max_pivots=32).collect()
    assert {(r["backbone"], r["path"]) for r in got} == set(want)
    for r in got:
        exact = want[(r["backbone"], r["path"])][2]
        assert r["distance"] <= 1.5 * exact + 1e-9


def test_every_query_gets_a_match_when_one_gallery_row_exists(spark):
    q = spark.createDataFrame([("a", "q", 1, [3.0, 4.0])], "backbone string, path string, label bigint, embedding array<float>")
    g = spark.createDataFrame([("a", "g", 9, [0.0, 0.0])], "backbone string, path string, barcoded_product_id bigint, embedding array<float>")
    for slack in (1.0, 1.5):
        (r,) = nearest_neighbours(q, g, slack=slack).collect()
        assert (r["match_path"], r["prediction"], r["distance"]) == ("g", 9, 5.0)
