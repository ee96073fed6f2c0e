"""Missing class ids predicted from images, against plain Python. Vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from vitrine.operators.completion import completed_catalog, predict_missing

HEADS = ("brand", "category", "product_line")


def _tables(spark):
    rng = np.random.default_rng(8)
    places = {(h, c): rng.normal(0, 1, 32) for h in HEADS for c in range(10, 16)}
    catalog, vectors = [], []
    for p in range(80):
        ids = [10 + (p + k) % 6 for k in range(3)]
        for h, c in zip(HEADS, ids):
            for image in range(p % 4):  # every fourth listing has no image
                vectors.append((f"{p}/img{image}.png", h, [float(x) for x in (places[h, c] + rng.normal(0, 0.3, 32)).astype(np.float32)]))
        catalog.append((p, *[None if p % 7 == k else c for k, c in enumerate(ids)]))
    listings = spark.createDataFrame(catalog, "product_id bigint, brand_id bigint, category_id bigint, product_line_id bigint")
    return catalog, vectors, listings, spark.createDataFrame(vectors, "path string, head string, embedding array<float>")


def test_votes_of_centres_and_images(spark):
    catalog, vectors, listings, table = _tables(spark)
    found = {(r.product_id, r.head): r for r in predict_missing(spark, listings, table).collect()}
    known = {(row[0], h): c for row in catalog for h, c in zip(HEADS, row[1:])}
    assert set(found) == {(p, h) for (p, h), c in known.items() if c is None and p % 4}
    for (p, h), row in found.items():
        taught = [(path, known[int(path.split("/")[0]), head], np.array(v)) for path, head, v in vectors if head == h and known[int(path.split("/")[0]), head]]
        centres = {c: np.mean([v for _, k, v in taught if k == c], axis=0) for c in {c for _, c, _ in taught}}
        votes: dict = {}
        for path, head, v in vectors:
            if head == h and int(path.split("/")[0]) == p:
                near = [min((np.linalg.norm(np.array(v) - m), c) for c, m in centres.items())]
                near.append(min((np.linalg.norm(np.array(v) - w), c) for _, c, w in taught))
                for d, c in near:
                    count, least = votes.get(c, (0, np.inf))
                    votes[c] = (count + 1, min(least, d))
        best = min(votes, key=lambda c: (-votes[c][0], votes[c][1], c))
        assert (row.prediction, row.images) == (best, p % 4)
        assert abs(row.confidence - votes[best][0] / (2 * (p % 4))) < 1e-12
    right = [row.prediction == 10 + (p + HEADS.index(h)) % 6 for (p, h), row in found.items()]
    assert np.mean(right) > 0.9


def test_completed_catalog_marks_what_was_predicted(spark):
    _, _, listings, table = _tables(spark)
    done = {r.product_id: r for r in completed_catalog(listings, predict_missing(spark, listings, table)).collect()}
    assert len(done) == 80
    assert done[1].predicted == ["category"] and done[1].category_id is not None
    assert done[28].predicted == [] and done[28].brand_id is None  # no image, no guess
    assert done[3].predicted == [] and None not in done[3][:4]
