"""The change feed of image URLs: late exports, restarts and replays. Listings are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

from vitrine.operators.changes import export_history, image_url_changes, urls_to_fetch_again
from vitrine.sources.tables import LISTINGS


def _export(product: int, day: int, images: str | None, site: int = 1) -> dict:
    return {"product_id": product, "exported_at": dt.datetime(2019, 5, day), "site_image_url": images, "site_id": site, "barcoded_product_id": "1"}


def _frame(spark, exports: list[dict]):
    return spark.createDataFrame([tuple(e.get(f.name) for f in LISTINGS.fields) for e in exports], LISTINGS)


def _rows(df) -> list[tuple]:
    return sorted((r.product_id, r.exported_at.day, r.image_no, r.previous_exported_at.day, r.change, r.previous_url, r.url, r.site_id) for r in df.collect())


A, B, C = "{http://h/a.jpg,b.jpg}", "{http://h/a.jpg,http://h/c.jpg,http://h/d.jpg}", None


def test_images_to_fetch_again(spark):
    history = export_history(_frame(spark, [_export(1, 1, A), _export(1, 5, B), _export(1, 9, "{http://h/a.jpg,http://h/e.jpg}")]))
    found = urls_to_fetch_again(image_url_changes(history)).collect()
    assert [tuple(r) for r in found] == [(1, 1, "http://h/e.jpg", 1, "1/img1.png")]  # the third image came and went


def test_order_of_arrival_does_not_matter(spark):
    exports = [_export(1, 1, A), _export(1, 5, B), _export(1, 9, C, 2)]
    want = _rows(image_url_changes(export_history(_frame(spark, exports))))
    assert [w[:5] for w in want] == [(1, 5, 1, 1, "changed"), (1, 5, 2, 1, "added"), (1, 9, 0, 5, "removed"), (1, 9, 1, 5, "removed"), (1, 9, 2, 5, "removed")]
    for order in itertools.permutations([*exports, exports[1]]):
        assert _rows(image_url_changes(export_history(_frame(spark, list(order))))) == want
