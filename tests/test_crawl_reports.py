"""Download status and the dataset reports on a small hand-made catalog and image store."""

from __future__ import annotations

import math

import pytest

from vitrine.operators import crawl

# product_id, site_id, site_type_id, page, barcode, last sale; made up for the tests.
CATALOG = [
    (1, 7, 1, "http://p/1", 520, "2019-05-01"),
    (2, 7, 1, None, 520, "2019-06-01"),
    (3, 7, 165, "http://p/3", 521, "2018-01-01"),
    (4, None, 165, "http://p/4", 522, None),
    (5, None, 165, "http://p/5", None, None),
    (6, 8, None, "http://p/6", 523, "2018-02-01"),
]
# path, product_id, height, width, channels; product 99 has no listing.
READABLE = [
    ("1/img0.png", 1, 300, 200, 3),
    ("1/img1.png", 1, 300, 200, 3),
    ("2/img0.png", 2, 300, 200, 1),
    ("4/img0.png", 4, 640, 480, 3),
    ("5/img0.png", 5, 640, 480, 3),
    ("99/img0.png", 99, 10, 10, 3),
]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(*row, row[0] % 3, None, 4) for row in CATALOG]
    kinds = "product_id long, site_id long, site_type_id int, site_product_url string, barcoded_product_id long, last_sale string"
    return spark.createDataFrame(rows, f"{kinds}, brand_id long, category_id long, product_line_id long")


@pytest.fixture(scope="module")
def readable(spark):
    return spark.createDataFrame(READABLE, "path string, product_id long, height int, width int, channels int")


@pytest.fixture(scope="module")
def status(catalog, readable):
    return crawl.download_status(catalog, readable)


@pytest.fixture(scope="module")
def complete(catalog, readable):
    return crawl.complete_products(catalog, readable)


@pytest.fixture(scope="module")
def manifest(catalog, readable):
    return crawl.image_manifest(catalog, readable, ["site_id", "last_sale"])


def rows(df, *columns):
    """The rows as a sorted list of tuples, nulls first."""
    found = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def test_every_listing_has_one_status(status):
    assert rows(status, "product_id", "status") == [(1, True), (2, True), (3, False), (4, True), (5, True), (6, False)]


def test_complete_listings_have_a_readable_image(complete):
    assert rows(complete, "product_id") == [(1,), (2,), (4,), (5,)]


def test_matching_manifest_leaves_orphan_files_out(manifest):
    expected = [("1/img0.png", 1, 520), ("1/img1.png", 1, 520), ("2/img0.png", 2, 520), ("4/img0.png", 4, 522), ("5/img0.png", 5, None)]
    assert rows(crawl.matching_manifest(manifest), "id", "product_id", "barcoded_product_id") == expected
