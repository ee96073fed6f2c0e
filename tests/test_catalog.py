"""Catalog cleaning rules on small hand-made exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import image_url_list, normalize_id
from vitrine.operators import catalog as cat
from vitrine.sources.tables import LISTINGS


@pytest.mark.parametrize(
    "text, urls",
    [
        ("{http://h/d/a.jpg,b.jpg}", ["http://h/d/a.jpg", "http://h/d/b.jpg"]),
        ("{http://h/a.jpg,http://h/b.jpg}", ["http://h/a.jpg", "http://h/b.jpg"]),
        ("{https://h/x/a.jpg,b.jpg,https://g/y/c.png}", ["https://h/x/a.jpg", "https://h/x/b.jpg", "https://g/y/c.png"]),
        ("{}", []),
        ("{http://h/d/}", []),
        ("{http://h/d/a.jpg,,b.jpg}", ["http://h/d/a.jpg", "http://h/d/b.jpg"]),
    ],
)
def test_image_list_expansion(spark, text, urls):
    got = spark.createDataFrame([(text,)], "s string").select(image_url_list("s").alias("u")).first()["u"]
    assert got == urls


@pytest.mark.parametrize(
    "text, value",
    [("124", 124), ("124.0", 124), (" 124", 124), ("124 ", 124), ("nan", None), (None, None), ("", None),
     ("12.5", None), ("1e3", None), ("-4", None), ("99999999999999999999", None)],
)
def test_id_text_normalisation(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(normalize_id("s").alias("v")).first()["v"]
    assert got == value


def _listing(pid, when, url, brand="1", barcode="520"):
    return (pid, "name", "2019-05-01", 7, 1, brand, "2", "3", "http://p", url, barcode, "bn", when)


def test_clean_catalog_keeps_latest_export_and_listings_with_links(spark):
    t1, t2 = dt.datetime(2019, 3, 1), dt.datetime(2019, 6, 1)
    rows = [
        _listing(1, t1, "{http://h/a.jpg}"),
        _listing(1, t2, "{http://h/b.jpg}", brand="9.0"),
        _listing(1, t2, "{http://h/b.jpg}", brand="9.0"),
        _listing(2, t2, "{}"),
        _listing(3, t1, "{HTTP://h/a.jpg}"),
        _listing(4, t2, "{http://h/c.jpg}", brand="nan"),
    ]
    listings = spark.createDataFrame(rows, LISTINGS)
    clean = {r["product_id"]: r for r in cat.clean_catalog(listings).collect()}
    assert sorted(clean) == [1, 4]
    assert clean[1]["site_image_url"] == "{http://h/b.jpg}" and clean[1]["brand_id"] == 9
    assert clean[4]["brand_id"] is None
    reasons = {r["product_id"]: r["reason"] for r in cat.catalog_validation(listings).collect()}
    assert reasons == {2: "empty_image_list", 3: "malformed_image_url", 4: "missing_label"}


def test_rerunning_cleaning_gives_the_same_table(spark, sf001):
    from vitrine.plans import crawl

    a = crawl.clean_catalog(spark, sf001)
    b = crawl.clean_catalog(spark, sf001).repartition(13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select(F.count("*") - F.count_distinct("product_id")).first()[0] == 0
