"""Readers of file stores, shape text, export columns and run tables."""

from __future__ import annotations

import datetime as dt

import pytest
from images_for_tests import png

from vitrine.functions.text import expand_resolution
from vitrine.operators.catalog import drop_unnamed
from vitrine.operators.images import write_store_files
from vitrine.sources.files import list_images
from vitrine.sources.tables import read_table


def test_listing_a_file_store(spark, scratch):
    rows = [("12/img0.png", png(2, 2, 0)), ("12/img3.png", png(3, 2, 2)), ("40/img1.png", b"<html>")]
    df = spark.createDataFrame(rows, "path string, content binary")
    write_store_files(df, f"{scratch}/store").collect()
    got = {(r["path"], r["product_id"], r["image_no"], r["bytes"]) for r in list_images(spark, f"{scratch}/store").collect()}
    assert got == {(p, int(p.split("/")[0]), int(p.split("img")[1].split(".")[0]), len(c)) for p, c in rows}


@pytest.mark.parametrize(
    "text, shape",
    [("(120, 80, 3)", (120, 80, 3)), ("(120, 80)", (120, 80, 1)), ("(7,9,4)", (7, 9, 4)), (None, None)],
)
def test_expand_resolution(spark, text, shape):
    got = spark.createDataFrame([(text,)], "s string").select(expand_resolution("s").alias("r")).first()["r"]
    assert (tuple(got) if got is not None else None) == shape


def test_drop_unnamed(spark):
    df = spark.createDataFrame([(0, 1, 2)], "`Unnamed: 0` int, product_id int, `Unnamed: 1` int")
    assert drop_unnamed(df).columns == ["product_id"]
