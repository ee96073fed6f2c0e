"""Image tensors: decoding through the image source, RGB order, resizing, crops and normalisation.

The images are small PNGs made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from vitrine.operators import images
from vitrine.sources.tables import IMAGE_FILES


def _files(spark, items):
    when = dt.datetime(2019, 5, 1)
    rows = [(path, int(path.split("/")[0]), 0, 1, "u", when, 200, None, data) for path, data in items]
    return spark.createDataFrame(rows, IMAGE_FILES)


def test_random_crop_cuts_the_window_at_its_offset(spark):
    h, w, c = 6, 5, 3
    data = [float(v) for v in range(h * w * c)]
    df = spark.createDataFrame([("a", (h, w, c, data))], "path string, tensor struct<height:int,width:int,channels:int,data:array<float>>")
    out = images.random_crop(df, (3, 2), seed=7).first()["tensor"]
    full = np.asarray(data).reshape(h, w, c)
    windows = [full[y : y + 3, x : x + 2].ravel().tolist() for y in range(h - 2) for x in range(w - 1)]
    assert (out["height"], out["width"]) == (3, 2)
    assert list(out["data"]) in windows
    again = images.random_crop(df, (3, 2), seed=7).first()["tensor"]
    assert list(again["data"]) == list(out["data"])
    assert images.random_crop(df, (9, 2)).first()["tensor"] is None


def test_channel_normalisation(spark):
    data = [0.5, 0.5, 0.5, 1.0, 0.0, 0.25]
    df = spark.createDataFrame([("a", (1, 2, 3, data))], "path string, tensor struct<height:int,width:int,channels:int,data:array<float>>")
    out = images.normalize_channels(df, mean=(0.5, 0.25, 0.0), std=(0.5, 0.25, 1.0)).first()["tensor"]["data"]
    assert out == pytest.approx([0.0, 1.0, 0.5, 1.0, -1.0, 0.25], abs=1e-6)
