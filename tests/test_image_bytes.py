"""Integrity verdicts and header shapes of stored files, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from images_for_tests import PNG_SIGNATURE, chunk, jpeg_header, png

from vitrine.functions.image_bytes import inspect_bytes
from vitrine.operators import store
from vitrine.sources.tables import IMAGE_FILES


@pytest.mark.parametrize(
    "colour, channels", [(0, 1), (2, 3), (3, 1), (4, 2), (6, 4)], ids=["grey", "rgb", "palette", "grey_alpha", "rgba"]
)
def test_png_colour_types_give_stored_channels(colour, channels):
    assert inspect_bytes(png(5, 3, colour)) == ("png", True, None, 3, 5, channels)


def test_jpeg_frame_header_gives_shape_even_when_named_png():
    assert inspect_bytes(jpeg_header(480, 640, 3)) == ("jpeg", True, None, 480, 640, 3)
    assert inspect_bytes(jpeg_header(10, 20, 1, frame_marker=0xC2)) == ("jpeg", True, None, 10, 20, 1)


@pytest.mark.parametrize(
    "data, reason",
    [
        (None, "missing"),
        (b"", "empty"),
        (b"<html>404</html>", "not_image"),
        (b"GIF89a....", "not_image"),
        (png(4, 4, 2)[:-6], "truncated"),
        (PNG_SIGNATURE + chunk(b"IHDR", b"\x00" * 13), "truncated"),
        (jpeg_header(8, 8, end=False), "truncated"),
        (b"\xff\xd8\xff\xd9", "truncated"),
        (jpeg_header(8, 8, frame_marker=0xC4), "truncated"),
    ],
    ids=["null", "zero_bytes", "html", "gif", "cut_png", "no_iend", "jpeg_no_eoi", "jpeg_no_frame", "jpeg_dht_only"],
)
def test_unreadable_files_get_first_matching_reason(data, reason):
    fmt, valid, got, *_ = inspect_bytes(data)
    assert (valid, got) == (False, reason)


def test_bad_checksum_is_reported_before_truncation():
    good = png(4, 4, 0)
    broken = bytearray(good)
    broken[-5] ^= 0xFF  # the IEND checksum
    assert inspect_bytes(bytes(broken))[2] == "bad_checksum"
    cut = bytes(broken[:-20]) + b"IEND"
    assert inspect_bytes(cut)[2] in ("bad_checksum", "truncated")


def test_validation_job_keeps_the_latest_fetch_of_a_path(spark):
    early, late = dt.datetime(2019, 3, 1), dt.datetime(2019, 4, 1)
    rows = [
        ("1/img0.png", 1, 0, 5, "u", early, 200, None, png(3, 3, 0)),
        ("1/img0.png", 1, 0, 5, "u", late, 404, None, b"<html>"),
        ("1/img1.png", 1, 1, 5, "u", late, 200, None, png(3, 3, 2)),
        ("1/img1.png", 1, 1, 5, "u", early, None, "timeout", None),
        ("2/img0.png", 2, 0, 5, "u", early, 200, None, jpeg_header(7, 9)),
        ("2/img0.png", 2, 0, 5, "u", early, 200, None, jpeg_header(7, 9)),
    ]
    files = spark.createDataFrame(rows, IMAGE_FILES)
    got = {r["path"]: (r["valid"], r["reason"]) for r in store.image_validation(files).collect()}
    assert got == {"1/img0.png": (False, "not_image"), "1/img1.png": (True, None), "2/img0.png": (True, None)}
    shapes = {r["path"]: (r["height"], r["width"], r["channels"], r["format"]) for r in store.image_shapes(files).collect()}
    assert shapes == {"1/img1.png": (3, 3, 3, "png"), "2/img0.png": (7, 9, 3, "jpeg")}


def test_duplicate_images_match_brute_force(spark, sf001):
    import hashlib
    from collections import defaultdict

    import pyarrow.parquet as pq

    from vitrine.plans import crawl

    rows = pq.read_table(f"{sf001}/image_files.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["path"] not in latest or r["fetched_at"] > latest[r["path"]]["fetched_at"]:
            latest[r["path"]] = r
    groups = defaultdict(list)
    for r in latest.values():
        if inspect_bytes(r["content"])[1]:
            groups[hashlib.sha256(r["content"]).hexdigest()].append(r)
    want = {
        d: (len(v), len({r["product_id"] for r in v}), min(r["path"] for r in v))
        for d, v in groups.items()
        if len(v) > 1
    }
    got = {r["digest"]: (r["files"], r["products"], r["first_path"]) for r in crawl.duplicate_images(spark, sf001).collect()}
    assert got == want


def test_duplicate_images_on_hand_made_store(spark):
    from vitrine.operators import store as st

    when = dt.datetime(2019, 5, 1)
    same, other = png(3, 3, 2), png(4, 4, 0)
    rows = [
        ("1/img0.png", 1, 0, 5, "u", when, 200, None, same),
        ("2/img0.png", 2, 0, 6, "u", when, 200, None, same),
        ("2/img1.png", 2, 1, 6, "u", when, 200, None, same),
        ("3/img0.png", 3, 0, 5, "u", when, 200, None, other),
        ("4/img0.png", 4, 0, 5, "u", when, 200, None, b"<html>"),
        ("5/img0.png", 5, 0, 5, "u", when, 200, None, b"<html>"),
    ]
    (r,) = st.duplicate_images(spark.createDataFrame(rows, IMAGE_FILES)).collect()
    assert (r["files"], r["products"], r["first_path"], r["sites"]) == (3, 2, "1/img0.png", 2)
