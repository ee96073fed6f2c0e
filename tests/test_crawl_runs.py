"""Crawl runs mend failures, never ask again for a readable image, and survive a stop. All responses are made up."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
from images_for_tests import png
from pyspark.sql import functions as F

from vitrine.operators.crawl_runs import crawl_run, crawl_status, read_attempts, read_responses
from vitrine.operators.fetch import _responses

SCHEMA = "product_id long, image_no int, url string, site_id long, path string"


def _wanted(spark, count: int = 12):
    return spark.createDataFrame([(i, 0, f"http://made-up/{i}.png", i % 3 or None, f"{i}/img0.png") for i in range(count)], SCHEMA)


def _web():
    """A fetcher made up for the test: image i comes readable at its (i % 4)-th repeat; 3 modulo 4 never does."""
    image = png(4, 5, 2)

    def fetch(url: str, requests: int) -> tuple:
        number = int(url.split("/")[-1].split(".")[0])
        if number % 4 == 3:
            return (404, b"<html>", None) if requests % 2 else (None, None, "made-up failure")
        return (200, image, None) if requests >= number % 4 else (503, b"", None)

    return fetch


def test_runs_until_failures_are_mended(spark, scratch):
    wanted, context = _wanted(spark), lambda left: left.withColumn("context", F.col("requests"))
    folder = f"{scratch}/crawl"
    counts = [crawl_run(spark, wanted, folder, _web(), 0.0, context) for _ in range(4)]
    assert counts == [12, 9, 6, 3]
    found = {r.product_id: (r.requests, r.stored, r.http_status, r.reason) for r in crawl_status(wanted, read_attempts(spark, folder)).collect()}
    for i in range(12):
        assert found[i] == ((4, False, 404, "not_image") if i % 4 == 3 else (i % 4 + 1, True, 200, None))
    errors = read_attempts(spark, folder).where("error is not null")
    assert errors.count() == 6
    assert read_responses(spark, folder).count() == sum(counts)


def test_stop_before_the_verdicts_asks_nobody_twice(spark, scratch):
    wanted, context = _wanted(spark), lambda left: left.withColumn("context", F.col("requests"))
    folder = f"{scratch}/crawl"
    crawl_run(spark, wanted, folder, _web(), 0.0, context)
    os.rename(f"{folder}/attempts", f"{folder}/lost")  # as if the run had stopped before writing them
    assert crawl_run(spark, wanted, folder, _web(), 0.0, context) == 9
    assert read_attempts(spark, folder).count() == 21


def test_images_never_asked_for(spark, scratch):
    found = crawl_status(_wanted(spark, 1), read_attempts(spark, f"{scratch}/none")).first()
    assert (found.requests, found.stored, found.http_status, found.reason) == (0, False, None, None)


def test_large_contexts_are_not_held_all_at_once():
    """The contexts are made up for the test: 20 MB in one batch."""
    rows = [{"product_id": i, "image_no": 0, "url": f"http://made-up/{i}.png", "site_id": None, "path": f"{i}/img0.png", "context": b"x" * 20_000} for i in range(1000)]
    batch = pa.RecordBatch.from_pylist(rows)
    del rows
    tracemalloc.start()
    answers = sum(b.num_rows for b in _responses(iter([batch]), lambda url, context: (len(context), b"", None), 0.0))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answers == 1000 and most < 5_000_000
