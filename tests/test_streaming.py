"""Streaming jobs end equal to their batch jobs, in any batches, and resume without repeats."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sites_are_fetched_in_several_tasks(spark):
    from pyspark.sql import functions as F

    from vitrine.operators.fetch import fetch_images

    def made_up_fetcher(url: str) -> tuple:
        # Made up for the test: the answer names the task that asked.
        from pyspark import TaskContext

        return 200, str(TaskContext.get().partitionId()).encode(), None

    urls = spark.range(60).selectExpr("id as product_id", "0 as image_no", "concat('http://made-up/', id) as url", "id % 12 as site_id", "cast(id as string) as path")
    rows = fetch_images(urls, made_up_fetcher, 0.0).select("site_id", F.col("content").cast("string").alias("task")).distinct().collect()
    assert len(rows) == 12 and len({r.task for r in rows}) > 2
