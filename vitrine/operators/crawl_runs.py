"""Crawl runs that go on until every image is readable.

The crawl keeps two tables under one folder, each run in a partition of its own:

- ``responses``: what came back, bytes included. It only grows.
- ``attempts``: one small row per request, with the verdict on its response.

Which images are left to fetch follows from ``attempts`` alone, so no run reads
image bytes again. A run first writes its responses, then their verdicts. One that
stops between the two is judged by the next run without another request; one that
stops earlier leaves nothing behind and is made again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.image_bytes import inspect_image
from vitrine.operators.fetch import RESPONSES, Fetcher, fetch_images
from vitrine.sources.storage import folder_exists

ATTEMPTS = "path string, fetched_at timestamp_ntz, http_status int, error string, readable boolean, reason string, run int"


def read_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """All requests so far; none if the crawl has not begun."""
    if not folder_exists(spark, f"{folder}/attempts"):
        return spark.createDataFrame([], ATTEMPTS)
    return spark.read.schema(ATTEMPTS).parquet(f"{folder}/attempts")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All responses so far, in the image store's layout."""
    if not folder_exists(spark, f"{folder}/responses"):
        return spark.createDataFrame([], RESPONSES)
    return spark.read.schema(RESPONSES).parquet(f"{folder}/responses")


def images_left(wanted: DataFrame, attempts: DataFrame) -> DataFrame:
    """Wanted images without a readable response, with the number of ``requests`` made for them."""
    tried = attempts.groupBy("path").agg(F.count("*").alias("requests"), F.bool_or("readable").alias("readable"))
    left = wanted.join(tried, "path", "left").where(~F.coalesce("readable", F.lit(False)))
    return left.select(*wanted.columns, F.coalesce("requests", F.lit(0)).alias("requests"))


def _judge(spark: SparkSession, folder: str, run: int) -> None:
    """Write the verdicts on the responses of one run."""
    responses = spark.read.schema(RESPONSES).parquet(f"{folder}/responses/run={run}")
    judged = responses.withColumn("found", inspect_image("content"))
    verdicts = judged.select("path", "fetched_at", "http_status", "error", F.col("found.valid").alias("readable"), "found.reason")
    verdicts.write.mode("overwrite").parquet(f"{folder}/attempts/run={run}")


def crawl_run(
    spark: SparkSession,
    wanted: DataFrame,
    folder: str,
    fetcher: Fetcher,
    delay: float = 1.0,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Request every wanted image that has no readable file yet, once; return how many there were.

    ``wanted`` has ``product_id``, ``image_no``, ``url``, ``site_id`` and ``path``.
    ``prepare`` may add a column ``context`` to the images left, which the fetcher
    then gets after the URL. Sites are asked in parallel, each one request at a
    time. Failed requests are recorded with their error.
    """
    done = lambda run, table: folder_exists(spark, f"{folder}/{table}/run={run}/_SUCCESS")
    run = 0
    while done(run, "responses"):
        if not done(run, "attempts"):
            _judge(spark, folder, run)
        run += 1
    left = images_left(wanted, read_attempts(spark, folder).where(F.col("run") < run))
    left = prepare(left) if prepare else left
    fetched = fetch_images(left, fetcher, delay, context="context" if "context" in left.columns else None)
    fetched.write.mode("overwrite").parquet(f"{folder}/responses/run={run}")
    _judge(spark, folder, run)
    return spark.read.parquet(f"{folder}/attempts/run={run}").count()


def crawl_status(wanted: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each wanted image with its ``requests``, whether it is ``stored``, and its last response."""
    last = F.max_by(F.struct("http_status", "reason"), F.struct("run", "fetched_at")).alias("last")
    tried = attempts.groupBy("path").agg(F.count("*").alias("requests"), F.bool_or("readable").alias("stored"), last)
    return wanted.join(tried, "path", "left").select(
        "product_id",
        "image_no",
        "url",
        "path",
        F.coalesce("requests", F.lit(0)).cast("int").alias("requests"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
        "last.http_status",
        "last.reason",
    )
