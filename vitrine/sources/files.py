"""An image store kept as files: ``<root>/<product_id>/img<i>.<ext>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_images(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored file: relative ``path``, ``product_id`` (its folder), ``image_no``, bytes.

    Read with the ``binaryFile`` source, recursively. That source skips files of
    zero bytes, so an empty download does not appear here; the fetch responses
    record those.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.col("path")
    return files.select(
        F.regexp_extract(path, r"([^/]+/[^/]+)$", 1).alias("path"),
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).try_cast("bigint").alias("product_id"),
        F.regexp_extract(path, r"/img([0-9]+)\.[^/]*$", 1).try_cast("int").alias("image_no"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
        "content",
    )
