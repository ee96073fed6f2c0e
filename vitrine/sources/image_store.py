"""An image store of fetch responses: bytes are appended once, versions are chosen on metadata.

Two tables under one folder, partitioned by the batch that was merged:

- ``responses``: the responses as they came, bytes included, each with its ``place``
  in the batch.
- ``versions``: the same rows without their bytes.

The current file of a path is the version fetched last, found in ``versions`` alone.
A batch is named after its content, so merging it again adds nothing, and one that
was stopped half way is written again. Neither merge nor choice sorts or shuffles
bytes. ``compact_store`` copies the current files to a new store once most bytes are
of the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.store import STORE_COLUMNS, has_content
from vitrine.sources.storage import folder_exists

VERSION = [c for c in STORE_COLUMNS if c != "content"]


def merge_responses(spark: SparkSession, responses: DataFrame, folder: str) -> bool:
    """Add a batch of responses; returns whether it was new."""
    rows = responses.select(*STORE_COLUMNS)
    # Order and repeats of the rows don't matter; the size stands in for the bytes.
    seen = rows.select("path", "fetched_at", F.octet_length("content").alias("bytes")).distinct()
    content = seen.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "fetched_at", "bytes").cast("decimal(38,0)")).alias("sum")).first()
    if not content["n"]:
        return False
    batch = f"batch={content['n']}_{content['sum']}".replace("-", "m")
    if folder_exists(spark, f"{folder}/versions/{batch}/_SUCCESS"):
        return False
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    placed.write.mode("overwrite").parquet(f"{folder}/responses/{batch}")
    written = spark.read.parquet(f"{folder}/responses/{batch}")
    versions = written.select(*VERSION, has_content().alias("has_content"), "place")
    versions.write.mode("overwrite").parquet(f"{folder}/versions/{batch}")
    return True


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version of each path fetched last, without bytes."""
    versions = spark.read.parquet(f"{folder}/versions")
    last = F.max_by(F.struct(*[c for c in versions.columns if c != "path"]), F.struct("fetched_at", "batch", "place")).alias("last")
    return versions.groupBy("path").agg(last).select("path", "last.*")


def current_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current file of each path with its bytes."""
    chosen = current_versions(spark, folder).select("batch", "place", "has_content")
    files = spark.read.parquet(f"{folder}/responses").join(chosen, ["batch", "place"])
    return files.select(*STORE_COLUMNS, "has_content")


def compact_store(spark: SparkSession, folder: str, target: str) -> bool:
    """Copy the current files to a new store at ``target``; the old one stays as it is."""
    return merge_responses(spark, current_files(spark, folder), target)
