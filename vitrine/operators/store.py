"""The image store: current file per path, integrity flags and header shapes.

A store path may have been fetched several times; the current file is the
response with the latest ``fetched_at``. Bytes are inspected in the scan stage
(a vectorised UDF, no shuffle) and only the resulting metadata is shuffled to
pick the latest response per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.image_bytes import inspect_image

STORE_COLUMNS = ("path", "product_id", "image_no", "site_id", "http_status", "content", "fetched_at")


def has_content(col: str = "content"):
    """True when a response body holds at least one byte."""
    return F.coalesce(F.octet_length(F.col(col)) > 0, F.lit(False))


def latest_per_path(files: DataFrame, columns) -> DataFrame:
    """Per path, the listed columns of the row with the latest ``fetched_at``."""
    payload = [c for c in columns if c != "path"]
    pick = F.max_by(F.struct(*payload), "fetched_at").alias("row")
    return files.groupBy("path").agg(pick).select("path", "row.*")


def inspected_files(image_files: DataFrame) -> DataFrame:
    """Every fetch response with its integrity verdict and header shape, bytes dropped."""
    return image_files.select(
        "path",
        "product_id",
        "image_no",
        "site_id",
        "fetched_at",
        inspect_image("content").alias("info"),
    ).select("path", "product_id", "image_no", "site_id", "fetched_at", "info.*")


def stored_files(image_files: DataFrame) -> DataFrame:
    """Current file per path with ``format, valid, reason, height, width, channels``."""
    cols = ["product_id", "image_no", "site_id", "fetched_at", "format", "valid", "reason", "height", "width", "channels"]
    return latest_per_path(inspected_files(image_files), cols)


def readable_files(image_files: DataFrame) -> DataFrame:
    """Current files that are readable images, with their header shape."""
    return stored_files(image_files).where(F.col("valid"))


def image_validation(image_files: DataFrame) -> DataFrame:
    """One row per store path: ``valid`` and, when not valid, the ``reason``."""
    return stored_files(image_files).select("path", "product_id", "image_no", "valid", "reason")


def quarantine(validation: DataFrame) -> DataFrame:
    """The invalid files of :func:`image_validation`, kept instead of deleted."""
    return validation.where(~F.col("valid"))


def image_shapes(image_files: DataFrame) -> DataFrame:
    """Height, width, stored channel count and format of every readable current file."""
    return readable_files(image_files).select(
        "path", "product_id", "image_no", "height", "width", "channels", "format"
    )


def image_store_upsert(responses: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Merge fetch responses into a store: one current file per path.

    The merge is a latest-wins pick on ``fetched_at``, so it is idempotent and
    independent of arrival order: merging the same responses again, or in
    another order, gives the same store.
    """
    incoming = responses.select(*STORE_COLUMNS)
    if store is not None:
        incoming = incoming.unionByName(store.select(*STORE_COLUMNS))
    current = latest_per_path(incoming, STORE_COLUMNS)
    return current.select(*STORE_COLUMNS, has_content("content").alias("has_content"))


def duplicate_images(image_files: DataFrame) -> DataFrame:
    """Groups of current readable files with identical bytes, one row per shared digest.

    The SHA-256 of each current readable file is computed in the scan stage;
    groups are counted with partial aggregates, so a placeholder image shared by
    a third of all listings is still combined map-side. Columns: ``digest``,
    ``files``, ``products``, ``first_path`` (the smallest path) and ``sites``.
    """
    inspected = image_files.select(
        "path", "product_id", "site_id", "fetched_at", F.sha2("content", 256).alias("digest"),
        inspect_image("content").alias("info"),
    )
    current = latest_per_path(inspected, ["product_id", "site_id", "fetched_at", "digest", "info"])
    readable = current.where(F.col("info.valid"))
    groups = readable.groupBy("digest").agg(
        F.count("*").alias("files"),
        F.count_distinct("product_id").alias("products"),
        F.min("path").alias("first_path"),
        F.count_distinct("site_id").alias("sites"),
    )
    return groups.where(F.col("files") > 1)
