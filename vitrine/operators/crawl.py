"""Crawl post-processing: download status, complete listings and the image manifest.

All three join the clean catalog (one row per product) with the readable
current files of the image store. Readable products are reduced to distinct
keys before the join, so a product with many images never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.store import readable_files

MANIFEST_COLUMNS = (
    "id",
    "product_id",
    "brand_id",
    "category_id",
    "product_line_id",
    "barcoded_product_id",
    "height",
    "width",
    "channels",
)


def readable_products(readable: DataFrame) -> DataFrame:
    """Distinct product ids having at least one readable current file."""
    return readable.select("product_id").distinct()


def download_status(catalog: DataFrame, readable: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each listing with links, plus ``status``: some readable file has its product id."""
    cols = list(
        columns
        or ("product_id", "site_id", "site_type_id", "site_product_url", "barcoded_product_id", "last_sale")
    )
    ok = readable_products(readable).withColumn("status", F.lit(True))
    joined = catalog.select(*cols).join(ok, "product_id", "left")
    return joined.select(*cols, F.coalesce(F.col("status"), F.lit(False)).alias("status"))


def complete_products(catalog: DataFrame, readable: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Listings with links that have at least one readable current file."""
    cols = list(
        columns
        or (
            "product_id",
            "site_id",
            "site_type_id",
            "last_sale",
            "brand_id",
            "category_id",
            "product_line_id",
            "barcoded_product_id",
        )
    )
    return catalog.select(*cols).join(readable_products(readable), "product_id", "left_semi")


def image_manifest(catalog: DataFrame, readable: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per readable current file of a listing with links, with its labels and shape.

    Orphan files (no listing) drop out in the inner join; labels may be null.
    ``extra`` carries further catalog columns (``site_id``, ``last_sale``) along.
    """
    labels = ["brand_id", "category_id", "product_line_id", "barcoded_product_id", *extra]
    files = readable.select(F.col("path").alias("id"), "product_id", "height", "width", "channels")
    joined = files.join(catalog.select("product_id", *labels), "product_id", "inner")
    return joined.select(*MANIFEST_COLUMNS, *extra)


def matching_manifest(manifest: DataFrame) -> DataFrame:
    """Each manifest image with its barcode only, for matching identical products."""
    return manifest.select("id", "product_id", "barcoded_product_id")


def manifest_from_tables(listings: DataFrame, image_files: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The image manifest straight from a catalog export and the fetch responses."""
    from vitrine.operators.catalog import clean_catalog

    catalog = clean_catalog(
        listings,
        ["brand_id", "category_id", "product_line_id", "barcoded_product_id", "site_image_url", *extra],
    )
    return image_manifest(catalog, readable_files(image_files), extra)
