"""Catalog cleaning: settle re-exports, normalise ids, expand image lists, find work left.

A catalog export may hold exact repeats and later re-exports of a listing. The
clean catalog keeps, per ``product_id``, the row with the latest ``exported_at``.
That choice is a ``max_by`` aggregate, so Spark combines it map-side before the
shuffle and a heavily re-exported product never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import has_image_links, image_url_list, normalize_id

ID_COLUMNS = ("brand_id", "category_id", "product_line_id", "barcoded_product_id")
CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "last_sale",
    "site_id",
    "site_type_id",
    "brand_id",
    "category_id",
    "product_line_id",
    "site_product_url",
    "site_image_url",
    "barcoded_product_id",
    "barcoded_product_name",
)
LABEL_COLUMNS = ("brand_id", "category_id", "product_line_id", "barcoded_product_id")


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop columns named ``Unnamed...``: index columns of exports written with an index."""
    return df.drop(*[c for c in df.columns if c.startswith("Unnamed")])


def latest_listings(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``product_id``: the listing with the latest ``exported_at``.

    ``columns`` limits the carried fields so that the scan reads only those.
    Rows equal in ``(product_id, exported_at)`` are copies, so the pick is unique.
    """
    payload = [c for c in (columns or CATALOG_COLUMNS) if c != "product_id"]
    latest = F.max_by(F.struct(*payload), "exported_at").alias("row")
    return listings.groupBy("product_id").agg(latest).select("product_id", "row.*")


def normalize_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Replace id text columns by their bigint value (null when not an id)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_id(c) for c in present})


def clean_listings(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest listing per product with normalised ids, links or not."""
    return normalize_ids(latest_listings(listings, columns))


def clean_catalog(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean catalog: latest listing per product, ids normalised, with image links.

    Listings whose mandatory ids are null stay; only the link test filters.
    """
    wanted = ["product_id", *[c for c in (columns or CATALOG_COLUMNS) if c != "product_id"]]
    carried = wanted if "site_image_url" in wanted else [*wanted, "site_image_url"]
    clean = clean_listings(listings, carried).where(has_image_links("site_image_url"))
    return clean.select(*wanted)


def catalog_validation(listings: DataFrame) -> DataFrame:
    """Clean listings unusable for the image jobs, each with the first failing reason.

    Reasons, in order: ``no_image_url`` (null list), ``empty_image_list`` (``{}``),
    ``malformed_image_url`` (not a brace list of http URLs) and ``missing_label``
    (a class id or the barcode is null after normalisation).
    """
    clean = clean_listings(listings, ["site_image_url", *LABEL_COLUMNS])
    url = F.col("site_image_url")
    missing_label = F.lit(False)
    for c in LABEL_COLUMNS:
        missing_label = missing_label | F.col(c).isNull()
    reason = (
        F.when(url.isNull(), "no_image_url")
        .when(url == "{}", "empty_image_list")
        .when(~url.startswith("{http"), "malformed_image_url")
        .when(missing_label, "missing_label")
    )
    return (
        clean.select("product_id", reason.alias("reason"), "site_image_url")
        .where(F.col("reason").isNotNull())
    )


def link_drop_summary(listings: DataFrame) -> DataFrame:
    """Clean listings dropped for a missing or malformed image list, counted by reason."""
    return (
        catalog_validation(listings)
        .where(F.col("reason") != "missing_label")
        .groupBy("reason")
        .agg(F.count("*").alias("listings"))
    )


def explode_image_urls(catalog: DataFrame) -> DataFrame:
    """One row per image URL of each listing, numbered from 0 within the listing.

    ``catalog`` needs ``product_id``, ``site_id`` and ``site_image_url``; the
    expansion is a generator over a JVM array expression, with no shuffle.
    """
    return catalog.select(
        "product_id",
        F.posexplode(image_url_list("site_image_url")).alias("image_no", "url"),
        "site_id",
    ).select("product_id", F.col("image_no").cast("int").alias("image_no"), "url", "site_id")


def image_path(product_id: str = "product_id", image_no: str = "image_no"):
    """Store path of an image: ``<product_id>/img<image_no>.png``."""
    return F.concat(F.col(product_id).cast("string"), F.lit("/img"), F.col(image_no).cast("string"), F.lit(".png"))


def pending_products(catalog: DataFrame, image_files: DataFrame) -> DataFrame:
    """Listings with links whose folder holds no stored file yet.

    A folder exists once any response with content (empty or error bodies too)
    was stored for the product. The check is an anti-join on ``product_id``.
    """
    folders = image_files.where(F.col("content").isNotNull()).select("product_id")
    return catalog.select("product_id", "site_id", "site_image_url").join(folders, "product_id", "left_anti")


def pending_image_urls(catalog: DataFrame, image_files: DataFrame) -> DataFrame:
    """Image URLs of the clean catalog that have no stored response yet, per image."""
    urls = explode_image_urls(catalog).withColumn("path", image_path())
    stored = image_files.where(F.col("content").isNotNull()).select("path")
    return urls.join(stored, "path", "left_anti").select("product_id", "image_no", "url", "site_id", "path")
