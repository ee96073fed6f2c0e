"""Crawl and dataset jobs over a folder holding ``listings`` and ``image_files``.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; nothing is
collected. Writers for the tables these jobs produce are in
:mod:`vitrine.plans.outputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.operators import crawl
from vitrine.operators import dataset_stats as stats
from vitrine.operators import store
from vitrine.sources.tables import read_table

LABELS = ["brand_id", "category_id", "product_line_id", "barcoded_product_id"]


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def _readable(spark: SparkSession, root: str) -> DataFrame:
    return store.readable_files(_files(spark, root))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The clean catalog: latest export per product, ids normalised, with image links."""
    return cat.clean_catalog(_listings(spark, root))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings unusable for the image jobs, with the first failing reason."""
    return cat.catalog_validation(_listings(spark, root))


def explode_image_urls(spark: SparkSession, root: str) -> DataFrame:
    """One row per image URL of the clean catalog."""
    catalog = cat.clean_catalog(_listings(spark, root), ["site_id", "site_image_url"])
    return cat.explode_image_urls(catalog)


def pending_products(spark: SparkSession, root: str) -> DataFrame:
    """Listings with links whose folder holds no stored file yet."""
    catalog = cat.clean_catalog(_listings(spark, root), ["site_id", "site_image_url"])
    return cat.pending_products(catalog, _files(spark, root))


def pending_image_urls(spark: SparkSession, root: str) -> DataFrame:
    """Image URLs without a stored response, per image."""
    catalog = cat.clean_catalog(_listings(spark, root), ["site_id", "site_image_url"])
    return cat.pending_image_urls(catalog, _files(spark, root))


def image_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The image store built from all fetch responses: one current file per path."""
    return store.image_store_upsert(_files(spark, root))


def image_validation(spark: SparkSession, root: str) -> DataFrame:
    """Integrity verdict and reason of every current file."""
    return store.image_validation(_files(spark, root))


def image_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Header shape of every readable current file."""
    return store.image_shapes(_files(spark, root))


def download_status(spark: SparkSession, root: str) -> DataFrame:
    """Each listing with links and whether a readable image of it is stored."""
    catalog = cat.clean_catalog(
        _listings(spark, root),
        ["site_id", "site_type_id", "site_product_url", "barcoded_product_id", "last_sale"],
    )
    return crawl.download_status(catalog, _readable(spark, root))


def complete_products(spark: SparkSession, root: str) -> DataFrame:
    """Listings with links having at least one readable stored image."""
    catalog = cat.clean_catalog(_listings(spark, root), ["site_id", "site_type_id", "last_sale", *LABELS])
    return crawl.complete_products(catalog, _readable(spark, root))


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Readable images of listings with links, with their four labels and header shape."""
    return crawl.manifest_from_tables(_listings(spark, root), _files(spark, root))


def matching_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Readable images of listings with links, with their barcode."""
    return crawl.matching_manifest(image_manifest(spark, root))


def _status(spark: SparkSession, root: str) -> DataFrame:
    return download_status(spark, root)


def links_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Listings per site and status with a sample product page."""
    return stats.links_by_site(_status(spark, root))


def links_by_site_type(spark: SparkSession, root: str) -> DataFrame:
    """Listings per site type and status."""
    return stats.links_by_site_type(_status(spark, root))


def broken_link_totals(spark: SparkSession, root: str) -> DataFrame:
    """Broken listings of pharmacies and supermarkets."""
    return stats.broken_link_totals(_status(spark, root))


def images_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of products by number of manifest images."""
    return stats.images_per_product(image_manifest(spark, root))


def _complete(spark: SparkSession, root: str) -> DataFrame:
    catalog = cat.clean_catalog(_listings(spark, root), ["barcoded_product_id"])
    return crawl.complete_products(catalog, _readable(spark, root), ["product_id", "barcoded_product_id"])


def listings_per_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of barcodes by number of complete listings."""
    return stats.listings_per_barcode(_complete(spark, root))


def barcode_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The ten barcodes with the most and the ten with the fewest complete listings."""
    return stats.barcode_extremes(_complete(spark, root))


def unmatched_products(spark: SparkSession, root: str) -> DataFrame:
    """Complete listings whose barcode no other complete listing shares."""
    return stats.unmatched_products(_complete(spark, root))


def resolutions_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct image shapes per year of last sale."""
    manifest = crawl.manifest_from_tables(_listings(spark, root), _files(spark, root), ["last_sale"])
    return stats.resolutions_per_year(manifest)


def resolutions_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The ten sites with the most distinct image shapes."""
    manifest = crawl.manifest_from_tables(_listings(spark, root), _files(spark, root), ["site_id"])
    return stats.resolutions_per_site(manifest)


def dataset_report(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl and catalog report of one dataset as one long table.

    Rows are ``report, item, metric, value``: ``item`` names the group a figure
    belongs to (a site, a year, a histogram bin) and is null for dataset-wide
    figures. The status, complete-listing and manifest tables are each planned
    once and shared by the reports built on them.
    """
    from pyspark.sql import functions as F

    from vitrine.sources.storage import materialize

    listings = _listings(spark, root)
    # Status, complete listings and manifest all read the readable files: write
    # their metadata once instead of inspecting every stored image three times.
    readable = materialize(_readable(spark, root), spark, "readable-files")
    catalog = cat.clean_catalog(
        listings,
        ["site_id", "site_type_id", "site_product_url", "last_sale", "site_image_url", *LABELS],
    )
    status = crawl.download_status(catalog, readable)
    complete = crawl.complete_products(catalog, readable)
    manifest = crawl.image_manifest(catalog, readable, ["site_id", "last_sale"])

    def long(df: DataFrame, name: str, item, metrics) -> DataFrame:
        item_col = (
            F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item])
            if item
            else F.lit(None).cast("string")
        )
        base = df.select(
            F.lit(name).alias("report"), item_col.alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics]
        )
        return base.unpivot(["report", "item"], list(metrics), "metric", "value")

    validation = cat.catalog_validation(listings).groupBy("reason").agg(F.count("*").alias("listings"))
    parts = [
        long(validation, "catalog_validation", ["reason"], ["listings"]),
        long(status.agg(F.count("*").alias("listings"), F.count_if("status").alias("downloaded")), "status", None,
             ["listings", "downloaded"]),
        long(stats.links_by_site(status), "links_by_site", ["site_id", "status"], ["listings", "site_listings"]),
        long(stats.links_by_site_type(status), "links_by_site_type", ["site_type_id", "status"], ["listings"]),
        long(stats.broken_link_totals(status), "broken_link_totals", None, ["pharmacy_broken", "supermarket_broken"]),
        long(stats.images_per_product(manifest), "images_per_product", ["images"], ["products", "log_products"]),
        long(stats.listings_per_barcode(complete), "listings_per_barcode", ["listings"], ["barcodes", "log_barcodes"]),
        long(stats.barcode_extremes(complete), "barcode_extremes", ["end", "rank", "barcoded_product_id"], ["listings"]),
        long(stats.unmatched_products(complete), "unmatched_products", None, ["unmatched"]),
        long(stats.resolutions_per_year(manifest), "resolutions_per_year", ["year"], ["shapes"]),
        long(stats.resolutions_per_site(manifest), "resolutions_per_site", ["rank", "site_id"], ["shapes"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Identical readable images stored under more than one path, grouped by content digest."""
    return store.duplicate_images(_files(spark, root))
