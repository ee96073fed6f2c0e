"""Changes of listings' image URLs between catalog exports.

An export is compared with the one just before it, so a late export changes two
comparisons: its own, and that of the export after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import has_image_links, image_url_list
from vitrine.operators.catalog import image_path

CHANGE_COLUMNS = ("product_id", "exported_at", "image_no", "previous_exported_at", "change", "previous_url", "url", "site_id")


def export_history(listings: DataFrame) -> DataFrame:
    """The distinct exports of every product: ``product_id`` and ``exports``.

    On a stream this is the state to keep; exports may arrive in any order.
    """
    export = F.struct("exported_at", "site_id", "site_image_url")
    return listings.groupBy("product_id").agg(F.collect_set(export).alias("exports"))


def image_url_changes(history: DataFrame) -> DataFrame:
    """One row per image number at which an export differs from the one before it.

    ``change`` is ``added``, ``removed`` or ``changed``. Lists are compared URL by
    URL after expansion, so another spelling of the same list is no change. A
    listing without a valid list has no URLs.
    """
    exports = F.array_sort("exports")
    last = F.size("exports") - 1
    pairs = F.explode(F.arrays_zip(F.slice(exports, F.lit(1), last).alias("before"), F.slice(exports, F.lit(2), last).alias("after")))
    compared = history.where(last > 0).select("product_id", pairs.alias("pair"))
    none = F.array().cast("array<string>")
    urls = lambda text: F.when(has_image_links(text), image_url_list(text)).otherwise(none)
    listed = compared.select(
        "product_id",
        F.col("pair.after.exported_at").alias("exported_at"),
        F.col("pair.before.exported_at").alias("previous_exported_at"),
        F.col("pair.after.site_id").alias("site_id"),
        urls(F.col("pair.before.site_image_url")).alias("previous_url"),
        urls(F.col("pair.after.site_image_url")).alias("url"),
    )
    images = listed.select("product_id", "exported_at", "previous_exported_at", "site_id", F.posexplode(F.arrays_zip("previous_url", "url")).alias("image_no", "image"))
    before, after = F.col("image.previous_url"), F.col("image.url")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    differing = images.where(~before.eqNullSafe(after))
    return differing.select("product_id", "exported_at", "image_no", "previous_exported_at", change.alias("change"), "image.previous_url", "image.url", "site_id")


def urls_to_fetch_again(changes: DataFrame) -> DataFrame:
    """Images whose last change added or replaced their URL, as a crawl reads them."""
    last = F.max_by(F.struct("change", "url", "site_id"), "exported_at").alias("last")
    newest = changes.groupBy("product_id", "image_no").agg(last).where("last.change != 'removed'")
    return newest.select("product_id", "image_no", "last.url", "last.site_id", image_path().alias("path"))
