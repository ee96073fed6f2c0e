"""Expressions over the text fields of a catalog export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id exported as text: digits, optionally followed by ".0" (a float export).
ID_TEXT = r"^[0-9]+(\.0)?$"
# Edges of white space, for a trim that also covers tabs and line breaks.
EDGE_SPACE = r"^\s+|\s+$"
# Commas that start a new absolute URL inside one image list.
URL_SEPARATOR = r",(?=https?://)"


def normalize_id(col: str | Column) -> Column:
    """Read an exported id text as a bigint.

    Surrounding white space is dropped; ``12`` and ``12.0`` give 12, anything else
    (``nan``, empty, letters, overflow) gives null.
    """
    text = F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_SPACE, "")
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(ID_TEXT), digits.try_cast("bigint"))


def has_image_links(col: str | Column = "site_image_url") -> Column:
    """True when the image list is a brace list of http(s) URLs; nulls give false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.startswith("{http"), F.lit(False))


def image_url_list(col: str | Column = "site_image_url") -> Column:
    """Expand an image list such as ``{http://h/d/a.jpg,b.jpg}`` into an array of URLs.

    The braces (first and last character) are stripped; the rest is cut at every
    comma followed by a URL scheme, each piece is cut at its last ``/`` into base
    and tail, and every non-empty comma-separated name of the tail becomes
    ``base/name``. Pieces without a ``/`` give nothing. The order of the array is
    the image number.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    pieces = F.split(inner, URL_SEPARATOR)

    def urls_of_piece(piece: Column) -> Column:
        base = F.regexp_extract(piece, r"^(.*)/", 1)
        names = F.filter(F.split(F.substring_index(piece, "/", -1), ","), lambda n: n != "")
        return F.when(piece.contains("/"), F.transform(names, lambda n: F.concat(base, F.lit("/"), n))).otherwise(
            F.array().cast("array<string>")
        )

    return F.flatten(F.transform(pieces, urls_of_piece))


def sale_year(col: str | Column = "last_sale") -> Column:
    """Text of the last sale date before its first ``-``; the whole text if it has none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "-", 1)


def expand_resolution(col: str | Column) -> Column:
    """Parse a shape stored as text, ``(height, width[, channels])``, into a struct of ints.

    The parts are the numbers in order; a missing part is 1, so ``(120, 80)``
    is a one-channel image.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.regexp_extract_all(c, F.lit(r"(\d+)"), 1)

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(1))

    return F.when(c.isNotNull(), F.struct(part(0).alias("height"), part(1).alias("width"), part(2).alias("channels")))
