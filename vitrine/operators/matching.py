"""Product matching: fused vectors and the nearest training image of each test image."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.labels import HEADS, distinct_vectors, usable_vector
from vitrine.operators.nearest import MAX_PIVOTS, nearest_rows


def fuse_embeddings(vectors: DataFrame, heads: Sequence[str] = HEADS, by: Sequence[str] = ("backbone",)) -> DataFrame:
    """Per (``by``, path): the heads' vectors end to end, one usable vector each.

    A path is kept when each head has exactly one distinct vector and it is
    usable; the values are concatenated in ``heads`` order, unscaled.
    """
    rows = distinct_vectors(vectors).where(F.col("head").isin(*heads)).withColumn("__ok", usable_vector())
    aggs = [F.max("split").alias("split"), F.max("barcoded_product_id").alias("barcoded_product_id")]
    for h in heads:
        mine = F.col("head") == h
        aggs += [
            F.min(F.when(mine, F.col("embedding"))).alias(f"__{h}_lo"),
            F.max(F.when(mine, F.col("embedding"))).alias(f"__{h}_hi"),
            F.count_if(mine & ~F.col("__ok")).alias(f"__{h}_bad"),
        ]
    per_path = rows.groupBy(*by, "path").agg(*aggs)
    keep = F.lit(True)
    for h in heads:
        lo, hi = F.col(f"__{h}_lo"), F.col(f"__{h}_hi")
        keep = keep & lo.isNotNull() & (lo == hi) & (F.col(f"__{h}_bad") == 0)
    fused = F.concat(*[F.col(f"__{h}_lo") for h in heads])
    return per_path.where(keep).select(*by, "path", "split", "barcoded_product_id", fused.alias("embedding"))


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Sum of squared differences of two float arrays, in double."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_neighbours(
    queries: DataFrame,
    gallery: DataFrame,
    by: Sequence[str] = ("backbone",),
    slack: float = 1.0,
    max_pivots: int = MAX_PIVOTS,
    block_rows: int | None = None,
) -> DataFrame:
    """Nearest gallery row of every query, within groups ``by``.

    ``queries`` has ``by``, ``path``, ``label``, ``embedding``; ``gallery`` has
    ``by``, ``path``, ``barcoded_product_id``, ``embedding``. Returns ``by``,
    ``path``, ``label``, ``prediction`` (the match's barcode), ``match_path`` and
    ``distance``. Ties go to the smallest gallery path. ``slack = 1`` is exact.
    ``block_rows`` limits the gallery rows that one task holds.
    """
    keys = list(by)
    side = lambda rows: rows.select(*keys, F.col("path").alias("id"), F.lit(None).alias("owner"), F.col("embedding").alias("vector"))
    found = nearest_rows(side(queries), side(gallery), keys, slack, max_pivots, block_rows)
    found = found.select(*keys, F.col("id").alias("path"), F.col("match").alias("match_path"), "distance")
    known = gallery.select(*keys, F.col("path").alias("match_path"), F.col("barcoded_product_id").alias("prediction"))
    matched = queries.select(*keys, "path", "label").join(found, [*keys, "path"]).join(known, [*keys, "match_path"])
    return matched.select(*keys, "path", "label", "prediction", "match_path", "distance")
