"""Exact ranks within groups that stay parallel when one group is huge.

``row_number()`` over ``partitionBy(group)`` sorts each group in one task, so a
group holding a third of all rows becomes one long task. When rows are ordered
by a uniformly distributed hex digest, the digest's leading characters form
order-preserving buckets: rank within ``(group, bucket)`` windows, then add the
number of the group's rows in smaller buckets. The offsets come from a table of
at most ``groups x 16**prefix`` counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_digest(
    df: DataFrame,
    group_cols: Sequence[str],
    digest_col: str,
    tiebreak_cols: Sequence[str] = (),
    rank_col: str = "rank",
    prefix: int = 3,
) -> DataFrame:
    """Add a 0-based ``rank_col`` within ``group_cols`` ordered by digest, then tiebreaks.

    ``digest_col`` must hold lower-case hex text (md5, sha), whose prefixes split
    a group into up to ``16**prefix`` buckets of similar size.
    """
    groups = list(group_cols)
    bucketed = df.withColumn("__bucket", F.substring(F.col(digest_col), 1, prefix))
    keys = [*groups, "__bucket"]
    counts = bucketed.groupBy(*keys).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    order = [F.col(digest_col), *[F.col(c) for c in tiebreak_cols]]
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    ranked = bucketed.withColumn("__local", local).join(offsets, keys, "inner")
    return ranked.withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__bucket", "__local", "__offset"
    )


def rank_in_range(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    upper_col: str,
    tiebreak_cols: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Add a 0-based ``rank_col`` within ``group_cols`` by ascending ``value_col``, then tiebreaks.

    ``value_col`` must lie in ``[0, upper_col)``; equal-width slices of that range
    are order-preserving buckets, so the plan needs no sample and stays lazy.
    """
    groups = list(group_cols)
    slice_ = F.floor(F.col(value_col) * F.lit(buckets) / F.col(upper_col)).cast("int")
    bucketed = df.withColumn("__bucket", F.least(F.greatest(slice_, F.lit(0)), F.lit(buckets - 1)))
    keys = [*groups, "__bucket"]
    counts = bucketed.groupBy(*keys).agg(F.count("*").alias("__n"))
    window = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    order = [F.col(value_col), *[F.col(c) for c in tiebreak_cols]]
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    ranked = bucketed.withColumn("__local", local).join(F.broadcast(offsets) if not groups else offsets, keys, "inner")
    return ranked.withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__bucket", "__local", "__offset"
    )


def _bound_literal(values: tuple, types: Sequence) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(values, types))])


def rank_by_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "rank",
    buckets: int = 256,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Add a 0-based ``rank_col`` within ``group_cols`` ordered by ``order_cols``.

    Order-preserving range buckets are cut from a fixed-seed sample of at most
    about ``sample_rows`` keys (the way a range partitioner picks its bounds), so
    a dominant group spreads over ``buckets`` windows. Ranks are exact: each row
    adds the count of its group's rows in lower buckets. ``order_cols`` must not
    be null and should make the order total.
    """
    groups = list(group_cols)
    keys = list(order_cols)
    total = df.count()
    bounds: list[tuple] = []
    if total > 0 and buckets > 1:
        fraction = min(1.0, sample_rows / total)
        sample = sorted(tuple(r) for r in df.select(*keys).sample(fraction=fraction, seed=17).collect())
        step = max(1, len(sample) // buckets)
        bounds = sorted(set(sample[step::step]))
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)])
    if bounds:
        types = [df.schema[c].dataType for c in keys]
        edges = F.array(*[_bound_literal(b, types) for b in bounds])
        bucket = F.size(F.filter(edges, lambda b: b <= key))
    else:
        bucket = F.lit(0)
    bucketed = df.withColumn("__bucket", bucket.cast("int"))
    part = [*groups, "__bucket"]
    counts = bucketed.groupBy(*part).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy(*part).orderBy(*[F.col(c) for c in keys])) - 1
    ranked = bucketed.withColumn("__local", local).join(offsets, part, "inner")
    return ranked.withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__bucket", "__local", "__offset"
    )
