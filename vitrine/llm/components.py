"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.storage import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node ids, in any order and with repeats. Large
    and small stars alternate: every node hands its neighbours the smallest
    node it knows, until nothing changes. Each round is a few joins and sums
    over the links, written to the shared folder; long chains halve each round.
    Nodes without a link to another node are not returned.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    ends = materialize(ends.where("node != to").distinct(), spark, "links")
    before = None
    while True:
        both = ends.union(ends.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        ends = materialize(small.union(least).distinct(), spark, "links")
        after = ends.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == before:
            return ends.select("node", F.col("to").alias("component"))
        before = after
