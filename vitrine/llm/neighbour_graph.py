"""Approximate nearest neighbours: NN-descent builds a neighbour graph, queries walk it greedily.

NN-descent rests on one observation: a neighbour of a neighbour is probably a
neighbour too. Every node starts with the nearest of a few random groups. In each
round every node's neighbours, and the nodes that it is a neighbour of, meet as
one group, and each keeps the nearest of the others that it did not know.

- Equal vectors are one node, so that copies of a common vector can't fill each
  other's lists. Near copies crowd around one node instead; the groups of such a
  node are dealt into smaller ones, none of which is left out.
- Groups meet in *parts* of a few thousand groups. A vector travels once to each
  part, as two bytes a component, with the groups it belongs to there.
- Only pairs that improve a node's list leave a part.

A search starts at the query's own node. It opens the nearest nodes found so far,
measures their neighbours, and ends when the ``breadth`` nearest are all open.
Results are ranked by the distances of the original vectors.

Rows without id or vector take no part, nor do vectors that are zero, hold a null
or non-finite component, or have another length than most. Of several vectors
under one id the smallest counts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column
from vitrine.operators.matching import squared_distance
from vitrine.sources.storage import materialize

NEIGHBOURS = 32
"""Neighbours that a node keeps."""
OFFERS = 8
"""Neighbours that a node takes at most from one group in one round."""
START_GROUP = 128
PART_GROUPS = 4096
ROUNDS = 8
SETTLED = 0.02
"""Rounds end when no more than this share of all neighbours is new."""
BREADTH = 160
"""Nearest nodes that a search opens."""
RANKED_AGAIN = 4
"""So many times the wanted neighbours are measured on the original vectors."""

_PAIRS_AT_ONCE = 1 << 21
_OFFER = "node long, other long, distance long"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per id with a usable vector: ``id``, ``vector``."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    sizes = rows.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(v) == (sizes["size"] if sizes else 0)).groupBy("id").agg(F.min(v).alias("vector"))


def _codes(vector: Column, scale: float) -> Column:
    """Components as whole numbers of two bytes; those beyond ``scale`` count as ``scale``."""

    def encode(column: pa.Array) -> pa.Array:
        size = len(column[0]) if len(column) else 0
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
        codes = np.rint(np.clip(values / scale, -1, 1) * 32767).astype(np.int16)
        return pa.array([row.tobytes() for row in codes], pa.binary())

    return arrow_column(encode, "binary", vector)


def _distance(a: Column, b: Column) -> Column:
    """Squared distance of two columns of codes."""

    def measure(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.int16).reshape(len(c), -1).astype(np.int64) for c in (left, right))
        return pa.array(np.einsum("ij,ij->i", x - y, x - y).astype(np.int64))

    return arrow_column(measure, "long", a, b)


def _nearest(targets: np.ndarray, others: np.ndarray, distances: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` nearest distinct others of each target."""
    order = np.lexsort((others, distances, targets))
    t, o, d = targets[order], others[order], distances[order]
    first = np.ones(len(t), bool)
    first[1:] = (t[1:] != t[:-1]) | (o[1:] != o[:-1])
    t, o, d = t[first], o[first], d[first]
    near = np.arange(len(t)) - np.searchsorted(t, t) < count
    return t[near], o[near], d[near]


def _meet(nodes: np.ndarray, codes: np.ndarray, limits: np.ndarray, groups: np.ndarray, members: np.ndarray, offers: int) -> tuple[np.ndarray, ...]:
    """What the members of each group of one part learn about each other.

    The lowest bit of a group says whether the member is new to it; two members
    that are not have met before. ``limits`` holds the farthest neighbour that a
    node keeps. Returns nodes, their new neighbours and the distances.
    """
    order = np.lexsort((-(groups & 1), members, groups >> 1))
    key, new, members = groups[order] >> 1, (groups[order] & 1).astype(bool), members[order]
    once = np.ones(len(key), bool)
    once[1:] = (key[1:] != key[:-1]) | (members[1:] != members[:-1])
    key, new, members = key[once], new[once], members[once]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(key)]]))
    by_size = np.argsort(-sizes, kind="stable")
    by_size = by_size[sizes[by_size] > 1]
    lengths = np.einsum("ij,ij->i", codes, codes, dtype=np.int64)
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(by_size):
        width = sizes[by_size[at]]
        block = by_size[at : at + max(1, _PAIRS_AT_ONCE // int(width) ** 2)]
        at += len(block)
        place = np.arange(width)
        held = place < sizes[block][:, None]
        row = np.where(held, starts[block][:, None] + place, 0)
        who, fresh = members[row], new[row]
        x = codes[who].astype(np.float64)  # holds the sums exactly
        far = lengths[who][:, :, None] + lengths[who][:, None, :] - 2 * np.matmul(x, x.transpose(0, 2, 1)).astype(np.int64)
        skip = ~(held[:, :, None] & held[:, None, :]) | ~(fresh[:, :, None] | fresh[:, None, :]) | np.eye(width, dtype=bool)
        far[skip | (far > limits[who][:, :, None])] = np.iinfo(np.int64).max
        if offers < width:
            pick = np.argpartition(far, offers - 1, axis=2)[:, :, :offers]
        else:
            pick = np.broadcast_to(place, far.shape)
        near = np.take_along_axis(far, pick, 2)
        g, i, j = np.nonzero(near < np.iinfo(np.int64).max)
        found.append((who[g, i], who[g, pick[g, i, j]], near[g, i, j]))
    if not found:
        return nodes[:0], nodes[:0], nodes[:0]
    targets, others, distances = _nearest(*(np.concatenate(c) for c in zip(*found)), NEIGHBOURS)
    return nodes[targets], nodes[others], distances


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part; they follow one another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and end > start and held[-1]["part"][0].as_py() != parts[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _group_offers(nodes: DataFrame, memberships: DataFrame, count: int, offers: int) -> DataFrame:
    """Let the members of each group meet: ``node``, ``other``, ``distance``.

    ``memberships`` has ``node``, ``group`` (any number) and ``fresh``.
    """
    parts = max(1, count // PART_GROUPS)
    group = F.col("group").bitwiseAND(F.lit(-2)).bitwiseOR(F.col("fresh").cast("long"))
    part = F.pmod(F.shiftright("group", 1), F.lit(parts))
    sent = (
        memberships.select("node", part.alias("part"), group.alias("group"))
        .join(nodes, "node")
        .groupBy("node", "part")
        .agg(F.first("code").alias("code"), F.first("farthest").alias("farthest"), F.collect_list("group").alias("groups"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            rows = rows.combine_chunks()
            codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.int16).reshape(len(rows), -1)
            lists = rows["groups"].combine_chunks()
            members = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            found = _meet(rows["node"].to_numpy(), codes, rows["farthest"].to_numpy(), lists.flatten().to_numpy(), members, offers)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in found], ["node", "other", "distance"])

    return sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(run, _OFFER)


def _start_groups(nodes: DataFrame, count: int, size: int) -> DataFrame:
    """Two groupings of all nodes: at random, and by the sides of random planes on which they lie."""
    groups = -(-count // START_GROUP)
    planes = np.random.default_rng(5).normal(size=(size, max(0, groups.bit_length() - 1)))

    def sides(codes: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(codes.to_pylist()), np.int16).reshape(len(codes), -1)
        return pa.array(((values @ planes > 0) @ (1 << np.arange(planes.shape[1]))).astype(np.int64))

    place = nodes.select("node", arrow_column(sides, "long", F.col("code")).alias("place"))
    place = _deal(place, "place", START_GROUP, 0)
    random = nodes.select("node", F.xxhash64(F.pmod(F.xxhash64("node"), F.lit(groups))).alias("group"))
    return random.union(place.select("node", "group")).withColumn("fresh", F.lit(True))


def _deal(members: DataFrame, by: str, most: int, turn: int) -> DataFrame:
    """Add ``group``: the members of each ``by``, dealt into several groups where they are over ``most``."""
    large = members.groupBy(by).agg(F.count("*").alias("size")).where(F.col("size") > most)
    dealt = members.join(large, by, "left")
    share = F.when(F.col("size").isNull(), 0).otherwise(F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("size") / most)))
    return dealt.withColumn("group", F.xxhash64(by, share.cast("long")))


def build_graph(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """The nearest nodes of every node by NN-descent: ``node``, ``other``, ``distance``.

    ``nodes`` has ``node`` and ``code``; distances are squared, between codes.
    """
    first = nodes.agg(F.count("*").alias("count"), F.first(F.octet_length("code")).alias("size")).first()
    count, size = first["count"], (first["size"] or 0) // 2
    by_distance = Window.partitionBy("node").orderBy("distance", "other")
    far = F.lit((1 << 62)).alias("farthest")
    offers = _group_offers(nodes.select("*", far), _start_groups(nodes, count, size), count, NEIGHBOURS)
    known = spark.createDataFrame([], _OFFER + ", fresh boolean")
    for turn in range(ROUNDS):
        every = known.union(offers.withColumn("fresh", F.lit(True)))
        near = every.withColumn("rank", F.dense_rank().over(by_distance)).where(F.col("rank") <= NEIGHBOURS)
        near = near.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        known = materialize(near, spark, "neighbours")
        if known.where("fresh").count() <= SETTLED * NEIGHBOURS * count:
            break
        farthest = known.groupBy("node").agg(F.when(F.count("*") >= NEIGHBOURS, F.max("distance")).otherwise(far).alias("farthest"))
        taken = known.select(F.col("other").alias("node"), F.xxhash64("node", F.lit(0).cast("long")).alias("group"), "fresh")
        given = _deal(known.select("node", "other", "fresh"), "other", 2 * NEIGHBOURS, turn)
        members = taken.union(given.select("node", "group", "fresh"))
        offers = _group_offers(nodes.join(farthest, "node"), members, count, OFFERS)
        known = known.withColumn("fresh", F.lit(False))
    return known.select("node", "other", "distance")


def search_graph(spark: SparkSession, nodes: DataFrame, graph: DataFrame, queries: DataFrame, breadth: int = BREADTH) -> DataFrame:
    """Walk the graph from each query's own node: ``query``, ``other``, ``distance``, ``rank``.

    ``queries`` has ``node``. The graph is walked both ways; of the nodes that
    list a node as a neighbour, the nearest ``NEIGHBOURS`` lead back to it.
    """
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    rank = F.dense_rank().over(Window.partitionBy("node").orderBy("distance", "other"))
    back = back.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).drop("rank")
    links = materialize(graph.union(back).distinct(), spark, "links")
    wanted = queries.select(F.col("node").alias("query")).distinct()
    asked = materialize(wanted.join(nodes, F.col("query") == F.col("node")).select("query", F.col("code").alias("asked")), spark, "queries")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "other"))
    seen = links.join(asked, F.col("node") == F.col("query")).select("query", "other", "distance", F.lit(False).alias("open"))
    seen = materialize(seen.withColumn("rank", place), spark, "seen")
    lists = asked.count()
    while seen.where(~F.col("open") & (F.col("rank") <= breadth)).count() > 0.01 * breadth * lists:
        opened = seen.where(~F.col("open") & (F.col("rank") <= breadth)).select("query", F.col("other").alias("node"))
        met = opened.join(links, "node").where("query != other").select("query", "other").distinct()
        met = met.join(seen, ["query", "other"], "left_anti")
        met = met.join(nodes, F.col("other") == F.col("node")).join(asked, "query")
        met = met.select("query", "other", _distance(F.col("code"), F.col("asked")).alias("distance"), F.lit(False).alias("open"))
        before = seen.select("query", "other", "distance", (F.col("open") | (F.col("rank") <= breadth)).alias("open"))
        seen = materialize(before.union(met).withColumn("rank", place), spark, "seen")
    return seen.select("query", "other", "distance", "rank")


def nearest_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: str | Column,
    count: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest other rows of each query row: ``query_id``, ``rank``, ``id``, ``score``.

    ``is_query`` is a condition on ``id``. ``score`` is the Euclidean distance of
    the original vectors in double precision; ties go to the smaller id.
    """
    rows = materialize(usable_vectors(vectors, id_col, vector_col), spark, "vectors")
    scale = rows.select(F.array_max(F.transform("vector", F.abs)).alias("most")).agg(F.percentile_approx("most", 0.99)).first()[0]
    distinct = rows.groupBy("vector").agg(F.min("id").alias("node"))
    nodes = materialize(distinct.select("node", "vector", _codes(F.col("vector"), scale or 1.0).alias("code")), spark, "nodes")
    # More copies of a vector than this can't all be near neighbours of one query.
    by_id = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.withColumn("copy", by_id).where(F.col("copy") <= count + 1)
    copies = copies.join(nodes.select("node", "vector"), "vector").select("node", "id")
    asked = rows.where(is_query).join(nodes.select("node", "vector"), "vector").select("node", F.col("id").alias("query_id"))
    asked = materialize(asked, spark, "asked")
    codes = nodes.select("node", "code")
    found = search_graph(spark, codes, build_graph(spark, codes), asked)
    pairs = found.where(F.col("rank") <= RANKED_AGAIN * count).select("query", "other")
    pairs = pairs.union(asked.select("node", "node").distinct())
    left, right = (nodes.select(F.col("node").alias(c), F.col("vector").alias(f"{c}_vector")) for c in ("query", "other"))
    scored = pairs.join(left, "query").join(right, "other").select(
        F.col("query").alias("node"), "other", F.sqrt(squared_distance("query_vector", "other_vector")).alias("score")
    )
    answers = scored.join(copies.select(F.col("node").alias("other"), "id"), "other").drop("other")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    answers = asked.join(answers, "node").where("id != query_id").withColumn("rank", order)
    return answers.where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
