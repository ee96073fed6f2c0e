"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct shingles of five words, A to Z read as a to
z. Two documents are linked if 100 * shared >= 75 * union of their sets; a
component holds all documents that links connect.

How links are found:

1. Documents with equal sets are one class, which its smallest id stands for.
2. Each class gets ``COLLECTIONS`` small collections of ``ROWS`` minhashes. Every
   pair of collections forms the key of one table, so 24 minhashes serve 66
   tables. Two sets of similarity 0.75 share some key with probability 0.9992,
   of 0.8 with 0.9999.
3. In each table, the classes with one key are paired with the first of them, the
   hub, and with the ``NEIGHBOURS`` before; first inside each batch, then the hubs
   of all batches. A key that a third of all rows share thus sends one row per
   batch through the shuffle, and no group is expanded into all its pairs. All
   tables use one order, so a large group meets the same few hubs in each.
4. Pairs whose set sizes or shingle histograms rule out the similarity go; the
   others are confirmed on the full sets of both texts.
5. Texts that share a key with texts of another component, such as pages of one
   template, may have partners there that they were not paired with. They are
   joined on their rarest shingles, which finds every link between two components
   that is still missing (see ``_starts``). The ``CENTRAL`` texts of each component
   come first: most components that belong together are linked through them, and
   only the texts of those still apart are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.components import connected_components
from vitrine.llm.text_arrays import mix, shingle_sets, text_blocks, word_hashes
from vitrine.sources.storage import materialize

COLLECTIONS, ROWS = 12, 2
NEIGHBOURS = 2
CENTRAL = 8
PERCENT = 75
BINS = 128

_SIGNATURE = "id long, n_shingles long, digest binary, parts array<long>, bins binary"


def _factors(count: int) -> np.ndarray:
    """Odd multipliers, each of which orders 64-bit hashes in its own way."""
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = _factors(COLLECTIONS * ROWS)
    for batch in batches:
        for first, texts in text_blocks(batch.column(1)):
            sizes, digests, parts, bins = [], [], [], []
            for found in shingle_sets(word_hashes(texts)):
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    least = np.array([(found * factor).min() for factor in factors]).reshape(COLLECTIONS, ROWS)
                    parts.append(mix(least[:, 0] * np.uint64(3) + mix(least[:, 1])).view(np.int64))
                    bins.append(np.minimum(np.bincount(found.view(np.uint8)[::8] % BINS, minlength=BINS), 255).astype(np.uint8).tobytes())
                else:
                    parts.append(None)
                    bins.append(None)
            ids = batch.column(0).slice(first, len(texts))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(parts, pa.list_(pa.int64())), pa.array(bins, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "parts", "bins"])


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the classes of a batch that share a table's key: ``key``, ``id``, ``partner``, ``n``.

    The first class of a key is the hub, its own partner; every other one is paired
    with the hub and with the ``NEIGHBOURS`` classes before it. ``n`` is the number
    of classes with the key in a row that names the hub, else 0.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        parts = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, COLLECTIONS)
        spread = mix(ids.view(np.uint64))
        for table, (i, j) in enumerate(combinations(range(COLLECTIONS), 2)):
            keys = mix(parts[:, i] * np.uint64(5) + mix(parts[:, j] + np.uint64(table)))
            order = np.lexsort((spread, keys))
            keys, own = keys[order].view(np.int64), ids[order]
            place = np.arange(len(own))
            hub = np.maximum.accumulate(np.where(np.diff(keys, prepend=~keys[:1]) != 0, place, 0))
            sizes = np.bincount(hub, minlength=len(own))
            for back in range(NEIGHBOURS + 1):
                at = place[place > hub + back] if back else place
                partner = own[at - back] if back else own[hub]
                n = np.zeros(len(at), np.int64) if back else sizes[hub]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(own[at]), pa.array(partner), pa.array(n)], ["key", "id", "partner", "n"])


def _met(rows: DataFrame) -> DataFrame:
    """Distinct pairs of classes that share a key: ``a``, ``b``, ``star``, ``open``.

    ``star`` marks pairs of a class and its hub, and of a hub and the first hub of
    its key. They connect all classes with a key. ``open`` marks those of them whose
    key has classes that were not paired with each other.
    """
    within = rows.where("id != partner").select("id", "partner", (F.col("n") > 0).alias("star"), (F.col("n") > NEIGHBOURS + 1).alias("open"))
    key = Window.partitionBy("key")
    by_key = key.orderBy(F.xxhash64("id"), "id")
    partners = [F.first("id").over(by_key), *(F.lag("id", back).over(by_key) for back in range(1, NEIGHBOURS + 1))]
    batches = F.count("*").over(key)
    unpaired = (F.sum("n").over(key) > batches) | (batches > NEIGHBOURS + 1)
    hubs = rows.where("id = partner").select("id", F.array(*partners).alias("partners"), unpaired.alias("open"))
    between = hubs.select("id", "open", F.posexplode("partners").alias("at", "partner")).where("id != partner")
    every = within.union(between.select("id", "partner", F.col("at") == 0, F.col("open") & (F.col("at") == 0)))
    return every.groupBy(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).agg(
        F.bool_or("star").alias("star"), F.bool_or("open").alias("open")
    )


def _unsettled(spark: SparkSession, met: DataFrame, reached: DataFrame) -> DataFrame:
    """Classes that may have a link to another component which they were not paired with: ``id``, ``component``.

    The stars of a key join its hubs' stars to one tree. If its classes lie in
    several components, each of these components holds an end of an edge of the
    tree that leads to another one. So a look at each edge by itself is enough,
    and no edge is followed to the next.
    """
    # An edge of a small group counts too if it leads to a hub whose key goes on in other batches.
    stars = met.where("star")
    wide = stars.where("open").select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("wide", F.lit(True))
    known = wide.join(reached.withColumnRenamed("node", "id"), "id", "full")
    of = lambda c: known.select(F.col("id").alias(c), F.struct(F.coalesce("component", "id").alias("component"), "wide").alias(f"of_{c}"))
    edges = stars.join(of("a"), "a", "left").join(of("b"), "b", "left").where("of_a.wide or of_b.wide")
    component = lambda c: F.coalesce(f"of_{c}.component", c)
    ends = F.array(*[F.struct(F.col(c).alias("id"), component(c).alias("component")) for c in "ab"])
    ends = edges.select(F.explode(ends).alias("end"), (component("a") != component("b")).alias("apart"))
    found = materialize(ends.groupBy("end.id", "end.component").agg(F.bool_or("apart").alias("apart")), spark, "ends")
    return materialize(found.join(found.where("apart").select("component").distinct(), "component", "left_semi").select("id", "component"), spark, "unsettled")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of a text: ``shingle``, ``id``, ``component``, ``size`` of the text's set."""
    for batch in batches:
        for first, texts in text_blocks(batch.column(2)):
            sets = shingle_sets(word_hashes(texts))
            sizes = np.array([len(found) for found in sets])
            row = pa.array(first + np.repeat(np.arange(len(sets)), sizes))
            columns = [pa.array(np.concatenate(sets).view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(np.repeat(sizes, sizes))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "id", "component", "size"])


def _starts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """The shingles in which texts of two components have to meet: ``shingle``, ``id``, ``component``, ``size``, ``rest``.

    ``texts`` has ``id``, ``component`` and ``text``. Each set is put in one
    order for all texts: first the shingles that only one component holds, then
    the others, rare ones first. If the first shingle that two sets share has
    ``rest`` shingles from it on in either set, they share at most so many. A
    pair thus has to meet in a shingle near the start of both sets, where those
    of a common template do not stand.
    """
    shingles = materialize(texts.mapInArrow(_shingles, "shingle long, id long, component long, size long"), spark, "shingles")
    held = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "shingle"))
    starts = shingles.join(held.where("low < high").select("shingle", "n"), "shingle").withColumn("rest", rest)
    starts = starts.where(f"100 * rest >= {PERCENT} * size").select("shingle", "id", "component", "size", "rest")
    return materialize(starts, spark, "starts")


def _central(starts: DataFrame) -> DataFrame:
    """The rows of the ``CENTRAL`` texts of each component that have most in common with other components."""
    common = starts.groupBy("component", "id").agg((F.max("rest") / F.max("size")).alias("common"))
    rank = F.row_number().over(Window.partitionBy("component").orderBy(F.desc("common"), "id"))
    return starts.join(common.withColumn("rank", rank).where(F.col("rank") <= CENTRAL).select("id"), "id", "left_semi")


def _missing_pairs(starts: DataFrame) -> DataFrame:
    """All pairs of texts from two components that can reach the similarity: ``a``, ``b``."""
    smaller = starts.where(f"{100 + PERCENT} * rest >= {2 * PERCENT} * size").alias("s")
    both = smaller.join(starts.alias("t"), "shingle").where("s.component != t.component and s.size <= t.size")
    both = both.where(f"{100 + PERCENT} * least(s.rest, t.rest) >= {PERCENT} * (s.size + t.size)")
    return both.select(F.least("s.id", "t.id").alias("a"), F.greatest("s.id", "t.id").alias("b")).distinct()


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs that cannot reach the similarity.

    Sets of similarity s differ in at most (1 - s) / (1 + s) of their summed
    sizes, and differ at least by what their histograms differ.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for c in (4, 5))
        apart = np.abs(a - b).sum(axis=1, dtype=np.int64)
        total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        fits = apart * (100 + PERCENT) <= total * (100 - PERCENT)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(fits))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(_side(batch, 2), _side(batch, 3)):
            for a, b in zip(shingle_sets(word_hashes(left)), shingle_sets(word_hashes(right))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared) > 0)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _side(batch: pa.RecordBatch, column: int, rows: int = 256) -> Iterator[list[bytes]]:
    """The texts of one side of the pairs, so many at a time that both sides keep step."""
    for first in range(0, batch.num_rows, rows):
        yield [text or b"" for text in batch.column(column).slice(first, rows).cast(pa.binary()).to_pylist()]


def _links(spark: SparkSession, pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are similar enough."""
    side = lambda c: classes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("bins").alias(f"bins_{c}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where(f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)")
    pairs = pairs.select("a", "b", "size_a", "size_b", "bins_a", "bins_b").mapInArrow(_possible, "a long, b long")
    pairs = materialize(pairs, spark, "pairs")

    of = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's component of near copies: ``<id_col>``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that links reach, the document's own
    included; ``kept`` marks the one document that stands for its component. A
    null, empty or blank text has no shingles, is linked with nothing and is
    kept. Rows that repeat an id are one document and share its verdict; a row
    without an id is kept, with a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInArrow(_signatures, _SIGNATURE), spark, "signatures")
    classes = signed.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min(F.struct("id", "n_shingles", "parts", "bins")).alias("of")
    )
    classes = materialize(classes.select("digest", "of.*"), spark, "classes")

    rows = classes.select("id", "parts").mapInArrow(_table_rows, "key long, id long, partner long, n long")
    met = materialize(_met(rows), spark, "met")
    reached = connected_components(spark, _links(spark, met.select("a", "b"), classes, texts))

    met = texts.join(_unsettled(spark, met, reached), "id").select("id", "component", "text")
    starts = _starts(spark, met)
    reached = connected_components(spark, reached.union(_links(spark, _missing_pairs(_central(starts)), classes, texts)))
    now = reached.select(F.col("node").alias("id"), F.col("component").alias("now"))
    starts = starts.join(now, "id", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
    reached = connected_components(spark, reached.union(_links(spark, _missing_pairs(starts), classes, texts)))
    components = classes.join(reached, classes["id"] == reached["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    found = signed.join(components, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
