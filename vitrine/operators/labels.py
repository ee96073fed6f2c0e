"""Labels and training targets from image vectors.

``image_vectors`` holds one row per image, head (the model a vector came from)
and backbone. These operators project a split onto one task, build per-head
class vocabularies (ordered as text, like a string indexer sorting
alphabetically), encode one-hot and multitask targets, and assign mini-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import rank_by_digest, rank_by_order

HEADS = ("brand", "category", "product_line")
HEAD_PREFIXES = {"brand": "b", "category": "c", "product_line": "p"}
DIM = 32


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per ``vector_id``; rows sharing it are copies."""
    return vectors.dropDuplicates(["vector_id"])


def usable_vector(col: str = "embedding", dim: int = DIM) -> Column:
    """True when the vector is present, has ``dim`` values and all are finite."""
    e = F.col(col)
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(e.isNotNull() & (F.size(e) == dim) & finite, F.lit(False))


def usable_vectors(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Distinct rows whose vector is usable."""
    return distinct_vectors(vectors).where(usable_vector("embedding", dim))


def task_labels(vectors: DataFrame, head: str, split: str) -> DataFrame:
    """Image id and its class as text, for one head and split (any backbone)."""
    rows = vectors.where((F.col("head") == head) & (F.col("split") == split))
    return rows.select(F.col("path").alias("id"), F.col("label").cast("string").alias("label")).distinct()


def _single_labels(vectors: DataFrame, heads: Sequence[str]) -> DataFrame:
    """Per path: one label column per head, null unless the head has exactly one label."""
    rows = vectors.where(F.col("head").isin(*heads))
    aggs = []
    for h in heads:
        lab = F.when(F.col("head") == h, F.col("label"))
        aggs += [F.min(lab).alias(f"__{h}_lo"), F.max(lab).alias(f"__{h}_hi")]
    per_path = rows.groupBy("path").agg(*aggs, F.max("split").alias("split"))
    return per_path.select(
        "path",
        "split",
        *[F.when(F.col(f"__{h}_lo") == F.col(f"__{h}_hi"), F.col(f"__{h}_lo")).alias(h) for h in heads],
    )


def multitask_labels(vectors: DataFrame, split: str, heads: Sequence[str] = HEADS) -> DataFrame:
    """Per path of ``split``: ``['b<brand>', 'c<category>', 'p<line>']``.

    Paths lacking a head, or with two labels for one head, are left out.
    """
    single = _single_labels(vectors.where(F.col("split") == split), heads)
    complete = single.na.drop("any", subset=list(heads))
    label = F.array(*[F.concat(F.lit(HEAD_PREFIXES[h]), F.col(h).cast("string")) for h in heads])
    return complete.select(F.col("path").alias("id"), label.alias("label"))


def label_vocabulary(vectors: DataFrame) -> DataFrame:
    """Per head: distinct train labels numbered 0..C-1 in text order, and C.

    The numbering is an exact rank over range buckets of the class table, so a
    head with millions of classes (barcodes) is still ranked by many tasks.
    """
    classes = vectors.where(F.col("split") == "train").select("head", F.col("label").alias("class_id")).distinct()
    keyed = classes.withColumn("__text", F.col("class_id").cast("string"))
    ranked = rank_by_order(keyed, ["head"], ["__text"], "__rank")
    sizes = classes.groupBy("head").agg(F.count("*").cast("int").alias("classes"))
    return ranked.join(F.broadcast(sizes), "head").select(
        "head", F.col("__rank").cast("int").alias("class_index"), "class_id", "classes"
    )


def one_hot(index: Column, size: Column) -> Column:
    """An int array of ``size`` with 1 at ``index`` and 0 elsewhere."""
    return F.concat(F.array_repeat(F.lit(0), index), F.array(F.lit(1)), F.array_repeat(F.lit(0), size - index - 1))


def one_hot_targets(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each row's class as a one-hot over its head's vocabulary; unseen classes dropped."""
    joined = vectors.join(
        vocabulary.withColumnRenamed("class_id", "label"), ["head", "label"], "inner"
    )
    return joined.select(
        "vector_id", "path", "head", "split", "class_index", one_hot(F.col("class_index"), F.col("classes")).alias("target")
    )


def multi_hot_targets(vectors: DataFrame, vocabulary: DataFrame, heads: Sequence[str] = HEADS) -> DataFrame:
    """Per path: the one-hot blocks of its heads end to end, with the block offsets."""
    out = _single_labels(vectors, heads).na.drop("any", subset=list(heads))
    for h in heads:
        voc = vocabulary.where(F.col("head") == h).select(
            F.col("class_id").alias(h), F.col("class_index").alias(f"__{h}_idx"), F.col("classes").alias(f"__{h}_size")
        )
        out = out.join(voc, h, "inner")
    blocks = [one_hot(F.col(f"__{h}_idx"), F.col(f"__{h}_size")) for h in heads]
    offsets = [F.lit(0)]
    running = F.lit(0)
    for h in heads[:-1]:
        running = running + F.col(f"__{h}_size")
        offsets.append(running)
    return out.select("path", "split", F.concat(*blocks).alias("target"), F.array(*offsets).alias("offsets"))


def epoch_batches(vectors: DataFrame, head: str, batch_size: int = 32, epoch: int = 1) -> DataFrame:
    """Mini-batch number of each row of one head for one epoch.

    Train is shuffled by ``md5('<epoch>:' + path + ':' + vector_id)``, so a rerun
    of an epoch gives the same batches; valid and test keep path order. Batch
    ``r // batch_size`` for the 0-based rank ``r`` within the split.
    """
    rows = vectors.where(F.col("head") == head).select("vector_id", "path", "split")
    train = rows.where(F.col("split") == "train").withColumn(
        "__md5", F.md5(F.concat_ws(":", F.lit(str(epoch)), F.col("path"), F.col("vector_id").cast("string")))
    )
    shuffled = rank_by_digest(train, ["split"], "__md5", ["vector_id"], "__rank").drop("__md5")
    ordered = rank_by_order(rows.where(F.col("split") != "train"), ["split"], ["path", "vector_id"], "__rank")
    both = shuffled.unionByName(ordered)
    return both.select("vector_id", "split", F.floor(F.col("__rank") / batch_size).cast("int").alias("batch"))
