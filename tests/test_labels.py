"""Label vocabularies, targets and mini-batches over the image vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators import labels
from vitrine.sources.tables import read_table


def test_epoch_batches_are_full_reproducible_and_ordered(spark, sf001):
    vectors = labels.usable_vectors(read_table(spark, sf001, "image_vectors"))
    b = 7
    one = labels.epoch_batches(vectors, "brand", b, epoch=3)
    rows = one.collect()
    by_split: dict = {}
    for r in rows:
        by_split.setdefault(r["split"], []).append(r["batch"])
    for split, batches in by_split.items():
        n = len(batches)
        sizes = [batches.count(k) for k in range(-(-n // b))]
        assert all(s == b for s in sizes[:-1]) and 1 <= sizes[-1] <= b, split
    again = labels.epoch_batches(vectors.repartition(11), "brand", b, epoch=3)
    assert sorted(rows) == sorted(again.collect())
    other = labels.epoch_batches(vectors, "brand", b, epoch=4)
    train_changes = one.join(other.withColumnRenamed("batch", "b2"), ["vector_id", "split"]).where(
        (F.col("split") == "train") & (F.col("batch") != F.col("b2"))
    )
    assert train_changes.count() > 0
    valid = one.where(F.col("split") == "valid").join(vectors.select("vector_id", "path"), "vector_id")
    ordered = [r["batch"] for r in valid.orderBy("path", "vector_id").collect()]
    assert ordered == sorted(ordered)


def test_vocabulary_orders_classes_as_text(spark):
    rows = [(1, "p1", "brand", "b", "train", 5, 999, None), (2, "p2", "brand", "b", "train", 5, 1000, None),
            (3, "p3", "brand", "b", "test", 5, 7, None)]
    df = spark.createDataFrame(rows, "vector_id bigint, path string, head string, backbone string, split string, barcoded_product_id bigint, label bigint, embedding array<float>")
    voc = {r["class_id"]: (r["class_index"], r["classes"]) for r in labels.label_vocabulary(df).collect()}
    assert voc == {1000: (0, 2), 999: (1, 2)}


def test_one_hot_of_many_classes(spark):
    """The array is made in one piece, not value by value."""
    rows = spark.createDataFrame([(0, 1), (0, 3), (2, 3), (99_999, 100_000)], "i int, n int")
    targets = rows.select("i", "n", labels.one_hot(F.col("i"), F.col("n")).alias("t"))
    assert all(r.t == [int(k == r.i) for k in range(r.n)] for r in targets.collect())
    assert "lambda" not in targets._jdf.queryExecution().optimizedPlan().toString()
