"""Fill in the missing class ids of a catalog from the images of its listings.

Listings that have an id teach, those without one ask. Every image of an asking
listing casts two votes: for the class with the nearest centre, and for the class
of the nearest image. Centres see a class as a whole, single images its unusual
members. Both are exact nearest-row searches, so the work does not grow with
classes times images. All images of a listing share one verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.labels import DIM, HEADS
from vitrine.operators.nearest import nearest_rows
from vitrine.sources.storage import materialize


def listing_classes(catalog: DataFrame) -> DataFrame:
    """The catalog's class ids in long form: ``product_id``, ``head``, ``class_id`` (null if missing)."""
    classes = F.array(*[F.struct(F.lit(h).alias("head"), F.col(f"{h}_id").alias("class_id")) for h in HEADS])
    return catalog.select("product_id", F.explode(classes).alias("c")).select("product_id", "c.*")


def class_centres(rows: DataFrame) -> DataFrame:
    """Mean vector of every class: ``head``, ``class_id``, ``vector``."""
    means = [F.avg(F.get("embedding", F.lit(i))).alias(f"m{i}") for i in range(DIM)]
    centres = rows.groupBy("head", "class_id").agg(*means)
    return centres.select("head", "class_id", F.array(*[f"m{i}" for i in range(DIM)]).alias("vector"))


def predict_missing(spark: SparkSession, catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """A class for every missing id with an image: ``product_id``, ``head``, ``prediction``, ``confidence``, ``images``.

    ``vectors`` has the usable vectors of one backbone: ``path``, ``head`` and
    ``embedding``. The winner has the most votes, then the nearest one, then the
    smallest id; ``confidence`` is its share of the votes. Heads for which the
    catalog knows no id at all stay empty.
    """
    product = F.substring_index("path", "/", 1).try_cast("bigint").alias("product_id")
    rows = vectors.where(F.col("head").isin(*HEADS)).select(product, "path", "head", "embedding")
    rows = materialize(rows.join(listing_classes(catalog), ["product_id", "head"]), spark, "labelled-vectors")
    taught, asking = rows.where("class_id is not null"), rows.where("class_id is null")
    nobody = F.lit(None).alias("owner")
    questions = asking.select("head", F.col("path").alias("id"), nobody, F.col("embedding").alias("vector"))
    named = lambda source, name: source.select("head", name.alias("id"), nobody, "vector")
    by_centre = nearest_rows(questions, named(class_centres(taught), F.col("class_id").cast("string")), ["head"])
    by_image = nearest_rows(questions, named(taught.withColumnRenamed("embedding", "vector"), F.col("path")), ["head"])
    of_image = taught.groupBy("head", F.col("path").alias("match")).agg(F.min("class_id").alias("class_id"))
    votes = by_centre.select("head", "id", F.col("match").cast("bigint").alias("class_id"), "distance").union(
        by_image.join(of_image, ["head", "match"]).select("head", "id", "class_id", "distance")
    )
    product = F.substring_index("id", "/", 1).cast("bigint").alias("product_id")
    counted = votes.groupBy(product, "head", "class_id").agg(F.count("*").alias("votes"), F.min("distance").alias("distance"))
    best = F.min(F.struct((-F.col("votes")).alias("fewest"), "distance", "class_id")).alias("best")
    verdict = counted.groupBy("product_id", "head").agg(best, F.sum("votes").alias("votes"))
    images = asking.groupBy("product_id", "head").agg(F.count_distinct("path").alias("images"))
    return verdict.join(images, ["product_id", "head"]).select(
        "product_id", "head", F.col("best.class_id").alias("prediction"), (-F.col("best.fewest") / F.col("votes")).alias("confidence"), "images"
    )


def completed_catalog(catalog: DataFrame, predictions: DataFrame) -> DataFrame:
    """The catalog with predicted ids filled in; ``predicted`` lists the heads that were."""
    filled = predictions.groupBy("product_id").agg(
        F.array_sort(F.collect_list("head")).alias("predicted"),
        *[F.max(F.when(F.col("head") == h, F.col("prediction"))).alias(f"{h}_guess") for h in HEADS],
    )
    joined = catalog.join(filled, "product_id", "left")
    for h in HEADS:
        joined = joined.withColumn(f"{h}_id", F.coalesce(f"{h}_id", f"{h}_guess")).drop(f"{h}_guess")
    return joined.withColumn("predicted", F.coalesce("predicted", F.array().cast("array<string>")))
