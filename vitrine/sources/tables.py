"""Schemas of the input tables and a reader that applies them.

Reading with an explicit schema keeps types stable whatever the files infer, and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("last_sale", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("site_type_id", T.IntegerType()),
        T.StructField("brand_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("product_line_id", T.StringType()),
        T.StructField("site_product_url", T.StringType()),
        T.StructField("site_image_url", T.StringType()),
        T.StructField("barcoded_product_id", T.StringType()),
        T.StructField("barcoded_product_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("image_no", T.IntegerType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

IMAGE_VECTORS = T.StructType(
    [
        T.StructField("vector_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("head", T.StringType()),
        T.StructField("backbone", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("barcoded_product_id", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

RUN_VECTORS = T.StructType(
    [*IMAGE_VECTORS.fields, T.StructField("batch_size", T.IntegerType()), T.StructField("min_el", T.IntegerType())]
)

RUN_KEY = ["algo", "task", "batch_size", "min_el"]

_RUN_KEY_FIELDS = [
    T.StructField("algo", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("min_el", T.IntegerType()),
]

RUN_PROBABILITIES = T.StructType(
    [T.StructField("score_id", T.LongType())]
    + _RUN_KEY_FIELDS
    + [
        T.StructField("path", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

RUN_CLASSES = T.StructType(
    _RUN_KEY_FIELDS
    + [
        T.StructField("class_index", T.IntegerType()),
        T.StructField("class_id", T.LongType()),
    ]
)

TRAIN_HISTORY = T.StructType(
    _RUN_KEY_FIELDS
    + [
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("acc", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_acc", T.DoubleType()),
    ]
)

SCHEMAS = {
    "listings": LISTINGS,
    "image_files": IMAGE_FILES,
    "image_vectors": IMAGE_VECTORS,
    "run_vectors": RUN_VECTORS,
    "run_probabilities": RUN_PROBABILITIES,
    "run_classes": RUN_CLASSES,
    "train_history": TRAIN_HISTORY,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
