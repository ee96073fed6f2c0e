"""Clean a corpus in stages: toxic documents, repeated passages, near copies and benchmark leaks go; the rest is tokenized.

Each stage takes the session, the documents its predecessor kept and the folder
with the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontamination, line_dedup, near_duplicates, queries, toxicity
from vitrine.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity_score("text", model) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with nothing left go."""
    found = line_dedup.remove_repeated_passages(spark, docs)
    found = found.where("lines_removed = 0 or length(text) > 0")
    return found.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    gone = near_duplicates.near_duplicates(spark, docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_matches("text", benchmark)) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed, with their number and whether they decode to the text."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "lang", "source", digest.alias("digest"), "text"), tokens)
    same = F.sha2("decoded", 256) == F.col("digest")
    return coded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
