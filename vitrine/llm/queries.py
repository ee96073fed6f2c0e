"""The text jobs applied to whole tables of a folder.

Each takes the session and the folder that holds the tables as Parquet files.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontamination, language, line_dedup, line_quality, near_duplicates, neighbour_graph, secret_scan, token_counts, toxicity, warc
from vitrine.sources.storage import new_folder

TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.expr("crc32(encode(cast(doc_id as string), 'UTF-8')) % 3 = 1"))
    samples = language.training_samples(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify_language("text", samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    tokens = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    both = byte_bpe.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), tokens)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with how many of them look live."""
    found = secret_scan.find_secrets(spark, _table(spark, folder, "documents"))
    named = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(F.encode(named(plain), "UTF-8"), 256).alias("base_sha256"),
        named(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies of every document."""
    return near_duplicates.near_duplicates(spark, _table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    counted = _table(spark, folder, "documents").select("doc_id", line_quality.text_statistics("text").alias("counts"))
    judged = counted.withColumn("base_failed", line_quality.base_failed("counts"))
    return judged.select("doc_id", "counts.*", "base_failed", (~F.col("base_failed") & ~line_quality.loses_too_much("counts")).alias("kept"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed ``TOKEN_LIMIT``."""
    tokens = token_counts.count_tokens("text", _tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    found = decontamination.benchmark_matches("text", _table(spark, folder, "benchmark"))
    return _table(spark, folder, "documents").select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    found = line_dedup.remove_repeated_passages(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", "text", "lines_removed")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the archives it was written to."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")
    again = F.col("type") == "revisit"
    stated = F.regexp_extract(F.col("block").cast("string"), r"Content-Length: (\d+)", 1)
    return found.select(
        page("id").alias("page_id"),
        F.when(again, stated).otherwise(F.octet_length("payload").cast("string")).cast("long").alias("payload_bytes"),
        F.when(again, F.substring_index("digest", ":", -1)).otherwise(warc.base32_sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(again, page("refers_to")).alias("refers_to"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> dict:
    """A model learned from the labels of four fifths of the ids."""
    labels = _table(spark, folder, "labels").where("crc32(encode(cast(doc_id as string), 'UTF-8')) % 5 != 0")
    return toxicity.fit_toxicity(spark, docs, labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, folder, "documents")
    score = toxicity.toxicity_score("text", toxicity_model(spark, docs, folder))
    scored = docs.select("doc_id", F.expr("crc32(encode(cast(doc_id as string), 'UTF-8')) % 5 = 0").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    found = neighbour_graph.nearest_vectors(spark, _table(spark, folder, "embeddings"), "id % 100 = 0")
    return found.withColumnRenamed("id", "vec_id")
