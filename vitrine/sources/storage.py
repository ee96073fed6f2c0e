"""Where jobs keep what they write between steps: the session's shared folder.

Intermediate tables, saved runs and models go under ``spark.checkpoint.dir``,
which a cluster points at shared storage that outlives any executor. A local
session without that setting gets a fresh folder of its own, as tests do; a
cluster session without it is an error, since a folder on one machine is not
visible to the others.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, set to a fresh local one only for local sessions."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="vitrine-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the table, not a
    recomputation of the plan that built it.
    """
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or folder is there, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
