"""Lake datasets: Parquet folders replaced by publishing a new version.

A dataset lives at ``<dataset>/v-<stamp>-<id>/``. A write goes to a fresh
version folder and counts once Spark has committed it (``_SUCCESS``); readers
take the newest committed version. Replacing a dataset therefore never deletes
the old files under a reader, and a failed write leaves the previous version
in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources import files


def _version_name() -> str:
    return f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, dataset: str, partition_by: list[str] | None = None, many_folders: bool = False) -> str:
    """Publish ``df`` as the new version of ``dataset``; return its folder.

    With ``partition_by`` the rows go to one folder per value combination.
    They are first rebalanced on those columns: adaptive execution gathers
    each folder's rows into few tasks, so a folder gets few files, and splits
    a folder holding a large share of the rows over several tasks. With
    ``many_folders`` opening files costs more than writing rows, so the folders are
    spread over all tasks however few rows there are, one file for each.
    """
    folder = files.made(f"{dataset.rstrip('/')}/{_version_name()}")
    if partition_by and many_folders:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        # Each task puts its own files in place; else they are all moved one by one at the end.
        # Nobody reads the folder before it is committed, so files may appear early.
        writer = writer.partitionBy(*partition_by).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(folder)
    files.save_schema(df.sparkSession, folder, df.schema)
    return folder


def write_partitioned(df: DataFrame, dataset: str, by: list[str], many_folders: bool = False) -> str:
    """Publish a dataset partitioned by ``by``; the new version replaces every partition."""
    return write_parquet(df, dataset, by, many_folders)


def versions(spark: SparkSession, dataset: str) -> list[str]:
    """Folders of all versions of a dataset in order, also of writes that never finished."""
    return [f"{dataset.rstrip('/')}/{n}" for n in files.child_folders(spark, dataset) if n.startswith("v-")]


def current_version(spark: SparkSession, dataset: str) -> str | None:
    """Folder of the newest committed version, or None."""
    return next((f for f in reversed(versions(spark, dataset)) if files.committed(spark, f)), None)


def read_dataset(spark: SparkSession, dataset: str) -> DataFrame:
    """The newest committed version of a dataset (partition columns included)."""
    folder = current_version(spark, dataset)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {dataset}")
    return files.read_saved(spark, folder)


def partition_counts(spark: SparkSession, dataset: str, by: list[str]) -> DataFrame:
    """One row per partition folder of the current version: its values and rows."""
    return read_dataset(spark, dataset).groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def materialize(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting the lineage."""
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    files.save_schema(spark, folder, df.schema)
    return files.read_saved(spark, folder)
