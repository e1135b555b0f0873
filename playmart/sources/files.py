"""Folder checks on the cluster file system (through Hadoop's FileSystem API)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def committed(spark: SparkSession, folder: str) -> bool:
    """A dataset folder whose write job finished (it holds ``_SUCCESS``)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder``; empty when it does not exist."""
    fs, hadoop_path = _fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isDirectory())


def child_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; empty when it does not exist."""
    fs, hadoop_path = _fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small file in place by a rename, so that readers see the old text or the new."""
    fs, target = _fs_path(spark, path)
    _, fresh = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fresh, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Folders and files that this application has written. Nothing else is ever deleted.
_MADE: set[str] = set()


def made(path: str) -> str:
    """Note ``path`` as about to be written by this application."""
    _MADE.add(path.rstrip("/"))
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder or file if this application wrote it, or the folder around it; False leaves it in place."""
    path = path.rstrip("/")
    steps = path.split("/")
    if not any("/".join(steps[:i]) in _MADE for i in range(len(steps), 0, -1)):
        return False
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)
    return True


def version(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file in ``paths`` is added, removed or replaced, by names, sizes and times."""
    # The files are listed, not read: their content is not selected.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    marks = F.xxhash64("path", "length", "modificationTime")
    row = listed.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(marks), F.sum(marks.cast("decimal(20,0)"))).first()
    return " ".join(map(str, row))


def save_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Keep the schema next to a dataset's files: a partitioned write without rows leaves no file to read it from."""
    fs, path = _fs_path(spark, f"{folder.rstrip('/')}/{SCHEMA_FILE}")
    out = fs.create(path, True)
    try:
        out.write(bytearray(schema.json(), "utf-8"))
    finally:
        out.close()


def saved_schema(spark: SparkSession, folder: str) -> StructType | None:
    """The schema kept by ``save_schema``, or None."""
    text = read_text(spark, f"{folder.rstrip('/')}/{SCHEMA_FILE}")
    return StructType.fromJson(json.loads(text)) if text else None


def read_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset folder under its saved schema, so that one without rows reads as empty."""
    schema = saved_schema(spark, folder)
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)
