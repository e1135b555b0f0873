"""Named tables over Parquet folders: external tables, typed silver tables, gold.

Tables are registered in Spark's catalog inside one database per warehouse.
Parquet tables cannot be merged in place, so a table moves to a new folder
(``ALTER TABLE ... SET LOCATION``) instead of being rewritten under readers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from playmart.sources import files
from playmart.sources.versions import Piece


def quote(name: str) -> str:
    """Back-quote each part of a (possibly qualified) table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {_literal(location)}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def _columns(fields: list[StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _saved_columns(spark: SparkSession, path: str, without: set[str] = frozenset()) -> str:
    """Column list of the dataset at ``path`` for CREATE TABLE; empty if its schema was not saved."""
    schema = files.saved_schema(spark, path)
    return f"({_columns([f for f in schema.fields if f.name not in without])})" if schema else ""


def external_table(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace a table over the Parquet files at ``path``; nothing is copied."""
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {quote(name)} {_saved_columns(spark, path)} USING parquet LOCATION {_literal(path)}")


def external_table_flat(spark: SparkSession, name: str, path: str, partitions: list[str]) -> None:
    """Like ``external_table`` over a folder partitioned by ``partitions``, read recursively.

    Every file under the partition folders is read, and the partition columns
    are not exposed (they live only in folder names).
    """
    drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {quote(name)} {_saved_columns(spark, path, set(partitions))} USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_literal(path)}"
    )


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Create an empty typed table at ``path``; an existing table is left alone."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({_columns(schema.fields)}) USING parquet LOCATION {_literal(path)}")


def move_table(spark: SparkSession, name: str, path: str) -> None:
    """Point a table at a new folder holding its next state; the schema stays."""
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION {_literal(path)}")
    spark.sql(f"REFRESH TABLE {quote(name)}")


def view_over_pieces(spark: SparkSession, name: str, version: str, schema: StructType, pieces: Iterable[Piece], forget: bool = False) -> None:
    """Name the rows of many folders: ``name`` becomes a view of a table whose partitions are ``pieces``.

    The table is built under a name of its own before the view turns to it, so readers
    of ``name`` see the old rows or the new ones. Tables of earlier versions stay for
    queries that still read them, unless ``forget`` says that their files are gone.
    """
    pieces = list(pieces)
    database, _, view = name.rpartition(".")
    digest = hashlib.sha1("\n".join(p.path for p in pieces).encode()).hexdigest()[:12]
    held = f"{view}_{re.sub('[^0-9a-z]', '_', version)}_{digest}"
    known = {t.tableName for t in spark.sql(f"SHOW TABLES IN {quote(database)} LIKE '{view}_r*'").collect()}
    if held not in known:
        location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        spark.sql(
            f"CREATE TABLE {quote(f'{database}.{held}')} ({_columns(schema.fields)}, `part` string, `piece` int) USING parquet "
            f"PARTITIONED BY (`part`, `piece`) LOCATION {_literal(f'{location}/{held}')}"
        )
        places = [f"PARTITION (part = {_literal(p.part)}, piece = {i}) LOCATION {_literal(p.path)}" for i, p in enumerate(pieces)]
        for i in range(0, len(places), 500):
            spark.sql(f"ALTER TABLE {quote(f'{database}.{held}')} ADD {' '.join(places[i : i + 500])}")
    columns = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT {columns} FROM {quote(f'{database}.{held}')}")
    for table in known - {held} if forget else ():
        drop_table(spark, f"{database}.{table}")


def reload_table(df: DataFrame, name: str, path: str) -> None:
    """Empty a table and refill it with ``df``, keeping the table's schema.

    Rows are written positionally in the table's column order, cast to its
    column types, to the fresh folder ``path``, which the table then points
    at; the previous folder is left for readers still using it.
    """
    spark = df.sparkSession
    target = spark.table(quote(name)).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{name} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    aligned = df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    aligned.write.mode("errorifexists").parquet(path)
    move_table(spark, name, path)


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Drop ``name`` and store ``df`` as a new table at a fresh ``path``."""
    drop_table(df.sparkSession, name)
    df.write.mode("errorifexists").option("path", path).format("parquet").saveAsTable(quote(name))


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for view, frame in frames.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(sql)
