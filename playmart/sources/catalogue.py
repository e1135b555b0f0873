"""The song catalogue: delivered files, the catalogue as of a time, parsed records.

A catalogue file holds one JSON object. Bodies are parsed once into Spark's
variant type; each field is checked against its declared type and then read
with that type. A body that is empty, cut short, not an object, or gives a
field a value of the wrong JSON type is rejected and kept aside with its path.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from playmart.schemas import SONG_FILE, SONG_RECORD

# Variant type names that a JSON value of each declared type may carry.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

_END = "~end"

RECORD_FIELDS = SONG_RECORD.fieldNames()


def scan_song_files(spark: SparkSession, root: str, folder: str = "*/*/*") -> DataFrame:
    """Read raw catalogue files ``<root>/<X>/<Y>/<Z>/<track>.json`` as delivered.

    One row per file: its path relative to ``root``, its whole text and its
    modification time as the delivery time. ``folder`` narrows the listing to
    one three-level folder such as ``'A/A/A'``, so other files are never read.
    """
    base = root.rstrip("/")
    files = spark.read.text(f"{base}/{folder}/*.json", wholetext=True)
    full = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(full, r"([^/]+/[^/]+/[^/]+/[^/]+\.json)$", 1).alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    )


def catalogue_as_of(song_files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per path, the delivered file with the latest delivered_at not after ``as_of``.

    Copies of one (path, delivered_at) are identical, so one of them is kept.
    Without ``as_of`` every delivery counts (the catalogue as of the latest).
    """
    files = song_files.select(*SONG_FILE.fieldNames())
    if as_of is not None:
        files = files.where(F.col("delivered_at") <= F.lit(as_of).cast("timestamp"))
    return latest_per_path(files)


def latest_per_path(files: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per path (and ``by`` columns), the row with the greatest delivered_at."""
    keys = [*(by or []), "path"]
    newest_first = Window.partitionBy(*keys).orderBy(F.col("delivered_at").desc())
    return files.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").drop("_rank")


def _field_fits(kind: Column, declared) -> Column:
    """The JSON value's type suits the declared field type (absent or null always do)."""
    if isinstance(declared, StringType):
        allowed = kind.isin("STRING", "VOID")
    elif isinstance(declared, LongType):
        allowed = kind.isin("VOID", *_INTEGER_TYPES)
    elif isinstance(declared, DoubleType):
        allowed = kind.isin("VOID", *_NUMBER_TYPES) | kind.startswith("DECIMAL(")
    else:
        raise TypeError(f"no rule for {declared}")
    return kind.isNull() | allowed


def parse_song_files(files: DataFrame) -> DataFrame:
    """Add the ten record fields and ``accepted`` to catalogue file rows.

    Rejected rows keep NULL fields and ``accepted`` false.
    """
    # The parser stops after the first value. Inside an array with a marker behind it,
    # the body must be one whole value for the marker to come second.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    # Columns of their own: each body is parsed once, not anew for every field.
    parsed = files.withColumn("_pair", pair).withColumn("_doc", F.try_variant_get("_pair", "$[0]", "variant"))
    doc = F.col("_doc")
    alone = F.try_variant_get("_pair", "$[1]", "string") == _END
    checks = [F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<") & alone, F.lit(False))]
    values = []
    for field in SONG_RECORD.fields:
        path = f"$.{field.name}"
        kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
        checks.append(_field_fits(kind, field.dataType))
        values.append((field.name, F.try_variant_get(doc, path, field.dataType.simpleString())))
    parsed = parsed.withColumn("accepted", reduce(lambda a, b: a & b, checks))
    return parsed.withColumns(
        {name: F.when(F.col("accepted"), value) for name, value in values}
    ).drop("_pair", "_doc")


def song_records(song_files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed song records of the catalogue as of a time, one per accepted path."""
    parsed = parse_song_files(catalogue_as_of(song_files, as_of))
    return parsed.where("accepted").select("path", "delivered_at", *RECORD_FIELDS)


def song_file_rejects(song_files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Catalogue files of that time whose body is not a valid song record."""
    parsed = parse_song_files(catalogue_as_of(song_files, as_of))
    return parsed.where(~F.col("accepted")).select("path", "delivered_at", "body")


def distinct_deliveries(song_files: DataFrame) -> DataFrame:
    """One row per delivered file (path, delivered_at); copies are identical."""
    return song_files.select(*SONG_FILE.fieldNames()).dropDuplicates(["path", "delivered_at"])


def all_delivered_records(song_files: DataFrame) -> DataFrame:
    """Accepted records of every delivery, not only the latest per path."""
    parsed = parse_song_files(distinct_deliveries(song_files))
    return parsed.where("accepted").select("path", "delivered_at", *RECORD_FIELDS)


def song_subset(song_files: DataFrame, folder: str = "A/A/A", as_of: dt.datetime | None = None) -> DataFrame:
    """Records of the files under one three-level folder such as 'A/A/A'.

    The folder prefix filter is applied before parsing, so files elsewhere are
    never parsed; on a folder-laid-out source it reaches the file listing
    (see ``scan_song_files``).
    """
    prefix = folder.strip("/") + "/"
    subset = song_files.where(F.col("path").startswith(prefix))
    return song_records(subset, as_of)
