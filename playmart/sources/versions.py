"""Tables kept as versions: each version lists the folders that hold its rows.

A table's rows lie in *pieces*, folders of Parquet files that never change. A new
version writes pieces for the parts of the table that changed and names the others
again, so rows elsewhere are neither read nor copied. The list of a version is saved
last, as one small file put in place by a rename: a stopped load leaves the previous
versions as they were.

A part is a date for tables kept by event time, else the whole table; closed rows of a
versioned dimension lie in pieces of their own, because they never change again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.sources import files


@dataclass(frozen=True)
class Piece:
    """A folder of rows: the part of the table they belong to, and whether they are closed."""

    part: str
    closed: bool
    path: str


@dataclass(frozen=True)
class Version:
    """What a table held after a load run, and what the run changed.

    An expired version keeps only the latter.
    """

    name: str
    pieces: tuple[Piece, ...]
    facts: dict = field(default_factory=dict)
    expired: bool = False


class TableVersions:
    """The versions of all tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _list_folder(self, table: str) -> str:
        return f"{self.root}/{table}/versions"

    def names(self, table: str) -> list[str]:
        """Names of the saved versions of ``table``, in order."""
        names = files.child_files(self.spark, self._list_folder(table))
        return [n.removesuffix(".json") for n in names if n.endswith(".json")]

    def version(self, table: str, name: str) -> Version | None:
        text = files.read_text(self.spark, f"{self._list_folder(table)}/{name}.json")
        if text is None:
            return None
        saved = json.loads(text)
        return Version(name, tuple(Piece(**p) for p in saved["pieces"]), saved["facts"], saved["expired"])

    def commit(self, table: str, version: Version) -> Version:
        """Save a version; from now on it can be read."""
        text = json.dumps({"pieces": [asdict(p) for p in version.pieces], "facts": version.facts, "expired": version.expired})
        files.write_text(self.spark, f"{self._list_folder(table)}/{version.name}.json", text)
        return version

    def new_folder(self, table: str, label: str) -> str:
        """A fresh folder for rows of ``table``, noted as made here."""
        return files.made(f"{self.root}/{table}/{label}-{uuid.uuid4().hex[:8]}")

    def write(self, table: str, label: str, df: DataFrame) -> list[Piece]:
        """Write ``df``, whose columns ``part`` and ``closed`` say where each row belongs; return its pieces."""
        folder = self.new_folder(table, label)
        df.write.mode("errorifexists").option("compression", "zstd").partitionBy("part", "closed").parquet(folder)
        pieces = []
        for part in files.child_folders(self.spark, folder):
            for closed in files.child_folders(self.spark, f"{folder}/{part}"):
                pieces.append(Piece(part.removeprefix("part="), closed == "closed=true", f"{folder}/{part}/{closed}"))
        return pieces

    def read(self, pieces, schema: StructType) -> DataFrame:
        """All rows of ``pieces``."""
        paths = [p.path for p in pieces]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ removal

    def expire(self, table: str, keep: list[str]) -> list[str]:
        """Make all versions of ``table`` unreadable but those in ``keep``, then delete folders that only they used.

        Only folders that this application wrote are deleted; the others are returned,
        to be deleted by whoever owns them. A stop halfway leaves the kept versions whole.
        """
        saved = {n: self.version(table, n) for n in self.names(table)}
        used = {p.path for n, v in saved.items() if n in keep for p in v.pieces}
        unused = {p.path for v in saved.values() for p in v.pieces} - used
        for name, version in saved.items():
            if name not in keep and not version.expired:
                self.commit(table, replace(version, pieces=(), expired=True))
        return [path for path in sorted(unused) if not files.remove_made(self.spark, path)]

    def rewrite(self, table: str, schema: StructType, gone: Column) -> list[str]:
        """Take the rows where ``gone`` holds out of every version of ``table``, old ones included.

        Only folders with such a row are written again, all in one job, and then deleted.
        Returns those that another application wrote, see ``expire``.
        """
        saved = [self.version(table, n) for n in self.names(table)]
        pieces = {self._place(table, p.path): p for v in saved for p in v.pieces}
        place = F.regexp_extract("_metadata.file_path", f"/{table}/(.*)/[^/]+$", 1)
        held = {r.place for r in self.read(pieces.values(), schema).where(gone).select(place.alias("place")).distinct().collect()} if pieces else set()
        if not held:
            return []
        # Each folder becomes a part of its own, named by where it was.
        rows = self.read([pieces[k] for k in held], schema).select("*", F.md5(place).alias("part"), F.lit(False).alias("closed"))
        written = {p.part: p.path for p in self.write(table, "rewritten", rows.where(~F.coalesce(gone, F.lit(False))))}
        moved = {pieces[k].path: written.get(hashlib.md5(k.encode()).hexdigest()) for k in held}
        for version in saved:
            left = [replace(p, path=moved.get(p.path, p.path)) for p in version.pieces]
            if any(p.path in moved for p in version.pieces):
                self.commit(table, replace(version, pieces=tuple(p for p in left if p.path)))
        return [path for path in sorted(moved) if not files.remove_made(self.spark, path)]

    @staticmethod
    def _place(table: str, path: str) -> str:
        return path.rsplit(f"/{table}/", 1)[-1]
