"""Versioned dimensions: merging a load's batch into the rows kept so far.

A dimension table holds business columns followed by ``is_quarantined,
inserted_date, modified_date, is_current``. Each load closes some current rows
(``is_current`` false, ``modified_date`` the load time) and inserts batch rows
as current. Closed rows never change again.

Two merge rules are offered:

* ``merge_reference`` (the ``'reference'`` rule) is a warehouse MERGE with a
  close branch and an insert branch, kept exactly as such a statement behaves. A
  current row closes when a batch row with the same non-NULL key differs in a tracked
  column, where a column differs only if both values are non-NULL and unequal.
  A batch row is inserted only when no current row has its key, so a changed
  key has no current row until a later load supplies it again, and NULL keys
  are inserted on every load.
* ``merge_replay_safe`` compares rows null-safely and replaces a changed row
  in the same load: afterwards the current rows of each key in the batch are
  exactly its batch rows, and loading the same batch again changes nothing.

Both read the batch and current rows only, never closed ones, and bring them together by
key in one shuffle. The reference rule compares a current row with the smallest and largest value
of each tracked column in the batch, so a key repeated on many batch rows never multiplies
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.functions.keys import event_key
from playmart.functions.timeparts import start_time


def date_part(text: Column | str) -> Column:
    """The date, as text, under which rows are stored whose key, or ts as text, is ``text``."""
    day = F.substring_index(text, "-", -1).cast("bigint") / 86_400_000
    return F.date_add(F.lit("1970-01-01").cast("date"), F.least(F.floor(day), F.lit(2_000_000)).cast("int")).cast("string")


# Looks at the rows that a merge brings together and hands them on.
Watch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A versioned dimension: its table name, schema, business key and compared columns."""

    name: str
    schema: StructType
    key: str
    # The dimension grows with time and its key ends in the event's ts.
    by_date: bool = False
    # Columns that follow from the others: made anew after a shuffle instead of being sent.
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict, hash=False)

    def part(self) -> Column:
        """Where a row is stored: with its date, or with the whole table; rows without a key lie apart.

        Rows of one key always share a part, so a load concerns the parts of its batch only.
        """
        part = date_part(self.key) if self.by_date else F.lit("all")
        return F.when(F.col(self.key).isNull(), "none").otherwise(part)

    def place(self, spark: SparkSession) -> dict[str, Column]:
        """How rows with a key are spread for storing: dates, each in as many shares as the cluster can use.

        A key of the log begins with the user, whose rows resemble each other and stay together.
        """
        if not self.by_date:
            return {}
        shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
        return {"_part": self.part(), "_share": F.pmod(F.hash(F.substring_index(self.key, "-", 1)), F.lit(shares))}

    @property
    def business(self) -> list[str]:
        return [c for c in self.schema.fieldNames() if c not in schemas.HISTORY_COLUMNS]

    @property
    def compared(self) -> list[str]:
        """Columns compared between versions: all but the key, plus the flag."""
        return [c for c in self.business if c != self.key] + ["is_quarantined"]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def empty(self, spark) -> DataFrame:
        return spark.createDataFrame([], self.schema)


DIM_SONGS = Dimension("dim_songs", schemas.DIM_SONGS, "song_id")
DIM_ARTISTS = Dimension("dim_artists", schemas.DIM_ARTISTS, "artist_id")
DIM_USER = Dimension("dim_user", schemas.DIM_USER, "userId")
DIM_LOG_DATA = Dimension("dim_log_data", schemas.DIM_LOG_DATA, "event_key", by_date=True, derived={"event_key": event_key, "start_time": lambda: start_time("ts")})
DIMENSIONS = {d.name: d for d in (DIM_SONGS, DIM_ARTISTS, DIM_USER, DIM_LOG_DATA)}


def _stamp(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts).cast("timestamp")


def _any_true(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, columns)


def _inserted(batch: DataFrame, dim: Dimension, run_ts: dt.datetime | None) -> DataFrame:
    stamp = _stamp(run_ts)
    return batch.select(
        *dim.business,
        F.col("is_quarantined"),
        stamp.alias("inserted_date"),
        stamp.alias("modified_date"),
        F.lit(True).alias("is_current"),
    )


def _gathered(
    current: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime | None, watch: Watch | None
) -> tuple[DataFrame, list[str]]:
    """Current and batch rows (``_new``), and the columns that bring the rows of a key together.

    Rows without a key are spread by their other values. The batch of a dimension kept by
    date may repeat rows: equal ones meet in the same shuffle, which leaves one of them.
    """
    staged = _inserted(batch, dim, run_ts).withColumn("_new", F.lit(True))
    if dim.by_date:
        # Rows of one user resemble each other: side by side they take less room in the shuffle.
        staged = staged.sortWithinPartitions(dim.key)
    rows = current.select(*dim.columns, F.lit(False).alias("_new")).unionByName(staged)
    place = {**dim.place(rows.sparkSession), "_unkeyed": F.when(F.col(dim.key).isNull(), F.xxhash64(*dim.compared))}
    rows = rows.withColumns(place)
    if dim.by_date:
        rows = rows.drop(*dim.derived).repartition(*place).distinct().withColumns({c: make() for c, make in dim.derived.items()})
    return (watch(rows) if watch else rows), list(place)


def _closed(marked: DataFrame, dim: Dimension, run_ts: dt.datetime) -> DataFrame:
    """Current rows, closed where ``_closes`` says so."""
    return marked.select(
        *[c for c in dim.columns if c not in ("modified_date", "is_current")],
        F.when(F.col("_closes"), _stamp(run_ts)).otherwise(F.col("modified_date")).alias("modified_date"),
        (~F.col("_closes")).alias("is_current"),
    ).select(*dim.columns)


def _merged(change, state: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime) -> DataFrame:
    state = state.select(*dim.columns)
    changed = change(state.where("is_current"), batch, dim, run_ts)
    return state.where("not is_current").unionByName(changed)


# ---------------------------------------------------------------- reference rule


def _reference_marked(
    current: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime | None = None, watch: Watch | None = None
) -> DataFrame:
    """Current rows and the batch rows to insert (``_new``), with ``_closes`` set by the reference rule.

    A current row differs from some batch row in column c exactly when its value is
    non-NULL and the smallest or the largest non-NULL value of c in the batch is another.
    """
    rows, place = _gathered(current, batch, dim, run_ts, watch)
    same_key, keyed = Window.partitionBy(*place, dim.key), F.col(dim.key).isNotNull()
    # Most keys have only new rows or only old ones: nothing is compared for them.
    rows = rows.withColumn("_meet", F.min("_new").over(same_key) != F.max("_new").over(same_key))
    differs = []
    for c in [c for c in dim.compared if c not in dim.derived]:
        staged, mine = F.when(F.col("_new") & F.col("_meet"), F.col(c)), F.col(c)
        differs.append((F.min(staged).over(same_key) != mine) | (F.max(staged).over(same_key) != mine))
    marked = rows.select(
        *dim.columns, "_new", (~keyed | F.min("_new").over(same_key)).alias("_unknown"),
        (keyed & ~F.col("_new") & _any_true([F.coalesce(d, F.lit(False)) for d in differs])).alias("_closes"),
    )
    return marked.where("not _new or _unknown").drop("_unknown")


def change_reference(
    current: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime, watch: Watch | None = None
) -> DataFrame:
    """What one load makes of the current rows by the reference rule: closed, kept and inserted ones."""
    return _closed(_reference_marked(current, batch, dim, run_ts, watch), dim, run_ts)


def merge_reference(state: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime) -> DataFrame:
    """Apply one load with the reference rule; returns every row of the new state."""
    return _merged(change_reference, state, batch, dim, run_ts)


# -------------------------------------------------------------- replay-safe rule


def _replay_safe_marked(
    current: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime | None = None, watch: Watch | None = None
) -> DataFrame:
    """Current rows and the batch rows to insert (``_new``), with ``_closes``: key in the batch, no identical batch row.

    NULL keys count as one key, but are spread by their other values: whether the batch
    has one is asked beforehand.
    """
    unkeyed = F.col(dim.key).isNull()
    any_unkeyed = F.lit(not batch.where(unkeyed).isEmpty())
    rows, place = _gathered(current, batch, dim, run_ts, watch)
    same_key = Window.partitionBy(*place, dim.key)
    same_row = Window.partitionBy(*place, dim.key, *dim.compared)
    touched = F.when(unkeyed, any_unkeyed).otherwise(F.max("_new").over(same_key))
    marked = rows.select(
        *dim.columns, "_new", F.min("_new").over(same_row).alias("_unknown"),
        (~F.col("_new") & touched & ~F.max("_new").over(same_row)).alias("_closes"),
    )
    return marked.where("not _new or _unknown").drop("_unknown")


def change_replay_safe(
    current: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime, watch: Watch | None = None
) -> DataFrame:
    """What one load makes of the current rows by the replay-safe rule: closed, kept and inserted ones."""
    return _closed(_replay_safe_marked(current, batch, dim, run_ts, watch), dim, run_ts)


def merge_replay_safe(state: DataFrame, batch: DataFrame, dim: Dimension, run_ts: dt.datetime) -> DataFrame:
    """Apply one load with the replay-safe rule; returns every row of the new state."""
    return _merged(change_replay_safe, state, batch, dim, run_ts)


CHANGE_RULES = {"reference": change_reference, "replay_safe": change_replay_safe}


# ------------------------------------------------------------------ inspection


def preview_merge(state: DataFrame, batch: DataFrame, dim: Dimension, rule: str = "reference") -> DataFrame:
    """What a load would change, without writing: rows it closes and rows it inserts.

    Columns: ``action`` ('close' or 'insert'), the business columns and
    ``is_quarantined``.
    """
    current = state.select(*dim.columns).where(F.col("is_current"))
    mark = _reference_marked if rule == "reference" else _replay_safe_marked
    marked = mark(current, batch, dim)
    shown = [*dim.business, "is_quarantined"]
    closing = marked.where("_closes").select(F.lit("close").alias("action"), *shown)
    inserting = marked.where("_new").select(F.lit("insert").alias("action"), *shown)
    return closing.unionByName(inserting)


def as_of(state: DataFrame, at: dt.datetime) -> DataFrame:
    """Rows that were current at ``at``: inserted by then and not yet closed."""
    moment = F.lit(at).cast("timestamp")
    return state.where(
        (F.col("inserted_date") <= moment) & (F.col("is_current") | (F.col("modified_date") > moment))
    )


def broken_histories(state: DataFrame, dim: Dimension) -> DataFrame:
    """Keys (all NULL keys as one group) without exactly one current row."""
    counts = state.groupBy(dim.key).agg(
        F.sum(F.col("is_current").cast("long")).alias("current_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return counts.where(F.coalesce(F.col("current_rows"), F.lit(0)) != 1).select(
        F.lit(dim.name).alias("table_name"),
        F.col(dim.key).cast("string").alias("key_value"),
        F.coalesce(F.col("current_rows"), F.lit(0)).cast("long").alias("current_rows"),
        F.col("total_rows"),
    )
