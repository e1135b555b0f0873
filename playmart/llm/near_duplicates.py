"""Near-duplicate documents by MinHash signatures posted under coordinate-value pairs.

Each distinct shingle set gets a signature of ``COORDINATES`` minimums. Two sets
of similarity 0.75 agree in 48 of 64 coordinates on average; the chance that they
agree in fewer than ``MATCHES`` = 32 is about one in 100,000, and falls fast for
closer pairs. Sets are posted under their (coordinate, value) pairs, rarest first.
Two sets with 32 common pairs must meet in the first ``shared - 31`` of either, so
only those postings are read, and most documents, whose values nobody shares,
leave the search at once.

Large groups of near copies are joined without listing their pairs: every posting
names its most typical member, the others are first compared with it, and only
sets still in different components can meet pair by pair, and then only under rare
shingles of their full sets. Each link is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import WordHasher, cut, mixed, shingles, text_chunks
from playmart.llm.components import connected

COORDINATES = 64
MATCHES = 32


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per run of texts: its rows, all distinct shingles text by text, and each text's first index."""
    hasher = WordHasher()
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            every, begin = shingles(*hasher.words(data, offsets), width)
            own = [np.unique(every[i:j]) for i, j in zip(begin[:-1], begin[1:])]
            yield batch.slice(first, len(own)), np.concatenate(own), np.cumsum([0, *map(len, own)])


def _sketcher(width: int):
    rng = np.random.default_rng(11)
    flips = rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)
    factors = rng.integers(0, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values, begin in _sets(batches, width):
            sizes = np.diff(begin)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), COORDINATES), dtype=np.uint64)
            with np.errstate(over="ignore"):
                for i in range(COORDINATES) if len(full) else ():
                    lows = np.minimum.reduceat((values ^ flips[i]) * factors[i], begin[:-1][full])
                    keys[:, i] = mixed(lows + np.uint64(i))
            lists = np.zeros(len(sizes) + 1, dtype=np.int32)
            lists[1:] = np.cumsum(np.where(sizes > 0, COORDINATES, 0))
            names = [
                hashlib.blake2b(values[i:j].tobytes(), digest_size=16).digest() if j > i else None
                for i, j in zip(begin[:-1], begin[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.ListArray.from_arrays(lists, keys.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    return sketches


def _full_sets(width: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values, begin in _sets(batches, width):
            lists = pa.ListArray.from_arrays(begin.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["node", "members"])

    return full_sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("i"), F.expr("size(x) + size(y)").alias("s"))
    return both.where(f"100 * i >= {percent} * (s - i)").select("a", "b")


def _rare_meetings(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can still be linked, from the full sets of ``apart`` (node, n, c).

    Shingles are ordered by rarity. For sets of n <= m shingles to be linked, their
    first common shingle must stand early in both: what follows it has to hold the
    whole overlap. Near copies of one text therefore meet only if they share a change.
    """
    held = sets.join(apart, "node").select("node", "n", "c", F.explode("members").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("f"))
    order = held.join(spread, "shingle").groupBy("node", "n", "c").agg(F.array_sort(F.collect_list(F.struct("f", "shingle"))).alias("o"))
    reach = f"n - ({percent} * n + 99) div 100 + 1"
    early = order.select("node", "n", "c", F.posexplode(F.expr(f"slice(o, 1, cast({reach} as int))")).alias("i", "e"))
    early = cut(early.where("e.f > 1").select("node", "n", "c", "i", F.col("e.shingle").alias("shingle")))
    other = early.select("shingle", *(F.col(x).alias(y) for x, y in (("node", "b"), ("n", "m"), ("c", "d"), ("i", "j"))))
    able = f"{100 + percent} * least(n - i, m - j) >= {percent} * (n + m)"
    pairs = early.join(other, "shingle").where(f"c <> d and (n < m or n = m and node < b) and 100 * n >= {percent} * m and {able}")
    return pairs.select(F.col("node").alias("a"), "b").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union.

    ``docs`` needs doc_id and text; other columns are ignored. Words are compared
    without the case of A-Z. Returns one row per input row: doc_id, n_shingles (set
    size), component_id (smallest doc_id reachable over links, itself included) and
    kept (whether that is the document itself).

    A text that is null, empty or only white space has no shingles and no links.
    Rows that repeat a doc_id count as one document: all are kept or none. Rows
    without doc_id are never grouped and always kept. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketch = cut(
        docs.mapInArrow(_sketcher(width), "doc_id long, n_shingles long, set_id binary, keys array<bigint>")
    )
    named = sketch.where("set_id is not null and doc_id is not null")
    nodes = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("r"))
    nodes = nodes.select("set_id", F.col("r.doc_id").alias("node"), F.col("r.n_shingles").alias("n"), "r.keys")

    postings = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    known = (
        postings.join(shared, "key")
        .groupBy("node", "n")
        .agg(F.array_sort(F.collect_list(F.struct("f", "key"))).alias("k"))
        .where(F.size("k") >= MATCHES)
    )
    known = cut(known.select("node", "n", F.col("k.key").alias("k")))
    wanted = docs.join(known.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = cut(wanted.mapInArrow(_full_sets(width), "node long, members array<bigint>").dropDuplicates(["node"]))

    # A shingle that no other of these sets holds cannot count towards a link: s counts the rest.
    held = sets.select("node", F.explode("members").alias("shingle"))
    own = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("f"), F.min("node").alias("node")).where("f = 1")
    own = own.groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    known = known.join(own, "node", "left").withColumn("s", F.expr("n - coalesce(own, 0)")).drop("own")
    known = cut(known.where(f"100 * s >= {percent} * n"))
    prefix = F.explode(F.expr(f"slice(k, 1, size(k) - {MATCHES - 1})"))
    posts = known.select("node", "n", "s", prefix.alias("key"))

    # The member with the smallest share of shingles of its own is the likeliest original.
    typical = posts.groupBy("key").agg(F.max(F.struct(F.expr("s / n").alias("share"), "node", "n", "s")).alias("t"))
    typical = typical.select("key", F.col("t.node").alias("b"), F.col("t.n").alias("m"), F.col("t.s").alias("r"))
    enough = f"{100 + percent} * least(s, r) >= {percent} * (n + m)"
    tries = posts.join(typical, "key").where(f"node <> b and {enough}").select(F.col("node").alias("a"), "b").distinct()
    first = connected(_confirmed(tries, sets, percent))

    placed = posts.join(first, "node", "left").withColumn("c", F.expr("coalesce(component, node)"))
    mixed_keys = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    apart = cut(placed.join(mixed_keys, "key").select("node", "n", "c").distinct())
    late = _confirmed(_rare_meetings(apart, sets, percent), sets, percent)
    at = [apart.select(F.col("node").alias(x), F.col("c").alias(y)) for x, y in (("a", "c"), ("b", "d"))]
    late = late.join(at[0], "a").join(at[1], "b").select(F.col("c").alias("a"), F.col("d").alias("b"))
    second = connected(late).select(F.col("node").alias("c"), F.col("component").alias("root"))

    merged = first.withColumnRenamed("component", "c").join(second, "c", "left")
    merged = merged.select("node", F.expr("coalesce(root, c)").alias("root"))
    alone = second.select(F.col("c").alias("node"), "root").join(first, "node", "left_anti")
    groups = nodes.select("set_id", "node").join(merged.union(alone), "node", "left")
    groups = groups.select("set_id", F.expr("coalesce(root, node)").alias("root"))
    return (
        sketch.join(groups, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )
