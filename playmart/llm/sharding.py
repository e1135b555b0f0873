"""Shuffling a corpus into shards in two passes.

The first pass scatters rows by seeded hashes of their ids: to a shard, and to one of
the shard's buckets, as many as keep a bucket small enough for memory. The second
pass puts each bucket into random order (Fisher-Yates) and writes it.

The shard of a row is the one with the highest hash of (id, shard). A further shard
therefore takes rows from the others, but none moves between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 1) -> Column:
    """The shard, 0 to ``shards`` - 1, with the highest seeded hash for this id."""
    bids = [F.struct(F.xxhash64(doc_id, F.lit(seed), F.lit(i)).alias("bid"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 1) -> None:
    """Write ``docs`` (doc_id, text, more) to ``folder`` as Parquet, one subfolder per shard.

    Adds the columns shard and slot, the row's place in the shuffled order of its
    shard, from 0 without gaps; input columns of these names are replaced. Rows keep
    their order of slots within a file. The same rows and ``seed`` give the same order,
    but for rows that share a doc_id. Rows without doc_id share one bucket.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot", "_bucket")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // (shards * BUCKET_BYTES)))
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("bucket")), F.lit(buckets))
    rows = docs.select(*[F.col(f"`{c}`") for c in names], shard_of(F.col("doc_id"), shards, seed).alias("shard"), bucket.alias("_bucket"))
    held = rows.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", "_bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))

    def shuffled(key: tuple, own: pa.Table, start: pa.Table) -> pa.Table:
        own = own.sort_by("doc_id")
        order = np.random.default_rng([seed, *(k.as_py() for k in key)]).permutation(len(own))
        slots = pa.array(start["start"][0].as_py() + np.arange(len(own)))
        return own.take(pa.array(order)).drop_columns(["_bucket"]).append_column("slot", slots)

    fields = rows.drop("_bucket").schema.fields
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields) + ", slot long"
    keys = "shard", "_bucket"
    out = rows.groupBy(*keys).cogroup(starts.groupBy(*keys)).applyInArrow(shuffled, schema)
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
