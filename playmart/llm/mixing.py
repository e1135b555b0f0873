"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target
over its size. The expectations are summed along the source's documents, one random
offset is added, and a document is emitted once for each whole number its stretch
crosses: as many copies as expected, rounded down or up, and never far from the
target on the way. Documents of like size stand together, so that rounding
does not favour long or short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.common import WORD, cut

WEIGHTS = (5, 2, 1)
# Documents per cell: positions are counted inside cells and carried over in two levels,
# so that no task orders a whole source.
CELL = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Words wanted from each source: origin, source_size, n, target.

    The sum of all sizes is shared by weight, the weights repeating over the sources
    in code point order, the null source last. A source gives at most ``most`` times
    its size; what it cannot take is shared among the others by weight.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    # One row per source from here on: each has a weight, so the list is short.
    rank = F.row_number().over(Window.orderBy("origin"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("top", most * F.col("source_size"))
    filled = Window.orderBy(F.col("top") / F.col("weight"), "origin")
    before = F.coalesce(F.sum("top").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - before) / after
    # Words per unit of weight once every source that reaches its top is full.
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.least(F.col("top").cast("double"), F.col("weight") * F.col("level"))
    return sources.select("origin", "source_size", "n", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 1) -> DataFrame:
    """How often to take each document of ``docs`` (doc_id, text, source).

    Returns one row per input row: doc_id, size (words of the text; null: 0),
    source_size, target (words wanted from its source), copies (0 to ``most``) and
    taken (copies * size). Reruns with the same ``seed`` agree. A source without
    words has the target 0 and gives no copies.
    """
    origin = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = cut(docs.select("doc_id", origin.alias("origin"), size.alias("size")))
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n") / CELL))
    placed = sizes.join(source_targets(sizes, weights, most), "origin").withColumn("cell", cell)
    # Dealt by cell, not by source: a source may hold a large share of all rows.
    placed = placed.withColumn("block", F.expr(f"cell div {CELL}")).repartition("origin", "cell")

    cells = placed.groupBy("origin", "block", "cell").agg(F.count(F.lit(1)).alias("held"))
    blocks = cells.groupBy("origin", "block").agg(F.sum("held").alias("held"))
    earlier = (Window.unboundedPreceding, -1)
    before = F.sum("held").over(Window.partitionBy("origin").orderBy("block").rowsBetween(*earlier))
    blocks = blocks.select("origin", "block", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("held").over(Window.partitionBy("origin", "block").orderBy("cell").rowsBetween(*earlier))
    starts = cells.withColumn("inside", F.coalesce(inside, F.lit(0))).join(blocks, ["origin", "block"])
    starts = starts.select("origin", "cell", (F.col("before") + F.col("inside")).alias("start"))

    own = F.row_number().over(Window.partitionBy("origin", "cell").orderBy("size", "doc_id"))
    ranked = placed.withColumn("own", own).join(starts, ["origin", "cell"])
    offset = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor((F.col("start") + F.col("own")) * rate + offset) - F.floor((F.col("start") + F.col("own") - 1) * rate + offset)
    copies = F.least(crossed, F.lit(most)).cast("long")
    return ranked.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_sources`` takes it; columns as they are.

    Rows that repeat a doc_id are all taken equally often; rows without one are taken once.
    """
    plan = mix_sources(docs, weights, most, seed).where("doc_id is not null").groupBy("doc_id").agg(F.min("copies").alias("_copies"))
    taken = docs.withColumnRenamed("_copies", "_own_copies") if "_copies" in docs.columns else docs
    names = [F.col(f"`{c}`").alias(o) for c, o in zip(taken.columns, docs.columns)]
    each = F.explode(F.expr("array_repeat(0, cast(coalesce(_copies, 1) as int))")).alias("_each")
    return taken.join(plan, "doc_id", "left").select(*names, each).drop("_each")
