"""Removal of lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join over the word sets of lines. The words of a line are
ordered by rarity; two lines of similarity t must share one of their first
``n - ceil(t * n) + 1`` words, so lines meet only under those (prefix filter).
Meetings are dropped when the sizes (length filter) or the words left after the
common one (positional filter) rule out t. So do the parity bits of two lines: each
word flips one of 64 bits, so two sets differ in at least as many words as their bits
do (bitmap filter). The rest is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import WordHasher, cut, mixed, text_chunks

# Rarity is looked up in a table of fixed size; words that share a slot share a count.
# Any order common to all lines gives the same result, a good one gives short lists.
SLOTS = 1 << 20


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, counts = WordHasher(), np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            words, _ = hasher.words(data, offsets)
            counts += np.bincount((words & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
    used = np.flatnonzero(counts)
    for i in range(0, len(used), 100_000):
        part = used[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(counts[part])], ["slot", "n"])


def word_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of all words of ``docs`` by slot: an array of ``SLOTS`` counts, whatever the size of the corpus."""
    rows = docs.select("text").mapInArrow(_counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.uint32)
    counts[rows["slot"].to_numpy()] = np.minimum(rows["n"].to_numpy(), 2**23)
    return counts


def _line_sets(counts, percent: int, with_words: bool):
    """Rows of lines with a word: position, set hash, and what the join needs."""

    def line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), counts.value
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
                words, begin = hasher.words(data, lines)
                line = np.repeat(np.arange(len(lines) - 1), np.diff(begin))
                count = known[(words & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
                rank = (count << np.uint64(40)) | (words >> np.uint64(24))
                order = np.lexsort((rank, line))
                rank, line, count, words = rank[order], line[order], count[order], words[order]
                new = np.ones(len(line), dtype=bool)
                new[1:] = (line[1:] != line[:-1]) | (rank[1:] != rank[:-1])
                line, count, words = line[new], count[new], words[new]
                sizes = np.bincount(line, minlength=len(lines) - 1)
                starts = np.concatenate([[0], np.cumsum(sizes)])
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                doc = np.searchsorted(offsets, lines[full], side="right") - 1
                number = full - np.searchsorted(lines, offsets[doc])
                columns = {"doc_id": batch.column("doc_id").take(pa.array(first + doc)), "line": pa.array(number, pa.int32())}
                for name, salt in (("set_a", 1), ("set_b", 2)):
                    with np.errstate(over="ignore"):
                        sums = np.zeros(len(sizes), dtype=np.uint64)
                        sums[full] = np.add.reduceat(mixed(words + np.uint64(salt)), starts[:-1][full])
                    columns[name] = pa.array(sums[full].view(np.int64))
                if with_words:
                    n = sizes[full]
                    # Lines too short to differ in a word and still match have no partner but their equals.
                    reach = np.where(100 * n // percent > n, n - (percent * n + 99) // 100 + 1, 0)
                    place = np.arange(len(line)) - starts[line]
                    limit = np.zeros(len(sizes), dtype=np.int64)
                    limit[full] = reach
                    # A word that occurs once in the corpus leads to no other line.
                    leads = (place < limit[line]) & (count > 1)
                    led = np.bincount(line[leads], minlength=len(sizes))
                    keep = np.where(led > 0, sizes, 0)
                    bits = np.zeros(len(sizes), dtype=np.uint64)
                    bits[full] = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), starts[:-1][full])
                    columns["bits"] = pa.array(bits[full].view(np.int64))
                    tokens = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    for name, values, own in (("posts", place[leads].astype(np.int32), led), ("words", tokens[keep[line] > 0], keep)):
                        # Lines that are too short have neither posts nor words, so the values of the rest adjoin.
                        cuts = np.concatenate([[0], np.cumsum(own[full])]).astype(np.int32)
                        columns[name] = pa.ListArray.from_arrays(cuts, values)
                yield pa.RecordBatch.from_pydict(columns)

    return line_sets


def repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to remove: doc_id and the sorted line numbers (from 0).

    A line goes if an earlier one, by doc_id and line number, has a word set whose
    overlap is at least ``percent`` of the union. Lines without words stay. Case of
    A-Z is ignored.
    """
    counts = docs.sparkSession.sparkContext.broadcast(word_counts(docs))
    at = "doc_id long, line int, set_a long, set_b long"
    lines = docs.mapInArrow(_line_sets(counts, percent, True), f"{at}, bits long, posts array<int>, words array<int>")
    sets = lines.groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "line", "bits", "posts", "words")).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    sets = cut(sets.select("set_a", "set_b", F.struct("r.doc_id", "r.line").alias("id"), "r.bits", "r.posts", "r.words", "copies"))

    def posted(lines: DataFrame) -> DataFrame:
        """One row for each word under which a line meets others, with what the filters need."""
        rows = lines.where("size(posts) > 0").select("id", "bits", F.size("words").alias("n"), "words", F.explode("posts").alias("i"))
        return rows.select("id", "bits", "n", "i", F.expr("words[i]").alias("word"))

    needed = f"({percent} * (a.n + b.n) + {99 + percent}) div {100 + percent}"
    fits = (
        f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) and least(a.n - a.i, b.n - b.i) >= {needed}"
        f" and bit_count(a.bits ^ b.bits) <= a.n + b.n - 2 * ({needed})"
    )
    # Most lines have no partner that passes the filters. One pass over all posts finds the others.
    # Both sides are the same table, so it is shuffled once.
    posts = posted(sets)
    alike = F.expr(f"a.word = b.word and {fits} and a.id <> b.id")
    paired = posts.alias("a").join(posts.alias("b"), alike, "left_semi").select("id").distinct()
    live = cut(sets.where("size(posts) > 0").join(paired, "id", "left_semi"))
    whole = live.select(F.col("id").alias("end"), "words")
    posts = posted(live)
    # Each list's earliest line; a word that leads from one line only leads nowhere.
    heads = posts.groupBy("word").agg(F.min(F.struct("id", "bits", "n", "i")).alias("h"), F.count(F.lit(1)).alias("held")).where("held > 1")
    fits += " and b.id < a.id"
    met = posts.alias("a").join(heads.select("word", "h.*").alias("b"), "word")
    met = cut(met.selectExpr("word", "a.id", "a.bits", "a.n", "a.i", f"if({fits}, b.id, null) as other"))

    def matched(pairs: DataFrame) -> DataFrame:
        """Ids of the later lines of ``pairs`` (id, other) whose word set matches the earlier line's."""
        pairs = pairs.select("id", "other").distinct()
        # Both lines of a pair look up their words in one join.
        ends = pairs.select("id", "other", F.explode(F.array("id", "other")).alias("end")).join(whole, "end")
        both = ends.groupBy("id", "other").agg(F.collect_list("words").alias("w"))
        both = both.select("id", F.expr("size(array_intersect(w[0], w[1]))").alias("c"), F.expr("size(w[0]) + size(w[1])").alias("s"))
        return both.where(f"100 * c >= {percent} * (s - c)").select("id").distinct()

    # Most lines of a large group match the earliest line of some list; only the others meet every earlier line.
    gone = cut(matched(met.where("other is not null")))
    left = met.join(gone, "id", "left_anti")
    later = left.alias("a").join(met.alias("b"), "word").where(fits).selectExpr("a.id", "b.id as other")
    gone = gone.union(matched(later))

    # Sets with something to remove: all their lines where an earlier set is near, otherwise all but the first.
    near = live.join(gone, "id", "left_semi").select("set_a", "set_b", F.col("id").alias("first"), F.lit(True).alias("near"))
    marks = near.union(sets.where("copies > 1").select("set_a", "set_b", "id", F.lit(False)))
    places = docs.mapInArrow(_line_sets(counts, percent, False), at)
    hits = places.join(marks, ["set_a", "set_b"]).where("near or struct(doc_id, line) <> first")
    return hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; see ``repeated_lines``.

    All rows and columns stay, and a text without repeated lines stays as it is; a
    text of which every line goes becomes empty. The column ``removed_lines`` (how
    many went) is added, in place of an input column of that name. Null texts stay
    null. Rows that repeat a doc_id are treated alike; rows without one stay whole.
    """
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    gone = repeated_lines(known, percent).alias("gone")
    rest = docs.drop("removed_lines").alias("rest")
    joined = rest.join(gone, F.expr("rest.doc_id = gone.doc_id"), "left")
    kept = F.expr("array_join(filter(split(rest.text, '\\n'), (l, i) -> not array_contains(gone.lines, i)), '\\n')")
    columns = {c: F.col(f"rest.`{c}`") for c in rest.columns}
    columns["text"] = F.when(F.col("gone.lines").isNull(), columns["text"]).otherwise(kept)
    return joined.select(
        *[column.alias(name) for name, column in columns.items()],
        F.coalesce(F.size("gone.lines"), F.lit(0)).cast("long").alias("removed_lines"),
    )
