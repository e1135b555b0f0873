"""Quality rules for web texts, by document and by host.

A document fails on its own when it is very short, repeats words or lines, is full of
symbols, or has words of unusual length. Hosts are then judged by the share of their
documents that fail. The share of a small host says
little, so it is drawn towards the other hosts' shares: a beta prior with their mean
and spread is added to its counts. Documents of a failing host are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import SPACES, cut

RUN = 5
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def document_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """Measures of whole texts (null: no words), next to the columns ``keep``.

    n_words; word_chars (characters in words); n_symbols; n_lines (lines with a word);
    n_dup_lines (those that equal an earlier line); n_repeat_words (words inside runs of ``RUN``
    words that occur twice or more in the text, the first occurrence included).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = _without(text, SPACES)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    step = docs.select(
        *keep,
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.length(bare) > 0, F.transform(words, lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")).alias("w"),
    )
    # Hashes of all runs of words, then the runs that occur again, then the words they cover.
    run = ", ".join(f"w[i + {k}]" for k in range(RUN))
    step = step.withColumn(
        "runs", F.expr(f"case when size(w) > {RUN} then transform(sequence(0, size(w) - {RUN}), i -> xxhash64({run})) end")
    )
    again = F.expr("size(array_distinct(runs)) < size(runs)")
    ordered = F.when(again, F.expr("array_sort(transform(runs, (r, i) -> struct(r as r, i as i)))"))
    step = step.withColumn("ordered", ordered)
    twice = "filter(ordered, (x, j) -> x.r = get(ordered, j - 1).r or x.r = get(ordered, j + 1).r)"
    step = step.withColumn("starts", F.expr(f"array_sort(transform({twice}, x -> x.i))"))
    covered = f"aggregate(transform(starts, (s, j) -> least({RUN}, coalesce(get(starts, j + 1) - s, {RUN}))), 0L, (a, x) -> a + x)"
    return step.select(
        *keep,
        F.size("w").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(judged: DataFrame, most: float = 0.5) -> DataFrame:
    """For each host of ``judged`` (host, failed): fail_rate, drawn to the mean of all hosts, and host_failed.

    The prior's mean and weight come from the hosts' own rates by the method of
    moments; hosts that agree with each other give it more weight. A null host has no row.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("f")
    )
    share = F.col("f") / F.col("n")
    moments = hosts.agg(
        (F.sum("f") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    )
    # Spread between hosts beyond what their sizes explain; the prior weighs 1 to 1000 documents.
    even = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - even * F.col("noise"), F.lit(1e-9))
    moments = moments.select("mean", F.least(F.greatest(even / between - 1, F.lit(1.0)), F.lit(1000.0)).alias("weight"))
    # ``moments`` is a single row.
    rate = (F.col("f") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(moments), F.lit(True)).select("host", rate.alias("fail_rate"), (rate > most).alias("host_failed"))


def rule_failed() -> Column:
    """Whether measures break a rule on symbols, repeated lines or word length; false for texts without words.

    Over one symbol per ten words; over 30 percent of the lines repeat earlier ones, at
    least two of them, since one in a text of three lines says little; words of under 3
    or over 10 characters on average.
    """
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    lines = (F.col("n_dup_lines") > 1) & (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    length = (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 10 * F.col("n_words"))
    return (F.col("n_words") > 0) & (symbols | lines | length)


def judge_quality(docs: DataFrame, host: str = "source", least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text and the column ``host``).

    base_failed: fewer than ``least_words`` words, or over ``most_repeated`` percent of
    them in repeated runs. A document fails by that or by ``rule_failed``; fail_rate is
    its host's. kept: neither the document nor its host fails; a document without host
    is judged alone. Other columns are ignored; repeated rows count each.
    """
    rows = document_measures(docs.select("doc_id", "text", F.col(f"`{host}`").alias("host")), "doc_id", "host")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = rows.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | rule_failed())
    rows = cut(rows.drop("n_lines"))
    verdicts = host_verdicts(rows.select("host", "failed"))
    kept = ~F.col("failed") & ~F.coalesce("host_failed", F.lit(False))
    measures = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rows.join(verdicts, "host", "left").select("doc_id", *measures, "base_failed", kept.alias("kept"), "fail_rate")
