"""Ready-to-run text jobs: each takes (spark, folder of Parquet tables) and returns one row per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    middle_filling,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    sharding,
    similar_lines,
    toxicity,
    web_archives,
    web_text,
    whitening,
)
from playmart.llm.common import cut, read_table
from playmart.session import new_folder


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed token sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the document and host rules."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_lines.without_repeated_lines(docs)


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Write all documents into shuffled shards and list where each went, now and with one more shard."""
    target = new_folder(spark, "shards")
    sharding.write_shards(read_table(spark, folder, "documents"), target, shards)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(target).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated toxicity score for every document, learnt without the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "score")
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = web_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    counts = [
        F.expr(f"cast(size(filter(patterns, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    digest = F.sha2(listed("patterns").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives, read those back, and list what each capture holds or refers to."""
    target = new_folder(spark, "archives")
    web_archives.write_archives(read_table(spark, folder, "pages"), target)
    records = web_archives.read_archives(spark, target).drop("payload")
    captures = web_archives.with_originals(cut(web_archives.assemble_captures(records)))
    page = lambda metadata: F.get(metadata, F.lit(0))["fields"]["page-id"].cast("long")
    return captures.select(
        page(F.col("metadata")).alias("page_id"),
        F.coalesce("original.payload_bytes", "capture.payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "capture.payload_digest").alias("payload_digest"),
        F.col("capture.type").alias("record_type"),
        page(F.col("original.metadata")).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 16 whitened components."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with hashes of the result and of the text restored from it."""
    made = middle_filling.fill_in_middle(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(middle_filling.restored_text()).alias("restored_sha256"),
    )
