"""Every stage of the corpus pipeline on odd rows and on no rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from playmart.session import new_folder


def test_stages_keep_columns_and_survive_odd_rows(spark, odd_docs, no_docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = new_folder(spark, "test-pipeline")
    labels = [(1, 0, 0), (2, 1, None), (9, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, no_docs):
            out = stage(spark, docs, folder)
            assert out.columns == docs.columns or stage is corpus_pipeline.STAGES[-1][1]
            assert (out.count() == 0) == (docs is no_docs)
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_character_counts_follow_removed_lines(spark):
    """Both texts are made up for the test."""
    line = "Bread, milk and eggs are sold here until noon on every weekday"
    rows = [(1, line, "en", "a", len(line)), (2, f"A new first line\n{line}", "en", "a", 17 + len(line)), (3, None, "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    out = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert out == {1: (line, len(line)), 2: ("A new first line", 16), 3: (None, None)}
