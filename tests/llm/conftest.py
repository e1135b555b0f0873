"""A table of odd documents for the text jobs; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, kept string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and column names that operators also use."""
    story = " ".join(f"word{i % 977} of{i}" for i in range(40_000))
    rows = [
        (1, "The old mill by the river was sold on Friday to a baker from town", "en", "a", 5, 1, "x", "y"),
        (2, "the OLD mill by the river was sold on Friday to a baker from town", None, "a", 5, 1, "x", "y"),
        (3, None, "en", "b", None, None, None, None),
        (4, "", "en", None, 0, 0, "", ""),
        (5, " \n\t ", "en", "b", 4, 0, "", ""),
        (6, story, "en", "b", 1, 1, "x", "y"),
        (7, "one", "en", "c", 3, 1, "x", "y"),
        (8, "one", "en", "c", 3, 1, "x", "y"),
        (9, "Größe über alles 🙂 naïve café\n\nLe café est près de la gare, dit-on ici\n", "de", "c", 1, 1, "x", "y"),
        (9, "Größe über alles 🙂 naïve café\n\nLe café est près de la gare, dit-on ici\n", "de", "c", 1, 1, "x", "y"),
        (None, "a row that has lost its number but not its words", None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
