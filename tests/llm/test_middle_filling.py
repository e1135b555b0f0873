"""Fill-in-the-middle texts against a plain statement of the rule, and their way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from playmart.llm.middle_filling import WideCharacters, fill_in_middle, restored_text

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, unit):
    text = text or ""
    units = WORDS.findall(text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_texts_are_rearranged_by_the_rule_and_restored(spark, odd_docs, unit):
    # made-up texts of mixed widths, some with marks or parts of marks
    pick = random.Random(5)
    signs = ["a", "b", " ", "\n", "é", "語", "🙂", "<", "S>", "<P", "<M>", " "]
    rows = [(i, "".join(pick.choices(signs, k=pick.randrange(12)))) for i in range(100, 500)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    made = fill_in_middle(docs, unit=unit).withColumn("restored", restored_text())
    got = sorted(map(tuple, made.collect()), key=repr)
    want = sorted((expected(*r, unit) + (r[1] or "",) for r in docs.collect()), key=repr)
    assert got == want
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_positions_convert_both_ways():
    text = "ab é 語🙂 c" * 3
    index = WideCharacters(np.frombuffer(text.encode(), dtype=np.uint8))
    chars = np.arange(len(text) + 1)
    ends = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == ends).all() and (index.to_chars(ends) == chars).all()


def test_no_rows_give_no_rows(no_docs):
    assert fill_in_middle(no_docs).count() == 0
