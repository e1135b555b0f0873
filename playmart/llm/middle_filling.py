"""Fill-in-the-middle training texts: a document's middle is moved behind its end.

Each text is cut twice into prefix, middle and suffix, and the parts are joined with
marks so that a model learns to write the middle from both sides.

Cuts are made on UTF-8 bytes, lengths are reported in characters. Between the two
stands an index of the exceptions only: the places of characters longer than one
byte and how many bytes they add. Runs of ASCII text need no entry there, so a
conversion is one binary search and one addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import SPACES, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_EXTRA_BYTES = np.select([np.arange(256) >= 0xF0, np.arange(256) >= 0xE0, np.arange(256) >= 0xC0], [3, 2, 1], 0)


class WideCharacters:
    """Converts between byte and character positions of UTF-8 text through its characters of several bytes."""

    def __init__(self, data: np.ndarray):
        at = np.flatnonzero(data >= 0xC0)
        self._added = np.concatenate([[0], np.cumsum(_EXTRA_BYTES[data[at]])])
        self._bytes = at
        self._chars = at - self._added[:-1]

    def to_chars(self, positions: np.ndarray) -> np.ndarray:
        """Characters before each byte position; positions lie between characters."""
        return positions - self._added[np.searchsorted(self._bytes, positions)]

    def to_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return positions + self._added[np.searchsorted(self._chars, positions)]


def _word_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all units, and for each text the number of ends before it (one more at the end).

    A unit is a word with the white space before it, or white space that ends a text.
    """
    space = _IS_SPACE[data]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    ends[offsets[np.flatnonzero(np.diff(offsets)) + 1]] = True
    ends = np.flatnonzero(ends)
    return ends, np.searchsorted(ends, offsets, side="right")


def _arranged(unit: str, rate: int, suffix_first: int):
    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for batch in batches:
            doc_ids = batch.column("doc_id")
            draws = np.stack([batch.column(f"h{i}").to_numpy() for i in range(1, 5)])
            for first, data, offsets in text_chunks(batch.column("text")):
                rows = len(offsets) - 1
                h = draws[:, first : first + rows]
                index = WideCharacters(data)
                if unit == "word":
                    ends, begin = _word_cuts(data, offsets)
                    n = np.diff(begin)
                else:
                    begin = index.to_chars(offsets)
                    n = np.diff(begin)
                cuts = np.sort(h[:2] % (n + 1), axis=0)
                if unit == "word":
                    at = begin[:-1] + cuts - 1
                    cuts = np.where(cuts > 0, ends[np.maximum(at, 0)] if len(ends) else 0, offsets[:-1])
                else:
                    cuts = index.to_bytes(begin[:-1] + cuts)
                chars = index.to_chars(np.stack([offsets[:-1], *cuts]))
                moved = (h[2] % 100 < rate) & (n > 0)
                form, lengths, out = [], np.diff(chars, axis=0), []
                body = data.tobytes()
                for i in range(rows):
                    text = body[offsets[i] : offsets[i + 1]]
                    if not moved[i] or p in text or s in text or m in text:
                        form.append("plain")
                        out.append(text)
                        continue
                    low, high = cuts[:, i] - offsets[i]
                    if h[3, i] % 100 < suffix_first:
                        form.append("spm")
                        out.append(b"".join((s, text[high:], p, text[:low], m, text[low:high])))
                    else:
                        form.append("psm")
                        out.append(b"".join((p, text[:low], s, text[high:], m, text[low:high])))
                plain = np.array([f == "plain" for f in form])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.slice(first, rows),
                    "n": pa.array(n, pa.int64()),
                    "form": pa.array(form),
                    "prefix_chars": pa.array(lengths[0], pa.int64(), mask=plain),
                    "middle_chars": pa.array(lengths[1], pa.int64(), mask=plain),
                    "output": pa.array(out, pa.binary()),
                })

    return arranged


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """Rearrange ``rate`` percent of the texts of ``docs`` (doc_id, text) for fill-in-the-middle training.

    Cuts fall between words (``unit='word'``: a word goes with the white space before
    it) or between any two characters (``'char'``). ``suffix_first`` percent of the
    rearranged texts begin with their suffix (form ``spm``), the others with their
    prefix (``psm``). A text without characters or with a mark in it stays as it is
    (``plain``), as do the rest.

    Returns doc_id, n (units), form, prefix_chars, middle_chars (null for plain texts)
    and output. Choices follow from ``seed`` and doc_id alone, so repeated rows and
    reruns give the same; rows without a doc_id share one draw. A null text counts as empty.
    """
    if unit not in ("word", "char"):
        raise ValueError(f"unknown unit {unit!r}")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *draws)
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = rows.mapInArrow(_arranged(unit, rate, suffix_first), schema)
    return made.withColumn("output", F.col("output").cast("string"))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one: each mark stands in it once, so the parts lie between them."""
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    swapped = F.concat(F.substring_index(head, PREFIX, -1), middle, F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1))
    straight = F.concat(F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(head, SUFFIX, -1))
    return F.when(F.col(form) == "spm", swapped).when(F.col(form) == "psm", straight).otherwise(F.col(output))
