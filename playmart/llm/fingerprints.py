"""Fingerprints of texts from closed syncmers.

A run of ``SPAN`` bytes is an anchor if the lowest of its ``INNER``-byte substrings,
by hash, is the first or the last. That depends on the run alone, not on what stands
around it, so an edit changes only the anchors it touches. Anchors overlap, so together
with the first and the last run they cover every byte. A fingerprint keeps all of them,
in text order; two texts are compared by the anchors they share in the same order.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.common import mixed

INNER = 8
INSIDE = 16
SPAN = INNER + INSIDE - 1


def anchors(text: str) -> np.ndarray:
    """The distinct 32-bit anchors of a whole text, in text order."""
    raw = text.encode("utf-8", "replace")
    if len(raw) < SPAN:
        return np.array([zlib.crc32(raw)] if raw else [], dtype=np.uint32)
    inner = mixed(np.ndarray(len(raw) - INNER + 1, dtype="<u8", buffer=raw, strides=(1,)).astype(np.uint64))
    lowest = inner
    for step in (1, 2, 4, 8):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    last = INSIDE - 1
    chosen = (inner[: len(lowest)] == lowest) | (inner[last:] == lowest)
    chosen[[0, -1]] = True
    at = np.flatnonzero(chosen)
    with np.errstate(over="ignore"):
        found = mixed(inner[at] ^ (inner[at + INNER] << np.uint64(1)) * np.uint64(3) ^ inner[at + last] * np.uint64(5))
    values, first = np.unique((found >> np.uint64(32)).astype(np.uint32), return_index=True)
    return values[np.argsort(first)]


def alike(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the anchors of two texts that both hold in the same order, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    tops: list[int] = []
    for place in in_b[np.argsort(in_a)].tolist():
        # The longest run of ascending places: anchors that moved do not count.
        i = bisect_left(tops, place)
        tops[i : i + 1] = [place]
    return len(tops) / (len(a) + len(b) - len(common))


def written(marks: np.ndarray) -> str:
    """A fingerprint as text: 8 hex digits for each anchor."""
    return marks.astype(">u4").tobytes().hex()


def _marks(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: written(anchors(t or "")))


def _compared(a: pd.Series, b: pd.Series) -> pd.Series:
    read = lambda x: np.frombuffer(bytes.fromhex(x or ""), dtype=">u4")
    return pd.Series([alike(read(x), read(y)) for x, y in zip(a, b)], dtype=float)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text: its anchors as 8 hex digits each; a null or empty text has an empty one."""
    return F.pandas_udf(_marks, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints, 0 to 1; two empty ones are equal."""
    return F.pandas_udf(_compared, "double")(a, b)
