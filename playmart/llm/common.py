"""Helpers shared by the text jobs: table access, lineage cuts and vectorised word hashing.

A *word* is a run of characters other than the six ASCII white-space
characters. UTF-8 never uses those bytes inside a longer character, so words
are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from playmart.session import new_folder, prepare

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"

CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, under the settings the jobs rely on."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after executors
    are lost. Like Spark's own checkpoints, the files stay until the folder is cleared.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, UTF-8 bytes, offsets (null: empty)."""
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    body = flat.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(flat):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(flat))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class WordHasher:
    """64-bit hashes of all words of a chunk at once, from prefix sums of a polynomial over bytes."""

    def __init__(self, lower: bool = True):
        self._codes = _LOWER_CODES if lower else _BYTE_CODES
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, 2 * CHUNK_BYTES)
            with np.errstate(over="ignore"):
                for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                    steps = np.full(size, base, dtype=np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in order, and for each text the index of its first word (one more at the end).

        ``offsets`` may also mark lines: a word never crosses an offset.
        """
        if not len(data):
            return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        self._grow(len(data) + 1)
        space = _IS_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        edge[0] = edge[-1] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= space[:-1]
        closes[:-1] |= space[1:]
        starts = np.flatnonzero(opens & ~space)
        ends = np.flatnonzero(closes & ~space) + 1
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(self._codes[data] * self._powers[: len(data)], out=sums[1:])
            hashes = mixed((sums[ends] - sums[starts]) * self._inverses[starts])
        return hashes, np.searchsorted(starts, offsets)


_PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, repeats included, and each text's first index.

    A text with fewer words gives its whole sequence as one shingle, a text without words none.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(begin[-1], dtype=np.uint64)
    with np.errstate(over="ignore"):
        if len(words) >= width:
            span = len(words) - width + 1
            runs = sum(words[i : span + i] * _PLACES[i] for i in range(width))
            at = np.repeat(firsts[:-1] - begin[:-1], sizes) + np.arange(begin[-1])
            full = np.repeat(counts >= width, sizes)
            out[full] = runs[at[full]]
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            own = words[firsts[i] : firsts[i + 1]]
            out[begin[i]] = (own * _PLACES[: len(own)]).sum() + np.uint64(len(own))
        return mixed(out), begin
