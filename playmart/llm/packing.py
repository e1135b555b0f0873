"""Packing tokenised documents into sequences of fixed length.

Whole sequences are cut off long documents; the rests are balanced over windows by
Karmarkar-Karp differencing: partial partitions are merged largest difference first,
the fullest windows of one onto the emptiest of the other. There are as many windows
as the tokens need; what still exceeds one is cut off and fills the gaps in others.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import text_chunks

END = (1).to_bytes(4, "little")
# Rests are balanced in pools of this many windows, which bounds memory and leaves at
# most one window per pool partly empty.
POOL_WINDOWS = 256
MEMO_WORDS = 500_000
# New words encoded as one text, and bytes of text whose new words are encoded together.
WORDS_PER_LINE = 200
TEXT_BYTES = 4 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _WordIds:
    """Token ids of texts as little-endian 32-bit integers, each word encoded once.

    The vocabulary never joins characters across white space, so a text's ids are
    those of its words in order, and new words can be encoded many at a time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        # Where the vocabulary ignores case, words that differ only in that are encoded once.
        normal = self._tokenizer.normalizer
        self._folds = normal is not None and normal.normalize_str("ABCXYZ") == "abcxyz"
        self._marks = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [self._folded(text).split() for text in texts]
        if len(self._known) > MEMO_WORDS:
            self._known = {}
        self._learn(list(set(chain.from_iterable(split)) - self._known.keys()))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _folded(self, text: bytes) -> bytes:
        """``text`` with A-Z in lower case, unless that would turn a part of it into a special token."""
        lower = text.lower() if self._folds else text
        return text if any(mark in lower for mark in self._marks) else lower

    def _learn(self, new: list[bytes]) -> None:
        lines = [new[i : i + WORDS_PER_LINE] for i in range(0, len(new), WORDS_PER_LINE)]
        texts = [[w.decode("utf-8", "replace") for w in words] for words in lines]
        for words, own, found in zip(lines, texts, self._tokenizer.encode_batch([" ".join(t) for t in texts], add_special_tokens=False)):
            begins = list(accumulate((len(t) + 1 for t in own), initial=0))
            places = [start for start, _ in found.offsets]
            cuts = [4 * bisect_left(places, at) for at in begins]
            ids = np.array(found.ids, dtype="<u4").tobytes()
            self._known.update((w, ids[i:j]) for w, i, j in zip(words, cuts, cuts[1:]))


@cache
def _word_ids(path: str) -> _WordIds:
    """The words that this Python worker has encoded, kept from task to task."""
    return _WordIds(path)


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items over ``windows`` groups of near-equal total size; returns item numbers per group."""
    # A partial partition lists its non-empty groups, fullest first: (total, items).
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        alone = len(a) - shared
        joint = [(s + t, x + y) for (s, x), (t, y) in zip(a[alone:], reversed(b[len(b) - shared :]))]
        merged = sorted(a[:alone] + b[: len(b) - shared] + joint, key=lambda g: -g[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], i, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``room`` tokens: lists of (item, start, length) that cover every item once."""
    windows = [[(i, 0, sizes[i]) for i in items] for items in balanced(sizes, -(-sum(sizes) // room))]
    spare: list[tuple[int, int, int]] = []
    for window in windows:
        excess = sum(p[2] for p in window) - room
        while excess > 0:
            item, start, length = window.pop()
            cut = min(excess, length)
            if length > cut:
                window.append((item, start, length - cut))
            spare.append((item, start + length - cut, cut))
            excess -= cut
    for window in windows:
        free = room - sum(p[2] for p in window)
        while free and spare:
            item, start, length = spare.pop()
            part = min(free, length)
            window.append((item, start, part))
            free -= part
            if length > part:
                spare.append((item, start + part, length - part))
    return windows


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: int = 2048) -> DataFrame:
    """Cut the texts of ``docs`` (doc_id, text) into pieces and lay them into sequences of ``room`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose tokens stay within words;
    the default is word_bpe_49k.json in the folder TOKENIZER_DIR. Each row gives its
    tokens and an end mark (id 1); a null or empty text gives the mark alone.

    Returns one row per piece: doc_id, start (tokens of the row before it), length,
    ids (little-endian 32-bit integers), doc_tokens (tokens of the row), sequence_id
    and offset (position in the sequence, without gaps). Rows that repeat are packed
    each for itself. Nothing is shuffled: each task packs the rows it reads.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _word_ids(path)
        sequence = TaskContext.get().partitionId() << 32
        names = [f.split()[0] for f in PIECES.split(", ")]
        rows: list[tuple] = []
        rests: list[tuple] = []
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting
            for window in fill_windows([len(r[2]) // 4 for r in rests], room):
                offset = 0
                for item, start, length in window:
                    doc_id, before, ids, total = rests[item]
                    rows.append((doc_id, before + start, length, ids[4 * start : 4 * (start + length)], total, sequence, offset))
                    offset += length
                sequence += 1
            rests.clear()
            waiting = 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if n != "doc_id" else pa.array(c, pa.int64()) for n, c in zip(names, zip(*rows))], names)
                rows.clear()

        def tokenised(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES):
                body = data.tobytes()
                texts = [body[i:j] for i, j in zip(offsets.tolist(), offsets[1:].tolist())]
                yield from zip(doc_ids[first:], (ids + END for ids in encoded(texts)))

        for batch in batches:
            for doc_id, ids in tokenised(batch):
                total, whole = len(ids) // 4, len(ids) // 4 // room * room
                for start in range(0, whole, room):
                    rows.append((doc_id, start, room, ids[4 * start : 4 * (start + room)], total, sequence, 0))
                    sequence += 1
                if total > whole:
                    rests.append((doc_id, whole, ids[4 * whole :], total))
                    waiting += total - whole
                if waiting >= POOL_WINDOWS * room or len(rows) >= 1000:
                    yield from flush()
        yield from flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECES)
