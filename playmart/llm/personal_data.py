"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Two passes. Patterns find the regular forms. A character tagger, trained on labelled
spans, then reads overlapping windows around digits and at-signs; where windows
overlap, each character takes its tag from the window in which it stands furthest
from an edge, and runs of a tag across the whole text become spans. A tagged span is
added if it has the digits and signs its kind needs and no pattern has claimed it.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.tagger import Tagger, codes

KINDS = "email", "ip", "card", "phone"
WINDOW, STRIDE, MARGIN = 64, 32, 12
WINDOWS_AT_ONCE = 2048

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match inside a run of digits implies one from its start, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TORN = re.compile(r"[0-9]{2}")
_DIGITS = re.compile(r"[0-9]+")
# An at-sign with the words it joins, which may stand apart from it.
_ADDRESS = re.compile(r"(?<!\S)(?:[^\s@]++\s{0,2}+)?@\s{0,2}+\S*+")

Span = tuple[int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost matches of local part, at-sign and dotted domain, grown from each at-sign."""
    found, floor = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            floor = m.end()
    return found


def pattern_spans(text: str) -> list[list[Span]]:
    """Spans of the regular forms by kind, in the order of ``KINDS``; those of one kind never overlap."""
    emails = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return [emails, [], [], []]
    parts = lambda ip: [p.lstrip("0") or "0" for p in ip.split(".")]
    ips = [m.span() for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in parts(m[0]))]
    cards = [m.span() for m in _CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


def labelled_windows(count: int = 4000, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Training windows with a tag per character (0: none, then ``KINDS``), written by rule.

    Invented values stand among random words, next to numbers that are none of these:
    dates, prices, versions, long identifiers.
    """
    rng = random.Random(seed)
    pick = rng.choice
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aaeeiioorstnldchmpubgfvkyéü", k=rng.randrange(2, 9)))

    def card() -> str:
        body = number(pick([14, 15, 15, 15]))
        digits = next(body + c for c in "0123456789" if luhn(body + c))
        sign = pick(["", " ", "-", ".", "/"])
        return sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))

    def phone() -> str:
        sign = pick([" ", "-", ".", " "])
        area = pick(["({})", "{}", "+{}", "00{}"]).format(number(pick([2, 3])))
        return sign.join([area, number(3), number(pick([3, 4]))] + [number(2)] * pick([0, 1]))

    make = {
        1: lambda: word() + pick(["", ".", "_"]) + word() + pick(["@", "@", " @ "]) + word() + pick([".com", ".org", ".example.net", ".fr"]),
        2: lambda: pick([".", ".", " . "]).join(str(rng.randrange(256)) for _ in range(4)),
        3: card,
        4: phone,
    }
    other = (
        lambda: f"{rng.randrange(1900, 2030)}-{number(2)}-{number(2)}",
        lambda: f"{number(pick([1, 2]))}.{number(2)}.{rng.randrange(1900, 2030)}",
        lambda: f"{number(pick([1, 3]))}.{number(2)}",
        lambda: f"{number(1)}.{number(2)}.{number(1)}",
        lambda: number(pick([1, 2, 3, 4, 5, 8, 10, 12, 20, 24])),
        lambda: "".join(rng.choices("0123456789abcdef", k=pick([12, 24, 40]))),
        lambda: f"{number(2)}:{number(2)}",
        lambda: f"@{word()}",
    )
    x, y = np.zeros((WINDOW, count), np.int64), np.zeros((WINDOW, count), np.int64)
    for i in range(count):
        text, tags = "", []
        while len(text) < WINDOW + 20:
            draw = rng.random()
            kind = rng.randrange(1, 5) if draw < 0.15 else 0
            part = make[kind]() if kind else pick(other)() if draw < 0.3 else word()
            gap = pick([" ", " ", " ", ", ", ". ", "\n", ": ", "### ", " | "])
            text += part + gap
            tags += [kind] * len(part) + [0] * len(gap)
        start = rng.randrange(20)
        x[:, i], y[:, i] = codes(text[start : start + WINDOW]), tags[start : start + WINDOW]
    return x, y


@functools.cache
def trained_tagger(rounds: int = 300) -> Tagger:
    """The tagger fitted to ``labelled_windows``; trained once in a process."""
    return Tagger(len(KINDS) + 1).fit(*labelled_windows(), rounds)


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover all places with four digits, or an at-sign and the words it joins.

    No kind has fewer, so nothing can be found elsewhere.
    """
    hints = [(*m.span(), len(m[0])) for m in _DIGITS.finditer(text)]
    if "@" in text:
        hints = sorted(hints + [(*m.span(), 4) for m in _ADDRESS.finditer(text)])
    areas: list[list[int]] = []
    for first, last, weight in hints:
        if areas and first - areas[-1][1] <= MARGIN:
            areas[-1][1] = max(areas[-1][1], last)
            areas[-1][2] += weight
        else:
            areas.append([first, last, weight])
    starts = []
    for first, last, weight in areas:
        if weight >= 4:
            start = max(0, first - MARGIN)
            starts += range(start, max(start + 1, last + MARGIN - STRIDE), STRIDE)
    return starts


def _sound(kind: int, found: str) -> bool:
    """Whether a tagged span has what its kind needs."""
    digits = digits_of(found)
    if kind == 1:
        return found.count("@") == 1 and "." in found.split("@")[1].strip() and bool(found.split("@")[0].strip())
    if kind == 2:
        parts = [p.strip() for p in found.split(".")]
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    if kind == 3:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15 and len(re.findall("[0-9]+", found)) > 2 and not re.search(r"[^0-9+(). \-]", found)


def _whole_address(text: str, start: int, end: int, floor: int) -> Span:
    """A tagged address with the rest of the words that it cuts; the tagger may miss the far end of a long name."""
    while start > floor and (text[start - 1] in _LOCAL or text[start - 1].isalnum()):
        start -= 1
    while end < len(text) and (text[end] == "-" or text[end].isalnum()):
        end += 1
    return start, end


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[list[Span]]]:
    """Spans that the tagger finds in each text, by kind, reconciled over its windows."""
    places = [(i, s) for i, t in enumerate(texts) for s in window_starts(t)]
    found: list[list[list[Span]]] = [[[] for _ in KINDS] for _ in texts]
    centre = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    coded: dict[int, np.ndarray] = {}
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[at : at + WINDOWS_AT_ONCE]
        x = np.zeros((WINDOW, len(part)), np.int64)
        for j, (i, s) in enumerate(part):
            if i not in coded:
                coded = {i: codes(texts[i])}
            piece = coded[i][s : s + WINDOW]
            x[: len(piece), j] = piece
        tags = tagger.decode(x)
        for j in np.flatnonzero(tags.any(axis=0)):
            i, s = part[j]
            if i not in best:
                best[i] = np.zeros(len(texts[i]) + WINDOW, np.int8), np.full(len(texts[i]) + WINDOW, -1, np.int8)
        for j, (i, s) in enumerate(part):
            if i in best:
                tag, depth = (a[s : s + WINDOW] for a in best[i])
                nearer = centre > depth
                tag[nearer], depth[nearer] = tags[nearer, j], centre[nearer]
    for i, (tag, _) in best.items():
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            kind = int(tag[a])
            if kind == 1:
                b = min(b, len(texts[i]))
                a, b = _whole_address(texts[i], a, b, found[i][0][-1][1] if found[i][0] else 0)
            piece = texts[i][a:b]
            # A span that ends inside a run of digits is part of a longer number.
            torn = any(_TORN.fullmatch(texts[i], max(0, edge - 1), edge + 1) for edge in (a, b))
            if kind and not torn and _sound(kind, piece):
                a += len(piece) - len(piece.lstrip())
                found[i][kind - 1].append((a, a + len(piece.strip())))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text); other columns are ignored.

    Returns one row per input row: doc_id, and two arrays of (kind, start, end) in the
    order of ``KINDS``, then start: ``patterns`` and ``spans``. Positions count characters
    from 0, the end is exclusive. ``spans`` holds all of ``patterns`` and what the tagger
    adds. Null and empty texts have none.
    """
    tagger = trained_tagger()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                texts = [t.as_py() or "" for t in batch.column("text")]
                patterns, spans = [], []
                for text, tagged in zip(texts, tagged_spans(texts, tagger)):
                    known = pattern_spans(text)
                    claimed = [s for own in known for s in own]
                    own = [[(k, a, b) for a, b in known[i]] for i, k in enumerate(KINDS)]
                    free = [[s for s in t if all(s[1] <= a or b <= s[0] for a, b in claimed)] for t in tagged]
                    patterns.append([s for k in own for s in k])
                    spans.append([s for i, k in enumerate(KINDS) for s in sorted(own[i] + [(k, a, b) for a, b in free[i]], key=lambda s: s[1:])])
                columns = [[[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows] for rows in (patterns, spans)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, pa.list_(span)) for c in columns)], ["doc_id", "patterns", "spans"]
                )

    kind = dict(docs.dtypes)["doc_id"]
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, patterns {spans}, spans {spans}")
