"""Near-duplicate groups and repeated lines against brute force over small made-up corpora."""

from __future__ import annotations

import random

import pytest

from playmart.llm import near_duplicates, similar_lines
from playmart.llm.components import connected


def varied_texts(count: int, words: int, seed: int) -> list[str]:
    """Families of texts that differ by a few words, among unrelated ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 7))) for _ in range(3000)]
    texts, original = [], []
    for i in range(count):
        if i % 12 == 0:
            original = rng.choices(vocabulary, k=rng.randrange(1, words))
        text = list(original)
        for _ in range(rng.randrange(0, 1 + len(text) // 15)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(" ".join(text).title() if i % 3 else " ".join(text))
    return texts


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 55: 50, 60: 50}


def test_near_duplicate_groups_match_brute_force(spark):
    texts = varied_texts(240, 120, seed=4)
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))))
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), group[i]) for i in rows}
    assert len(rows) == len(texts) and len(set(group)) < 200
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(rows) == 11
    assert found[1] == (11, 1, True) and found[2] == (11, 1, False)
    assert found[3] == (0, 3, True) and found[4] == (0, 4, True) and found[5] == (0, 5, True)
    assert found[7] == (1, 7, True) and found[8] == (1, 7, False) and found[9][1:] == (9, True)
    assert found[None][1:] == (None, True)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_repeated_lines_match_brute_force(spark):
    lines = varied_texts(600, 40, seed=8)
    lines[2::9] = [("Share", "share this", "All rights reserved.", "read more here")[i % 4] for i in range(len(lines[2::9]))]
    lines[5::90] = [""] * len(lines[5::90])
    docs = ["\n".join(lines[i : i + 4]) for i in range(0, 600, 4)]
    seen: list[frozenset] = []
    gone = set()
    for i, text in enumerate(docs):
        for j, line in enumerate(text.split("\n")):
            words = frozenset(line.lower().split())
            if words:
                if any(100 * len(words & s) >= 90 * len(words | s) for s in seen):
                    gone.add((i, j))
                seen.append(words)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {(r.doc_id, j) for r in similar_lines.repeated_lines(table).collect() for j in r.lines}
    assert found == gone and 50 < len(gone) < 600
    cleaned = {r.doc_id: r for r in similar_lines.without_repeated_lines(table).collect()}
    for i, text in enumerate(docs):
        kept = [line for j, line in enumerate(text.split("\n")) if (i, j) not in gone]
        assert cleaned[i].text == "\n".join(kept)


@pytest.mark.parametrize("percent", [90, 60, 40])
def test_lines_of_every_length_meet(spark, percent):
    """Lines about as long as those that meet under single words instead of pairs, each changed in a few words."""
    pick = random.Random(percent)
    words = [f"w{i}" for i in range(300)]
    lines = []
    for size in [*range(1, 13), *range(36, 54), 120]:
        base = pick.sample(words, size)
        for changes in (0, 1, 2, size // 20, size // 4):
            line = base[: size - min(changes, size)] + pick.sample(words, pick.randrange(min(changes, size) + 1))
            lines.append(" ".join(pick.sample(line, len(line))))
    pick.shuffle(lines)
    sets = [frozenset(x.split()) for x in lines]
    gone = {i for i, s in enumerate(sets) if s and any(100 * len(s & t) >= percent * len(s | t) for t in sets[:i])}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in similar_lines.repeated_lines(table, percent).collect()} == gone


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b", [1], 5), (2, "a b", [2], 6)], "doc_id long, text string, lines array<int>, `_gone_id` long")
    got = similar_lines.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "a b", [1], 5, 0), (2, "", [2], 6, 1)]


def test_repeated_lines_of_odd_rows(odd_docs, no_docs):
    before = {r.doc_id: r for r in odd_docs.collect()}
    rows = similar_lines.without_repeated_lines(odd_docs).collect()
    assert len(rows) == 11 and {r.doc_id for r in rows if r.removed_lines} == {2, 8}
    for r in rows:
        assert r.lang == before[r.doc_id].lang and r.kept == before[r.doc_id].kept
        if not r.removed_lines:
            assert r.text == before[r.doc_id].text
    assert {r.text for r in rows if r.doc_id in (2, 8)} == {""}
    assert similar_lines.without_repeated_lines(no_docs).count() == 0
