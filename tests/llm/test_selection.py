"""Mixing, quality rules and toxicity on small made-up tables, against plain Python."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from playmart.llm import mixing, quality_rules, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shared_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Share the total by weights 5, 2, 1 with tops of three times each size, round by round."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    full: dict[str, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = {s: w for s, w in weights.items() if s not in full}
        shares = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: 3.0 * sizes[s] for s in shares if shares[s] > 3 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice("aaaaaaaabbcdef")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    sizes, taken = {}, {}
    source = {i: s for i, _, s in rows}
    for r in found:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    wanted = shared_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(wanted[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - wanted[s]) < 0.02 * wanted[s] + 60 for s in sizes)
    again = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.taken) for r in found}


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == 11 and {r["size"] for r in rows if r.doc_id in (3, 4, 5)} == {0}
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("doc_id is null").count() == 1
    assert mixing.mix_sources(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts: dict[tuple, int] = {}
    for run in runs:
        counts[run] = counts.get(run, 0) + 1
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark, odd_docs):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", " ", "\n", "a b a b a b ", "#", "é", "\x0b", "🙂 "], k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    for table in (docs, odd_docs.where("doc_id is not null")):
        own = {r.doc_id: r.text for r in table.collect()}
        for r in quality_rules.document_measures(table, "doc_id").collect():
            assert tuple(r[c] for c in columns) == plain_measures(own[r.doc_id])


def test_failing_hosts_take_their_documents_along(spark, odd_docs, no_docs):
    good = "this page says something new about one of the many birds of the marsh"
    rows = [(i, "too short" if i % 10 else good, "bad.example") for i in range(200)]
    rows += [(1000 + i, good if i % 20 else "short", f"host{i % 9}.example") for i in range(900)]
    rows += [(5000, "short", "single.example"), (5001, good, "single.example"), (5002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert not any(kept[i] for i in range(200))
    assert all(kept[i] == (text == good) for i, text, host in rows if host != "bad.example")
    assert quality_rules.judge_quality(odd_docs).count() == 11
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_symbols_lines_and_word_length_decide(spark):
    good = "this page says something new about one of the many birds of the marsh"
    bad = {
        1: "| home | news | sport | weather | travel | money | music | books | games | shop |",
        2: "All birds\nAll birds\nof the marsh\nof the marsh\nsing songs at dawn\nand sleep when it is dark and cold outside again",
        3: "a b c d e f g h i j k l m n o p",
        4: " ".join(f"unbrokenrunofletters{c}" for c in "abcdefghijkl"),
    }
    rows = [(i, text, None) for i, text in bad.items()] + [(5, f"{good}\nBirds\nBirds", None)]
    rows += [(100 + i, bad[1] if i % 5 else good, "bad.example") for i in range(200)]
    rows += [(1000 + i, good, f"host{i % 9}.example") for i in range(900)]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {*bad, *range(100, 300)}
    assert found[100].fail_rate > 0.5 > found[1000].fail_rate


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=rng.randrange(2, 8))) for _ in range(800)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randrange(20, 120))
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            # Invented insults, some of them disguised.
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "grobniks", "zlurp", "you zlurp", "zl.ur.p"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known.where(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model).where(toxicity.held_out()).collect()
    right = [(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored]
    assert len(right) > 100 and sum(right) > 0.97 * len(right)
    odd = toxicity.score_toxicity(odd_docs, model, "size")
    assert sorted(odd.columns) == sorted(odd_docs.columns) and all(0 <= r["size"] < 0.5 for r in odd.collect())
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    blank = toxicity.fit_toxicity(docs, known.where("false"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, blank).collect())


def test_large_batches_are_scored_in_small_ones(spark, no_docs):
    model = toxicity.fit_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    texts = [f"text {i}" for i in range(2 * toxicity.ROWS + 1)]
    batches = list(toxicity.scored(iter([pa.RecordBatch.from_pydict({"text": texts})]), model, "score"))
    assert [len(b) for b in batches] == [toxicity.ROWS, toxicity.ROWS, 1]
    assert [t for b in batches for t in b.column("text").to_pylist()] == texts
