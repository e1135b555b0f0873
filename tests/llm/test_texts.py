"""Packing, sharding, fingerprints, personal data and page texts on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import fingerprints, packing, personal_data, sharding, web_text
from playmart.session import new_folder


def test_packing_round_trip(spark, odd_docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs).collect()
    for row in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 2048
    assert packing.pack_documents(no_docs).count() == 0
    assert packing.pack_documents(odd_docs).where("start = 0").count() == 11


def test_words_encoded_together_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # made-up words with characters that the tokenizer normalises, and enough of them for several calls
    texts = ["e\u0301x \u0301b don't", "\u0130stanbul \u0391\u03a3 \u0391\u03a3.", "a\u00a0b \U0001f642\U0001f642 \u8a9e", "", " \n ", "A <|EndOfText|> B", "K\u0307 I\u0307 A\u030a"]
    texts += [" ".join(f"w{i * j}x{i:x}," for i in range(300)) for j in range(3)]
    encoded = packing._word_ids(path)([t.encode() for t in texts])
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, encoded):
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_windows_are_full_and_hold_every_item_once():
    rng = random.Random(2)
    for count in (1, 2, 7, 400):
        sizes = [rng.randrange(1, 100) for _ in range(count)]
        windows = packing.fill_windows(sizes, 100)
        assert all(sum(p[2] for p in w) <= 100 for w in windows) and len(windows) == -(-sum(sizes) // 100)
        for i, size in enumerate(sizes):
            parts = sorted((start, length) for w in windows for item, start, length in w if item == i)
            assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
            assert sum(p[1] for p in parts) == size
    totals = [sum(sizes[i] for i in g) for g in packing.balanced(sizes, 40)]
    assert max(totals) - min(totals) <= 5


def test_shards_hold_every_row_once_in_new_order(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text")).union(
        odd_docs.where("doc_id is null").select("doc_id", "text")
    )
    folders = [new_folder(spark, "test-shards") for _ in "abc"]
    for folder in folders[:2]:
        sharding.write_shards(docs, folder, 4)
    first, second = (sorted(map(tuple, spark.read.parquet(f).select("shard", "slot", "doc_id", "text").collect()), key=str) for f in folders[:2])
    assert first == second and sorted(r[2:] for r in first if r[2]) == sorted(map(tuple, docs.where("doc_id > 0").collect()))
    for shard in range(4):
        own = sorted((r[1], r[2]) for r in first if r[0] == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and len(own) > 600
        assert [i for _, i in own] != sorted(i or -1 for _, i in own)
    grown = docs.select(*(sharding.shard_of(F.col("doc_id"), n).alias(f"s{n}") for n in (4, 5)))
    assert grown.where("s4 <> s5 and s5 <> 4").count() == 0 and 400 < grown.where("s5 = 4").count() < 800
    sharding.write_shards(odd_docs, folders[2])
    assert spark.read.parquet(folders[2]).count() == 11
    empty = new_folder(spark, "test-shards")
    sharding.write_shards(no_docs, empty)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=600)) for _ in range(20)]
    rows = [(t, t[: 3 * len(t) // 4] + u[: len(t) // 4], "shifted " + t, u) for t, u in zip(texts, texts[1:])]
    rows += [("", None, "", "é"), ("short", "short", "short", "other")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    marks = table.select(*(fingerprints.fingerprint(c).alias(c) for c in "abcd"))
    near = marks.select(*(fingerprints.likeness("a", c).alias(c) for c in "abcd")).collect()
    for r in near[:-2]:
        assert r.a == 1 and 0.4 < r.b < 0.8 and r.c > 0.95 and r.d < 0.05
    assert [tuple(r) for r in near[-2:]] == [(1, 1, 1, 0), (1, 1, 1, 0)]


# Patterns as plain regular expressions with their checks. All numbers and addresses here are made up.
FORMS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.luhn(re.sub(r"\D", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
)


def test_patterns_equal_plain_expressions():
    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choices("aB12.+@-% ()9é", k=50))
        assert personal_data.pattern_spans(text) == [[m.span() for m in re.finditer(f, text) if ok(m[0])] for f, ok in FORMS]


def test_numbers_of_any_length_in_addresses():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}.1.1.1")[1] == [(0, 5006)]
    assert personal_data.pattern_spans(f"{zeros}7.1.1.255")[1] == [(0, 5009)]
    assert personal_data.pattern_spans("9" * 5000 + ".1.1.1")[1] == []


def test_tagger_adds_irregular_forms(spark, odd_docs, no_docs):
    texts = [
        "write to ana.lopez@example.org or call +49 30 5550 1234 today",
        "the server 10.0.0.7 took 4539 1488 0343 6467 as a card",
        "nothing here but 12 apples and 3 pears in 1999",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, texts[0][s.start : s.end]) for s in rows[0].patterns] == [("email", "ana.lopez@example.org"), ("phone", "+49 30 5550 1234")]
    assert [s.kind for s in rows[1].patterns] == ["ip", "card"] and not rows[2].spans
    assert all(set(r.patterns) <= set(r.spans) for r in rows.values())
    assert personal_data.find_personal_data(odd_docs).where("size(spans) > 0").count() == 0
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_spaced_addresses_are_found_from_their_first_letter():
    # Made-up addresses, with names longer than the margin of a window and longer than a window.
    names = ["jonathan.whitfield", "ana.lopez", "bartholomew_featherstone", "x" * 150, "ana12345678901234567890lopez"]
    for name in names:
        for address in (f"{name} @ example.org", f"{name}@ example.org", f"{name} @{name}.org"):
            text = f"please write to the new owner {address} before the end of the month"
            seen = {i for s in personal_data.window_starts(text) for i in range(s, s + personal_data.WINDOW)}
            first = text.index(address)
            assert seen >= set(range(first, first + len(address)))
    texts = [f"please write to {name} @ example.org before noon" for name in names[:3]]
    found = personal_data.tagged_spans(texts, personal_data.trained_tagger())
    assert [[t[a:b] for a, b in f[0]] for t, f in zip(texts, found)] == [[f"{name} @ example.org"] for name in names[:3]]


def test_tagger_learns_labelled_spans():
    x, y = personal_data.labelled_windows(500, seed=99)
    tags = personal_data.trained_tagger().decode(x)
    assert (tags == y).mean() > 0.93 and ((tags > 0) & (tags == y)).sum() > 0.8 * (y > 0).sum()


def test_main_text_of_pages(spark):
    # Made-up pages: broken markup, an article with comments, no article, nothing at all.
    page = """<html><head><title>T</title><script>if (a < b) { "</p>" }</script></head><body><div class="menu">Go home now</div>
    <article><header><h1>Bees &amp;\n hives</h1></header><p><b>They hum.<br><p>All   day</p><div class="comments"><p>I like bees a lot</p></div>
    </article><aside>Buy honey here</aside><footer>&copy; the keeper"""
    plain = "<p>" + "Snow fell on the hills for three days and the road was closed until noon. " * 2 + "</p><div><a href=x>Next</a></div>"
    rows = [(1, "u", page), (2, None, plain), (3, "u", None), (4, "u", ""), (4, "u", "<nav>Home</nav>")]
    found = web_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["Bees & hives\nThey hum.\nAll day", " ".join(re.sub("<div.*|<.?p>", "", plain).split()), "", "", ""]


def test_main_text_survives_open_elements_and_page_classes():
    # Made-up pages: elements whose end tags are left out, and classes that describe the whole page.
    tree = web_text.block_tree()
    story = "Snow fell on the hills for three days and the road was closed until noon."
    article = f"<article><h1>Snow</h1><p>{story}</p></article>"
    starts = (
        "<select><option>A<option>B</select>",
        "<form><select><optgroup label=x><option>A<optgroup label=y><option>B</select></form>",
        "<input list=x><datalist id=x><option value=A><option value=B></datalist>",
        "<div><label>Name</div>",
    )
    for start in starts:
        assert web_text.main_text(f"<body>{start}{article}</body>", tree) == f"Snow\n{story}"
    for name in ("has-sidebar", "search", "single header-fixed", "post"):
        page = f"<body class='{name}'><nav>Home</nav>{article}<footer>Imprint</footer></body>"
        assert web_text.main_text(page, tree) == f"Snow\n{story}"
        assert web_text.main_text(f"<body><main class='{name}'>{article}</main><footer>Imprint</footer></body>", tree) == f"Snow\n{story}"


def test_fingerprints_of_long_texts_show_a_changed_paragraph():
    # made-up words; one of twenty paragraphs is replaced
    pick = random.Random(4)
    words = lambda n: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    paragraphs = [words(1000) for _ in range(20)]
    text = "\n".join(paragraphs)
    marks = fingerprints.anchors(text)
    changed = fingerprints.anchors("\n".join([*paragraphs[:7], words(1000), *paragraphs[8:]]))
    assert len(marks) > 2 * 128
    assert fingerprints.alike(marks, marks) == 1 and 0.8 < fingerprints.alike(marks, changed) < 0.98
    part = fingerprints.anchors(paragraphs[3])
    assert 0 < fingerprints.alike(marks, part) < 0.15


def test_fingerprints_see_a_change_anywhere_in_a_long_text():
    # made-up words
    pick = random.Random(8)
    text = " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(5000))
    marks = fingerprints.anchors(text).tolist()
    for at in [0, len(text) - 1, *pick.sample(range(len(text)), 60)]:
        assert fingerprints.anchors(text[:at] + "#" + text[at + 1 :]).tolist() != marks
