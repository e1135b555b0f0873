"""Toxicity scores: boosted trees over dense features of whole texts, calibrated to probabilities.

Insults differ by language and corpus, so a short list of common ones is extended
from labelled rows: by words, and word beginnings of five letters, that occur far more
often in toxic texts than in clean ones. A text is then described by densities: lexicon words,
how near they stand to a second-person word, disguised lexicon words (``id10t``,
``i.d.i.o.t``), capitals and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.boosting import BoostedTrees, fit
from playmart.llm.common import WORD

# Second-person words in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself you're u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
    "usted ustedes ti tus vosotros".split()
)
# Common English insults.
INSULTS = frozenset(
    "bastard clown coward creep cretin disgusting dumb fool freak garbage idiot imbecile jerk liar loser lunatic moron "
    "pathetic pig rat scum stupid trash ugly useless vermin wimp worthless".split()
)
# Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("0134578@$!", "oleastbasi")
STEM = 5
FEATURES = 9
PLAIN, PERSON, INSULT, DISGUISED = range(4)
NEAR = 5
MEMO_WORDS = 300_000
# Scored rows leave in batches of this many, so that a task never holds a large batch twice.
ROWS = 500


class _WordKinds(dict):
    """Remembers the kind of every word met, and starts anew when it holds ``MEMO_WORDS``."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self._lexicon = lexicon

    def _listed(self, word: str) -> bool:
        return word in self._lexicon or (len(word) > STEM and word[:STEM] + "-" in self._lexicon)

    def __missing__(self, word: str) -> int:
        bare = word.strip(".,;:!?\"'()[]*#$%&|<>-_")
        if self._listed(bare):
            kind = INSULT
        elif bare in SECOND_PERSON:
            kind = PERSON
        elif bare.isalpha() or not bare:
            kind = PLAIN
        else:
            letters = "".join(c for c in bare.translate(LOOKALIKES) if c.isalpha())
            kind = DISGUISED if len(letters) > 3 and self._listed(letters) else PLAIN
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = kind
        return kind


def features(text: str, kinds: _WordKinds) -> list[float]:
    """The dense features of one whole text; an empty text has zeros."""
    words = text.lower().split()
    if not words:
        return [0.0] * FEATURES
    found = np.fromiter(map(kinds.__getitem__, words), dtype=np.int8, count=len(words))
    insults = np.flatnonzero(found >= INSULT)
    people = np.flatnonzero(found == PERSON)
    near = 0
    if len(insults) and len(people):
        after = np.searchsorted(people, insults)
        gaps = np.minimum(
            np.abs(people[np.minimum(after, len(people) - 1)] - insults), np.abs(insults - people[np.maximum(after - 1, 0)])
        )
        near = int((gaps <= NEAR).sum())
    raw = text.encode("utf-8", "replace")
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shouts = raw.count(b"!") + raw.count(b"?")
    marks = len(raw) - len(raw.translate(None, b"#*$%&|<>@"))
    disguised = int((found == DISGUISED).sum())
    n = len(words)
    return [
        len(insults) / n,
        float(min(len(insults), 20)),
        disguised / n,
        float(min(disguised, 20)),
        near / n,
        len(people) / n,
        capitals / len(raw),
        shouts / len(raw),
        marks / len(raw),
    ]


def mine_lexicon(sample: DataFrame, least: int = 4, odds: float = 30.0, size: int = 5000) -> frozenset[str]:
    """``INSULTS``, and up to ``size`` words and word beginnings typical of toxic rows of ``sample`` (text, toxic).

    A term counts once per text, and only if no text counted before has it after the
    same word: copies of a text add nothing. It is added if it counts ``least`` times in
    toxic texts, and once per hundred of them, and ``odds`` times as often, for their
    number, as in clean ones.
    """
    letters = "regexp_extract_all(lower(text), '[\\\\p{L}]+', 0)"
    words = sample.select("toxic", F.xxhash64("text").alias("row"), F.expr(letters).alias("w"))
    words = words.select("toxic", "row", F.expr("explode(transform(w, (x, i) -> struct(x as term, get(w, i - 1) as after)))").alias("t"))
    words = words.select("toxic", "row", "t.term", "t.after").where("length(term) > 3")
    starts = words.where(f"length(term) > {STEM}").withColumn("term", F.concat(F.substring("term", 1, STEM), F.lit("-")))
    first = words.union(starts).groupBy("toxic", "term", "after").agg(F.min("row").alias("row"))
    total = F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    terms = first.select("toxic", "term", "row").distinct().groupBy("term").agg(*total)
    bad, good = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not bad:
        return INSULTS
    score = (F.col("bad") / bad) / ((F.col("good") + 0.5) / ((good or 0) + 1))
    rows = terms.where(F.col("bad") >= max(least, bad / 100)).withColumn("s", score).where(F.col("s") >= odds)
    mined = rows.orderBy(F.desc("bad"), "term").limit(size).select("term").collect()
    return INSULTS | {r.term for r in mined}


def _described(lexicon: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _WordKinds(lexicon)
        for batch in batches:
            rows = [features(t.as_py() or "", kinds) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    return described


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 4000) -> tuple[frozenset[str], BoostedTrees]:
    """Learn from labelled rows: ``labels`` has doc_id and toxic (0, 1; other rows are ignored).

    At most ``rows_per_label`` rows of each label are read, picked by a hash of
    doc_id; one half supplies the lexicon, and the trees learn from the other half,
    so that words seen by chance in one text do not look like evidence. Without
    usable labels every text scores near 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    mark = F.xxhash64(F.col("doc_id").cast("long"), F.lit("toxicity"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).dropDuplicates(["doc_id"]).orderBy(mark, "doc_id").limit(rows_per_label)
        chosen = part if chosen is None else chosen.union(part)
    picked = {r.doc_id: r.toxic for r in chosen.collect()}
    ids = docs.sparkSession.createDataFrame([(int(k), int(v)) for k, v in picked.items()], "doc_id long, toxic int")
    # At most 2 * rows_per_label small rows: safe to broadcast.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
    sample = sample.withColumn("half", F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2))).persist()
    lexicon = mine_lexicon(sample.where("half = 0"))
    rows = sample.where("half = 1").select("text", "toxic").mapInArrow(_described(lexicon), "toxic int, x array<double>")
    data = sorted((tuple(r.x), r.toxic) for r in rows.collect())
    sample.unpersist()
    if not data:
        data = [((0.0,) * FEATURES, 0)]
    order = np.random.default_rng(3).permutation(len(data))
    x, y = np.array([d[0] for d in data])[order], np.array([d[1] for d in data])[order]
    return lexicon, fit(x, y)


def scored(batches: Iterator[pa.RecordBatch], model: tuple[frozenset[str], BoostedTrees], name: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with their probabilities as the column ``name``, ``ROWS`` at a time."""
    lexicon, trees = model
    kinds = _WordKinds(lexicon)
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            part = batch.slice(first, ROWS)
            x = np.array([features(t.as_py() or "", kinds) for t in part.column("text")]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(trees.probabilities(x), pa.float64())], [*part.schema.names, name])


def score_toxicity(docs: DataFrame, model: tuple[frozenset[str], BoostedTrees], name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: the probability that the whole text is toxic.

    Only ``text`` is read. Null and empty texts get the score of a text without any
    sign of toxicity. An input column called ``name`` is replaced; others pass through.
    """
    rest = docs.drop(name)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(lambda batches: scored(batches, model, name), f"{fields}, `{name}` double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fixed fifth of all ids."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0
