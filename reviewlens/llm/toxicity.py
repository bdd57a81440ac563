"""Toxic passages: maximum-scoring segments over word log-odds.

Labelled documents give each word the log-odds of standing in a toxic text rather than a clean
one, smoothed by a Dirichlet prior. Words that don't tell the two apart cost a little, so a
passage scores high where telling words stand close together. A linear scan finds all such
passages; extreme-value statistics say how likely a clean text of that length would hold one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import python_rows, saved, small_side
from reviewlens.llm.fitting import fit_logistic
from reviewlens.llm.near_duplicates import duplicate_groups
from reviewlens.session import load

LABELLED_ROWS = 20_000
LEAST_Z = 3.0
LEAST_ODDS = 2.0
BEGINNINGS = (4, 5, 6)
PRIOR = 0.5
STEP_COST = 0.1
SIGNIFICANT = 0.01
CACHED_WORDS = 300_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„’‘…¿¡–—"


def terms(word: str) -> list[str]:
    """A word and its beginnings, marked by ``*``, which stand for all its inflected forms."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def _text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms."""
    for batch in batches:
        for text in batch.column(0):
            found = {term for word in text.as_py().lower().split() for term in terms(word.strip(PUNCTUATION))}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["term"])


def _unlike(texts: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of one toxic and one clean text of each group of near duplicates."""
    own = saved(texts.groupBy("text").agg(F.max("toxic").alias("toxic")).withColumn("doc_id", F.xxhash64("text")), "own")
    groups = duplicate_groups(own, shingle_words=2).select("doc_id", "component_id")
    first = own.select("doc_id", "toxic").join(groups, "doc_id").groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return saved(own.join(first.select("doc_id", "toxic"), ["doc_id", "toxic"]).select("text", "toxic"), "unlike")


def telling_words(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds of the terms that stand in toxic texts far and significantly more often, and the
    chance of such a term in a clean text.

    ``texts`` has ``text`` and ``toxic`` (0 or 1). A term counts once for each text that holds it,
    and near duplicates count as one text, so that copies don't make their rare words look toxic.
    """
    own = _unlike(texts)
    toxic, clean, length = (float(x or 0) for x in own.agg(F.sum("toxic"), F.sum(1 - F.col("toxic")), F.avg(F.length("text") / 6 + 1)).first())
    in_toxic = python_rows(own.where("toxic = 1").select("text"), _text_terms, "term string").where("term != ''")
    in_toxic = saved(in_toxic.groupBy("term").agg(F.count(F.lit(1)).alias("t")).where("t > 2"), "toxic-terms")
    in_clean = python_rows(own.where("toxic = 0").select("text"), _text_terms, "term string")
    in_clean = in_clean.join(small_side(in_toxic.select("term")), "term").groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    both = in_toxic.join(in_clean, "term", "left").select("term", "t", F.coalesce("c", F.lit(0)).alias("c"))

    def odds(count: str, size: float) -> Column:
        return F.log((F.col(count) + PRIOR) / (F.greatest(size - F.col(count), F.lit(0.0)) + PRIOR))

    scored = both.select("term", "c", (odds("t", toxic) - odds("c", clean)).alias("odds"), F.sqrt(1 / (F.col("t") + PRIOR) + 1 / (F.col("c") + PRIOR)).alias("error"))
    telling = scored.where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_Z * F.col("error")))
    # The labelled texts are bounded in number, and so are their terms.
    top = telling.collect()
    chance = sum((r["c"] + PRIOR) / (clean + 1) for r in top) / max(length, 1.0)
    return {r["term"]: r["odds"] for r in top}, min(chance, 0.5)


def segments(places: list[int], scores: list[float], step_cost: float = STEP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in linear time.

    ``places`` are the telling words' positions and ``scores`` their values; every word between
    them costs ``step_cost``. A segment is maximal when no part or extension of it scores more.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before it, total with it
    total, previous = 0.0, -1
    for place, score in zip(places, scores):
        total -= step_cost * (place - previous - 1)
        first, before, total = place, total, total + score
        previous = place
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= before:
                at -= 1
            if at < 0 or found[at][3] >= total:
                break
            first, before = found[at][0], found[at][2]
            del found[at:]
        found.append((first, place, before, total))
    return [(first, last, after - before) for first, last, before, after in found]


class _Odds(dict):
    """Log-odds by word as written; the first ``CACHED_WORDS`` are kept."""

    def __init__(self, odds: dict[str, float]):
        self.odds = odds

    def __missing__(self, word: str) -> float:
        value = max(self.odds.get(term, 0.0) for term in terms(word.strip(PUNCTUATION)))
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


@lru_cache(maxsize=4)
def _lookup(odds: tuple[tuple[str, float], ...]) -> _Odds:
    return _Odds(dict(odds))


def decay(odds: dict[str, float], chance: float, step_cost: float = STEP_COST) -> float:
    """How fast the chance of a segment in clean text falls with its score: the positive
    exponent at which the expected growth of a random walk over the words' scores is 1."""
    if not odds:
        return 1.0
    each = chance / len(odds)
    low, high = 1e-6, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        growth = sum(each * exp(min(middle * s, 300)) for s in odds.values()) + (1 - chance) * exp(-middle * step_cost)
        low, high = (middle, high) if growth < 1 else (low, middle)
    return max(low, 0.05)


def scan(texts: DataFrame, odds: dict[str, float], rate: float) -> DataFrame:
    """Adds to ``key``: ``surprise``, minus the logarithm of the chance that a clean text of the
    same length holds a passage as toxic as the worst one, and ``passages``, the significant ones
    as (first word, last word, score)."""
    table = tuple(sorted(odds.items()))
    key = texts.schema["key"].dataType.simpleString()

    def surprise(score: float, words: int) -> float:
        expected = words * exp(-rate * score)
        return -log(-np.expm1(-expected)) if expected > 1e-12 else rate * score - log(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = _lookup(table).__getitem__
        for batch in batches:
            worst, passages = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").lower().split()
                values = np.fromiter(map(value, words), np.float64, len(words))
                places = np.flatnonzero(values)
                found = [(*s, surprise(s[2], len(words))) for s in segments(places.tolist(), values[places].tolist())]
                worst.append(max((s[3] for s in found), default=0.0))
                passages.append([{"first": a, "last": b, "score": s} for a, b, s, p in found if p >= -log(SIGNIFICANT)])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(worst, pa.float64()), pa.array(passages, kind)], ["key", "surprise", "passages"])

    return python_rows(texts.select("key", "text"), run, f"key {key}, surprise double, passages array<struct<first: int, last: int, score: double>>")


def toxic_scores(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Toxicity of each document between 0 and 1, with its significant passages.

    ``documents`` has ``doc_id`` and ``text``. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1,
    null ignored); at most ``labelled_rows`` of them, picked by a hash, fit the word scores and
    the step from surprise to score. Returns one row per input row: ``doc_id``, ``score`` and
    ``passages``. Null and empty texts, and texts without a telling word, have the lowest score.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), "toxic")
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows)
    chosen = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    learned = saved(chosen.select(F.struct("doc_id", "toxic").alias("key"), F.coalesce("text", F.lit("")).alias("text"), "toxic"), "learned")
    odds, chance = telling_words(learned)
    rate = decay(odds, chance)
    seen = scan(learned.select(F.col("toxic").alias("key"), "text"), odds, rate).select("key", "surprise").limit(2 * labelled_rows).collect()
    model = fit_logistic(np.log1p([[r["surprise"]] for r in seen]).reshape(len(seen), 1), np.array([r["key"] for r in seen], float))
    scores = scan(documents.select(F.col("doc_id").alias("key"), "text"), odds, rate)
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(max(model.weights[0], 0.0)) * F.log1p("surprise"))))
    return scores.select(F.col("key").alias("doc_id"), score.alias("score"), "passages")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; one in five labels, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxic_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
