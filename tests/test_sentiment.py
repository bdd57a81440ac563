"""Lexicon scoring, labels and method comparison on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.labels import signed_score, threshold_label
from reviewlens.operators.sentiment import _lexicon_sentiment_join, lexicon_sentiment

# A tiny lexicon made up for the tests.
LEXICON = [
    ("good", 0.7, None, False),
    ("excellent", 1.0, None, False),
    ("terrible", -1.0, None, False),
    ("very", None, 1.3, False),
    ("extremely", None, 1.5, False),
    ("not", None, None, True),
    ("don't", None, None, True),
]

CASES = {
    "good": 0.7,
    "GOOD!": 0.7,
    "very good": 0.91,
    "not good": -0.35,
    "not very good": -0.455,
    "extremely excellent": 1.0,
    "good terrible": -0.15,
    "don't like it, terrible": -1.0,
    "nothing here": 0.0,
    "": 0.0,
    None: 0.0,
}


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, polarity double, intensity double, negates boolean")


@pytest.mark.parametrize("scorer", [lexicon_sentiment, lambda df, lex, col, s, h: _lexicon_sentiment_join(df, lex, col, s, h)])
def test_lexicon_scores(spark, scorer):
    rows = [(i, t) for i, t in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, review_text string")
    out = {r["id"]: r["lexicon_score"] for r in scorer(df, _lexicon(spark), "review_text", "lexicon_score", "hits").collect()}
    for i, text in enumerate(CASES):
        assert out[i] == pytest.approx(CASES[text]), text


def test_hits_are_counted(spark):
    df = spark.createDataFrame([(1, "good good terrible")], "id int, review_text string")
    row = lexicon_sentiment(df, _lexicon(spark)).first()
    assert row["hits"] == 3 and -1.0 <= row["lexicon_score"] <= 1.0


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (-0.5,), (-0.51,), (None,)], "s double")
    labels = [r[0] for r in df.select(threshold_label(F.col("s"), 0.5)).collect()]
    assert labels == ["neutral", "positive", "neutral", "negative", "neutral"]


def test_signed_score(spark):
    df = spark.createDataFrame([("positive", 0.9), ("negative", 0.8), ("neutral", 0.7), (None, 0.5), ("Positive", 0.4)], "l string, c double")
    assert [r[0] for r in df.select(signed_score(F.col("l"), F.col("c"))).collect()] == [0.9, -0.8, 0.0, 0.0, 0.0]
