"""Classifier scoring (held-out accuracy, blank and failing rows), score combination and
linguistic keywords."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import keywords as K
from reviewlens.operators.classifier import classify, fit_text_classifier
from reviewlens.functions.labels import threshold_label
from reviewlens.operators.sentiment import lexicon_sentiment, model_sentiment, score_sentiment
from reviewlens.session import load


def test_classifier_beats_majority_on_held_out_rows(spark, sf01):
    # The stored labels of the test tables do not depend on the text, so the learnable target
    # here is the lexicon label of each review's text.
    reviews = lexicon_sentiment(load(spark, sf01, "stored_reviews"), load(spark, sf01, "polarity_words"))
    reviews = reviews.withColumn("sentiment_label", threshold_label(F.col("lexicon_score"), 0.1))
    keyed = reviews.withColumn("_fold", F.pmod(F.xxhash64("review_id"), F.lit(5)))
    train, test = keyed.where("_fold != 0"), keyed.where("_fold = 0")
    model = fit_text_classifier(train)
    out = classify(test, model).select("sentiment_label", "model_label", "model_confidence").collect()
    accuracy = sum(r["sentiment_label"] == r["model_label"] for r in out) / len(out)
    labels = [r["sentiment_label"] for r in out]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    assert accuracy > majority
    assert all(0.0 <= r["model_confidence"] <= 1.0 for r in out)


def test_classifier_blank_text_is_neutral(spark, sf01):
    model = fit_text_classifier(load(spark, sf01, "stored_reviews"))
    df = spark.createDataFrame([("a", "   "), ("b", None)], "review_id string, review_text string")
    assert [(r["model_label"], r["model_confidence"]) for r in classify(df, model).orderBy("review_id").collect()] == [("neutral", 0.0), ("neutral", 0.0)]


def _loader():
    # A made-up stand-in model: labels by keyword, fails on texts containing 'boom'.
    def predict(texts):
        out = []
        for t in texts:
            if "boom" in t:
                raise RuntimeError("model failure")
            out.append(("POSITIVE", 0.9) if "good" in t else ("mixed", 0.4) if "meh" in t else ("negative", 0.8))
        return out

    return predict


def test_python_model_handles_blank_failures_and_unknown_labels(spark):
    rows = [("1", "good app"), ("2", ""), ("3", "boom"), ("4", "meh"), ("5", "bad"), ("6", "x" * 600 + "good")]
    df = spark.createDataFrame(rows, "review_id string, clean_text string")
    out = {r["review_id"]: (r["model_label"], r["model_confidence"]) for r in model_sentiment(df, _loader).collect()}
    assert out == {"1": ("positive", 0.9), "2": ("neutral", 0.0), "3": ("neutral", 0.0), "4": ("neutral", 0.0), "5": ("negative", 0.8), "6": ("positive", 0.9)}


def test_both_methods_flag_agreement(spark):
    lexicon = spark.createDataFrame([("good", 0.7, None, False), ("bad", -0.7, None, False)], "word string, polarity double, intensity double, negates boolean")
    df = spark.createDataFrame([("1", "good app"), ("2", "bad app"), ("3", "meh")], "review_id string, clean_text string")
    out = {r["review_id"]: r for r in score_sentiment(df, "both", lexicon, loader=_loader).collect()}
    assert out["1"]["sentiment_agreement"] == 1 and out["1"]["sentiment_score"] == pytest.approx(0.9)
    assert out["2"]["sentiment_agreement"] == 1 and out["2"]["sentiment_score"] == pytest.approx(-0.8)
    assert out["3"]["lexicon_label"] == "neutral" and out["3"]["model_label"] == "neutral"


def test_linguistic_keywords(spark):
    stops = spark.createDataFrame([("the",), ("is",), ("and",), ("very",)], "word string")
    lemmas = spark.createDataFrame([("transfers", "transfer"), ("failed", "fail")], "form string, lemma string")
    df = spark.createDataFrame([("1", "The mobile app is very slow. Transfers failed and Meridian Bank support ignored me"), ("2", None)], "review_id string, review_text string")
    out = {r["review_id"]: r["keywords"] for r in K.linguistic_keywords(df, stops, lemmas).collect()}
    kws = out["1"]
    assert kws[:2] == ["mobile app", "transfers failed"]
    assert "meridian bank" in kws and "transfer" in kws and "fail" in kws
    assert len(kws) == len(set(kws)) <= 10
    assert out["2"] == []


def test_both_keyword_lists_are_concatenated(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("apps", "app")], "form string, lemma string")
    df = spark.createDataFrame([("1", "slow apps slow apps"), ("2", "slow apps")], "review_id string, review_text string")
    tf = {r["review_id"]: r["keywords"] for r in K.extract_keywords(df, stops, lemmas, "tfidf").collect()}
    ling = {r["review_id"]: r["keywords"] for r in K.extract_keywords(df, stops, lemmas, "linguistic").collect()}
    both = {r["review_id"]: r["keywords"] for r in K.extract_keywords(df, stops, lemmas, "both").collect()}
    assert all(both[k] == tf[k] + ling[k] for k in both)
