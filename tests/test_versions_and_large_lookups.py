"""Review versions, releases, the duplicate report, and lookups beyond the sizes folded into plans."""

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from reviewlens.operators.classifier import classify, fit_text_classifier
from reviewlens.operators.history import release_impact, review_history
from reviewlens.operators.keywords import linguistic_keywords, word_frequencies
from reviewlens.operators.themes import assign_themes
from reviewlens.operators.warehouse import join_sentiment_themes
from reviewlens.plans.preprocess import run_preprocessing
from reviewlens.schemas import REVIEW_PAYLOADS
from reviewlens.session import work_dir


def _payloads(spark, rows):
    full = [{f.name: None for f in REVIEW_PAYLOADS.fields} | {"app_id": "a", "country": "us", "attempt": 1, "fetched_at": dt.datetime(2025, 1, 9)} | r for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in REVIEW_PAYLOADS.fields) for r in full], REVIEW_PAYLOADS)


def _day(n):
    return dt.datetime(2025, 1, n)


def test_versions_follow_changes(spark):
    rows = [
        {"reviewId": "r", "at": _day(3), "content": "good", "score": 5},
        {"reviewId": "r", "at": None, "content": "bad", "score": 1},
        {"reviewId": "r", "at": _day(1), "content": "bad", "score": 1},
        {"reviewId": "r", "at": _day(2), "content": "bad", "score": 2},
        {"reviewId": "r", "at": _day(2), "content": "bad", "score": 2},
        {"reviewId": "", "at": _day(2), "content": "x", "score": 2},
    ]
    found = sorted(tuple(r) for r in review_history(_payloads(spark, rows)).collect())
    assert found == [("r", 1, "bad", 1, None, _day(2)), ("r", 2, "bad", 2, _day(2), _day(3)), ("r", 3, "good", 5, _day(3), None)]


def test_releases_are_ordered_as_numbers(spark):
    rows = [{"reviewId": f"{v}{s}", "at": _day(1), "score": s, "reviewCreatedVersion": v} for v, s in (("5.9.1", 4), ("5.10", 2), ("5.10.3", 1), ("beta", 5), ("5.9", None))]
    found = sorted(tuple(r) for r in release_impact(_payloads(spark, rows)).collect())
    assert found == [("a", 5, 9, 1, 4.0, None), ("a", 5, 10, 2, 1.5, -2.5)]


def test_duplicate_report(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "raw_reviews.parquet"))
    out = run_preprocessing(spark, raw, work_dir(spark, "preprocess"), "2024-02-01")
    assert out["duplicates_removed"] == 44
    assert json.loads(spark.read.text(out["report"]).first()[0])["duplicates_removed"] == 44


def test_null_ids_are_joined(spark):
    scored = spark.createDataFrame([(None, "a", 1), ("x", "b", 2)], "review_id string, clean_text string, n int")
    themed = spark.createDataFrame([(None, "a", ["k"], ["t"]), ("y", "b", ["k"], ["t"])], "review_id string, clean_text string, keywords array<string>, identified_themes array<string>")
    assert [tuple(r) for r in join_sentiment_themes(scored, themed).collect()] == [(None, "a", 1, ["k"], ["t"])]


def test_large_taxonomy_tags_each_row_by_its_own_text(spark):
    taxonomy = spark.createDataFrame([("Login", 1, "log in", ""), ("Fees", 2, "fee", "")], "theme string, theme_order int, keyword string, description string")
    reviews = spark.createDataFrame([("a", "a fee"), ("a", "cannot log in"), (None, "Fee and log in"), (None, None)], "review_id string, review_text string")
    small, large = (sorted(map(str, assign_themes(reviews, taxonomy, cap=cap).collect())) for cap in (100, 0))
    assert small == large
    assert sum("General" in row for row in large) == 1


def test_stop_list_of_any_size(spark):
    stops = spark.range(100_001).select(F.concat(F.lit("s"), "id").alias("word")).union(spark.createDataFrame([("the",)], "word string"))
    reviews = spark.createDataFrame([("b", "the app the bank")], "bank_name string, review_text string")
    assert {r["word"] for r in word_frequencies(reviews, stops).collect()} == {"app", "bank"}


def test_names_without_stop_words(spark):
    stops = spark.createDataFrame([("the",), ("is",), ("very",), ("with",)], "word string")
    lemmas = spark.createDataFrame([], "form string, lemma string")
    reviews = spark.createDataFrame([("1", "The app is slow. Very bad with Visa and The Meridian Trust.")], "review_id string, review_text string")
    words = linguistic_keywords(reviews, stops, lemmas).first()["keywords"]
    assert {"visa", "meridian trust"} <= set(words) and not {"the", "very", "the meridian trust"} & set(words)


def test_classifier_reads_whole_texts(spark):
    filler = "word " * 200
    rows = [(f"{filler}{'great' if i % 2 else 'awful'}", "positive" if i % 2 else "negative") for i in range(40)]
    train = spark.createDataFrame(pd.DataFrame(rows, columns=["review_text", "sentiment_label"]))
    texts = spark.createDataFrame([(f"{filler}great",), (f"{filler}awful",), (" \t\n",)], "review_text string")
    assert [r["model_label"] for r in classify(texts, fit_text_classifier(train)).collect()] == ["positive", "negative", "neutral"]
