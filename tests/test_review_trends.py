"""Replies, theme trends, classifier training and the themed output form on hand-worked rows."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.history import reply_impact, theme_trend
from reviewlens.operators.keywords import parsed_keywords
from reviewlens.plans.model_training import train_sentiment_model
from reviewlens.plans.thematic_run import themed_output
from reviewlens.schemas import REVIEW_PAYLOADS
from reviewlens.session import load


def _payloads(spark, rows):
    full = [{f.name: None for f in REVIEW_PAYLOADS.fields} | {"fetched_at": dt.datetime(2025, 1, 1), "country": "et", "attempt": 1} | row for row in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in REVIEW_PAYLOADS.fields) for r in full], REVIEW_PAYLOADS)


def _day(day, month=1):
    return dt.datetime(2024, month, day)


def test_reply_impact(spark):
    rows = [
        {"reviewId": "a", "bank_code": "X", "score": 1, "at": _day(1), "repliedAt": _day(2)},
        {"reviewId": "a", "bank_code": "X", "score": 4, "at": _day(3), "repliedAt": _day(2)},
        {"reviewId": "a", "bank_code": "X", "score": 4, "at": _day(3), "repliedAt": _day(2)},
        {"reviewId": "b", "bank_code": "X", "score": 2, "at": _day(1), "repliedAt": _day(4)},
        {"reviewId": "c", "bank_code": "X", "score": 2, "at": _day(1)},
        {"reviewId": "c", "bank_code": "X", "score": 5, "at": _day(2)},
        {"reviewId": "d", "bank_code": "X", "score": 5, "at": _day(1), "repliedAt": _day(2)},
        {"reviewId": "e", "bank_code": "Y", "score": 1, "at": _day(1)},
        {"reviewId": "", "bank_code": "Y", "score": 1, "at": _day(1)},
        {"reviewId": "f", "bank_code": "Y", "score": 1},
    ]
    assert sorted(map(tuple, reply_impact(_payloads(spark, rows)).collect())) == [("X", 3, 2, 48.0, 1, 1), ("Y", 1, 0, None, 0, 0)]


def test_theme_trend(spark):
    taxonomy = spark.createDataFrame([("Speed", 1, "slow", "")], "theme string, theme_order int, keyword string, description string")
    rows = [
        {"reviewId": "a", "app_id": "p", "content": "slow", "at": _day(1, 1)},
        {"reviewId": "b", "app_id": "p", "content": "fine", "at": _day(2, 2)},
        {"reviewId": "c", "app_id": "p", "content": "so slow", "at": _day(3, 4)},
        {"reviewId": "d", "app_id": "p", "content": "slow", "at": _day(3, 9)},
        {"reviewId": "e", "app_id": "p", "content": "slow"},
    ]
    got = {(r["month"].month, r["theme"]): tuple(r)[3:] for r in theme_trend(_payloads(spark, rows), taxonomy).collect()}
    assert got == {
        (1, "Speed"): (1, 1.0, None, None),
        (2, "General Feedback"): (1, 1.0, 0.0, 1.0),
        (4, "Speed"): (1, 1.0, 0.5, 0.5),
        (9, "Speed"): (1, 1.0, None, None),
    }


def test_trained_model_labels_unseen_reviews(spark, sf01):
    labelled = load(spark, sf01, "labelled_reviews")
    out = train_sentiment_model(spark, labelled, tempfile.mkdtemp(prefix="sentiment-model-"))
    rows = spark.read.parquet(out["predictions"]).collect()
    with_text = labelled.where(F.col("review_text").rlike(r"\S")).count()
    assert 0.15 <= len(rows) / with_text <= 0.25
    accuracy = sum(r["label"] == r["predicted_label"] for r in rows) / len(rows)
    assert accuracy >= 0.9
    assert all(0.5 <= r["confidence"] <= 1 for r in rows)
    report = json.loads("".join(p.read_text() for p in Path(out["report"]).glob("*.json")))
    assert report["accuracy"] == pytest.approx(accuracy)
    assert sum(pair["reviews"] for pair in report["label_pairs"]) == len(rows)


def test_themed_output_fills_only_missing_columns(spark):
    rows = spark.createDataFrame([(7, "b", ["x"]), (3, "a", None)], "seq int, clean_text string, keywords_linguistic array<string>")
    assert [tuple(r) for r in themed_output(rows, ["seq"]).orderBy("review_id").collect()] == [(1, "a", None, []), (2, "b", ["x"], [])]
    named = rows.withColumn("review_id", F.lit(None).cast("string")).drop("keywords_linguistic")
    assert sorted(map(tuple, themed_output(named, ["seq"]).collect())) == [(None, "a", [], []), (None, "b", [], [])]


def test_parsed_keywords(spark):
    reviews = spark.createDataFrame([("1", "The app crashes, says Meridian"), ("2", "mobile money fails"), (None, "")], "review_id string, review_text string")
    parsed = spark.createDataFrame(
        [("1", [("The", "the", "DET"), ("app", "app", "NOUN"), ("crashes", "crash", "VERB"), ("is", "be", "VERB")], ["The app", "one two three four", "it"], [("Meridian", "ORG"), ("Monday", "DATE")])],
        "review_id string, tokens array<struct<text:string,lemma:string,pos:string>>, noun_chunks array<string>, entities array<struct<text:string,label:string>>",
    )
    stops = spark.createDataFrame([("the",), ("is",), ("it",)], "word string")
    lemmas = spark.createDataFrame([("fails", "fail")], "form string, lemma string")
    got = {r["review_id"]: r["keywords"] for r in parsed_keywords(reviews, parsed, stops, lemmas).collect()}
    assert got == {"1": ["the app", "meridian", "app", "crash"], "2": ["mobile money fails", "mobile", "money", "fail"], None: []}
