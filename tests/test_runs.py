"""Whole runs and small reports against values worked out by hand or with pandas.

The reviews in this file are made up for the tests."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import metrics as M
from reviewlens.operators import sentiment as S
from reviewlens.operators import themes as TH
from reviewlens.plans import jobs
from reviewlens.plans.thematic_run import run_thematic_analysis

TAXONOMY = [("Login", 1, "password", "Signing in"), ("Speed", 2, "slow", "How fast it is"), ("Speed", 2, "so slow", "How fast it is")]
PROCESSED = [
    (1, "r1", "password lost again", 1.0, "North"),
    (2, "r2", "so slow and password lost", 2.0, "North"),
    (3, "r3", "slow today", 3.0, "North"),
    (4, "r4", "password works", 5.0, "South"),
    (5, "r5", "lovely", 5.0, "South"),
]


def test_thematic_run_writes_themes_keywords_and_report(spark, tmp_path):
    processed = spark.createDataFrame(PROCESSED, "seq bigint, review_id string, clean_text string, rating double, bank_name string").withColumn("review_date", F.lit(dt.date(2024, 1, 1)))
    taxonomy = spark.createDataFrame(TAXONOMY, "theme string, theme_order int, keyword string, description string")
    out = run_thematic_analysis(spark, processed, taxonomy, spark.createDataFrame([("and",)], "word string"), str(tmp_path))
    themed = {r["review_id"]: r for r in spark.read.parquet(out["themed"]).collect()}
    assert {k: r["identified_themes"] for k, r in themed.items()} == {"r1": ["Login"], "r2": ["Speed", "Login"], "r3": ["Speed"], "r4": ["Login"], "r5": ["General Feedback"]}
    # Terms in two reviews: password, lost, password lost, slow.
    assert {k: sorted(r["keywords"]) for k, r in themed.items()} == {"r1": ["lost", "password", "password lost"], "r2": ["lost", "password", "password lost", "slow"], "r3": ["slow"], "r4": ["password"], "r5": []}
    part = next(name for name in os.listdir(out["report"]) if name.endswith(".json"))
    report = json.loads((tmp_path / "theme_report" / part).read_text(encoding="utf-8"))
    assert [(t["theme"], t["mentions"]) for t in report["top_themes"]] == [("Login", 3), ("Speed", 2), ("General Feedback", 1)]
    assert [d["theme"] for d in report["theme_definitions"]] == ["Login", "Speed"]
    assert report["compliance_check"] == {"min_reviews_met": False, "top_themes_met": True, "examples_met": True}
    assert {e["review_id"] for e in report["bank_analysis"]["theme_examples"]} == {"r1", "r2", "r3", "r4", "r5"}


def test_analytics_run_joins_both_analyses(spark, sf001):
    rows = jobs.review_analytics_run_job(spark, sf001).collect()
    processed = jobs.preprocess_reviews_job(spark, sf001)
    assert len(rows) > 0 and {r["review_id"] for r in rows} <= {r["review_id"] for r in processed.collect()}
    for r in rows:
        label = "positive" if r["sentiment_score"] > 0.5 else "negative" if r["sentiment_score"] < -0.5 else "neutral"
        assert r["sentiment_label"] == label and 1 <= len(r["identified_themes"]) <= 3


def test_compliance_needs_two_themes_with_examples(spark):
    top = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")], "bank_name string, theme string")
    examples = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "x")], "bank_name string, theme string")
    assert tuple(TH.compliance_check(F.lit(400), top, examples).first()) == (True, True, False)
    assert tuple(TH.compliance_check(F.lit(399), top.where("theme = 'x'"), examples.limit(0)).first()) == (False, False, False)
    assert tuple(TH.compliance_check(F.lit(400), top.limit(0), examples.limit(0)).first()) == (True, False, False)


def test_themes_are_split_at_commas(spark):
    df = spark.createDataFrame([("1", " Login , ,Speed"), ("2", None), ("3", ",")], "review_id string, identified_themes string")
    assert [tuple(r) for r in TH.explode_theme_text(df).collect()] == [("1", 1, "Login"), ("1", 2, "Speed")]


def test_histogram_bins_are_shared_by_all_groups(spark):
    df = spark.createDataFrame([("a", 0), ("a", 9), ("b", 10), ("b", None), (None, 99), ("c", None)], "bank string, v int")
    got = {(r["bank"], r["bin"]): (r["lower"], r["upper"], r["count"]) for r in M.histogram(df, F.col("v"), 2, "bank").collect()}
    assert got[("a", 1)] == (0.0, 5.0, 1) and got[("a", 2)] == (5.0, 10.0, 1)
    assert got[("b", 1)] == (0.0, 5.0, 0) and got[("b", 2)] == (5.0, 10.0, 1)


def test_stored_labels_beside_lexicon_labels(spark):
    rows = [("1", "superb", "positive", 0.9), ("2", "superb", "negative", -0.9), ("3", "it is", "neutral", 0.0), ("4", "it is", None, None)]
    df = spark.createDataFrame(rows, "review_id string, review_text string, sentiment_label string, sentiment_score double")
    lexicon = spark.createDataFrame([("superb", 0.8, None, False)], "word string, polarity double, intensity double, negates boolean")
    got = {r["review_id"]: (r["lexicon_label"], r["lexicon_score"], r["agreement"]) for r in S.compare_methods(df, lexicon).collect()}
    assert got == {"1": ("positive", 0.8, True), "2": ("positive", 0.8, False), "3": ("neutral", 0.0, True), "4": ("neutral", 0.0, False)}
    assert S.compare_methods(df, lexicon, n=2).count() == 2


def test_feelings_about_the_leading_themes(spark):
    rows = [("a", ["x", "y"], 0.8, "positive"), ("a", ["x"], 0.0, "neutral"), ("a", ["z"], -1.0, "negative"), (None, ["x"], 1.0, "positive")]
    df = spark.createDataFrame(rows, "bank_name string, identified_themes array<string>, sentiment_score double, sentiment_label string")
    got = TH.bank_theme_sentiment(df, 2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("a", 1, "x", 2, 0.4, 0.5), ("a", 2, "y", 1, 0.8, 1.0)]


def test_estimates_are_near_exact_figures(spark, sf01):
    payloads = pd.read_parquet(os.path.join(sf01, "review_payloads.parquet"))
    named = payloads[payloads["reviewId"].notna() & (payloads["reviewId"] != "")]
    distinct = named.groupby("app_id")["reviewId"].nunique()
    for r in jobs.approx_reviews_per_app_job(spark, sf01).collect():
        assert r["distinct_reviews_est"] == pytest.approx(distinct[r["app_id"]], rel=0.05)
        assert r["rows"] == (payloads["app_id"] == r["app_id"]).sum()
    lengths = payloads.dropna(subset=["content"])
    lengths = lengths.assign(n=lengths["content"].str.len()).groupby("app_id")["n"]
    for r in jobs.approx_length_quantiles_job(spark, sf01).collect():
        mine = lengths.get_group(r["app_id"])
        assert r["n"] == len(mine)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (mine < value).mean() <= share + 0.001 and (mine <= value).mean() >= share - 0.001
