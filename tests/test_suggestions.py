"""Suggested replies and keywords, theme effects and complaint alerts against plain Python versions."""

import collections
import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text
from reviewlens.operators.keywords import tokenize
from reviewlens.operators.suggestions import suggest_replies
from reviewlens.operators.theme_effects import theme_rating_effect
from reviewlens.plans import jobs
from reviewlens.session import load
from reviewlens.streaming.complaint_alerts import daily_alerts, run_complaint_alerts
from reviewlens.streaming.ingest import as_versions, current_versions


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_replies_come_from_the_most_similar_review(spark, tables, request):
    folder = request.getfixturevalue(tables)
    reviews = current_versions(as_versions(load(spark, folder, "review_payloads")))
    rows = tokenize(reviews, load(spark, folder, "stopwords"), "content", "words").collect()
    answered = collections.defaultdict(list)
    for r in rows:
        if (r["replyContent"] or "").strip() and r["words"]:
            answered[r["bank_code"]].append((set(r["words"]), r))
    want = {}
    for r in rows:
        words = set(r["words"])
        if (r["replyContent"] or "").strip() or r["score"] is None or r["score"] > 2 or not words:
            continue
        found = [(-len(words & other) / len(words | other), a["at"] is None, -(a["at"] or dt.datetime(1970, 1, 1)).timestamp(), a["review_id"], a["replyContent"]) for other, a in answered[r["bank_code"]]]
        best = min(found, default=(0,))
        if best[0] <= -0.5:
            want[r["review_id"]] = (r["bank_code"], best[3], -best[0], best[4])
    got = {r["review_id"]: tuple(r)[1:] for r in jobs.suggest_replies_job(spark, folder).collect()}
    assert got == want


def test_reply_ties_go_to_the_latest_review(spark):
    # Review texts and replies made up for the test.
    day = dt.datetime(2024, 1, 1)
    rows = [
        ("q", "b", "Login fails always", 1, day, " "),
        ("a1", "b", "fails LOGIN always always", 5, None, "no date"),
        ("a2", "b", "always login fails", 1, day, "older"),
        ("a3", "b", "login, always fails!", 1, day + dt.timedelta(1), "newer"),
        ("a4", "other", "login fails always", 1, day + dt.timedelta(9), "other bank"),
        ("lone", "b", "nothing alike here", 1, day, None),
        ("blank", "b", None, 1, day, None),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, bank_code string, content string, score int, at timestamp_ntz, replyContent string")
    got = suggest_replies(reviews, spark.createDataFrame([("the",)], "word string")).collect()
    assert [tuple(r) for r in got] == [("q", "b", "a3", 1.0, "newer")]


def test_replies_to_long_reviews(spark):
    # Made-up words: reviews of 40 to 300 of them, each with a part of the same list.
    rng = np.random.default_rng(3)
    listed = ["".join(chr(97 + int(c)) for c in rng.integers(0, 26, 6)) for _ in range(400)]
    texts = [{listed[int(i)] for i in rng.permutation(int(rng.integers(60, 400)))[: int(rng.integers(40, 300))]} for _ in range(60)]
    day = dt.datetime(2024, 1, 1)
    rows = [(f"r{i:02d}", "b", " ".join(sorted(words)), 1, day + dt.timedelta(i), f"reply {i}" if i % 2 else None) for i, words in enumerate(texts)]
    reviews = spark.createDataFrame(rows, "review_id string, bank_code string, content string, score int, at timestamp_ntz, replyContent string")
    want = {}
    for i in range(0, 60, 2):
        likeness, j = max((len(texts[i] & texts[j]) / len(texts[i] | texts[j]), j) for j in range(1, 60, 2))
        if likeness >= 0.5:
            want[f"r{i:02d}"] = (f"r{j:02d}", likeness, f"reply {j}")
    got = {r["review_id"]: tuple(r)[2:] for r in suggest_replies(reviews, spark.createDataFrame([("the",)], "word string")).collect()}
    assert got == want and 5 < len(got) < 30


def test_keywords_reach_the_most_reviews_without_theme(spark, sf01):
    reviews = load(spark, sf01, "stored_reviews")
    themed = {r["review_id"] for r in jobs.theme_scores_job(spark, sf01).collect()}
    mood = {r["word"] for r in load(spark, sf01, "polarity_words").collect()}
    tokens = tokenize(reviews.withColumn("text", clean_text(F.col("review_text"))), load(spark, sf01, "stopwords"), "text", "words").collect()
    left = [({w for w in r["words"] if len(w) > 3} - mood, r["rating"]) for r in tokens if r["review_id"] not in themed]
    left = [r for r in left if r[0]]
    total, reached, want = len(left), 0, []
    while len(want) < 20:
        counts = collections.Counter(w for words, _ in left for w in words)
        word = min(counts, key=lambda w: (-counts[w], w), default=None)
        if word is None or counts[word] < 2:
            break
        ratings = [rating for words, rating in left if word in words and rating is not None]
        reached += counts[word]
        want.append((len(want) + 1, word, counts[word], pytest.approx(reached / total), pytest.approx(np.mean(ratings)) if ratings else None))
        left = [r for r in left if word not in r[0]]
    assert [tuple(r) for r in jobs.suggest_theme_keywords_job(spark, sf01).orderBy("rank").collect()] == want


def test_theme_effects_solve_the_penalised_squares(spark):
    rng = np.random.default_rng(3)
    rows = [(int(bank), float(rng.integers(1, 6)) if bank else 4.0, [t for t in "abc" if rng.random() < 0.5] or ["d"]) for bank in rng.integers(0, 3, 200)]
    odd = [(None, 1.0, ["a"]), (1, None, ["a"])]
    got = theme_rating_effect(spark.createDataFrame(rows + odd, "bank_id bigint, rating double, identified_themes array<string>")).collect()
    for bank in range(3):
        mine = [(rating, themes) for b, rating, themes in rows if b == bank]
        design = np.array([[1.0] + [float(t in themes) for t in "abcd"] for _, themes in mine])
        penalty = np.diag([0.0, 1, 1, 1, 1])
        want = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([rating for rating, _ in mine]))
        found = {r["theme"]: r for r in got if r["bank_id"] == bank}
        assert [found[t]["effect"] for t in "abcd"] == pytest.approx(list(want[1:]))
        assert all(r["base"] == pytest.approx(want[0]) for r in found.values())
        assert [found[t]["mentions"] for t in "abcd"] == [int(n) for n in design.sum(axis=0)[1:]]


def test_alert_needs_history_and_an_unusual_day(spark):
    first = dt.date(2024, 1, 1)
    counts = [("app", 0, 9), ("app", 27, 9), ("app", 28, 5), ("app", 29, 4), ("app", 60, 5)]
    df = spark.createDataFrame([(app, first + dt.timedelta(day), n) for app, day, n in counts], "app_id string, day date, complaints bigint")
    got = {(r["day"] - first).days: (r["usual"], r["alert"]) for r in daily_alerts(df).collect()}
    assert got == {0: (0.0, False), 27: (9 / 28, False), 28: (18 / 28, True), 29: (14 / 28, False), 60: (0.0, True)}


def test_alert_stream_equals_batch(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-alerts-")
    payloads = load(spark, sf01, "review_payloads")
    half = F.pmod(F.xxhash64("reviewId", "fetched_at"), F.lit(2))
    for part in (0, 1):
        # Half of the rows arrive twice.
        payloads.where(half <= part).repartition(2).write.mode("append").parquet(os.path.join(root, "src"))
        got = run_complaint_alerts(spark, os.path.join(root, "src"), os.path.join(root, "table"), os.path.join(root, "ckpt"), max_files_per_trigger=1)
    days = collections.Counter((app, at.date()) for app, at, _ in {(r["app_id"], r["at"].replace(hour=0, minute=0, second=0, microsecond=0), r["reviewId"]) for r in payloads.collect() if r["reviewId"] and r["at"] and r["score"] is not None and r["score"] <= 2})
    assert {(r["app_id"], r["day"]): r["complaints"] for r in got.collect()} == days
    for r in got.collect():
        recent = sum(days[(r["app_id"], r["day"] - dt.timedelta(back))] for back in range(1, 29))
        assert r["usual"] == pytest.approx(recent / 28)
