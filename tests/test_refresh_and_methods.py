"""The warehouse refresh, replaced tables, SQL reads, and the sentiment run by each method."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import keywords as K
from reviewlens.operators.cleaning import dedup_keep_first, dedup_with_report
from reviewlens.plans import jobs, model_training
from reviewlens.plans.model_training import stored_model
from reviewlens.plans.sentiment_run import run_sentiment_analysis
from reviewlens.plans.warehouse_refresh import incoming_reviews, refresh_warehouse, refreshed_reviews, review_changes
from reviewlens.session import load, work_dir
from reviewlens.sources.keyed_table import read_replaced, replace_table, upsert
from reviewlens.sources.warehouse import read_query

DAY = dt.date(2024, 1, 5)
STORED = "review_id string, bank_id long, review_text string, rating double, review_date date, sentiment_label string, sentiment_score double, source string"


def _review(rid, text="text", rating=3.0, date=DAY):
    return (rid, 1, text, rating, date, "neutral", 0.0, "Google Play")


def test_changes_follow_dates_and_contents(spark):
    older, newer = dt.date(2023, 1, 1), dt.date(2025, 1, 1)
    stored = [_review("same"), _review("text"), _review("rating", rating=None), _review("dated", date=None), _review("newer", "x", date=newer), _review("older", date=older), _review("no rating", rating=None), _review("gone")]
    incoming = [_review("same"), _review("text", "edited"), _review("rating"), _review("dated"), _review("newer"), _review("older"), _review("no rating", rating=None), _review("added")]
    changes = review_changes(spark.createDataFrame(incoming, STORED), spark.createDataFrame(stored, STORED))
    assert {r.review_id: r.change for r in changes.collect()} == {"text": "updated", "rating": "updated", "dated": "updated", "older": "updated", "added": "inserted"}


def test_the_latest_row_of_each_review_comes_in(spark):
    schema = "seq long, review_id string, review_text string, rating double, review_date date, bank_code string, bank_name string, sentiment_label string, sentiment_score double, source string"
    rows = [(1, "a", "late", 1.0, dt.date(2024, 2, 1), "x"), (2, "a", "early", 1.0, DAY, "x"), (3, "b", "first", 1.0, DAY, "x"), (4, "b", "second", 1.0, DAY, "x"), (5, "b", "unknown bank", 1.0, dt.date(2025, 1, 1), "y"), (6, None, "", 1.0, DAY, "x"), (7, "", "", 1.0, DAY, "x")]
    scored = spark.createDataFrame([(*r, "?", "neutral", 0.0, "?") for r in rows], schema)
    apps = spark.createDataFrame([("x", "Bank X "), ("y", "Bank Y")], "bank_code string, bank_name string")
    banks = spark.createDataFrame([(7, "Bank X")], "bank_id long, bank_name string")
    assert sorted(tuple(r) for r in incoming_reviews(scored, apps, banks).select("review_id", "review_text", "bank_id", "source").collect()) == [("a", "late", 7, "Google Play"), ("b", "second", 7, "Google Play")]


def test_a_second_refresh_keeps_every_row(spark, sf001):
    root = work_dir(spark, "refresh")
    load(spark, sf001, "stored_banks").write.parquet(f"{root}/banks")
    stored = load(spark, sf001, "stored_reviews")
    upsert(stored, f"{root}/current_reviews", "review_id")
    tables = [load(spark, sf001, name) for name in ("raw_reviews", "polarity_words", "bank_apps", "app_listings")]
    first = refresh_warehouse(spark, *tables, root, f"{root}/first", "2024-02-01")
    rows = refreshed_reviews(spark, root, first["changes"]).collect()
    assert first["inserted"] > 0 and first["updated"] > 0 and first["kept"] + first["updated"] == stored.count()
    assert len({r.review_id for r in rows}) == len(rows) == first["inserted"] + stored.count()
    kept = {tuple(r)[:-1] for r in rows if r.change == "kept"}
    assert len(kept) == first["kept"] and kept <= {tuple(r) for r in stored.collect()}
    second = refresh_warehouse(spark, *tables, root, f"{root}/second", "2024-02-01")
    assert (second["inserted"], second["updated"], second["kept"]) == (0, 0, len(rows))


def test_landed_tables_are_replaced(spark, sf001, tmp_path):
    table = str(tmp_path / "raw_reviews")
    replace_table(spark.range(5), table)
    landed = jobs.land_review_payloads_job(spark, sf001, table)
    count = landed.count()
    assert count > 5 and jobs.land_review_payloads_job(spark, sf001, table).count() == count

    def fail(x):
        raise ValueError("stopped midway")

    broken = spark.range(3).select(F.udf(fail)("id").alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        replace_table(broken, table)
    assert read_replaced(spark, table).count() == count


def test_query_over_warehouse_tables(spark):
    reviews = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 5.0), ("c", 2, 1.0), ("d", 3, 1.0)], "review_id string, bank_id long, rating double")
    banks = spark.createDataFrame([(1, "One"), (2, "Two's")], "bank_id long, bank_name string")
    query = "SELECT review_id, bank_name FROM {reviews} JOIN {banks} USING (bank_id) WHERE rating <= :most AND bank_name != :name"
    tables = {"reviews": reviews, "banks": banks}
    assert [tuple(r) for r in read_query(spark, query, tables, {"most": 2.0, "name": "Two's"}).collect()] == [("a", "One")]


def test_removed_duplicates_are_counted(spark):
    rows = spark.createDataFrame([(4, "a", "x"), (1, "a", "y"), (2, None, "z"), (3, None, "z"), (5, "A", "x"), (6, "a ", "x")], "seq long, review_id string, review_text string")
    out = work_dir(spark, "dedup")
    kept, removed = dedup_with_report(rows, ["review_id"], out)
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 5, 6] == sorted(r.seq for r in dedup_keep_first(rows, ["review_id"]).collect())
    assert removed == 2 == spark.read.json(f"{out}/duplicate_report").first()["duplicates_removed"]


def test_keywords_by_both_methods_end_with_the_parsed_ones(spark, sf001):
    both = {r.review_id: r.keywords for r in jobs.extract_keywords_job(spark, sf001).collect()}
    parsed = {r.review_id: r.keywords for r in jobs.linguistic_keywords_job(spark, sf001).collect()}
    tfidf = {r.review_id: r.keywords for r in K.extract_keywords(load(spark, sf001, "stored_reviews"), load(spark, sf001, "stopwords")).collect()}
    assert both == {i: tfidf[i] + parsed[i] for i in tfidf}


@pytest.fixture
def few_reviews(spark):
    rows = [(i, f"r{i}", "Bank", float(1 + i % 5), DAY - dt.timedelta(days=i), text) for i, text in enumerate(["good app", "bad app", "", "good bad app", "slow"] * 30)]
    return spark.createDataFrame(rows, "seq long, review_id string, bank_name string, rating double, review_date date, clean_text string")


def test_each_method_is_run_and_reported(spark, few_reviews, monkeypatch):
    # Made-up labels and lexicon: the two methods agree on "good app", "bad app" and blank texts.
    labelled = spark.createDataFrame([("good app", "positive"), ("bad app", "negative"), ("slow", "negative"), ("good bad app", "positive")] * 10, "review_text string, label string")
    lexicon = spark.createDataFrame([("good", 0.7, None, False), ("bad", -0.7, None, False)], "word string, polarity double, intensity double, negates boolean")
    store = work_dir(spark, "models")
    model = stored_model(labelled, store)
    monkeypatch.setattr(model_training, "fit_text_classifier", None)
    assert stored_model(labelled, store).stages
    expected = {"lexicon": (30, 30, 90, None), "model": (60, 60, 30, None), "both": (60, 60, 30, 0.6)}
    for method, (positive, negative, neutral, agreement) in expected.items():
        out = run_sentiment_analysis(spark, few_reviews, lexicon, work_dir(spark, "run"), 0.5, method, model)
        report = json.loads(spark.read.text(out["report"]).first()[0])
        labels = {r.sentiment_label: r["count"] for r in spark.read.parquet(out["scored"]).groupBy("sentiment_label").count().collect()}
        assert labels == {"positive": positive, "negative": negative, "neutral": neutral}
        assert report["analysis_method"] == method and report["agreement_rate"] == (agreement and pytest.approx(agreement))
        assert [r["review_id"] for r in report["sample_reviews"]] == [f"r{i}" for i in range(149, 49, -1)]


def test_method_report_agrees_with_the_lexicon_run(spark, sf001):
    rows = {r.method: r for r in jobs.sentiment_method_report_job(spark, sf001).collect()}
    lexicon = sorted(jobs.sentiment_analysis_run_job(spark, sf001).collect(), key=lambda r: (r.review_date, r.seq))
    total = len(lexicon)
    for row in rows.values():
        assert row.positive + row.negative + row.neutral == row.total == total
        assert len(row.sample_reviews) == min(100, total)
    assert rows["model"][1:7] == rows["both"][1:7] and 0 < rows["both"].agreement_rate < 1
    assert rows["model"].agreement_rate is None and rows["lexicon"].agreement_rate is None
    samples = [(r.review_id, r.clean_text, r.sentiment_label, r.sentiment_score) for r in rows["lexicon"].sample_reviews]
    assert samples == [(r.review_id, r.clean_text, r.sentiment_label, r.sentiment_score) for r in lexicon[:100]]
