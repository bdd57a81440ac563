"""Theme tagging and theme reports on small hand-built rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.functions.text import truncate_example
from reviewlens.operators import themes as TH

# A small taxonomy made up for the tests; 'security' sits in two themes.
TAXONOMY = [
    ("Access", 1, "login", "d"),
    ("Access", 1, "security", "d"),
    ("Access", 1, "sign in", "d"),
    ("Support", 4, "service", "d"),
    ("Safety", 7, "SECURITY", "d"),
    ("Fees", 8, "service charge", "d"),
    ("Fees", 8, "charge", "d"),
    ("Design", 3, " screen", "d"),
]


def _tax(spark):
    return spark.createDataFrame(TAXONOMY, "theme string, theme_order int, keyword string, description string")


def _themes(spark, texts, **kw):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "review_id string, review_text string")
    out = TH.assign_themes(df, _tax(spark), **kw).orderBy(F.col("review_id").cast("int"))
    return [r["identified_themes"] for r in out.collect()]


def test_scores_overlap_and_weights(spark):
    df = spark.createDataFrame([("1", "The SERVICE CHARGE is high")], "review_id string, review_text string")
    scores = {r["theme"]: r["score"] for r in TH.theme_scores(df, _tax(spark)).collect()}
    assert scores == {"Fees": 3, "Support": 1}


def test_ties_follow_taxonomy_order(spark):
    assert _themes(spark, ["security first"]) == [["Access", "Safety"]]


def test_no_word_boundaries_and_leading_space(spark):
    assert _themes(spark, ["relogin", "touchscreen", "big screen"]) == [["Access"], ["General Feedback"], ["Design"]]


def test_fallback_and_padding(spark):
    assert _themes(spark, ["hello there", None], min_themes=2) == [["General Feedback", "General Feedback"]] * 2


def test_at_most_three(spark):
    got = _themes(spark, ["login service charge screen"])[0]
    assert got == ["Fees", "Access", "Design"]


def test_examples_are_cut(spark):
    df = spark.createDataFrame([("a" * 100,), ("b" * 101,)], "t string")
    out = [r[0] for r in df.select(truncate_example(F.col("t"))).collect()]
    assert out == ["a" * 100, "b" * 100 + "..."]


def _themed(spark):
    rows = [
        ("r1", "A", "2024-01-01", "x", ["Access", "Fees"], "positive", 0.9, 5.0),
        ("r2", "A", "2024-01-02", "y", ["Access"], "negative", -0.8, 1.0),
        ("r3", "A", "2024-01-03", "z", ["Fees"], "positive", 0.6, 4.0),
        ("r4", "B", "2024-01-01", "w", ["General Feedback"], "neutral", 0.0, 3.0),
    ]
    schema = "review_id string, bank_name string, review_date string, review_text string, identified_themes array<string>, sentiment_label string, sentiment_score double, rating double"
    return spark.createDataFrame(rows, schema)


def test_top_themes_by_bank_pads_only_when_absent(spark):
    top = {(r["bank_name"], r["rank"]): (r["theme"], r["mentions"], r["total_reviews"], r["unique_themes"]) for r in TH.top_themes_by_bank(_themed(spark)).collect()}
    assert top[("A", 1)] == ("Access", 2, 3, 2)
    assert top[("A", 2)] == ("Fees", 2, 3, 2)
    assert top[("B", 1)] == ("General Feedback", 1, 1, 1)
    assert ("B", 2) not in top


def test_cooccurrence_is_symmetric_with_zero_diagonal(spark):
    rows = {(r["theme_a"], r["theme_b"]): r["reviews"] for r in TH.theme_cooccurrence(_themed(spark)).collect()}
    assert rows[("Access", "Fees")] == rows[("Fees", "Access")] == 1
    assert rows[("Access", "Access")] == 0 and rows[("Fees", "Fees")] == 0


def test_overview_counts(spark):
    r = TH.theme_overview(_themed(spark)).first()
    assert (r["total_reviews"], r["reviews_with_themes"], r["unique_themes"]) == (4, 4, 3)
    assert r["themes_per_review"] == 5 / 4


def test_summary_and_metrics(spark):
    themed = _themed(spark)
    top = TH.top_themes_by_bank(themed)
    examples = TH.theme_examples(themed, top)
    summary = {r["bank_name"]: r for r in TH.theme_summary(top, examples).collect()}
    assert summary["A"]["theme_1"] == "Access" and summary["A"]["theme_1_example"] == "x"
    assert summary["A"]["theme_3"] == "" and summary["A"]["theme_3_count"] == 0
    assert summary["A"]["review_with_themes_percentage"] == 100 * 4 / 3
    assert summary["ALL BANKS"]["total_reviews"] == 4 and summary["ALL BANKS"]["unique_themes_count"] == 3
    metrics = {r["bank_name"]: r for r in TH.theme_metrics(top).collect()}
    assert metrics["B"]["second_theme"] == "" and metrics["B"]["second_theme_percentage"] == 0.0


def test_join_form_equals_folded_form(spark, sf001):
    from reviewlens.session import load

    reviews = load(spark, sf001, "stored_reviews").select("review_id", "review_text")
    tax = load(spark, sf001, "theme_keywords")
    folded = sorted(tuple(r) for r in TH.theme_scores(reviews, tax).collect())
    joined = sorted(tuple(r) for r in TH.theme_scores(reviews, tax, cap=0).collect())
    assert folded == joined
    a = {r["review_id"]: r["identified_themes"] for r in TH.assign_themes(reviews, tax).collect()}
    b = {r["review_id"]: r["identified_themes"] for r in TH.assign_themes(reviews, tax, cap=0).collect()}
    assert a == b


def test_a_large_taxonomy_scores_as_plain_substring_tests_do(spark):
    rng = random.Random(3)
    keywords = [("".join(rng.choice("abé ") for _ in range(rng.randrange(1, 6))), rng.randrange(9)) for _ in range(2500)]
    texts = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(60))) for _ in range(50)] + ["", None]
    taxonomy = spark.createDataFrame([(f"t{theme}", theme, kw) for kw, theme in keywords], "theme string, theme_order int, keyword string")
    reviews = spark.createDataFrame(list(enumerate(texts)), "review_id int, review_text string")
    expected = Counter()
    for i, text in enumerate(texts):
        for kw, theme in keywords:
            if kw in (text or ""):
                expected[i, f"t{theme}"] += 2 if len(kw.split()) > 1 else 1
    assert {(r["review_id"], r["theme"]): r["score"] for r in TH.theme_scores(reviews, taxonomy).collect()} == expected
