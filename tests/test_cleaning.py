"""Cleaning operators on small hand-built rows, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.dates import parse_review_date
from reviewlens.operators import cleaning as C
from reviewlens.plans.preprocess import preprocess_reviews

RAW_COLUMNS = "seq bigint, review_id string, review_text string, rating double, review_date string, bank_code string, bank_name string, source string, reply_content string, review_version string"


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_clean_text_cases(spark):
    cases = {
        "GREAT app!! http://x.co/a now": "great app!! now",
        "good\U0001F600app": "goodapp",
        "good❤app": "good app",
        "don't": "don t",
        "  Très   bien,\tit's\nfine  ": "tr s bien, it s fine",
        "visit www.example.com/x today": "visit today",
        "日本語のレビュー": "",
        None: "",
    }
    for raw, want in cases.items():
        assert _one(spark, T.clean_text, raw) == want, raw


def test_clean_text_laws(spark):
    texts = ["A  B", "ÀÉÎ x", "x y", "ok!!  ?", "\U0001F680rocket\U0001F680", "tab\there"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(T.clean_text(F.col("v")).alias("c"))
    for (c,) in df.collect():
        assert c == c.strip() and "  " not in c and c == c.lower()
        assert all(ch in "abcdefghijklmnopqrstuvwxyz0123456789.,!? " for ch in c)


def test_strip_punctuation_keeps_unicode_letters(spark):
    assert _one(spark, T.strip_punctuation, "Don't stop, café!") == "dont stop café"
    assert _one(spark, T.strip_punctuation, None) is None


def test_short_reviews_are_dropped(spark):
    df = spark.createDataFrame([("worst",), ("worst!",), (None,)], "review_text string")
    kept = C.filter_short_reviews(C.add_clean_text(df)).collect()
    assert [(r["clean_text"], r["text_length"]) for r in kept] == [("worst!", 6)]


def test_dates(spark):
    as_of = dt.date(2024, 2, 1)
    cases = {
        "2025-12-02 10:00:00": dt.date(2025, 12, 2),
        "2025-02-30": as_of,
        "2024-02-29": dt.date(2024, 2, 29),
        "15/11/2024": dt.date(2024, 11, 15),
        "31/02/2024": as_of,
        "2024-02-03T23:30:00+03:00": dt.date(2024, 2, 3),
        " 2024-01-01": as_of,
        "not a date": as_of,
        None: as_of,
    }
    for raw, want in cases.items():
        assert _one(spark, lambda c: parse_review_date(c, as_of), raw) == want, raw


def test_median_imputation(spark):
    rows = [(1, "A", 1.0), (2, "A", 2.0), (3, "A", 5.0), (4, "A", 5.0), (5, "A", None), (6, "B", None), (7, None, None)]
    df = spark.createDataFrame(rows, "seq bigint, bank_name string, rating double")
    out = {r["seq"]: (r["rating"], r["imputed"]) for r in C.impute_rating(df, flag_column="imputed").collect()}
    assert out[5] == (3.5, True)
    assert out[6] == (None, False)
    assert out[7] == (None, False)
    assert out[1] == (1.0, False)


def test_dedup_keeps_smallest_seq_and_null_key(spark):
    rows = [(3, "a", "x"), (1, "a", "y"), (2, None, "z"), (5, None, "w"), (4, "b", "v")]
    df = spark.createDataFrame(rows, "seq bigint, review_id string, t string")
    out = sorted((r["seq"], r["review_id"]) for r in C.dedup_keep_first(df, ["review_id"]).collect())
    assert out == [(1, "a"), (2, None), (4, "b")]


def test_validate_input(spark):
    import pytest

    df = spark.createDataFrame([(1, "r")], "seq bigint, review_id string")
    with pytest.raises(C.ValidationError, match="review_text"):
        C.validate_input(df)
    empty = spark.createDataFrame([], RAW_COLUMNS)
    with pytest.raises(C.ValidationError, match="no rows"):
        C.validate_input(empty)


def test_preprocess_drops_repeats_after_cleaning(spark):
    rows = [
        (1, "r1", "Great app, works well", None, "2024-05-01", "B1", "Bank", "s", None, None),
        (2, "r1", "GREAT app,   works well!!", 4.0, "2024-05-02", "B1", "Bank", "s", "", "1.0"),
        (3, "r1", "great app, works well", 2.0, "bad", "B1", "Bank", "s", None, None),
        (4, "r2", "tiny", 5.0, None, "B1", "Bank", "s", None, None),
    ]
    df = spark.createDataFrame(rows, RAW_COLUMNS)
    out = preprocess_reviews(df, "2024-02-01").collect()
    assert [r["seq"] for r in out] == [1, 2]
    first = out[0]
    assert first["rating"] == 4.0 and first["reply_content"] == "" and first["review_version"] == "N/A"
