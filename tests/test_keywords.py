"""Tokens, n-grams and TF-IDF against hand-computed values and a plain-Python version."""

import collections
import math
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators import keywords as K
from reviewlens.plans import jobs
from reviewlens.session import load


def test_tokens_keep_only_ascii_words(spark):
    df = spark.createDataFrame([("Café 2fa login, Cafe the_app",)], "t string")
    assert df.select(T.ascii_word_tokens(F.col("t"), ["the"])).first()[0] == ["login", "cafe"]


def test_ngrams_cover_short_lists(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "w array<string>")
    got = [sorted(r[0]) for r in df.select(T.ngrams(F.col("w"), 3)).collect()]
    assert got == [[], ["a"], sorted(["a", "b", "c", "a b", "b c", "a b c"])]


def test_tfidf_hand_case(spark):
    docs = spark.createDataFrame([("1", "aa bb"), ("2", "aa bb"), ("3", "aa cc")], "review_id string, review_text string")
    stops = spark.createDataFrame([("the",)], "word string")
    w = {(r["review_id"], r["term"]): r["weight"] for r in K.tfidf_weights(docs, stops, max_n=1).collect()}
    assert w[("1", "aa")] == pytest.approx(0.6134, abs=1e-4)
    assert w[("1", "bb")] == pytest.approx(0.7898, abs=1e-4)
    assert w[("3", "aa")] == pytest.approx(1.0)
    assert ("3", "cc") not in w


def _plain_tfidf(tables_dir):
    rows = duckdb.sql(f"select review_id, review_text from '{tables_dir}/stored_reviews.parquet'").fetchall()
    stops = {r[0] for r in duckdb.sql(f"select word from '{tables_dir}/stopwords.parquet'").fetchall()}
    docs = {}
    for rid, text in rows:
        words = [w for w in re.findall(r"[^\W]+", (text or "").lower()) if re.fullmatch(r"[a-z]+", w) and w not in stops and len(w) >= 2]
        terms = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        docs[rid] = collections.Counter(terms)
    df, total = collections.Counter(), collections.Counter()
    for c in docs.values():
        for k, v in c.items():
            df[k] += 1
            total[k] += v
    vocab = sorted([k for k in df if df[k] >= 2], key=lambda k: (-total[k], k))[:5000]
    idf = {k: math.log((1 + len(rows)) / (1 + df[k])) + 1 for k in vocab}
    weights = {}
    for rid, c in docs.items():
        raw = {k: v * idf[k] for k, v in c.items() if k in idf}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        weights.update({(rid, k): x / norm for k, x in raw.items()})
    return vocab, weights


def test_tfidf_matches_plain_python(spark, sf01):
    vocab, weights = _plain_tfidf(sf01)
    got_vocab = [r["term"] for r in jobs.ngram_vocabulary_job(spark, sf01).orderBy(F.col("total_count").desc(), "term").collect()]
    assert got_vocab == vocab
    got = {(r["review_id"], r["term"]): r["weight"] for r in jobs.tfidf_weights_job(spark, sf01).collect()}
    assert got.keys() == weights.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in weights.items())


def test_review_keywords_are_top_ten(spark, sf01):
    _, weights = _plain_tfidf(sf01)
    per = collections.defaultdict(list)
    for (rid, term), w in weights.items():
        per[rid].append((-w, term))
    got = {r["review_id"]: r["keywords"] for r in jobs.review_keywords_job(spark, sf01).collect()}
    for rid, kws in got.items():
        want = [t for _, t in sorted(per.get(rid, []))[:10]]
        assert kws == want, rid


def test_small_vocabulary_keeps_the_most_frequent_terms(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["aa", "bb", "cc", "dd", "ee"], weights=[5, 4, 3, 1, 1], k=rng.randint(0, 9))) for _ in range(40)]
    df, total = collections.Counter(), collections.Counter()
    for text in texts:
        words = text.split()
        terms = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        total.update(terms)
        df.update(set(terms))
    best = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))
    docs = spark.createDataFrame(list(enumerate(texts)), "review_id int, review_text string")
    words = K.document_words(docs, spark.createDataFrame([], "word string"))
    for size in (1, 4, 12, 30, 500):
        got = {r["term"]: (r["df"], r["total_count"]) for r in K.ngram_vocabulary(words, max_terms=size).collect()}
        assert got == {t: (df[t], total[t]) for t in best[:size]}


def test_linguistic_keywords_with_a_long_stop_list(spark, sf01):
    docs = load(spark, sf01, "stored_reviews").select("review_id", "review_text")
    tables = [load(spark, sf01, name) for name in ("parsed_reviews", "stopwords", "lemma_forms")]
    short = {r["review_id"]: r["keywords"] for r in K.parsed_keywords(docs, *tables).collect()}
    long = {r["review_id"]: r["keywords"] for r in K.parsed_keywords(docs, *tables, cap=3).collect()}
    assert short == long and any(short.values())


def test_lemmas_and_corpus_keywords(spark, sf01):
    tokens = spark.createDataFrame([("1", ["apps", "crashed", "apps"]), ("2", [])], "review_id string, tokens array<string>")
    forms = spark.createDataFrame([("apps", "app"), ("crashed", "crash")], "form string, lemma string")
    assert {r["review_id"]: r["lemmas"] for r in K.lemmatize(tokens, forms).collect()} == {"1": ["app", "crash", "app"], "2": []}
    totals = collections.Counter()
    for (_, term), weight in _plain_tfidf(sf01)[1].items():
        totals[term] += weight
    got = jobs.corpus_keywords_job(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 51))
    assert [r["total_weight"] for r in got] == pytest.approx(sorted(totals.values(), reverse=True)[:50])
    assert all(r["total_weight"] == pytest.approx(totals[r["term"]]) for r in got)


def test_both_keyword_lists_of_reviews_too_large_to_broadcast(spark, tmp_path):
    # Reviews made up for the test.
    docs = spark.createDataFrame([("parsed", "slow login page"), ("plain", "slow login page"), ("other", "slow login")], "review_id string, review_text string")
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    parse = "review_id string, tokens array<struct<text:string,lemma:string,pos:string>>, noun_chunks array<string>, entities array<struct<text:string,label:string>>"
    parsed = spark.createDataFrame([("parsed", [("page", "page", "NOUN")], ["login page"], [])], parse)
    parsed.write.parquet(f"{tmp_path}/parsed")
    parsed = spark.read.parquet(f"{tmp_path}/parsed")
    stops, lemmas = spark.createDataFrame([("the",)], "word string"), spark.createDataFrame([("pages", "page")], "form string, lemma string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r["review_id"]: r["keywords"] for r in K.extract_keywords(docs, stops, lemmas, "both", parsed=parsed).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    tfidf = {r["review_id"]: r["keywords"] for r in K.review_keywords(docs, stops).collect()}
    assert got == {
        "parsed": tfidf["parsed"] + ["login page", "page"],
        "plain": tfidf["plain"] + ["slow login page", "slow", "login", "page"],
        "other": tfidf["other"] + ["slow login", "slow", "login"],
    }
