"""Theme reports over stored reviews against plain pandas versions built on the same tags."""

import numpy as np
import pytest

from reviewlens.plans import jobs

GF = "General Feedback"


@pytest.fixture(scope="module")
def themed(spark, sf01):
    df = jobs.themed_stored(spark, sf01, 101).select("review_id", "bank_name", "review_date", "review_text", "rating", "sentiment_label", "sentiment_score", "identified_themes")
    p = df.toPandas()
    p["themes"] = p["identified_themes"].apply(lambda a: list(dict.fromkeys(a)))
    return p


def _mentions(p, *keep):
    m = p[list(keep) + ["review_id", "themes"]].explode("themes").rename(columns={"themes": "theme"})
    return m[m["theme"].notna()]


def _top(counts, k, group=None):
    keys = ([group] if group else []) + ["mentions", "theme"]
    asc = ([True] if group else []) + [False, True]
    c = counts.sort_values(keys, ascending=asc)
    c["rank"] = c.groupby(group).cumcount() + 1 if group else np.arange(1, len(c) + 1)
    return c[c["rank"] <= k]


def test_theme_distribution(spark, sf01, themed):
    m = _mentions(themed)
    counts = m.groupby("theme").size().rename("mentions").reset_index()
    want = _top(counts, 10)
    got = jobs.theme_distribution_job(spark, sf01).toPandas().sort_values("rank")
    assert list(got["theme"]) == list(want["theme"])
    assert list(got["mentions"]) == list(want["mentions"])
    assert np.allclose(got["percent_of_reviews"], 100 * want["mentions"].values / len(themed))
    assert np.allclose(got["percent_of_mentions"], 100 * want["mentions"].values / len(m))


def _bank_top(themed):
    b = themed[themed["bank_name"].notna()]
    m = _mentions(b, "bank_name")
    counts = m.groupby(["bank_name", "theme"]).size().rename("mentions").reset_index()
    return _top(counts, 5, "bank_name"), counts, b


def test_top_themes_by_bank(spark, sf01, themed):
    top, counts, b = _bank_top(themed)
    got = jobs.top_themes_by_bank_job(spark, sf01).toPandas()
    for bank, g in got.groupby("bank_name"):
        want = top[top["bank_name"] == bank]
        real = g[g["mentions"] > 0].sort_values("rank")
        assert list(real["theme"]) == list(want["theme"]) and list(real["mentions"]) == list(want["mentions"])
        assert set(g["total_reviews"]) == {int((b["bank_name"] == bank).sum())}
        assert set(g["unique_themes"]) == {int((counts["bank_name"] == bank).sum())}
        if len(want) < 2 and GF not in set(want["theme"]):
            assert GF in set(g["theme"])


def test_theme_examples(spark, sf01, themed):
    top, _, b = _bank_top(themed)
    got = jobs.theme_examples_job(spark, sf01).toPandas()
    m = _mentions(b, "bank_name", "review_date", "review_text").sort_values(["review_date", "review_id"])
    for _, row in top.iterrows():
        want = m[(m["bank_name"] == row["bank_name"]) & (m["theme"] == row["theme"])].head(3)
        g = got[(got["bank_name"] == row["bank_name"]) & (got["theme"] == row["theme"])].sort_values("example_rank")
        assert list(g["review_id"]) == list(want["review_id"])
        texts = [t if len(t) <= 100 else t[:100] + "..." for t in want["review_text"]]
        assert list(g["example"]) == texts


def test_overview_and_cooccurrence(spark, sf01, themed):
    o = jobs.theme_overview_job(spark, sf01).first()
    m = _mentions(themed)
    assert o["total_reviews"] == len(themed) and o["unique_themes"] == m["theme"].nunique()
    assert o["themes_per_review"] == pytest.approx(len(m) / len(themed))
    multi = themed[themed["themes"].apply(len) >= 2]
    mm = _mentions(multi)
    top = _top(mm.groupby("theme").size().rename("mentions").reset_index(), 10)["theme"].tolist()
    got = {(r["theme_a"], r["theme_b"]): r["reviews"] for r in jobs.theme_cooccurrence_job(spark, sf01).collect()}
    assert len(got) == len(top) ** 2
    for a in top:
        for c in top:
            want = 0 if a == c else int(multi["themes"].apply(lambda t: a in t and c in t).sum())
            assert got[(a, c)] == want


def test_rating_stats_and_sentiment(spark, sf01, themed):
    m = _mentions(themed, "rating", "sentiment_score", "sentiment_label")
    top5 = _top(m.groupby("theme").size().rename("mentions").reset_index(), 5)["theme"].tolist()
    got = {r["theme"]: r for r in jobs.theme_rating_stats_job(spark, sf01).collect()}
    for t in top5:
        r = m[(m["theme"] == t) & m["rating"].notna()]["rating"].values
        q = np.quantile(r, [0.25, 0.5, 0.75])
        g = got[t]
        assert (g["n"], g["min_rating"], g["max_rating"]) == (len(r), r.min(), r.max())
        assert np.allclose([g["q1"], g["median"], g["q3"]], q)
    sent = jobs.theme_sentiment_job(spark, sf01).toPandas().sort_values("rank")
    agg = m.groupby("theme").agg(mentions=("review_id", "size"), avg_score=("sentiment_score", "mean")).reset_index()
    agg = agg[agg["mentions"] >= 5].sort_values(["avg_score", "theme"], ascending=[False, True])
    assert list(sent["theme"]) == list(agg["theme"])
    labels = {(r["theme"], r["sentiment_label"]): r["reviews"] for r in jobs.theme_label_counts_job(spark, sf01).collect()}
    for t in top5:
        for lab in ("positive", "negative", "neutral"):
            assert labels[(t, lab)] == int(((m["theme"] == t) & (m["sentiment_label"] == lab)).sum())


def test_polarity_reports(spark, sf01, themed):
    m = _mentions(themed, "sentiment_label")
    got = jobs.top_themes_by_polarity_job(spark, sf01).toPandas()
    for lab in ("positive", "negative"):
        ml = m[m["sentiment_label"] == lab]
        want = _top(ml.groupby("theme").size().rename("mentions").reset_index(), 3)
        g = got[got["sentiment_label"] == lab].sort_values("rank")
        assert list(g["theme"]) == list(want["theme"])
        assert np.allclose(g["percent"], 100 * want["mentions"].values / len(ml))
    side = {r["theme"]: (r["positive_mentions"], r["negative_mentions"]) for r in jobs.positive_vs_negative_themes_job(spark, sf01).collect()}
    tops = {lab: _top(m[m["sentiment_label"] == lab].groupby("theme").size().rename("mentions").reset_index(), 5).set_index("theme")["mentions"] for lab in ("positive", "negative")}
    assert set(side) == set(tops["positive"].index) | set(tops["negative"].index)
    for t, (p, n) in side.items():
        assert p == int(tops["positive"].get(t, 0)) and n == int(tops["negative"].get(t, 0))


def test_bank_theme_matrix(spark, sf01, themed):
    top, _, b = _bank_top(themed)
    axis = set(top["theme"])
    got = {(r["bank_name"], r["theme"]): r["mentions"] for r in jobs.bank_theme_matrix_job(spark, sf01).collect()}
    banks = set(b["bank_name"])
    assert set(got) == {(x, t) for x in banks for t in axis}
    own = {(r["bank_name"], r["theme"]): r["mentions"] for _, r in top.iterrows()}
    for k, v in got.items():
        assert v == own.get(k, 0)
