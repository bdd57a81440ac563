"""Landing, app info, word counts and histograms against plain Python versions."""

import collections
import math
import os
import re

import numpy as np
import pandas as pd

from reviewlens.plans import jobs


def _payloads(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "review_payloads.parquet"))


def test_land_review_payloads(spark, sf01):
    p = _payloads(sf01).drop_duplicates()
    rank = {"et": 1, "us": 2, "gb": 3}
    p = p[p["country"].isin(rank)].copy()
    p["cr"] = p["country"].map(rank)
    chosen = p.sort_values(["attempt", "cr"]).groupby("app_id").head(1)[["app_id", "attempt", "cr"]]
    batch = p.merge(chosen, on=["app_id", "attempt", "cr"])
    want = collections.Counter()
    for app, g in batch.groupby("app_id"):
        g = g.assign(_no_at=g["at"].isna()).sort_values(["_no_at", "at", "reviewId", "content"], ascending=[True, False, True, True], na_position="first")
        for _, r in g.head(600).iterrows():
            want[(app, r["reviewId"] if isinstance(r["reviewId"], str) else "", r["score"] if not pd.isna(r["score"]) else None)] += 1
    got = collections.Counter((r["app_id"], r["review_id"], None if r["rating"] is None else int(r["rating"])) for r in jobs.land_review_payloads_job(spark, sf01).collect())
    assert got == want


def test_collect_app_info(spark, sf01):
    apps = pd.read_parquet(os.path.join(sf01, "bank_apps.parquet"))
    lst = pd.read_parquet(os.path.join(sf01, "app_listings.parquet"))
    rank = {"et": 1, "us": 2, "gb": 3}
    lst = lst[lst["country"].isin(rank) & lst["app_id"].isin(apps["app_id"])].copy()
    lst["cr"] = lst["country"].map(rank)
    best = lst.sort_values(["cr", "attempt", "fetched_at"], ascending=[True, True, False]).groupby("app_id").head(1).set_index("app_id")
    got = {r["app_id"]: r for r in jobs.collect_app_info_job(spark, sf01).collect()}
    assert set(got) == set(best.index)
    for app, w in best.iterrows():
        g = got[app]
        assert g["country"] == w["country"]
        assert g["title"] == (w["title"] if isinstance(w["title"], str) else "N/A")
        assert g["ratings"] == (0 if pd.isna(w["ratings"]) else int(w["ratings"]))


def _stored(tables_dir):
    r = pd.read_parquet(os.path.join(tables_dir, "stored_reviews.parquet"))
    b = pd.read_parquet(os.path.join(tables_dir, "stored_banks.parquet"))
    return r.merge(b[["bank_id", "bank_name"]], on="bank_id", how="left")


def _words(text):
    if text is None:
        return []
    return [w for w in re.sub(r"[^\w\s]", "", text.lower()).split() if w]


def test_drivers_and_pain_points(spark, sf01):
    r = _stored(sf01)
    got = {(x["bank_name"], x["kind"], x["rank"]): (x["word"], x["count"]) for x in jobs.drivers_and_pain_points_job(spark, sf01).collect()}
    want = {}
    for (bank, kind), g in [((b, "driver"), g[g["rating"] >= 4]) for b, g in r.groupby("bank_name")] + [((b, "pain_point"), g[g["rating"] <= 2]) for b, g in r.groupby("bank_name")]:
        c = collections.Counter(w for t in g["review_text"] for w in _words(t) if len(w) > 3)
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5], start=1):
            want[(bank, kind, i)] = (w, n)
    assert got == want


def test_word_frequencies_all_scope(spark, sf01):
    r = _stored(sf01)
    stops = set(pd.read_parquet(os.path.join(sf01, "stopwords.parquet"))["word"])
    c = collections.Counter(w for t in r["review_text"] for w in _words(t) if w not in stops)
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [x for x in jobs.word_frequencies_job(spark, sf01).collect() if x["scope"] == "all"]
    got = [(x["word"], x["count"]) for x in sorted(rows, key=lambda x: x["rank"])]
    assert got == want
    assert [x["rank"] for x in sorted(rows, key=lambda x: x["rank"])] == list(range(1, len(want) + 1))


def test_score_histogram(spark, sf01):
    s = pd.read_parquet(os.path.join(sf01, "stored_reviews.parquet"))["sentiment_score"].dropna().values
    lo, hi = s.min(), s.max()
    width = (hi - lo) / 30
    got = {r["bin"]: r["count"] for r in jobs.score_histogram_job(spark, sf01).collect()}
    want = collections.Counter()
    for v in s:
        b = min(30, math.floor((v - lo) / width) + 1)
        lower = lo + (b - 1) * width
        assert lower <= v and (v < lower + width or b == 30)
        want[b] += 1
    assert got == {i: want.get(i, 0) for i in range(1, 31)}


def test_length_density(spark, sf01):
    r = _stored(sf01)
    got = jobs.length_density_job(spark, sf01).toPandas()
    for bank, g in r[r["review_text"].notna() & r["bank_name"].notna()].groupby("bank_name"):
        x = g["review_text"].str.len().values.astype(float)
        if len(x) < 2 or x.min() == x.max():
            assert bank not in set(got["bank_name"])
            continue
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        gb = got[got["bank_name"] == bank].sort_values("point")
        assert np.allclose(gb["x"].values, grid) and np.allclose(gb["density"].values, dens, rtol=1e-9)
