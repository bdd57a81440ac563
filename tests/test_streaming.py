"""Streams over files that arrive in two waves, with a restart in between, end with the same
tables as the batch definitions."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from reviewlens.operators.themes import assign_themes
from reviewlens.plans.preprocess import preprocess_reviews
from reviewlens.session import load
from reviewlens.streaming.ingest import run_payload_ingest
from reviewlens.streaming.preprocess_stream import OUTPUT_COLUMNS, run_preprocess_stream
from reviewlens.streaming.theme_mentions import run_theme_mentions


def _waves(df, source, key):
    wave = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(2))
    for w in (0, 1):
        df.where(wave == w).repartition(3).write.mode("append").parquet(source)
        yield


def test_preprocess_stream_equals_batch(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-pre-")
    raw = load(spark, sf01, "raw_reviews")
    for _ in _waves(raw, os.path.join(root, "src"), ["seq"]):
        got = run_preprocess_stream(spark, os.path.join(root, "src"), os.path.join(root, "out"), os.path.join(root, "ckpt"), "2024-02-01", max_files_per_trigger=2)
    want = preprocess_reviews(raw, "2024-02-01").select(*OUTPUT_COLUMNS)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def _current_versions_pandas(tables_dir):
    p = pd.read_parquet(os.path.join(tables_dir, "review_payloads.parquet"))
    p = p[p["reviewId"].notna() & (p["reviewId"] != "")].copy()
    first = p.groupby("reviewId")["fetched_at"].min()
    p["_no_at"] = p["at"].isna()
    p = p.sort_values(["reviewId", "_no_at", "at", "fetched_at", "country", "attempt", "content"], ascending=[True, True, False, False, True, True, True], na_position="first")
    cur = p.groupby("reviewId").head(1).set_index("reviewId")
    cur["first_fetched_at"] = first
    return cur


def test_payload_ingest_keeps_current_versions(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    payloads = load(spark, sf01, "review_payloads")
    for _ in _waves(payloads, os.path.join(root, "src"), ["app_id", "country", "attempt", "fetched_at"]):
        got = run_payload_ingest(spark, os.path.join(root, "src"), os.path.join(root, "table"), os.path.join(root, "ckpt"), max_files_per_trigger=2)
    want = _current_versions_pandas(sf01)
    rows = {r["review_id"]: r for r in got.collect()}
    assert set(rows) == set(want.index)
    for rid, w in want.iterrows():
        r = rows[rid]
        assert (r["app_id"], r["content"], r["fetched_at"], r["first_fetched_at"]) == (w["app_id"], None if pd.isna(w["content"]) else w["content"], w["fetched_at"].to_pydatetime(), w["first_fetched_at"].to_pydatetime())


def test_theme_mentions_count_current_versions(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-themes-")
    payloads = load(spark, sf01, "review_payloads")
    taxonomy = load(spark, sf01, "theme_keywords")
    for _ in _waves(payloads, os.path.join(root, "src"), ["app_id", "country", "attempt", "fetched_at"]):
        got = run_theme_mentions(spark, os.path.join(root, "src"), taxonomy, os.path.join(root, "table"), os.path.join(root, "ckpt"), max_files_per_trigger=2)
    cur = _current_versions_pandas(sf01).reset_index()[["reviewId", "app_id", "content"]]
    themed = assign_themes(spark.createDataFrame(cur), taxonomy, "content")
    want = themed.select("app_id", F.explode(F.array_distinct("identified_themes")).alias("theme")).groupBy("app_id", "theme").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
