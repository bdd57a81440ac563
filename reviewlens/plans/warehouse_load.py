"""Warehouse load: new banks first, then new scored reviews, insert-if-absent.

The warehouse is a folder holding a ``banks`` and a ``reviews`` table (Parquet). A second
run over the same inputs appends nothing, and a run restarted after a stop appends exactly
the rows still missing, because every append is anti-joined with the table on its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as C
from reviewlens.operators import warehouse as W
from reviewlens.plans.preprocess import preprocess_reviews
from reviewlens.plans.sentiment_run import score_reviews
from reviewlens.sources.landing import collect_app_info
from reviewlens.sources.warehouse import append_new

REVIEW_COLUMNS = ["review_id", "bank_id", "review_text", "rating", "review_date", "sentiment_label", "sentiment_score", "source"]


def load_banks(spark: SparkSession, listings: DataFrame, bank_apps: DataFrame, warehouse_dir: str) -> DataFrame:
    """Adds the banks of the app info that the bank table lacks; returns the added rows."""
    banks_path = f"{warehouse_dir}/banks"
    fresh = W.new_banks(collect_app_info(listings, bank_apps), spark.read.parquet(banks_path))
    return append_new(fresh, banks_path, "bank_name")


def reviews_to_load(scored: DataFrame, bank_apps: DataFrame, banks: DataFrame) -> DataFrame:
    """Scored rows with the configured bank name, first per review id in (review_date, seq)
    order, resolved to a bank id (unmatched rows dropped), in warehouse columns."""
    named = W.attach_bank_name(scored, bank_apps)
    first = C.dedup_keep_first(named.select("review_id", "review_date", "seq", "review_text", "rating", "bank_name", "sentiment_label", "sentiment_score"), ["review_id"], ["review_date", "seq"])
    resolved = W.resolve_bank_id(first, banks)
    return resolved.select(
        "review_id", "bank_id", "review_text", F.col("rating").cast("double").alias("rating"), "review_date", "sentiment_label", F.col("sentiment_score").cast("double").alias("sentiment_score"), "source"
    )


def load_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    lexicon: DataFrame,
    bank_apps: DataFrame,
    listings: DataFrame,
    warehouse_dir: str,
    as_of: str | dt.date,
    threshold: float = 0.5,
) -> DataFrame:
    """Loads banks, then the new scored reviews; returns the appended review rows."""
    load_banks(spark, listings, bank_apps, warehouse_dir)
    banks = spark.read.parquet(f"{warehouse_dir}/banks")
    scored = score_reviews(preprocess_reviews(raw, as_of, ordered=False), lexicon, threshold)
    rows = reviews_to_load(scored, bank_apps, banks)
    return append_new(rows, f"{warehouse_dir}/reviews", "review_id").select(*REVIEW_COLUMNS)
