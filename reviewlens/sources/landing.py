"""Landed store data: review fetch batches, app listings and per-bank review files.

A fetch batch is (app_id, country, attempt). The store collector lands one batch per fetch;
these operators turn the landed rows into the collector's flat review table and the app
metadata table, entirely as Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.operators.lookups import join_small
from reviewlens.sources.csv import READ_OPTIONS
from reviewlens.operators.warehouse import STORE_SOURCE

# Store countries in order of preference.
COUNTRY_PREFERENCE = ("et", "us", "gb")
# Defaults the collector writes for missing review fields.
DEFAULT_USER = "Anonymous"
DEFAULT_VERSION = "N/A"
UNKNOWN_BANK = "Unknown"

PAYLOAD_COLUMNS = [
    "reviewId", "app_id", "bank_code", "country", "attempt", "fetched_at", "content", "score", "at",
    "userName", "thumbsUpCount", "replyContent", "repliedAt", "reviewCreatedVersion", "appVersion",
]


def country_rank(col: Column, countries: Sequence[str]) -> Column:
    """1-based position of the country in the preference list, null when not listed."""
    rank = None
    for i, c in enumerate(countries, start=1):
        rank = F.when(col == c, F.lit(i)) if rank is None else rank.when(col == c, F.lit(i))
    return rank


def land_review_payloads(
    payloads: DataFrame,
    bank_apps: DataFrame,
    as_of: str | dt.date,
    n: int = 600,
    countries: Sequence[str] = COUNTRY_PREFERENCE,
) -> DataFrame:
    """The collector's raw review rows: per app, the batch with the smallest attempt and then
    the most preferred country, its ``n`` newest distinct rows, with defaults and bank names.

    Only the chosen batches are deduplicated and ranked; the per-app top-n is a window limit,
    which Spark evaluates partially before the shuffle, so one large app does not load one
    task with all of its rows."""
    p = payloads.select(*[c for c in PAYLOAD_COLUMNS if c in payloads.columns]).withColumn("_cr", country_rank(F.col("country"), countries))
    p = p.where(F.col("_cr").isNotNull())
    chosen = p.groupBy("app_id").agg(F.min(F.struct("attempt", "_cr")).alias("_b")).select("app_id", F.col("_b.attempt").alias("attempt"), F.col("_b._cr").alias("_cr"))
    batch = join_small(p, chosen, ["app_id", "attempt", "_cr"], "left_semi").drop("_cr").distinct()
    rest = [c for c in batch.columns if c not in ("at", "reviewId", "content", "app_id")]
    order = [F.col("at").desc_nulls_last(), F.col("reviewId").asc_nulls_first(), F.col("content").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]
    newest = batch.withColumn("_r", F.row_number().over(Window.partitionBy("app_id").orderBy(*order))).where(F.col("_r") <= n)
    as_of_s = as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)
    names = bank_apps.select("bank_code", F.col("bank_name").alias("_bank_name"))
    out = join_small(newest, names, "bank_code", "left")
    return out.select(
        "app_id",
        F.coalesce("reviewId", F.lit("")).alias("review_id"),
        F.coalesce("content", F.lit("")).alias("review_text"),
        F.col("score").cast("double").alias("rating"),
        F.coalesce(F.date_format("at", "yyyy-MM-dd"), F.lit(as_of_s)).alias("review_date"),
        F.coalesce("userName", F.lit(DEFAULT_USER)).alias("user_name"),
        F.coalesce("thumbsUpCount", F.lit(0)).cast("bigint").alias("thumbs_up"),
        F.coalesce("replyContent", F.lit("")).alias("reply_content"),
        "bank_code",
        F.coalesce("_bank_name", F.lit(UNKNOWN_BANK)).alias("bank_name"),
        F.lit(STORE_SOURCE).alias("source"),
        F.coalesce("reviewCreatedVersion", F.lit(DEFAULT_VERSION)).alias("review_version"),
    )


def collect_app_info(listings: DataFrame, bank_apps: DataFrame, countries: Sequence[str] = COUNTRY_PREFERENCE) -> DataFrame:
    """One metadata row per configured app from its earliest preferred country (then lowest
    attempt, then latest fetch); text defaults to 'N/A', numbers to 0."""
    apps = bank_apps.select("app_id", "bank_code", "bank_name")
    l = listings.withColumn("_cr", country_rank(F.col("country"), countries)).where(F.col("_cr").isNotNull())
    l = join_small(l, apps.select("app_id"), "app_id", "left_semi")
    latest_first = -F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("fetched_at").cast("timestamp_ntz"))
    rank_key = F.struct(F.col("_cr"), F.col("attempt"), latest_first)
    best = l.groupBy("app_id").agg(F.min_by(F.struct("title", "score", "ratings", "review_count", "installs", "country"), rank_key).alias("b"))
    out = join_small(best, apps, "app_id", "inner")
    return out.select(
        "app_id",
        F.coalesce("b.title", F.lit(DEFAULT_VERSION)).alias("title"),
        F.coalesce("b.score", F.lit(0.0)).cast("double").alias("score"),
        F.coalesce("b.ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("b.review_count", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("b.installs", F.lit(DEFAULT_VERSION)).alias("installs"),
        F.col("b.country").alias("country"),
        "bank_code",
        "bank_name",
    )


def union_batches(spark: SparkSession, folders: dict[str, str], schema: StructType, fmt: str = "csv") -> DataFrame:
    """Reads one landed folder per bank code and appends them, duplicates kept. Columns are
    matched by name (folders may order them differently); ``bank_code`` is the folder's code."""
    frames = []
    for code, path in sorted(folders.items()):
        if fmt == "csv":
            raw = spark.read.options(**READ_OPTIONS).csv(path)
        else:
            raw = spark.read.format(fmt).load(path)
        cols = [
            (F.lit(code) if f.name == "bank_code" else (F.col(f.name) if f.name in raw.columns else F.lit(None))).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        frames.append(raw.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
