"""Warehouse refresh: new reviews are added, edited ones replaced, all others kept.

The warehouse is a folder with a ``banks`` table (Parquet) and a ``current_reviews`` table with one
row per review id (a keyed table). A second run over the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import warehouse as W
from reviewlens.plans.preprocess import preprocess_reviews
from reviewlens.plans.sentiment_run import score_reviews
from reviewlens.plans.warehouse_load import REVIEW_COLUMNS, load_banks
from reviewlens.sources.keyed_table import read_keyed, upsert
from reviewlens.sources.reports import write_json_report

# A stored row is edited when one of these differs.
EDITED_COLUMNS = ["review_text", "rating", "review_date"]


def incoming_reviews(scored: DataFrame, bank_apps: DataFrame, banks: DataFrame) -> DataFrame:
    """Scored rows in warehouse columns, for each review id the one with the latest date, then the
    largest ``seq``. Rows without an id and of unknown banks are left out."""
    named = W.attach_bank_name(scored.where("review_id != ''").select("seq", "bank_code", "bank_name", *[c for c in REVIEW_COLUMNS if c not in ("bank_id", "source")]), bank_apps)
    rows = W.resolve_bank_id(named, banks).withColumn("rating", F.col("rating").cast("double"))
    rest = [c for c in REVIEW_COLUMNS if c != "review_id"]
    latest = rows.groupBy("review_id").agg(F.max_by(F.struct(*rest), F.struct("review_date", "seq")).alias("_row"))
    return latest.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def review_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The incoming rows that the table lacks (``change`` 'inserted') or holds in an older form
    ('updated'). A stored row with a later date is never replaced; a missing date is the oldest."""
    before = stored.select(F.col("review_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in EDITED_COLUMNS])
    joined = incoming.join(before, F.col("review_id") == F.col("_id"), "left")
    later = F.coalesce(F.col("_review_date") > F.col("review_date"), F.col("_review_date").isNotNull() & F.col("review_date").isNull())
    same = F.lit(True)
    for c in EDITED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    change = F.when(F.col("_id").isNull(), "inserted").when(~later & ~same, "updated")
    return joined.withColumn("change", change).where("change IS NOT NULL").select(*incoming.columns, "change")


def refresh_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    lexicon: DataFrame,
    bank_apps: DataFrame,
    listings: DataFrame,
    warehouse_dir: str,
    out_dir: str,
    as_of: str | dt.date,
    threshold: float = 0.5,
) -> dict:
    """Adds new banks, then brings the review table up to date with a raw review file.

    Writes the changed rows with their ``change`` and a report of how many rows were inserted,
    updated and kept to ``out_dir``; returns both paths and the three numbers."""
    load_banks(spark, listings, bank_apps, warehouse_dir)
    table, changes_path, report_path = f"{warehouse_dir}/current_reviews", f"{out_dir}/changes", f"{out_dir}/refresh_report"
    scored = score_reviews(preprocess_reviews(raw, as_of, ordered=False), lexicon, threshold)
    incoming = incoming_reviews(scored, bank_apps, spark.read.parquet(f"{warehouse_dir}/banks"))
    review_changes(incoming, read_keyed(spark, table)).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    upsert(changes.drop("change"), table, "review_id")
    counts = changes.agg(F.count_if(F.col("change") == "inserted").alias("inserted"), F.count_if(F.col("change") == "updated").alias("updated")).first().asDict()
    counts["kept"] = read_keyed(spark, table).count() - sum(counts.values())
    write_json_report(spark.createDataFrame([tuple(counts.values())], "inserted long, updated long, kept long"), report_path)
    return {"changes": changes_path, "report": report_path, **counts}


def refreshed_reviews(spark: SparkSession, warehouse_dir: str, changes_path: str) -> DataFrame:
    """The whole review table with what the last refresh did to each row."""
    changes = spark.read.parquet(changes_path).select("review_id", "change")
    rows = read_keyed(spark, f"{warehouse_dir}/current_reviews").join(changes, "review_id", "left")
    return rows.select(*REVIEW_COLUMNS, F.coalesce("change", F.lit("kept")).alias("change"))
