"""Running theme mention counts per app over the payload stream.

Each review counts once, under the themes of its current version. A keyed table holds each review's
current app and themes. A micro-batch rewrites the buckets of the reviews it brings, and then the
counts of these buckets, which are kept apart for each bucket. The counts of an app are the sums over
the buckets. As both tables follow from the reviews alone, a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.themes import assign_themes
from reviewlens.sources.keyed_table import bucket_rows, upsert
from reviewlens.streaming.ingest import as_versions, current_versions, read_payload_stream


def update_counts(payloads: DataFrame, taxonomy: DataFrame, table_dir: str) -> None:
    """Brings the reviews' themes and the counts up to date with new payload rows."""
    spark = payloads.sparkSession
    tagged = assign_themes(current_versions(as_versions(payloads)), taxonomy, "content", "themes")
    touched = upsert(tagged, f"{table_dir}/review_themes", "review_id", current_versions)
    if not touched:
        return
    rows = bucket_rows(spark, f"{table_dir}/review_themes", touched).select("bucket", "app_id", F.explode(F.array_distinct("themes")).alias("theme"))
    counts = rows.groupBy("bucket", "app_id", "theme").agg(F.count(F.lit(1)).alias("reviews"))
    counts.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{table_dir}/counts")


def run_theme_mentions(spark: SparkSession, source: str, taxonomy: DataFrame, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes the payload files present now (resuming from the checkpoint) and returns the
    counts: one row per (app_id, theme) with at least one review."""
    query = (
        read_payload_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: update_counts(df, taxonomy, table_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/theme_mentions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_counts(spark, table_dir)


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{table_dir}/counts")
    return counts.groupBy("app_id", "theme").agg(F.sum("reviews").cast("bigint").alias("reviews"))
