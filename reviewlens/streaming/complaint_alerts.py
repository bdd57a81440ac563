"""Alerts for days on which an app gets far more low ratings than usual, over the payload stream.

A keyed table holds the apps and days on which each review was a complaint. A micro-batch rewrites the
buckets of the reviews it brings and their daily counts, and then the alerts, which have one row per app
and day. All follow from the set of complaints alone, so repeated rows, replayed batches and the order
of arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.keyed_table import bucket_rows, read_replaced, replace_table, upsert
from reviewlens.sources.warehouse import table_exists
from reviewlens.streaming.ingest import has_review_id, read_payload_stream

MOST_STARS = 2
USUAL_DAYS = 28
ALERTS = "app_id string, day date, complaints bigint, usual double, alert boolean"


def complaints_by_review(payloads: DataFrame) -> DataFrame:
    """(review_id, complaints): the distinct apps and days of each review's low ratings."""
    low = payloads.where(has_review_id() & (F.col("score") <= MOST_STARS) & F.col("at").isNotNull())
    return low.groupBy(F.col("reviewId").alias("review_id")).agg(F.collect_set(F.struct("app_id", F.to_date("at").alias("day"))).alias("complaints"))


def _united(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("review_id").agg(F.array_distinct(F.flatten(F.collect_list("complaints"))).alias("complaints"))


def daily_alerts(counts: DataFrame, least: int = 5, times_usual: int = 3) -> DataFrame:
    """Alerts from ``(app_id, day, complaints)``. ``usual`` is the mean of the ``USUAL_DAYS`` days
    before, days without complaints included. A day alerts with at least ``least`` complaints and more
    than ``times_usual`` times the usual number, once the app's first complaint is that many days old."""
    app = Window.partitionBy("app_id")
    before = app.orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    dated = counts.withColumn("recent", F.coalesce(F.sum("complaints").over(before), F.lit(0))).withColumn("first", F.min("day").over(app))
    unusual = F.col("complaints") * USUAL_DAYS > F.col("recent") * times_usual
    known = F.date_diff("day", "first") >= USUAL_DAYS
    return dated.select("app_id", "day", "complaints", (F.col("recent") / USUAL_DAYS).alias("usual"), ((F.col("complaints") >= least) & unusual & known).alias("alert"))


def update_alerts(payloads: DataFrame, table_dir: str) -> None:
    """Brings complaints, daily counts and alerts up to date with new payload rows."""
    spark = payloads.sparkSession
    touched = upsert(complaints_by_review(payloads), f"{table_dir}/complaints", "review_id", _united)
    if not touched:
        return
    days = bucket_rows(spark, f"{table_dir}/complaints", touched).select("bucket", F.explode("complaints").alias("c")).select("bucket", "c.*")
    counts = days.groupBy("bucket", "app_id", "day").agg(F.count(F.lit(1)).alias("complaints"))
    counts.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{table_dir}/counts")
    totals = spark.read.parquet(f"{table_dir}/counts").groupBy("app_id", "day").agg(F.sum("complaints").alias("complaints"))
    replace_table(daily_alerts(totals), f"{table_dir}/alerts")


def run_complaint_alerts(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes the payload files present now (resuming from the checkpoint) and returns the
    alerts table, which is empty while there are no complaints."""
    query = (
        read_payload_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: update_alerts(df, table_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/complaint_alerts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table_exists(spark, f"{table_dir}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return read_replaced(spark, f"{table_dir}/alerts")
