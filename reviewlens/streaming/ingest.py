"""Payload ingest stream: one current row per review id, restartable from its checkpoint.

Landed payload files are read as a stream with a fixed schema. Each micro-batch updates the review
table, a keyed table: of a review's stored row and its new versions, the current version stays
(latest ``at``, null oldest, then latest ``fetched_at``, smallest country, smallest attempt), with
the first fetch time of all. The choice does not depend on the order or grouping of arrival, so a
batch replayed after a failure changes nothing, and the stream keeps no state besides the table.
Rows without an id go to a quarantine table, as one partition per batch that a replay replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.schemas import REVIEW_PAYLOADS
from reviewlens.sources.keyed_table import read_keyed, upsert

CURRENT_COLUMNS = ["app_id", "bank_code", "content", "score", "at", "fetched_at", "thumbsUpCount", "replyContent", "reviewCreatedVersion"]
VERSION_COLUMNS = [*CURRENT_COLUMNS, "country", "attempt"]
_EPOCH = dt.datetime(1970, 1, 1)


def _micros(col: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col)


def version_order() -> Column:
    """Ascending key whose minimum is the current version of a review. Rows equal in time,
    country and attempt are ordered by their other columns, so the choice does not depend on
    arrival order."""
    return F.struct(
        F.col("at").isNull().alias("no_at"),
        (-_micros(F.col("at"))).alias("at_desc"),
        (-_micros(F.col("fetched_at"))).alias("fetched_desc"),
        F.col("country"),
        F.col("attempt"),
        F.col("content"),
        F.col("app_id"),
        F.col("bank_code"),
        F.col("score"),
        F.col("thumbsUpCount"),
        F.col("replyContent"),
        F.col("reviewCreatedVersion"),
    )


def has_review_id() -> Column:
    return F.col("reviewId").isNotNull() & (F.col("reviewId") != "")


def read_payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEW_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def as_versions(payloads: DataFrame) -> DataFrame:
    """Payload rows with a review id, as rows of the review table."""
    return payloads.where(has_review_id()).select(F.col("reviewId").alias("review_id"), *VERSION_COLUMNS, F.col("fetched_at").alias("first_fetched_at"))


def current_versions(versions: DataFrame) -> DataFrame:
    """Of all versions of each review, the current one, with the earliest fetch time of any."""
    rest = [c for c in versions.columns if c not in ("review_id", "first_fetched_at")]
    chosen = versions.groupBy("review_id").agg(F.min_by(F.struct(*rest), version_order()).alias("_current"), F.min("first_fetched_at").alias("first_fetched_at"))
    return chosen.select("review_id", *[F.col(f"_current.{c}").alias(c) for c in rest], "first_fetched_at")


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes a micro-batch as its own partition, replacing it when the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_payload_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Starts the review upsert stream and the quarantine stream; both run until the files
    present at start are processed."""
    stream = read_payload_stream(spark, source, max_files_per_trigger)
    upsert_stream = (
        stream.writeStream.foreachBatch(lambda df, batch_id: upsert(as_versions(df), f"{table_dir}/reviews", "review_id", current_versions))
        .option("checkpointLocation", f"{checkpoint_dir}/reviews")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        stream.where(~has_review_id() | F.col("reviewId").isNull())
        .writeStream.foreachBatch(lambda df, batch_id: write_batch_partition(df, f"{table_dir}/quarantine", batch_id))
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [upsert_stream, quarantine]


def current_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The review table: one current row per review id."""
    return read_keyed(spark, f"{table_dir}/reviews").select("review_id", *CURRENT_COLUMNS[:6], "first_fetched_at", *CURRENT_COLUMNS[6:])


def quarantined_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(REVIEW_PAYLOADS).parquet(f"{table_dir}/quarantine")


def run_payload_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes the files present now (resuming from the checkpoint) and returns the table."""
    for q in start_payload_ingest(spark, source, table_dir, checkpoint_dir, max_files_per_trigger):
        q.awaitTermination()
    return current_reviews(spark, table_dir)
