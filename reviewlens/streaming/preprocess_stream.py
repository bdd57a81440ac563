"""Review cleaning as a stream over arriving raw review files.

Per micro-batch the row-level work runs once: defaults, text cleaning, the length filter and
date parsing; kept rows land as the batch's partition, and the batch's (bank, rating) counts
land beside them, so bank medians can later be taken over every row that ever arrived.
Partitions are replaced when a batch is replayed, which makes restarts exact. Finishing
takes the first row per (review_id, clean_text) by seq across all batches and imputes null
ratings from the medians of the summed counts, giving the same table as the batch job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as C
from reviewlens.operators.lookups import join_small
from reviewlens.schemas import RAW_REVIEWS
from reviewlens.streaming.ingest import write_batch_partition

OUTPUT_COLUMNS = ["seq", "review_id", "rating", "review_date", "bank_name", "clean_text", "text_length"]


def land_batch(batch: DataFrame, batch_id: int, landing_dir: str, as_of: str | dt.date) -> None:
    rating_counts = batch.where(F.col("bank_name").isNotNull() & F.col("rating").isNotNull()).groupBy("bank_name", "rating").agg(F.count(F.lit(1)).alias("n"))
    write_batch_partition(rating_counts, f"{landing_dir}/rating_counts", batch_id)
    rows = C.normalize_dates(C.filter_short_reviews(C.add_clean_text(C.fill_defaults(batch))), as_of)
    write_batch_partition(rows, f"{landing_dir}/rows", batch_id)


def finish(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The processed table from everything landed so far, ordered by (review_date, seq)."""
    counts = spark.read.parquet(f"{landing_dir}/rating_counts").groupBy("bank_name", "rating").agg(F.sum("n").alias("n"))
    medians = counts.groupBy("bank_name").agg(F.percentile("rating", 0.5, F.col("n")).alias("_median"))
    rows = spark.read.parquet(f"{landing_dir}/rows").drop("batch_id")
    first = C.dedup_keep_first(rows, ["review_id", "clean_text"], ["seq"])
    imputed = join_small(first, medians, "bank_name", "left").withColumn("rating", F.coalesce(F.col("rating"), F.col("_median"))).drop("_median")
    return imputed.select(*OUTPUT_COLUMNS).orderBy("review_date", "seq")


def run_preprocess_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, as_of: str | dt.date, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lands the raw review files present now (resuming from the checkpoint), then writes and
    returns the processed table."""
    reader = spark.readStream.schema(RAW_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing = f"{out_dir}/landing"
    q = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: land_batch(df, batch_id, landing, as_of))
        .option("checkpointLocation", f"{checkpoint_dir}/preprocess")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    path = f"{out_dir}/processed_reviews"
    finish(spark, landing).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("review_date", "seq")
