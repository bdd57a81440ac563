"""Cleaning job: raw review file to the processed review table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as C
from reviewlens.session import spread


def preprocess_reviews(raw: DataFrame, as_of: str | dt.date, observation_in: Observation | None = None, observation_out: Observation | None = None, ordered: bool = True) -> DataFrame:
    """Fills defaults, imputes ratings per bank (medians over all rows, before any filter),
    cleans text, keeps texts longer than 5 characters, normalises dates and drops rows whose
    (review_id, clean_text) appeared at a smaller seq; ordered by (review_date, seq).

    Observations, when given, count the rows entering and leaving the dedup, so the number
    of removed duplicates is known after the result is written without another pass."""
    df = C.validate_input(raw, require_rows=False)
    df = C.impute_rating(df)
    df = C.fill_defaults(df)
    df = spread(df)
    df = C.add_clean_text(df)
    df = C.filter_short_reviews(df)
    df = C.normalize_dates(df, as_of)
    if observation_in is not None:
        df = df.observe(observation_in, F.count(F.lit(1)).alias("rows"))
    df = C.dedup_keep_first(df, ["review_id", "clean_text"], ["seq"])
    if observation_out is not None:
        df = df.observe(observation_out, F.count(F.lit(1)).alias("rows"))
    return df.orderBy("review_date", "seq") if ordered else df


def run_preprocessing(spark: SparkSession, raw: DataFrame, out_dir: str, as_of: str | dt.date) -> dict:
    """Validates the raw table, writes its missing-value profile, then the processed table
    ordered by date and a report with the number of duplicates removed; returns the output
    paths and that number."""
    raw = C.validate_input(raw, require_rows=True)
    profile_path = f"{out_dir}/missing_profile"
    C.missing_profile(raw).write.mode("overwrite").parquet(profile_path)
    before, after = Observation("before_dedup"), Observation("after_dedup")
    # Sorting reads its input twice, so the cleaned rows are written once before they are sorted.
    cleaned_path = f"{out_dir}/cleaned_reviews"
    preprocess_reviews(raw, as_of, before, after, ordered=False).write.mode("overwrite").parquet(cleaned_path)
    removed, rows = before.get["rows"] - after.get["rows"], after.get["rows"]
    processed_path = f"{out_dir}/processed_reviews"
    spark.read.parquet(cleaned_path).orderBy("review_date", "seq").write.mode("overwrite").parquet(processed_path)
    report_path = f"{out_dir}/cleaning_report"
    spark.createDataFrame([(removed, rows)], "duplicates_removed long, rows long").write.mode("overwrite").json(report_path)
    return {"missing_profile": profile_path, "processed": processed_path, "report": report_path, "duplicates_removed": removed, "rows": rows}
