"""Sentiment job: score processed reviews and write the scored table, summary and report."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import threshold_label
from reviewlens.operators import metrics as M
from reviewlens.operators.sentiment import lexicon_sentiment, score_sentiment
from reviewlens.sources.reports import write_json_report

EXAMPLES = 100
EXAMPLE_COLUMNS = ["review_id", "bank_name", "rating", "clean_text", "sentiment_label", "sentiment_score"]
SCORED_COLUMNS = ["seq", "review_id", "bank_name", "rating", "review_date", "clean_text", "sentiment_score", "sentiment_label"]


def score_reviews(processed: DataFrame, lexicon: DataFrame, threshold: float = 0.5, text_column: str = "clean_text") -> DataFrame:
    """Adds the lexicon score of the cleaned text and its strict threshold label."""
    scored = lexicon_sentiment(processed, lexicon, text_column, "sentiment_score", "_hits").drop("_hits")
    return scored.withColumn("sentiment_label", threshold_label(F.col("sentiment_score"), threshold))


def rows_as_array(df: DataFrame, order: list[str]) -> F.Column:
    """All (aggregated, small) rows of ``df`` as one sorted array of structs."""
    key = F.struct(*[F.col(c) for c in order], F.struct("*").alias("_row"))
    return df.select(F.transform(F.array_sort(F.collect_list(key)), lambda s: s["_row"])).scalar()


def first_reviews(scored: DataFrame, n: int = EXAMPLES) -> F.Column:
    """The first ``n`` scored reviews by date, then ``seq``, as an array."""
    first = scored.select(F.struct("review_date", "seq").alias("_at"), *EXAMPLE_COLUMNS).orderBy("_at").limit(n)
    return first.select(F.transform(F.array_sort(F.collect_list(F.struct("_at", F.struct(*EXAMPLE_COLUMNS).alias("row")))), lambda s: s["row"])).scalar()


def agreement(scored: DataFrame) -> F.Column:
    """Share of reviews whose two labels agree; null where only one method ran."""
    if "sentiment_agreement" not in scored.columns:
        return F.lit(None).cast("double")
    return scored.select(F.avg("sentiment_agreement")).scalar()


def sentiment_report(scored: DataFrame, method: str, threshold: float, run_time: dt.datetime | None = None) -> DataFrame:
    """One nested record: run time, method, threshold, overall metrics, per rating and per
    (bank, rating), agreement of the methods, and the first reviews as examples."""
    spark = scored.sparkSession
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    overall = M.sentiment_overall(scored, threshold).select(F.struct("*")).scalar()
    by_rating = rows_as_array(M.sentiment_by_rating(scored), ["rating"])
    by_bank = rows_as_array(M.sentiment_by_bank_rating(scored), ["bank_name", "rating"])
    return spark.range(1).select(
        F.lit(run_time.isoformat()).alias("timestamp"),
        F.lit(method).alias("analysis_method"),
        F.lit(float(threshold)).alias("confidence_threshold"),
        F.struct(overall.alias("overall"), by_rating.alias("by_rating"), by_bank.alias("by_bank_and_rating")).alias("summary"),
        agreement(scored).alias("agreement_rate"),
        first_reviews(scored).alias("sample_reviews"),
    )


def _write_outputs(scored: DataFrame, method: str, out_dir: str, threshold: float) -> dict:
    """Writes the scored reviews, then the summary table and the JSON report computed from the
    written rows."""
    paths = {"scored": f"{out_dir}/scored_reviews", "summary": f"{out_dir}/sentiment_summary", "report": f"{out_dir}/sentiment_report"}
    scored.select(*SCORED_COLUMNS, *[c for c in scored.columns if c == "sentiment_agreement"]).write.mode("overwrite").parquet(paths["scored"])
    written = scored.sparkSession.read.parquet(paths["scored"])
    M.sentiment_summary(written).write.mode("overwrite").parquet(paths["summary"])
    write_json_report(sentiment_report(written, method, threshold), paths["report"])
    return paths


def run_sentiment_analysis(spark: SparkSession, processed: DataFrame, lexicon: DataFrame, out_dir: str, threshold: float = 0.5, method: str = "lexicon", classifier: PipelineModel | None = None) -> dict:
    """Scores each review once by 'lexicon', 'model' or 'both' (then the model's result counts) and
    writes the scored reviews, the summary table and the JSON report; returns their paths."""
    scored = score_sentiment(processed, method, lexicon, threshold=threshold, classifier=classifier)
    return _write_outputs(scored, method, out_dir, threshold)


def compare_sentiment_methods(spark: SparkSession, processed: DataFrame, lexicon: DataFrame, classifier: PipelineModel, out_dir: str, threshold: float = 0.5) -> DataFrame:
    """Runs the analysis by each method and returns one row of figures per method.

    Reviews are scored once by model and lexicon together; each method's outputs are written from
    that table to a folder of its own."""
    both = score_sentiment(processed, "both", lexicon, threshold=threshold, classifier=classifier)
    names = ["lexicon_label", "lexicon_score", "model_label", "model_score", "sentiment_agreement"]
    both.select(*[c for c in SCORED_COLUMNS if not c.startswith("sentiment")], *names).write.mode("overwrite").parquet(f"{out_dir}/all_scores")
    scores, rows = spark.read.parquet(f"{out_dir}/all_scores"), None
    for method, source in (("lexicon", "lexicon"), ("model", "model"), ("both", "model")):
        scored = scores.withColumn("sentiment_label", F.col(f"{source}_label")).withColumn("sentiment_score", F.col(f"{source}_score"))
        scored = scored if method == "both" else scored.drop("sentiment_agreement")
        written = spark.read.parquet(_write_outputs(scored, method, f"{out_dir}/{method}", threshold)["scored"])
        counts = [F.count_if(F.col("sentiment_label") == label).alias(label) for label in ("positive", "negative", "neutral")]
        figures = written.agg(F.count(F.lit(1)).alias("total"), *counts, F.avg("sentiment_score").alias("avg_score"))
        row = figures.select(F.lit(method).alias("method"), F.lit(float(threshold)).alias("threshold"), "*", agreement(written).alias("agreement_rate"), first_reviews(written).alias("sample_reviews"))
        rows = row if rows is None else rows.unionByName(row)
    return rows
