"""Training job of the sentiment classifier: fit, save, and check on reviews it has not seen."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.classifier import classify, fit_text_classifier, has_text
from reviewlens.plans.sentiment_run import rows_as_array
from reviewlens.sources.reports import write_json_report
from reviewlens.sources.warehouse import table_exists


def held_out(text: Column, seed: int = 42, percent: int = 20) -> Column:
    """Whether a text belongs to the held-out share; equal texts always stay together."""
    return F.pmod(F.xxhash64(F.lit(seed), text), F.lit(100)) < percent


def stored_model(labelled: DataFrame, store: str) -> PipelineModel:
    """The classifier for these labelled reviews from the model store, a folder. It is trained and
    saved only when the store has none; other labels make another version."""
    spark = labelled.sparkSession
    rows = labelled.select("review_text", "label").where(has_text(F.col("review_text")))
    count, digest = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("review_text", "label"))).first()
    path = f"{store}/sentiment-{count}-{(digest or 0) & (2**64 - 1):016x}"
    # A model is written as several files; the marker behind them tells that all are there.
    if not table_exists(spark, f"{path}-complete/_SUCCESS"):
        fit_text_classifier(rows, label_column="label", path=path)
        spark.range(1).write.mode("overwrite").parquet(f"{path}-complete")
    return PipelineModel.load(path)


def train_sentiment_model(spark: SparkSession, labelled: DataFrame, out_dir: str, seed: int = 42) -> dict:
    """Trains on ``labelled`` (``review_id``, ``review_text``, ``label``) without its blank texts and
    the held-out share. Writes the model, the held-out rows as the saved model labels them, and a
    report of its accuracy and the count per pair of labels."""
    rows = labelled.select("review_id", "review_text", "label").where(has_text(F.col("review_text")))
    unseen = held_out(F.col("review_text"), seed)
    paths = {name: f"{out_dir}/{name}" for name in ("model", "predictions", "report")}
    fit_text_classifier(rows.where(~unseen), label_column="label", path=paths["model"])
    model = PipelineModel.load(paths["model"])
    classify(rows.where(unseen), model, label_column="predicted_label", confidence_column="confidence").select(
        "review_id", "label", "predicted_label", "confidence"
    ).write.mode("overwrite").parquet(paths["predictions"])
    predictions = spark.read.parquet(paths["predictions"])
    accuracy = predictions.select(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).scalar()
    pairs = predictions.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("reviews"))
    write_json_report(spark.range(1).select(accuracy.alias("accuracy"), rows_as_array(pairs, ["label", "predicted_label"]).alias("label_pairs")), paths["report"])
    return paths
