"""Theme job: TF-IDF keywords and themes for processed reviews, with summaries and report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import themes as TH
from reviewlens.operators.keywords import extract_keywords
from reviewlens.operators.ordering import with_position
from reviewlens.sources.csv import write_csv
from reviewlens.sources.reports import write_json_report
from reviewlens.plans.sentiment_run import rows_as_array

THEMED_COLUMNS = ["review_id", "clean_text", "keywords", "identified_themes", "bank_name", "rating"]
OPTIONAL_COLUMNS = ["bank_name", "rating", "sentiment_label", "sentiment_score"]


def themed_output(themed: DataFrame, order: list[str]) -> DataFrame:
    """Any themed review table in the one output form.

    A missing ``review_id`` becomes 1..N by ``order``, missing ``keywords`` are taken from
    ``keywords_tfidf``, else ``keywords_linguistic``, else they are empty lists, and missing
    ``identified_themes`` are empty lists. Columns that exist stay as they are, nulls included.
    """
    if "review_id" not in themed.columns:
        themed = with_position(themed, [F.col(c) for c in order], "review_id")
    nothing = F.array().cast("array<string>")
    if "keywords" not in themed.columns:
        found = [c for c in ("keywords_tfidf", "keywords_linguistic") if c in themed.columns]
        themed = themed.withColumn("keywords", F.col(found[0]) if found else nothing)
    if "identified_themes" not in themed.columns:
        themed = themed.withColumn("identified_themes", nothing)
    return themed.select("review_id", "clean_text", "keywords", "identified_themes", *[c for c in OPTIONAL_COLUMNS if c in themed.columns])


def themed_reviews(processed: DataFrame, taxonomy: DataFrame, stopwords: DataFrame, lemma_forms: DataFrame | None = None, method: str = "tfidf", min_themes: int = 1, max_themes: int = 3) -> DataFrame:
    """Per processed row: keywords of its cleaned text over the whole input, and its themes
    (from the text, never from the keywords). Rows are keyed by their unique ``seq``."""
    keywords = extract_keywords(processed.select("seq", "clean_text"), stopwords, lemma_forms, method, "seq", "clean_text")
    tagged = TH.assign_themes(processed, taxonomy, "clean_text", "identified_themes", min_themes, max_themes)
    return tagged.join(keywords, "seq", "left")


def theme_report(themed: DataFrame, taxonomy: DataFrame, top: DataFrame, examples: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """One nested record: overview, top 10 themes, definitions, per-bank top themes and
    examples, compliance flags."""
    spark = themed.sparkSession
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    overview = TH.theme_overview(themed).select(F.struct("*")).scalar()
    top10 = rows_as_array(TH.theme_distribution(themed, 10), ["rank"])
    definitions = rows_as_array(taxonomy.groupBy("theme").agg(F.min("theme_order").alias("theme_order"), F.min("description").alias("description")), ["theme_order", "theme"])
    bank_top = rows_as_array(top, ["bank_name", "rank"])
    bank_examples = rows_as_array(examples, ["bank_name", "theme", "example_rank"])
    total = themed.select(F.count(F.lit(1))).scalar()
    compliance = TH.compliance_check(total, top, examples).select(F.struct("*")).scalar()
    return spark.range(1).select(
        F.lit(run_time.isoformat()).alias("timestamp"),
        overview.alias("summary"),
        top10.alias("top_themes"),
        definitions.alias("theme_definitions"),
        F.struct(bank_top.alias("top_themes"), bank_examples.alias("theme_examples")).alias("bank_analysis"),
        compliance.alias("compliance_check"),
    )


def run_thematic_analysis(spark: SparkSession, processed: DataFrame, taxonomy: DataFrame, stopwords: DataFrame, out_dir: str, lemma_forms: DataFrame | None = None, method: str = "tfidf", min_themes: int = 1, max_themes: int = 3) -> dict:
    """Writes the themed rows (Parquet, and CSV with lists joined by ', '), the wide theme
    summary, the theme metrics and the JSON report."""
    themed_path = f"{out_dir}/themed_reviews"
    themed_reviews(processed, taxonomy, stopwords, lemma_forms, method, min_themes, max_themes).write.mode("overwrite").parquet(themed_path)
    themed = spark.read.parquet(themed_path).withColumn("review_text", F.col("clean_text"))
    write_csv(themed_output(themed, ["seq"]), f"{out_dir}/themed_reviews_csv")
    TH.top_themes_by_bank(themed).write.mode("overwrite").parquet(f"{out_dir}/top_themes_by_bank")
    top = spark.read.parquet(f"{out_dir}/top_themes_by_bank")
    TH.theme_examples(themed, top).write.mode("overwrite").parquet(f"{out_dir}/theme_examples")
    examples = spark.read.parquet(f"{out_dir}/theme_examples")
    TH.theme_summary(top, examples).write.mode("overwrite").parquet(f"{out_dir}/theme_summary")
    TH.theme_metrics(top).write.mode("overwrite").parquet(f"{out_dir}/theme_metrics")
    write_json_report(theme_report(themed, taxonomy, top, examples), f"{out_dir}/theme_report")
    return {"themed": themed_path, "summary": f"{out_dir}/theme_summary", "metrics": f"{out_dir}/theme_metrics", "report": f"{out_dir}/theme_report"}
