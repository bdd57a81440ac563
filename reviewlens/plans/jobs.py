"""Table-level jobs: each reads the review store's tables from a folder of Parquet tables and
returns its result as a DataFrame. Jobs that write outputs write them under a fresh folder
inside the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.labels import signed_score, threshold_label
from reviewlens.operators import cleaning as C
from reviewlens.operators import keywords as K
from reviewlens.operators import metrics as M
from reviewlens.operators import sentiment as S
from reviewlens.operators import themes as TH
from reviewlens.operators import warehouse as W
from reviewlens.operators.classifier import classify
from reviewlens.operators.ordering import sample_rows, top_n, with_position
from reviewlens.operators.suggestions import suggest_replies, suggest_theme_keywords
from reviewlens.operators.theme_effects import theme_rating_effect
from reviewlens.plans import insights as I
from reviewlens.plans.preprocess import run_preprocessing
from reviewlens.plans.sentiment_run import SCORED_COLUMNS, compare_sentiment_methods, run_sentiment_analysis, score_reviews
from reviewlens.operators.history import release_impact, reply_impact, review_history, theme_trend
from reviewlens.plans.model_training import stored_model, train_sentiment_model
from reviewlens.plans.thematic_run import THEMED_COLUMNS, run_thematic_analysis
from reviewlens.schemas import REVIEW_PAYLOADS
from reviewlens.session import checkpoint_root, load, spread, work_dir
from reviewlens.sources.landing import collect_app_info, land_review_payloads
from reviewlens.sources.reports import write_text_digest
from reviewlens.sources.keyed_table import read_replaced, replace_table
from reviewlens.sources.warehouse import read_query
from reviewlens.streaming.ingest import as_versions, current_versions

# Run date used for missing or unreadable review dates.
DEFAULT_AS_OF = "2024-02-01"
THRESHOLD = 0.5


# ---- shared inputs -------------------------------------------------------------------------

def stored_with_banks(spark: SparkSession, tables_dir: str, how: str = "left") -> DataFrame:
    """Stored reviews with the warehouse bank name of their bank id."""
    return W.with_bank_name(load(spark, tables_dir, "stored_reviews"), load(spark, tables_dir, "stored_banks"), how)


def themed_stored(spark: SparkSession, tables_dir: str, excerpt: int = 0) -> DataFrame:
    """Stored reviews with bank name and the themes of their whole text. Theme reports read
    this table several times (totals, counts, tops, examples), so it is checkpointed into the
    shared checkpoint folder once instead of being re-tagged by every branch. Review texts are
    not written, only their first ``excerpt`` characters for reports that quote them."""
    reviews = W.with_bank_name(spread(load(spark, tables_dir, "stored_reviews")), load(spark, tables_dir, "stored_banks"), "left")
    themed = TH.assign_themes(reviews, load(spark, tables_dir, "theme_keywords"))
    themed = themed.withColumn("review_text", F.substring("review_text", 1, excerpt)) if excerpt else themed.drop("review_text")
    checkpoint_root(spark)
    return themed.checkpoint(eager=True)


# ---- cleaning ------------------------------------------------------------------------------

def validate_input_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews")
    return C.validate_input(raw).select("seq", *C.REQUIRED_REVIEW_COLUMNS)


def missing_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.missing_profile(load(spark, tables_dir, "raw_reviews"))


def impute_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "bank_name", "rating")
    return C.impute_rating(raw, flag_column="imputed").select("seq", "bank_name", "rating", "imputed")


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "review_text")
    return raw.select("seq", T.clean_text(F.col("review_text")).alias("clean_text"))


def normalize_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews")
    return raw.select("seq", parse_review_date(F.col("review_date"), DEFAULT_AS_OF).alias("review_date"))


def dedup_keep_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "review_id", "review_text", "rating", "review_date", "bank_code", "bank_name")
    deduped, _ = C.dedup_with_report(raw, ["review_id"], work_dir(spark, "dedup"))
    return deduped


def strip_punctuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews")
    return raw.select("seq", T.strip_punctuation(F.col("review_text")).alias("text"))


def preprocess_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_preprocessing(spark, load(spark, tables_dir, "raw_reviews"), work_dir(spark, "preprocess"), DEFAULT_AS_OF)
    cols = ["seq", "review_id", "review_text", "rating", "review_date", "bank_code", "bank_name", "source", "reply_content", "review_version", "user_name", "thumbs_up", "clean_text", "text_length"]
    return spark.read.parquet(out["processed"]).select(*cols).orderBy("review_date", "seq")


# ---- landing -------------------------------------------------------------------------------

def land_review_payloads_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the raw review table at ``table``, by default one in a new work folder."""
    payloads = spark.read.schema(REVIEW_PAYLOADS).parquet(f"{tables_dir}/review_payloads.parquet")
    rows = land_review_payloads(payloads, load(spark, tables_dir, "bank_apps"), DEFAULT_AS_OF)
    table = table or work_dir(spark, "raw_reviews")
    replace_table(rows, table)
    return read_replaced(spark, table)


def collect_app_info_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the app info table at ``table``, by default one in a new work folder."""
    info = collect_app_info(load(spark, tables_dir, "app_listings"), load(spark, tables_dir, "bank_apps"))
    table = table or work_dir(spark, "app_info")
    replace_table(info, table)
    return read_replaced(spark, table)


def review_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'review_history')}/review_versions"
    review_history(load(spark, tables_dir, "review_payloads")).write.parquet(path)
    return spark.read.parquet(path)


def release_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_impact(load(spark, tables_dir, "review_payloads"))


def reply_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_impact(load(spark, tables_dir, "review_payloads"))


def theme_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return theme_trend(load(spark, tables_dir, "review_payloads"), load(spark, tables_dir, "theme_keywords"))


def suggest_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reply for each unhappy, unanswered review, taken from the most similar answered one."""
    reviews = current_versions(as_versions(load(spark, tables_dir, "review_payloads")))
    return suggest_replies(reviews, load(spark, tables_dir, "stopwords"))


# ---- runs ----------------------------------------------------------------------------------

def processed_table(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Runs the cleaning job into ``root`` and reads the processed table back, spread over the
    cluster for the text work that follows."""
    pre = run_preprocessing(spark, load(spark, tables_dir, "raw_reviews"), f"{root}/clean", DEFAULT_AS_OF)
    return spread(spark.read.parquet(pre["processed"]))


def sentiment_analysis_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "sentiment")
    out = run_sentiment_analysis(spark, processed_table(spark, tables_dir, root), load(spark, tables_dir, "polarity_words"), root, THRESHOLD)
    return spark.read.parquet(out["scored"]).select(*SCORED_COLUMNS)


def thematic_analysis_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "themes")
    out = run_thematic_analysis(spark, processed_table(spark, tables_dir, root), load(spark, tables_dir, "theme_keywords"), load(spark, tables_dir, "stopwords"), root)
    return spark.read.parquet(out["themed"]).select(*THEMED_COLUMNS)


def review_analytics_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean → score → keywords and themes → every output; returns the combined rows."""
    root = work_dir(spark, "analytics")
    clean = processed_table(spark, tables_dir, root)
    sent = run_sentiment_analysis(spark, clean, load(spark, tables_dir, "polarity_words"), f"{root}/sentiment", THRESHOLD)
    them = run_thematic_analysis(spark, clean, load(spark, tables_dir, "theme_keywords"), load(spark, tables_dir, "stopwords"), f"{root}/themes")
    combined = W.join_sentiment_themes(spark.read.parquet(sent["scored"]), spark.read.parquet(them["themed"]).select(*THEMED_COLUMNS))
    path = f"{root}/combined"
    combined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- tokens and keywords -------------------------------------------------------------------

def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = load(spark, tables_dir, "stored_reviews").select("review_id", "review_text")
    return K.tokenize(reviews, load(spark, tables_dir, "stopwords")).select("review_id", "tokens")


def lemmatize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = tokenize_job(spark, tables_dir)
    return K.lemmatize(tokens, load(spark, tables_dir, "lemma_forms"))


def _docs(spark, tables_dir):
    return spread(load(spark, tables_dir, "stored_reviews").select("review_id", "review_text"))


def ngram_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.ngram_vocabulary(K.document_words(_docs(spark, tables_dir), load(spark, tables_dir, "stopwords")))


def tfidf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.tfidf_weights(_docs(spark, tables_dir), load(spark, tables_dir, "stopwords"))


def review_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.review_keywords(_docs(spark, tables_dir), load(spark, tables_dir, "stopwords"))


def corpus_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.corpus_keywords(tfidf_weights_job(spark, tables_dir))


def linguistic_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [load(spark, tables_dir, name) for name in ("parsed_reviews", "stopwords", "lemma_forms")]
    return K.parsed_keywords(_docs(spark, tables_dir), *tables)


def extract_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.extract_keywords(_docs(spark, tables_dir), load(spark, tables_dir, "stopwords"), load(spark, tables_dir, "lemma_forms"), "both", parsed=load(spark, tables_dir, "parsed_reviews"))


def word_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.word_frequencies(stored_with_banks(spark, tables_dir), load(spark, tables_dir, "stopwords"))


def drivers_and_pain_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.drivers_and_pain_points(stored_with_banks(spark, tables_dir))


# ---- joins and warehouse reports -------------------------------------------------------------

def attach_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "review_id")
    return W.attach_sentiment(raw, load(spark, tables_dir, "stored_reviews")).select("seq", "review_id", "sentiment_label", "sentiment_score")


def attach_bank_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "bank_code", "bank_name")
    return W.attach_bank_name(raw, load(spark, tables_dir, "bank_apps"))


def resolve_bank_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "bank_name", "source")
    return W.resolve_bank_id(raw, load(spark, tables_dir, "stored_banks")).select("seq", "bank_name", "bank_id", "source")


def new_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load(spark, tables_dir, "raw_reviews").select("seq", "review_id", "review_text", F.col("rating").cast("double"), "review_date", "bank_name")
    return W.new_rows(raw, load(spark, tables_dir, "stored_reviews")).select(*raw.columns)


def join_sentiment_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and themed rows of one cleaning run (written once, read by both branches)."""
    clean = processed_table(spark, tables_dir, work_dir(spark, "combined"))
    scored = score_reviews(clean, load(spark, tables_dir, "polarity_words"), THRESHOLD).select(*SCORED_COLUMNS)
    from reviewlens.plans.thematic_run import themed_reviews

    themed = themed_reviews(clean, load(spark, tables_dir, "theme_keywords"), load(spark, tables_dir, "stopwords")).select(*THEMED_COLUMNS)
    out = W.join_sentiment_themes(scored, themed)
    return out.select("review_id", "clean_text", "bank_name", "rating", "sentiment_label", "sentiment_score", "keywords", "identified_themes")


# The bank whose reviews the single-bank listing shows.
LISTED_BANK = "Meridian Trust Bank"


def reviews_for_bank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = load(spark, tables_dir, "stored_reviews")
    return W.reviews_for_bank(reviews, load(spark, tables_dir, "stored_banks"), LISTED_BANK).select(*reviews.columns)


def bank_rating_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.bank_rating_report(load(spark, tables_dir, "stored_banks"), load(spark, tables_dir, "stored_reviews"))


def bank_sentiment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.bank_sentiment_report(load(spark, tables_dir, "stored_banks"), load(spark, tables_dir, "stored_reviews"))


def read_warehouse_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews with two stars or fewer, newest first within each bank, by a SQL query."""
    tables = {name: load(spark, tables_dir, f"stored_{name}") for name in ("banks", "reviews")}
    query = """SELECT bank_name, review_id, rating, review_date, review_text FROM {reviews} JOIN {banks} USING (bank_id)
        WHERE rating <= :most ORDER BY bank_name, review_date DESC NULLS LAST, review_id"""
    return read_query(spark, query, tables, {"most": 2.0})


# ---- ordering ------------------------------------------------------------------------------

def sort_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews").select("review_id", "review_date", "bank_id")
    ranked = with_position(r, [F.col("review_date").asc_nulls_last(), F.col("review_id")])
    return ranked.select("position", "review_id", "review_date", "bank_id").orderBy("position")


def latest_reviews_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews").drop("source")
    out = top_n(r, n, [F.col("review_date").desc_nulls_last(), F.col("review_id")])
    return out.select("rank", "review_id", "bank_id", "review_text", "rating", "review_date", "sentiment_label", "sentiment_score")


def sample_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews")
    return sample_rows(r, 1000, 42).select("review_id", "rating", "sentiment_score", "review_text")


# ---- digests -------------------------------------------------------------------------------

def key_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    digest = I.key_insights(stored_with_banks(spark, tables_dir), themed_stored(spark, tables_dir))
    root = work_dir(spark, "insights")
    digest.write.mode("overwrite").parquet(f"{root}/key_insights")
    out = spark.read.parquet(f"{root}/key_insights")
    write_text_digest(out, f"{root}/key_insights_txt")
    return out


def bank_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.bank_recommendations(stored_with_banks(spark, tables_dir))


def bank_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.bank_scorecard(stored_with_banks(spark, tables_dir, "inner"), themed_stored(spark, tables_dir))


# ---- collection monitoring -----------------------------------------------------------------

def approx_reviews_per_app_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review ids per app by HyperLogLog++ (1% relative error), exact row counts."""
    p = load(spark, tables_dir, "review_payloads").select("app_id", "reviewId")
    rid = F.when(F.col("reviewId") != "", F.col("reviewId"))
    return p.groupBy("app_id").agg(F.approx_count_distinct(rid, 0.01).cast("double").alias("distinct_reviews_est"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def approx_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, approximate 50/90/99th percentiles of text length (rank error ≤ 1/10,000)."""
    p = load(spark, tables_dir, "review_payloads").where(F.col("content").isNotNull()).select("app_id", F.length("content").alias("len"))
    g = p.groupBy("app_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.percentile_approx("len", [0.5, 0.9, 0.99], 10000).alias("q"))
    return g.select("app_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


# ---- sentiment -----------------------------------------------------------------------------

def lexicon_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews").select("review_id", "review_text")
    return S.lexicon_sentiment(r, load(spark, tables_dir, "polarity_words")).select("review_id", "lexicon_score", "hits")


def threshold_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews")
    return r.select("review_id", "sentiment_score", threshold_label(F.col("sentiment_score"), THRESHOLD).alias("label"))


def sentiment_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The classifier from the application's model store, trained when the store lacks it."""
    return stored_model(load(spark, tables_dir, "labelled_reviews"), f"{checkpoint_root(spark)}/models")


def sentiment_method_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment run by model, lexicon and both: figures, agreement and examples of each."""
    root = work_dir(spark, "sentiment-methods")
    clean = processed_table(spark, tables_dir, root)
    return compare_sentiment_methods(spark, clean, load(spark, tables_dir, "polarity_words"), sentiment_model(spark, tables_dir), root, THRESHOLD)


def model_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored classifier of reviews that readers labelled, applied to every stored review."""
    model = sentiment_model(spark, tables_dir)
    out = classify(_docs(spark, tables_dir), model)
    return out.select("review_id", "model_label", "model_confidence", signed_score(F.col("model_label"), F.col("model_confidence")).alias("model_score"))


def score_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both methods on stored reviews: the stored classifier and the lexicon."""
    model = sentiment_model(spark, tables_dir)
    scored = S.score_sentiment(_docs(spark, tables_dir), "both", load(spark, tables_dir, "polarity_words"), classifier=model, text_column="review_text", threshold=THRESHOLD)
    return scored.select("review_id", "model_label", "model_score", "lexicon_label", "lexicon_score", "sentiment_label", "sentiment_score", "sentiment_agreement")


def train_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves the review classifier; returns its labels for the held-out reviews."""
    out = train_sentiment_model(spark, load(spark, tables_dir, "labelled_reviews"), work_dir(spark, "sentiment-model"))
    return spark.read.parquet(out["predictions"])


def compare_methods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.compare_methods(load(spark, tables_dir, "stored_reviews"), load(spark, tables_dir, "polarity_words"), 1000, 42, THRESHOLD)


def agreement_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.agreement_rate(load(spark, tables_dir, "stored_reviews"), load(spark, tables_dir, "polarity_words"), THRESHOLD)


# ---- sentiment aggregations ----------------------------------------------------------------

def sentiment_overall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sentiment_overall(load(spark, tables_dir, "stored_reviews"), THRESHOLD)


def sentiment_by_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sentiment_by_rating(load(spark, tables_dir, "stored_reviews"))


def sentiment_by_bank_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sentiment_by_bank_rating(stored_with_banks(spark, tables_dir))


def sentiment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sentiment_summary(stored_with_banks(spark, tables_dir))


def monthly_sentiment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_sentiment_trend(stored_with_banks(spark, tables_dir))


def rating_label_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_label_mismatch(stored_with_banks(spark, tables_dir))


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_distribution(load(spark, tables_dir, "stored_reviews"))


def score_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.score_stats(load(spark, tables_dir, "stored_reviews"))


def bank_sentiment_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.bank_sentiment_ranking(stored_with_banks(spark, tables_dir))


def label_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_crosstab(stored_with_banks(spark, tables_dir))


def review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.review_counts(stored_with_banks(spark, tables_dir), load(spark, tables_dir, "stored_banks"))


def avg_rating_by_bank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.avg_rating_by_bank(stored_with_banks(spark, tables_dir))


def score_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.histogram(load(spark, tables_dir, "stored_reviews"), F.col("sentiment_score"), 30)


def length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.histogram(stored_with_banks(spark, tables_dir), F.length("review_text"), 50, group="bank_name")


def length_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.length_density(stored_with_banks(spark, tables_dir))


# ---- themes --------------------------------------------------------------------------------

def theme_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_scores(load(spark, tables_dir, "stored_reviews"), load(spark, tables_dir, "theme_keywords"))


def assign_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = load(spark, tables_dir, "stored_reviews").select("review_id", "review_text")
    return TH.assign_themes(r, load(spark, tables_dir, "theme_keywords")).select("review_id", "identified_themes")


def theme_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_distribution(themed_stored(spark, tables_dir), 10)


def top_themes_by_bank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.top_themes_by_bank(themed_stored(spark, tables_dir))


def theme_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    themed = themed_stored(spark, tables_dir, TH.EXAMPLE_LENGTH + 1)
    return TH.theme_examples(themed, TH.top_themes_by_bank(themed))


def theme_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    themed = themed_stored(spark, tables_dir, TH.EXAMPLE_LENGTH + 1)
    top = TH.top_themes_by_bank(themed)
    return TH.theme_summary(top, TH.theme_examples(themed, top))


def theme_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_metrics(TH.top_themes_by_bank(themed_stored(spark, tables_dir)))


def theme_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_overview(themed_stored(spark, tables_dir))


def compliance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    themed = themed_stored(spark, tables_dir, TH.EXAMPLE_LENGTH + 1)
    top = TH.top_themes_by_bank(themed)
    total = load(spark, tables_dir, "stored_reviews").select(F.count(F.lit(1))).scalar()
    return TH.compliance_check(total, top, TH.theme_examples(themed, top))


def bank_theme_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.bank_theme_matrix(themed_stored(spark, tables_dir))


def theme_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_cooccurrence(themed_stored(spark, tables_dir))


def theme_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_rating_stats(themed_stored(spark, tables_dir))


def theme_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_sentiment(themed_stored(spark, tables_dir))


def theme_label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_label_counts(themed_stored(spark, tables_dir))


def positive_vs_negative_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.positive_vs_negative_themes(themed_stored(spark, tables_dir))


def top_themes_by_polarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.top_themes_by_polarity(themed_stored(spark, tables_dir))


def theme_rating_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank, the stars that each theme adds to or takes from a rating."""
    banks = load(spark, tables_dir, "stored_banks").select("bank_id", "bank_name")
    reviews = spread(load(spark, tables_dir, "stored_reviews").select("bank_id", "rating", "review_text"))
    themed = TH.assign_themes(reviews, load(spark, tables_dir, "theme_keywords"))
    effects = theme_rating_effect(themed).join(banks, "bank_id")
    return effects.select("bank_id", "bank_name", "theme", "mentions", "effect", "base")


def suggest_theme_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words for the taxonomy that reach the most stored reviews without a theme."""
    reviews = spread(load(spark, tables_dir, "stored_reviews").select("review_id", "rating", "review_text"))
    return suggest_theme_keywords(reviews, *[load(spark, tables_dir, name) for name in ("theme_keywords", "stopwords", "polarity_words")])


def bank_theme_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, deduplicated raw reviews scored by the lexicon and tagged with themes; the
    top five themes of each bank with mentions, mean score and positive share."""
    raw = spread(load(spark, tables_dir, "raw_reviews").select("seq", "review_id", "review_text", "bank_name"))
    clean = C.filter_short_reviews(C.add_clean_text(raw))
    # Score and tag before the dedup shuffle: both depend only on clean_text, which is part of
    # the dedup key, so the text work runs with the input's parallelism.
    scored = score_reviews(clean, load(spark, tables_dir, "polarity_words"), THRESHOLD)
    themed = TH.assign_themes(scored, load(spark, tables_dir, "theme_keywords"), "clean_text")
    first = C.dedup_keep_first(themed.drop("review_text"), ["review_id", "clean_text"], ["seq"])
    return TH.bank_theme_sentiment(first)
