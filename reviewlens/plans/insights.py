"""Digests that combine sentiment, themes and words per bank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, pct
from reviewlens.operators import metrics as M
from reviewlens.operators import themes as TH
from reviewlens.operators.keywords import drivers_and_pain_points

# Recommendations listed for every bank in the recommendation digest.
DEFAULT_RECOMMENDATIONS = [
    "Improve app stability and fix crashes",
    "Speed up transfers and payments",
    "Make login and verification easier",
    "Respond faster through customer support",
]


def _fixed(value: F.Column, places: int) -> F.Column:
    """Half-up rounding written with exactly ``places`` decimals."""
    return F.format_string(f"%.{places}f", F.round(value, places))


def key_insights(reviews: DataFrame, themed: DataFrame) -> DataFrame:
    """(section, metric, value) rows: label shares and mean score, theme coverage and the
    top five themes, best and worst bank."""
    s = reviews.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in (POSITIVE, NEGATIVE, NEUTRAL)],
        F.avg("sentiment_score").alias("avg"),
    )
    sentiment = s.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(f"{lab}_percent").alias("metric"), _fixed(pct(F.col(lab), F.col("n")), 2).alias("value")) for lab in (POSITIVE, NEGATIVE, NEUTRAL)],
                F.struct(F.lit("avg_score").alias("metric"), _fixed(F.col("avg"), 4).alias("value")),
            )
        ).alias("m")
    ).select(F.lit("sentiment").alias("section"), "m.metric", "m.value")
    coverage = TH.theme_overview(themed).select(F.lit("themes").alias("section"), F.lit("coverage_percent").alias("metric"), _fixed(F.col("with_themes_percent"), 2).alias("value"))
    top = TH.theme_distribution(themed, 5).select(F.lit("themes").alias("section"), F.concat(F.lit("top_theme_"), F.col("rank").cast("string")).alias("metric"), F.col("theme").alias("value"))
    ranking = M.bank_sentiment_ranking(reviews)
    best = ranking.where("is_best").select(F.lit("banks").alias("section"), F.lit("best_bank").alias("metric"), F.col("bank_name").alias("value"))
    worst = ranking.where("is_worst").select(F.lit("banks").alias("section"), F.lit("worst_bank").alias("metric"), F.col("bank_name").alias("value"))
    return sentiment.unionByName(coverage).unionByName(top).unionByName(best).unionByName(worst)


def bank_recommendations(reviews: DataFrame, recommendations: Sequence[str] = DEFAULT_RECOMMENDATIONS, top_n: int = 3) -> DataFrame:
    """Per bank with driver or pain-point words: its top ``top_n`` of each and the fixed list."""
    words = drivers_and_pain_points(reviews).where(F.col("rank") <= top_n)

    def ranked(kind: str):
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "word")))), lambda s: s["word"])

    g = words.groupBy("bank_name").agg(ranked("driver").alias("drivers"), ranked("pain_point").alias("pain_points"))
    return g.withColumn("recommendations", F.array(*[F.lit(r) for r in recommendations]).cast("array<string>"))


def bank_scorecard(reviews: DataFrame, themed: DataFrame) -> DataFrame:
    """One row per bank with reviews: volume, mean rating and score, positive percent, its
    leading theme, driver word and pain-point word."""
    base = reviews.where(F.col("bank_name").isNotNull()).groupBy("bank_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.avg("sentiment_score").alias("avg_score"),
        F.count_if(F.col("sentiment_label") == POSITIVE).alias("_pos"),
    )
    base = base.withColumn("positive_percent", pct(F.col("_pos"), F.col("reviews"))).drop("_pos")
    top = TH.top_themes_by_bank(themed).where(F.col("rank") == 1).select("bank_name", F.col("theme").alias("top_theme"))
    words = drivers_and_pain_points(reviews).where(F.col("rank") == 1)
    lead = words.groupBy("bank_name").agg(
        F.max(F.when(F.col("kind") == "driver", F.col("word"))).alias("top_driver"),
        F.max(F.when(F.col("kind") == "pain_point", F.col("word"))).alias("top_pain_point"),
    )
    return base.join(top, "bank_name", "left").join(lead, "bank_name", "left").select(
        "bank_name", "reviews", "avg_rating", "avg_score", "positive_percent", "top_theme", "top_driver", "top_pain_point"
    )
