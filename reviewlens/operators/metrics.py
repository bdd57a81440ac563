"""Sentiment and volume aggregations over scored reviews.

Inputs carry ``sentiment_label``, ``sentiment_score``, ``rating`` and, for per-bank figures,
a bank column. Every aggregate is a partial + final hash aggregation; windows only run over
already-aggregated rows (one per bank or label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, pct



def _label() -> Column:
    return F.col("sentiment_label")


def _score() -> Column:
    return F.col("sentiment_score")


def _label_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(_label() == POSITIVE).alias("positive"),
        F.count_if(_label() == NEGATIVE).alias("negative"),
        F.count_if(_label() == NEUTRAL).alias("neutral"),
    ]


def sentiment_overall(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: label counts and shares (2 places), score mean and sample std and the means of
    positive and negative rows (0.0 if none; 4 places, half-even), the threshold."""
    agg = df.agg(
        *_label_counts(),
        F.avg(_score()).alias("avg_score"),
        F.stddev_samp(_score()).alias("std_score"),
        F.avg(F.when(_label() == POSITIVE, _score())).alias("avg_positive_score"),
        F.avg(F.when(_label() == NEGATIVE, _score())).alias("avg_negative_score"),
    )
    return agg.select(
        *[F.col(c).cast("bigint") for c in ("total", "positive", "negative", "neutral")],
        *[F.bround(pct(F.col(c), F.col("total")), 2).alias(f"{c}_percent") for c in ("positive", "negative", "neutral")],
        F.bround("avg_score", 4).alias("avg_score"),
        F.bround("std_score", 4).alias("std_score"),
        F.bround(F.coalesce("avg_positive_score", F.lit(0.0)), 4).alias("avg_positive_score"),
        F.bround(F.coalesce("avg_negative_score", F.lit(0.0)), 4).alias("avg_negative_score"),
        F.lit(float(threshold)).alias("threshold"),
    )


def _grouped_sentiment(df: DataFrame, keys: list[str], with_std: bool) -> DataFrame:
    aggs = _label_counts() + [F.avg(_score()).alias("avg_score")]
    if with_std:
        aggs.append(F.stddev_samp(_score()).alias("std_score"))
    g = df
    for k in keys:
        g = g.where(F.col(k).isNotNull())
    out = g.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(c).cast("bigint") for c in ("total", "positive", "negative", "neutral")]]
    cols += [pct(F.col("positive"), F.col("total")).alias("positive_percent"), pct(F.col("negative"), F.col("total")).alias("negative_percent"), "avg_score"]
    if with_std:
        cols.append("std_score")
    return out.select(*cols)


def sentiment_by_rating(df: DataFrame) -> DataFrame:
    """Per non-null rating: counts, positive and negative percent, score mean and std."""
    return _grouped_sentiment(df.withColumn("rating", F.col("rating").cast("double")), ["rating"], True)


def sentiment_by_bank_rating(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Per (bank, rating) with both present: counts, percents and mean score."""
    d = df.withColumn("rating", F.col("rating").cast("double"))
    if bank_column != "bank_name":
        d = d.withColumnRenamed(bank_column, "bank_name")
    return _grouped_sentiment(d, ["bank_name", "rating"], False)


def rating_category(rating: Column) -> Column:
    """'rating_4' for a whole rating, 'rating_3.5' otherwise."""
    whole = rating == F.floor(rating)
    return F.concat(F.lit("rating_"), F.when(whole, F.floor(rating).cast("bigint").cast("string")).otherwise(rating.cast("string")))


def sentiment_summary(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Overall, per-rating and per-bank rows in one grouping-sets pass; neutral percent only on
    the overall row. Unrounded."""
    d = df.select(F.col("rating").cast("double").alias("rating"), F.col(bank_column).alias("bank_name"), _label(), _score())
    g = d.groupingSets([[], ["rating"], ["bank_name"]], "rating", "bank_name").agg(
        F.grouping_id().alias("gid"), *_label_counts(), F.avg(_score()).alias("avg_score")
    )
    # grouping_id bits: rating is the high bit, bank_name the low bit; 1 = aggregated away.
    scope = F.when(F.col("gid") == 3, F.lit("overall")).when(F.col("gid") == 1, F.lit("by_rating")).otherwise(F.lit("by_bank"))
    g = g.where((F.col("gid") == 3) | ((F.col("gid") == 1) & F.col("rating").isNotNull()) | ((F.col("gid") == 2) & F.col("bank_name").isNotNull()))
    category = F.when(F.col("gid") == 3, F.lit("all")).when(F.col("gid") == 1, rating_category(F.col("rating"))).otherwise(F.col("bank_name"))
    return g.select(
        scope.alias("scope"),
        category.alias("category"),
        F.col("total").cast("bigint").alias("total_reviews"),
        pct(F.col("positive"), F.col("total")).alias("positive_percentage"),
        F.when(F.col("gid") == 3, pct(F.col("neutral"), F.col("total"))).alias("neutral_percentage"),
        pct(F.col("negative"), F.col("total")).alias("negative_percentage"),
        F.col("avg_score").alias("avg_sentiment_score"),
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Rows and percent per exact label, null as its own label."""
    counts = df.groupBy("sentiment_label").agg(F.count(F.lit(1)).cast("bigint").alias("review_count"))
    return counts.withColumn("percent", pct(F.col("review_count"), F.sum("review_count").over(Window.partitionBy())))


def score_stats(df: DataFrame) -> DataFrame:
    s = df.where(_score().isNotNull())
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(_score()).alias("mean_score"),
        F.stddev_samp(_score()).alias("std_score"),
        F.min(_score()).alias("min_score"),
        F.max(_score()).alias("max_score"),
    )


def bank_sentiment_ranking(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Banks ranked by unrounded mean score (ties by name); means and positive percent to 3
    places half-up; flags for best and worst."""
    per_bank = df.where(F.col(bank_column).isNotNull()).groupBy(F.col(bank_column).alias("bank_name")).agg(
        F.avg(_score()).alias("_avg"), F.count(F.lit(1)).alias("_n"), F.count_if(_label() == POSITIVE).alias("_pos")
    )
    w = Window.orderBy(F.col("_avg").desc_nulls_last(), F.col("bank_name"))
    ranked = per_bank.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("_banks", F.count(F.lit(1)).over(Window.partitionBy()))
    return ranked.select(
        "bank_name",
        F.round("_avg", 3).alias("avg_score"),
        F.round(pct(F.col("_pos"), F.col("_n")), 3).alias("positive_percent"),
        "rank",
        (F.col("rank") == 1).alias("is_best"),
        (F.col("rank") == F.col("_banks")).alias("is_worst"),
    )


def label_crosstab(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Row-normalised label shares per bank and per rating; absent labels are 0.0."""

    def shares(dim: str, value: Column, base: DataFrame) -> DataFrame:
        return base.groupBy(value.alias("value")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(_label() == lab).alias(f"_{lab}") for lab in (POSITIVE, NEGATIVE, NEUTRAL)],
        ).select(F.lit(dim).alias("dimension"), "value", *[(F.col(f"_{lab}") / F.col("_n")).alias(lab) for lab in (POSITIVE, NEGATIVE, NEUTRAL)])

    banks = shares("bank", F.col(bank_column), df.where(F.col(bank_column).isNotNull()))
    ratings = shares("rating", F.col("rating").cast("double").cast("string"), df.where(F.col("rating").isNotNull()))
    return banks.unionByName(ratings)


def review_counts(df: DataFrame, banks: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Counts per rating, per bank (every bank of ``banks``, 0 without reviews), per (bank,
    rating) and per (bank, label); nulls are their own groups."""
    d = df.select(F.col(bank_column).alias("bank_name"), F.col("rating").cast("double").alias("rating"), _label())
    g = d.groupingSets([["rating"], ["bank_name"], ["bank_name", "rating"], ["bank_name", "sentiment_label"]], "bank_name", "rating", "sentiment_label").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).cast("bigint").alias("review_count")
    )
    # grouping_id bits (bank_name, rating, sentiment_label), 1 = aggregated away.
    name = F.when(F.col("gid") == 5, F.lit("rating")).when(F.col("gid") == 3, F.lit("bank")).when(F.col("gid") == 1, F.lit("bank_rating")).otherwise(F.lit("bank_label"))
    g = g.select(name.alias("grouping"), "bank_name", "rating", "sentiment_label", "review_count")
    g = g.where((F.col("grouping") == "rating") | F.col("bank_name").isNotNull())
    per_bank = g.where(F.col("grouping") == "bank").select("bank_name", "review_count")
    all_banks = banks.select(F.col(bank_column).alias("bank_name")).distinct().join(per_bank, "bank_name", "left")
    all_banks = all_banks.select(
        F.lit("bank").alias("grouping"), "bank_name", F.lit(None).cast("double").alias("rating"), F.lit(None).cast("string").alias("sentiment_label"), F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")
    )
    return g.where(F.col("grouping") != "bank").unionByName(all_banks)


def avg_rating_by_bank(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    return (
        df.where(F.col(bank_column).isNotNull() & F.col("rating").isNotNull())
        .groupBy(F.col(bank_column).alias("bank_name"))
        .agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc(), "bank_name")
    )


def _bin_columns(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of ``value`` so that lower <= v < upper, the maximum in the last bin."""
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((value - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = lower + F.lit(width)
    adjusted = F.when((value < lower) & (guess > 1), guess - 1).when((value >= upper) & (guess < bins), guess + 1).otherwise(guess)
    return adjusted


def _bin_frame(spark, lo: float, hi: float, bins: int) -> DataFrame:
    width = (hi - lo) / bins
    return spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
    ).withColumn("upper", F.col("lower") + F.lit(width))


def histogram(df: DataFrame, value: Column, bins: int = 30, group: str | None = None) -> DataFrame:
    """Equal-width bins from the global min to max of ``value``; empty bins included, per
    group when given. min and max are two numbers brought to the driver."""
    spark = df.sparkSession
    v = df.select(*([F.col(group).alias("_g")] if group else []), value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if group:
        v = v.where(F.col("_g").isNotNull())
    lo, hi = v.agg(F.min("_v"), F.max("_v")).first()
    frame = _bin_frame(spark, lo if lo is not None else 0.0, hi if hi is not None else 0.0, bins)
    if lo is None:
        empty = frame.withColumn("count", F.lit(0).cast("bigint")).limit(0)
        return empty.select(F.lit(None).cast("string").alias(group), "*") if group else empty
    keys = ["_g", "bin"] if group else ["bin"]
    counts = v.withColumn("bin", _bin_columns(F.col("_v"), lo, hi, bins)).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    if group:
        groups = df.where(F.col(group).isNotNull()).select(F.col(group).alias("_g")).distinct()
        grid = groups.select("_g", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        out = grid.join(F.broadcast(frame), "bin").join(counts, keys, "left")
        return out.select(F.col("_g").alias(group), "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    out = frame.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")).orderBy("bin")


def length_density(df: DataFrame, text_column: str = "review_text", bank_column: str = "bank_name", points: int = 200) -> DataFrame:
    """Gaussian kernel density of text length per bank on a 200-point grid, Scott bandwidth.

    Lengths are first counted per (bank, length), so the grid join touches one row per
    distinct length rather than one per review.
    """
    lens = df.where(F.col(bank_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(bank_column).alias("bank_name"), F.length(text_column).cast("double").alias("x_i")
    )
    stats = lens.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x_i").alias("sd"), F.min("x_i").alias("lo"), F.max("x_i").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select(
        "bank_name", "n", "h",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        (F.col("lo") - 3 * F.col("h")).alias("start"),
        ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)).alias("step"),
    ).withColumn("x", F.col("start") + (F.col("point") - 1) * F.col("step"))
    counted = lens.groupBy("bank_name", "x_i").agg(F.count(F.lit(1)).alias("c"))
    kernel = F.col("c") * F.exp(-F.pow((F.col("x") - F.col("x_i")) / F.col("h"), 2) / 2)
    dens = grid.join(counted, "bank_name").groupBy("bank_name", "point", "x", "n", "h").agg(F.sum(kernel).alias("_s"))
    return dens.select("bank_name", F.col("point").cast("int"), "x", (F.col("_s") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))).alias("density"))


def monthly_sentiment_trend(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Per bank and calendar month of the review date: review count, mean score and the
    positive and negative shares, for tracking how sentiment moves over time."""
    month = F.date_trunc("month", F.col("review_date")).cast("date")
    d = df.where(F.col(bank_column).isNotNull() & F.col("review_date").isNotNull())
    g = d.groupBy(F.col(bank_column).alias("bank_name"), month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(_score()).alias("avg_score"),
        F.count_if(_label() == POSITIVE).alias("_pos"),
        F.count_if(_label() == NEGATIVE).alias("_neg"),
    )
    return g.select(
        "bank_name", "month", "reviews", "avg_score",
        pct(F.col("_pos"), F.col("reviews")).alias("positive_percent"),
        pct(F.col("_neg"), F.col("reviews")).alias("negative_percent"),
    )


def rating_label_mismatch(df: DataFrame, bank_column: str = "bank_name") -> DataFrame:
    """Per bank: reviews whose stars and sentiment label disagree — rated 4 or more but
    labelled negative, or rated 2 or less but labelled positive — with their share of the
    bank's rated reviews. Such rows point at sarcasm, mis-scored text or wrong ratings."""
    rated = df.where(F.col(bank_column).isNotNull() & F.col("rating").isNotNull())
    high_neg = (F.col("rating") >= 4) & (_label() == NEGATIVE)
    low_pos = (F.col("rating") <= 2) & (_label() == POSITIVE)
    g = rated.groupBy(F.col(bank_column).alias("bank_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rated_reviews"),
        F.count_if(high_neg).cast("bigint").alias("high_rating_negative"),
        F.count_if(low_pos).cast("bigint").alias("low_rating_positive"),
    )
    return g.withColumn("mismatch_percent", pct(F.col("high_rating_negative") + F.col("low_rating_positive"), F.col("rated_reviews")))
