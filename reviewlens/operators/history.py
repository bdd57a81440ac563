"""Store reviews over time, from the landed payloads: versions, releases, replies and themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.lookups import join_small
from reviewlens.operators.ordering import with_position
from reviewlens.operators.themes import assign_themes
from reviewlens.streaming.ingest import as_versions, current_versions, has_review_id, version_order


def review_history(payloads: DataFrame) -> DataFrame:
    """One row per version of a review: its number, content, score and the time it was valid.

    Of the rows of one review and time only the one that sorts first counts. A version begins
    where content or score differs from the row before; a null time comes before all others.
    """
    value = F.struct("content", "score")
    states = payloads.where(has_review_id()).groupBy(F.col("reviewId").alias("review_id"), "at").agg(F.min_by(value, version_order()).alias("now"))
    in_time = Window.partitionBy("review_id").orderBy(F.col("at").asc_nulls_first())
    first = F.row_number().over(in_time) == 1
    changed = states.withColumn("new", first | ~F.col("now").eqNullSafe(F.lag("now").over(in_time))).where("new")
    return changed.select(
        "review_id",
        F.row_number().over(in_time).alias("version"),
        "now.content",
        "now.score",
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
    )


def release_impact(payloads: DataFrame) -> DataFrame:
    """Mean rating of each app release by current reviews, and its change from the release before.

    A release is the major and minor number that its version text begins with; rows without
    them or without a score are left out.
    """
    current = current_versions(as_versions(payloads)).where(F.col("score").isNotNull())
    number = r"^(\d+)\.(\d+)"
    parts = current.where(F.col("reviewCreatedVersion").rlike(number)).select(
        "app_id", "score", *[F.regexp_extract("reviewCreatedVersion", number, i).try_cast("int").alias(name) for i, name in ((1, "major"), (2, "minor"))]
    )
    means = parts.groupBy("app_id", "major", "minor").agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
    before = F.lag("avg_score").over(Window.partitionBy("app_id").orderBy("major", "minor"))
    return means.withColumn("change", F.col("avg_score") - before)


def reply_impact(payloads: DataFrame) -> DataFrame:
    """Per bank, how many unhappy reviewers got a reply, how fast, and how many then gave more stars.

    A review counts when its first score was 2 or less, for the bank it was first landed for.
    The median is exact: waiting times get global positions, so no task holds a whole bank.
    """
    rows = payloads.where(has_review_id() & F.col("at").isNotNull() & F.col("score").isNotNull())
    reviews = rows.groupBy("reviewId").agg(
        F.min(F.struct("at", "fetched_at", "score", "bank_code")).alias("first"),
        F.max(F.struct("at", "fetched_at", (-F.col("score")).alias("minus_score"))).alias("last"),
        F.min("repliedAt").alias("replied_at"),
    )
    raised = -F.col("last.minus_score") > F.col("first.score")
    low = reviews.where("first.score <= 2").select(
        "first.bank_code",
        "replied_at",
        (F.timestamp_diff("MICROSECOND", F.col("first.at"), F.col("replied_at")) / F.lit(3.6e9)).alias("hours"),
        (raised & (F.col("last.at") > F.col("replied_at"))).alias("raised_after"),
        (raised & F.col("replied_at").isNull()).alias("raised_without"),
    )
    counts = low.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("low_reviews"),
        F.count("replied_at").alias("replied"),
        F.count_if("raised_after").alias("raised_after_reply"),
        F.count_if("raised_without").alias("raised_without_reply"),
    )
    waits = with_position(low.where("hours IS NOT NULL").select(F.col("bank_code").alias("bank"), "hours"), [F.col("bank"), F.col("hours")])
    bounds = waits.groupBy("bank").agg(F.min("position").alias("low"), F.max("position").alias("high")).select(
        F.col("bank").alias("of_bank"), F.floor((F.col("low") + F.col("high")) / 2).alias("one"), F.ceil((F.col("low") + F.col("high")) / 2).alias("other")
    )
    middle = join_small(waits, bounds, F.col("position").between(F.col("one"), F.col("other")) & F.col("bank").eqNullSafe(F.col("of_bank")), "inner")
    medians = middle.groupBy("bank").agg(F.avg("hours").alias("median_reply_hours"))
    return counts.join(medians, F.col("bank_code").eqNullSafe(F.col("bank")), "left").select(
        "bank_code", "low_reviews", "replied", "median_reply_hours", "raised_after_reply", "raised_without_reply"
    )


def theme_trend(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per app, month and theme, the share of current reviews that mention the theme, and its
    rise over the share of the three calendar months before taken together.

    The earlier share is 0 when none of those months' reviews mentions the theme, and null when
    the app has no reviews in them.
    """
    current = current_versions(as_versions(payloads)).select("app_id", "at", "content").where("at IS NOT NULL")
    tagged = assign_themes(current, taxonomy, "content")
    # The null theme, which every review gets, counts the app's reviews.
    themes = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("identified_themes"))
    listed = tagged.select("app_id", F.trunc(F.col("at").cast("date"), "month").alias("month"), F.explode(themes).alias("theme"))
    counts = listed.groupBy("app_id", "month", "theme").agg(F.count(F.lit(1)).alias("mentions"))
    three_before = Window.partitionBy("app_id", "theme").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-3, -1)
    counts = counts.withColumn("earlier", F.sum("mentions").over(three_before))
    same_month = Window.partitionBy("app_id", "month")
    reviews, earlier_reviews = [F.max(F.when(F.col("theme").isNull(), F.col(c))).over(same_month) for c in ("mentions", "earlier")]
    shares = counts.select(
        "app_id", "month", "theme", "mentions", (F.col("mentions") / reviews).alias("share"), (F.coalesce("earlier", F.lit(0)) / earlier_reviews).alias("earlier_share")
    )
    return shares.where("theme IS NOT NULL").withColumn("rise", F.col("share") - F.col("earlier_share"))
