"""Suggestions for people: replies to unhappy reviews, and new keywords for the theme taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text
from reviewlens.operators.keywords import tokenize
from reviewlens.operators.themes import theme_scores
from reviewlens.session import checkpoint_root

KEYWORDS = "rank int, word string, new_reviews bigint, covered_share double, avg_rating double"


def suggest_theme_keywords(reviews: DataFrame, taxonomy: DataFrame, stopwords: DataFrame, polarity_words: DataFrame, picks: int = 20, min_length: int = 4, min_reviews: int = 2) -> DataFrame:
    """(rank, word, new_reviews, covered_share, avg_rating): up to ``picks`` words that together
    reach the most reviews without a theme. Each pick is the word found in most of the reviews that
    no earlier pick reaches (ties by word), while it is in at least ``min_reviews`` of them.

    Words are tokens of the cleaned text of at least ``min_length`` characters that say nothing about
    mood. Every pick is one aggregate over the reviews still open."""
    spark = reviews.sparkSession
    checkpoint_root(spark)
    themeless = reviews.join(theme_scores(reviews, taxonomy).select("review_id"), "review_id", "left_anti")
    cleaned = themeless.select("review_id", "rating", clean_text(F.col("review_text")).alias("text"))
    tokens = tokenize(cleaned, stopwords.select("word").unionByName(polarity_words.select("word")), "text", "words", min_length=min_length)
    open_reviews = tokens.select("rating", F.array_distinct("words").alias("words")).where(F.size("words") > 0).checkpoint()
    total, reached, rows = open_reviews.count(), 0, []
    for rank in range(1, picks + 1):
        found = open_reviews.select("rating", F.explode("words").alias("word")).groupBy("word")
        best = found.agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("rating")).orderBy(F.col("reviews").desc(), "word").first()
        if best is None or best["reviews"] < min_reviews:
            break
        reached += best["reviews"]
        rows.append((rank, best["word"], best["reviews"], reached / total, best["rating"]))
        open_reviews = open_reviews.where(~F.array_contains("words", best["word"]))
    return spark.createDataFrame(rows, KEYWORDS)


# Numbers of 64 bits in the summary of a set of words, and in the one of more than ``MANY`` words.
SUMMARY, LONG_SUMMARY, MANY = 4, 64, 64


def _summary(size: int) -> Column:
    """``size`` numbers whose bits tell to which of ``64 * size`` places an odd number of the hashed
    ``words`` belongs. Two sets differ in at least as many words as bits."""
    return F.expr(f"transform(sequence(0, {size - 1}), part -> aggregate(words, 0L, (bits, w) -> bits ^ IF(pmod(w, {size}) = part, shiftleft(1L, CAST(pmod(shiftright(w, 8), 64) AS INT)), 0L)))")


def suggest_replies(reviews: DataFrame, stopwords: DataFrame, most_stars: int = 2) -> DataFrame:
    """(review_id, bank_code, similar_review_id, likeness, suggested_reply): for each unanswered
    review of at most ``most_stars`` stars, the reply to the most similar answered review of its bank,
    if they share at least half of their distinct words. Ties go to the latest answered review.

    ``reviews`` has one row per review. Reviews of a bank with the same words are compared as one. In
    an order of all words, rarest first, two sets share nothing before their first common word, so
    sets only meet at words from which on they have enough words left. Where they meet, a short
    summary of each tells how many words at least differ; only what may be similar is written as a
    pair and compared word by word."""
    checkpoint_root(reviews.sparkSession)
    answered = F.coalesce(F.col("replyContent").rlike(r"(?U)\S"), F.lit(False))
    rows = reviews.where((answered | (F.col("score") <= most_stars)) & F.col("bank_code").isNotNull()).withColumn("answered", answered)
    words = tokenize(rows, stopwords, "content", "words").withColumn("words", F.sort_array(F.array_distinct("words"))).where(F.size("words") > 0)
    words = words.withColumn("set_id", F.unhex(F.md5(F.concat_ws("\n", "bank_code", F.array_join("words", " ")))))
    words = words.select("review_id", "bank_code", "answered", "at", "replyContent", "set_id", F.transform("words", lambda w: F.xxhash64(w)).alias("words")).checkpoint()

    latest = F.struct(F.col("at").isNull(), -F.unix_micros(F.col("at").cast("timestamp")), "review_id")
    sets = words.groupBy("set_id", "answered").agg(F.first("bank_code").alias("bank_code"), F.first("words").alias("words"), F.min(latest).alias("latest"), F.min_by("replyContent", latest).alias("reply")).checkpoint()

    each = sets.select("bank_code", "set_id", "answered", F.size("words").alias("n"), F.explode("words").alias("word"))
    # How many pairs a word would bring together; words of one side only bring none.
    meetings = each.groupBy("bank_code", "word").agg((F.count_if("answered") * F.count_if(~F.col("answered"))).alias("pairs")).where("pairs > 0")
    ordered = each.join(meetings, ["bank_code", "word"]).groupBy("set_id", "answered", "bank_code", "n").agg(F.sort_array(F.collect_list(F.struct("pairs", "word"))).alias("ordered"))
    ordered = ordered.withColumn("ordered", F.transform("ordered", lambda w: w["word"]))
    parts = [f"odd{i}" for i in range(SUMMARY)]
    ordered = ordered.join(sets.select("set_id", "answered", _summary(SUMMARY).alias("odd")).select("set_id", "answered", *[F.get("odd", i).alias(part) for i, part in enumerate(parts)]), ["set_id", "answered"])
    placed = ordered.where(2 * F.size("ordered") >= F.col("n")).select("*", F.posexplode("ordered").alias("place", "word")).withColumn("left", F.size("ordered") - F.col("place"))
    placed = placed.where(2 * F.col("left") >= F.col("n")).select("answered", "bank_code", "word", "set_id", "n", "left", *parts)
    asked, known = placed.where("NOT answered").alias("a"), placed.where("answered").alias("k")
    # Sets share half of all their words if they share a third of their summed sizes.
    total = F.col("a.n") + F.col("k.n")
    enough_left = 3 * F.least("a.left", "k.left") >= total
    differing = sum((F.bit_count(F.col(f"a.{part}").bitwiseXOR(F.col(f"k.{part}"))) for part in parts), F.lit(0))
    met = asked.join(known, ["bank_code", "word"]).where(enough_left & (3 * differing <= total))
    pairs = met.select(F.col("a.set_id").alias("asked_id"), F.col("k.set_id").alias("known_id"), total.alias("total")).distinct()

    long_sets = sets.where(F.size("words") > MANY).select("set_id", "answered", _summary(LONG_SUMMARY).alias("odd"))
    pairs = pairs.join(long_sets.where("NOT answered").select(F.col("set_id").alias("asked_id"), F.col("odd").alias("asked_odd")), "asked_id", "left")
    pairs = pairs.join(long_sets.where("answered").select(F.col("set_id").alias("known_id"), F.col("odd").alias("known_odd")), "known_id", "left")
    differing = F.aggregate(F.zip_with("asked_odd", "known_odd", lambda a, k: F.bit_count(a.bitwiseXOR(k))), F.lit(0), lambda n, bits: n + bits)
    pairs = pairs.where(F.coalesce(3 * differing <= F.col("total"), F.lit(True))).select("asked_id", "known_id")

    asked_words = sets.where("NOT answered").select(F.col("set_id").alias("asked_id"), F.col("words").alias("asked_words"))
    known_words = sets.where("answered").select(F.col("set_id").alias("known_id"), F.col("words").alias("known_words"), "latest")
    compared = pairs.join(asked_words, "asked_id").join(known_words, "known_id")
    total, shared = F.size("asked_words") + F.size("known_words"), F.size(F.array_intersect("asked_words", "known_words"))
    similar = compared.where(3 * shared >= total)
    order = F.struct((-shared / (total - shared)).alias("unlikeness"), "latest", "known_id")
    best = similar.groupBy("asked_id").agg(F.min(order).alias("best")).select(F.col("asked_id").alias("set_id"), "best.*")
    replies = sets.where("answered").select(F.col("set_id").alias("known_id"), "reply")
    return words.where("NOT answered").select("review_id", "bank_code", "set_id").join(best.join(replies, "known_id"), "set_id").select(
        "review_id", "bank_code", F.col("latest.review_id").alias("similar_review_id"), (-F.col("unlikeness")).alias("likeness"), F.col("reply").alias("suggested_reply")
    )
