"""Key-based joins between reviews, banks and stored warehouse rows, and the bank reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.lookups import join_small

# Constant review source written to the warehouse.
STORE_SOURCE = "Google Play"


def trim_ws(col):
    """Removes leading and trailing white space of any kind (``trim`` strips spaces only)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def with_bank_name(reviews: DataFrame, banks: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``bank_name`` by ``bank_id`` from the bank table (a small, size-checked side)."""
    return join_small(reviews, banks.select("bank_id", "bank_name"), "bank_id", how)


def attach_sentiment(reviews: DataFrame, stored: DataFrame, key: str = "review_id") -> DataFrame:
    """Adds the stored label and score by review id (not by row position); every review row
    stays, null when there is no stored row."""
    s = stored.select(key, "sentiment_label", "sentiment_score")
    drop = [c for c in ("sentiment_label", "sentiment_score") if c in reviews.columns]
    return reviews.drop(*drop).join(s, key, "left")


def attach_bank_name(reviews: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Replaces ``bank_name`` with the trimmed configured name of its ``bank_code``."""
    names = bank_apps.select("bank_code", trim_ws(F.col("bank_name")).alias("_configured"))
    out = join_small(reviews, names, "bank_code", "left")
    return out.withColumn("bank_name", F.col("_configured")).drop("_configured").select(reviews.columns)


def resolve_bank_id(reviews: DataFrame, banks: DataFrame, source: str = STORE_SOURCE) -> DataFrame:
    """Adds the warehouse ``bank_id`` by exact bank name, drops unmatched rows, sets the source."""
    out = join_small(reviews, banks.select("bank_name", "bank_id"), "bank_name", "inner")
    return out.withColumn("source", F.lit(source))


def new_rows(rows: DataFrame, existing: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows whose non-null key is not in ``existing`` (exact comparison)."""
    return rows.where(F.col(key).isNotNull()).join(existing.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def new_banks(app_info: DataFrame, banks: DataFrame) -> DataFrame:
    """Banks from app info missing in the warehouse, with ids above every existing id.

    Names and titles are trimmed; per name the app with the smallest id wins. Both inputs
    are configuration-sized, so the id window runs over a handful of rows."""
    info = app_info.select(trim_ws(F.col("bank_name")).alias("bank_name"), trim_ws(F.col("title")).alias("app_name"), "app_id")
    first = info.groupBy("bank_name").agg(F.min_by("app_name", "app_id").alias("app_name"))
    fresh = first.join(banks.select("bank_name"), "bank_name", "left_anti")
    top_id = banks.select(F.coalesce(F.max("bank_id"), F.lit(0))).scalar()
    numbered = fresh.withColumn("bank_id", (top_id + F.row_number().over(Window.orderBy("bank_name"))).cast("bigint"))
    return numbered.select("bank_id", "bank_name", "app_name")


def join_sentiment_themes(scored: DataFrame, themed: DataFrame, keys=("review_id", "clean_text")) -> DataFrame:
    """Inner join on (review_id, clean_text), where null equals null; only the theme columns
    come from the right."""
    right = themed.select(*[F.col(k).alias(f"_{k}") for k in keys], "keywords", "identified_themes")
    left_cols = [c for c in scored.columns if c not in ("keywords", "identified_themes")]
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rest = [c for c in left_cols if c not in keys]
    return scored.select(*left_cols).join(right, same, "inner").select(*keys, *rest, "keywords", "identified_themes")


def reviews_for_bank(reviews: DataFrame, banks: DataFrame, bank_name: str) -> DataFrame:
    """Stored reviews of the bank with exactly this name."""
    ids = banks.where(F.col("bank_name") == bank_name).select("bank_id")
    return reviews.join(ids, "bank_id", "left_semi")


def bank_rating_report(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per bank: review count (0 if none) and mean rating rounded half-up to 2 places as a
    decimal, best first with nulls first, ties by id."""
    per_bank = reviews.groupBy("bank_id").agg(F.count("review_id").alias("_n"), F.avg(F.col("rating").cast("double")).alias("_avg"))
    out = banks.join(per_bank, "bank_id", "left").select(
        "bank_id", "bank_name", "app_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("review_count"),
        F.round(F.col("_avg").cast("decimal(38,18)"), 2).cast("decimal(10,2)").alias("avg_rating"),
    )
    return out.orderBy(F.col("avg_rating").desc_nulls_first(), F.col("bank_id"))


def bank_sentiment_report(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows per (bank, label) over banks left-joined to reviews; a bank without reviews gives
    one row with a null label and count 1."""
    per = reviews.groupBy("bank_id", "sentiment_label").agg(F.count(F.lit(1)).alias("_n"))
    out = banks.join(per, "bank_id", "left").groupBy("bank_name", "sentiment_label").agg(F.sum(F.coalesce("_n", F.lit(1))).cast("bigint").alias("review_count"))
    return out.orderBy("bank_name", F.col("sentiment_label").asc_nulls_last())
