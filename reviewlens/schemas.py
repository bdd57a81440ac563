"""Fixed schemas of the review store's inputs, used wherever files are read without Parquet
metadata (CSV, JSON, streams)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


REVIEW_PAYLOADS = _schema(
    ("reviewId", StringType()), ("app_id", StringType()), ("bank_code", StringType()), ("country", StringType()),
    ("attempt", IntegerType()), ("fetched_at", TimestampNTZType()), ("content", StringType()), ("score", IntegerType()),
    ("at", TimestampNTZType()), ("userName", StringType()), ("thumbsUpCount", LongType()), ("replyContent", StringType()),
    ("repliedAt", TimestampNTZType()), ("reviewCreatedVersion", StringType()), ("appVersion", StringType()),
)

RAW_REVIEWS = _schema(
    ("seq", LongType()), ("review_id", StringType()), ("review_text", StringType()), ("rating", DoubleType()),
    ("review_date", StringType()), ("bank_code", StringType()), ("bank_name", StringType()), ("source", StringType()),
    ("reply_content", StringType()), ("review_version", StringType()), ("user_name", StringType()), ("thumbs_up", LongType()),
)

STORED_REVIEWS = _schema(
    ("review_id", StringType()), ("bank_id", LongType()), ("review_text", StringType()), ("rating", DoubleType()),
    ("review_date", DateType()), ("sentiment_label", StringType()), ("sentiment_score", DoubleType()), ("source", StringType()),
)

BANK_APPS = _schema(("bank_code", StringType()), ("bank_name", StringType()), ("app_id", StringType()))

POLARITY_WORDS = _schema(("word", StringType()), ("polarity", DoubleType()), ("intensity", DoubleType()), ("negates", BooleanType()))

RATING_BREAKDOWN = ArrayType(
    _schema(("rating", DoubleType()), ("total", LongType()), ("positive", LongType()), ("negative", LongType()), ("neutral", LongType()))
)

BANK_RATING_REPORT = _schema(("bank_name", StringType()), ("by_rating", RATING_BREAKDOWN))
