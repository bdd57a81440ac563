"""Validation, missing-value handling, text cleaning, date normalisation and dedup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.dates import parse_review_date
from reviewlens.operators.lookups import join_small

REQUIRED_REVIEW_COLUMNS = [
    "review_id",
    "review_text",
    "rating",
    "review_date",
    "bank_code",
    "bank_name",
    "source",
    "reply_content",
    "review_version",
]

# Column-level missing markers: the two string columns also count '' and 'N/A' as missing.
PROFILED_COLUMNS = ["reply_content", "review_version", "rating"]
STRING_MISSING_TOKENS = ["", "N/A"]


class ValidationError(ValueError):
    """Raised when an input table cannot be processed."""


def validate_input(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_REVIEW_COLUMNS,
    text_column: str = "review_text",
    require_rows: bool = True,
) -> DataFrame:
    """Fails on missing required columns or (when ``require_rows``) on an empty table; casts
    the text column to string. Extra columns pass through."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}")
    if require_rows and df.isEmpty():
        raise ValidationError("input has no rows")
    if text_column in df.columns and df.schema[text_column].dataType.simpleString() != "string":
        df = df.withColumn(text_column, F.col(text_column).cast("string"))
    return df


def _is_missing(column: str, is_string: bool):
    c = F.col(column)
    return (c.isNull() | c.isin(STRING_MISSING_TOKENS)) if is_string else c.isNull()


def missing_profile(df: DataFrame, bank_column: str = "bank_name", columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per (bank, column): row total, missing count and unrounded missing percent."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("total_reviews")]
    aggs += [F.count_if(_is_missing(c, c in string_cols)).alias(f"m_{i}") for i, c in enumerate(columns)]
    per_bank = df.where(F.col(bank_column).isNotNull()).groupBy(bank_column).agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing_count")) for i, c in enumerate(columns)]))
    return (
        per_bank.select(F.col(bank_column).alias("bank_name"), "total_reviews", pairs.alias("p"))
        .select(
            "bank_name",
            F.col("p.column_name").alias("column_name"),
            F.col("total_reviews").cast("bigint"),
            F.col("p.missing_count").cast("bigint").alias("missing_count"),
            (F.col("p.missing_count") * 100.0 / F.col("total_reviews")).alias("missing_percent"),
        )
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null reply becomes '' and null app version 'N/A'."""
    return df.fillna({"reply_content": "", "review_version": "N/A"})


def bank_medians(df: DataFrame, bank_column: str = "bank_name", rating_column: str = "rating") -> DataFrame:
    """Exact median rating per non-null bank over its non-null ratings."""
    return (
        df.where(F.col(bank_column).isNotNull() & F.col(rating_column).isNotNull())
        .groupBy(bank_column)
        .agg(F.median(F.col(rating_column).cast("double")).alias("_median_rating"))
    )


def impute_rating(df: DataFrame, bank_column: str = "bank_name", rating_column: str = "rating", flag_column: str | None = None) -> DataFrame:
    """Replaces a null rating with its bank's exact median; rows of banks without ratings,
    and rows without a bank, keep null. Optionally flags imputed rows."""
    joined = join_small(df, bank_medians(df, bank_column, rating_column), bank_column, "left")
    original = F.col(rating_column).cast("double")
    if flag_column:
        joined = joined.withColumn(flag_column, original.isNull() & F.col("_median_rating").isNotNull())
    return joined.withColumn(rating_column, F.coalesce(original, F.col("_median_rating"))).drop("_median_rating")


def add_clean_text(df: DataFrame, text_column: str = "review_text", out_column: str = "clean_text") -> DataFrame:
    return df.withColumn(out_column, T.clean_text(F.col(text_column)))


def filter_short_reviews(df: DataFrame, text_column: str = "clean_text", min_length: int = 5) -> DataFrame:
    """Keeps texts longer than ``min_length`` characters and adds ``text_length``.

    The test is written as a generator over a one-element array rather than a ``where``: a
    plain filter on a computed text column is pushed below the projection that computes it,
    which would run the whole cleaning twice per row."""
    others = [F.col(c) for c in df.columns if c != text_column]
    kept = F.explode(F.filter(F.array(F.col(text_column)), lambda t: F.length(t) > min_length)).alias(text_column)
    out = df.select(*others, kept).select(*df.columns)
    return out.withColumn("text_length", F.length(F.col(text_column)).cast("bigint"))


def normalize_dates(df: DataFrame, as_of: str | dt.date, column: str = "review_date") -> DataFrame:
    return df.withColumn(column, parse_review_date(F.col(column), as_of))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keeps, per key (null is one value), the row that comes first in ``order``.

    Written as a hash aggregate of ``min_by`` so that partial aggregation collapses a hot key
    on the map side before the shuffle; a window over a hot key would put it in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order_key).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """``order`` of each row whose key (null is one value) has a row before it. Only the keys and
    ``order``, which is unique, are read and shuffled."""
    rows = df.select(*keys, order)
    firsts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(firsts, same).where(F.col(order) > F.col("_first")).select(order)


def dedup_with_report(df: DataFrame, keys: Sequence[str], out_dir: str, order: str = "seq") -> tuple[DataFrame, int]:
    """``dedup_keep_first`` by a written list of the rows to drop, and their number.

    The whole rows are not shuffled while the list is small enough to be broadcast. The number is
    also written, as a JSON report beside the list."""
    spark, listed = df.sparkSession, f"{out_dir}/duplicate_rows"
    duplicate_rows(df, keys, order).write.mode("overwrite").parquet(listed)
    duplicates = spark.read.parquet(listed)
    removed = duplicates.count()
    spark.createDataFrame([(removed,)], "duplicates_removed long").write.mode("overwrite").json(f"{out_dir}/duplicate_report")
    return join_small(df, duplicates, order, "left_anti").select(*df.columns), removed


def strip_punctuation(df: DataFrame, text_column: str = "review_text", out_column: str = "text") -> DataFrame:
    return df.withColumn(out_column, T.strip_punctuation(F.col(text_column)))
