"""Headed CSV review files: quoted multi-line free text, null tokens, trimmed cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

# Cell values read as null from the collector's review file.
DEFAULT_NULL_TOKENS = ("", "N/A", "nan")

# Quoting that doubles embedded quotes, so free text with quotes, commas and newlines survives.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Writing keeps surrounding white space and quotes '' so that it stays apart from null
# (written as an empty field).
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "nullValue": ""}
# Reading maps only an unquoted empty field to null: the null marker is a character that
# cannot appear in a written cell.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_reviews_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Reads a headed CSV under a fixed schema; a string cell exactly equal to a null token
    becomes null. Multi-line files cannot be split, so callers repartition before heavy text
    work."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    tokens = list(null_tokens)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType) and tokens:
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, list_separator: str = ", ") -> None:
    """Writes a headed CSV folder, replacing any previous output; list columns are joined by
    ``list_separator``. Null is written as an empty field and '' as a quoted empty string."""
    cols = [F.array_join(F.col(f.name), list_separator).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_trimmed_csv(spark: SparkSession, path: str, required: Sequence[str] = (), schema: StructType | None = None) -> DataFrame:
    """Reads a CSV that may start with a byte-order mark: headers lower-cased (mark dropped),
    every string cell stripped of leading and trailing white space. Fails when a required
    column is missing. With ``schema``, columns are cast to it by name."""
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    names = [c.replace("\ufeff", "").strip().lower() for c in raw.columns]
    df = raw.toDF(*names)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    df = df.select(*[F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "").alias(c) for c in names])
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
