"""Nested JSON reports and plain-text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_json_report(df: DataFrame, path: str) -> None:
    """Writes records as UTF-8 JSON lines, replacing a previous report; non-ASCII text is kept
    as is and empty lists are written as []."""
    df.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)


def read_json_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def write_text_digest(df: DataFrame, path: str, columns=("section", "metric", "value"), sep: str = "\t") -> None:
    """Writes one line per row, the columns joined by ``sep``, replacing a previous digest."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)
