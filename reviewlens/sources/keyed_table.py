"""Tables updated in place: with one current row per key, or replaced as a whole.

Rows are dealt into buckets by a hash of their key, each a partition folder. An update reads and
rewrites only the buckets whose keys it touches, so its cost follows the changes, and the table
does not grow with the number of updates.

The new buckets are first written beside the table, as ``pending``, and then put in the place of the
old ones. From the moment that ``pending`` is complete, readers take those buckets from there. So
a run stopped at any point leaves either the old or the new table to be read, never a part of it,
and the next update finishes what was left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.warehouse import table_exists

# For a large table, choose as many as make a bucket some hundred megabytes.
BUCKETS = 16
_PLACE = ["buckets", "bucket"]


def _replace_buckets(rows: DataFrame, folder: str) -> None:
    """Writes rows into their buckets; other buckets stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PLACE).parquet(folder)


def _numbers(rows: DataFrame) -> list[int]:
    """The buckets that have rows; there are no more than the table has buckets."""
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]


def _with_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows with their buckets, or None for a table never written."""
    rows, exists = f"{path}/rows", table_exists(spark, f"{path}/rows")
    if not table_exists(spark, f"{path}/pending/_SUCCESS"):
        return spark.read.parquet(rows) if exists else None
    pending = spark.read.parquet(f"{path}/pending")
    if not exists:
        return pending
    return spark.read.schema(pending.schema).parquet(rows).where(~F.col("bucket").isin(_numbers(pending))).unionByName(pending)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows, one per key."""
    rows = _with_buckets(spark, path)
    if rows is None:
        raise FileNotFoundError(f"no table at {path}")
    return rows.drop(*_PLACE)


def upsert(rows: DataFrame, path: str, key: str, current: Callable[[DataFrame], DataFrame] | None = None, buckets: int = BUCKETS) -> list[int]:
    """Brings the table at ``path`` up to date with ``rows`` and returns the buckets rewritten.

    Without ``current``, ``rows`` has one row per key, which replaces the stored row of that key.
    Otherwise ``current`` is given the stored and the new rows of the touched buckets together and
    returns one row per key; it should not depend on their order, so that repeating an update
    changes nothing. ``buckets`` counts for a new table only. Keys may be null; null is one key.
    ``rows`` is computed more than once, so pass a written table where that matters.
    """
    spark = rows.sparkSession
    if table_exists(spark, f"{path}/pending/_SUCCESS"):
        _replace_buckets(spark.read.parquet(f"{path}/pending"), f"{path}/rows")
    stored = _with_buckets(spark, path)
    first = None if stored is None else stored.select("buckets").first()
    count = buckets if first is None else first["buckets"]

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("buckets", F.lit(count)).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))

    fresh = placed(rows)
    touched = _numbers(fresh)
    if not touched:
        return []
    if stored is not None:
        stored = stored.where(F.col("bucket").isin(touched))
        if current is None:
            replaced = rows.select(F.col(key).alias("_replaced"))
            stored = stored.join(replaced, F.col(key).eqNullSafe(F.col("_replaced")), "left_anti")
        fresh = stored.unionByName(fresh)
    if current is not None:
        fresh = placed(current(fresh.drop(*_PLACE)))
    fresh.hint("rebalance", "bucket").write.mode("overwrite").partitionBy(*_PLACE).parquet(f"{path}/pending")
    _replace_buckets(spark.read.parquet(f"{path}/pending"), f"{path}/rows")
    _delete_own(spark, f"{path}/pending")
    return touched


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces the whole table at ``path``, which ``read_replaced`` reads. The new table is written
    beside the old one first, so a run stopped midway leaves a whole table."""
    spark = df.sparkSession
    if table_exists(spark, f"{path}/pending/_SUCCESS"):
        spark.read.parquet(f"{path}/pending").write.mode("overwrite").parquet(f"{path}/rows")
    df.write.mode("overwrite").parquet(f"{path}/pending")
    spark.read.parquet(f"{path}/pending").write.mode("overwrite").parquet(f"{path}/rows")
    _delete_own(spark, f"{path}/pending")


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``replace_table`` wrote last."""
    return spark.read.parquet(f"{path}/{'pending' if table_exists(spark, f'{path}/pending/_SUCCESS') else 'rows'}")


def bucket_rows(spark: SparkSession, path: str, numbers: list[int]) -> DataFrame:
    """The current rows of some buckets, with ``buckets`` and ``bucket``."""
    return _with_buckets(spark, path).where(F.col("bucket").isin(numbers))


def _delete_own(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that this run has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
