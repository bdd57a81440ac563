"""Helpers shared by the corpus operators: work tables, size-checked joins and global order."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Sequence
from functools import lru_cache, wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import reviewlens
from reviewlens.session import work_dir

# Words are runs of characters other than the six ASCII white space characters.
SPACES = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

BROADCAST_ROWS = 1_000_000


@lru_cache(maxsize=8)
def _send_package(application: str) -> None:
    package = Path(reviewlens.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def _return_freed_memory() -> None:
    """Hands memory that Arrow and the C library hold for later use back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def python_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which is sent to the workers once per
    application, so that clusters need no installation of it. A worker that waits for its next
    task keeps no freed memory, as later steps may need it elsewhere on the machine."""
    _send_package(df.sparkSession.sparkContext.applicationId)

    def run(batches):
        yield from function(batches)
        _return_freed_memory()

    return df.mapInArrow(run, schema)


_in_use: dict[str, object] = {}


def latest_only(make):
    """Keeps what ``make`` returned last, like a cache of one entry, for all functions so marked
    together: a worker's memory then holds the tables of one operator, not of all that it ever ran."""

    @wraps(make)
    def get(*key):
        if _in_use.get("key") != (make.__qualname__, key):
            _in_use.clear()
            _in_use.update(value=make(*key), key=(make.__qualname__, key))
        return _in_use["value"]

    return get


def forget_latest() -> None:
    """Frees what ``latest_only`` keeps, for tables that are cheap to fill again in the next task."""
    _in_use.clear()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back.

    The written rows survive lost executors and are not computed again by later jobs.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table. Unlike one made from a Python list, it starts no Python workers."""
    return spark.range(1).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*").where(F.lit(False))


def small_side(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``keys`` marked for broadcast when it has at most ``limit`` rows.

    Beyond the limit it is returned as it is and the join shuffles; the result is the same.
    ``keys`` should be a written table with few narrow columns, as it is counted first.
    """
    return F.broadcast(keys) if keys.count() <= limit else keys


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def in_order(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` split into ranges of ``order`` and written, with the range's number as ``_range``.

    Every range is one task's share, so later steps can work inside a range and carry only
    one total or one border row per range between them.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in order]).withColumn("_range", F.spark_partition_id())
    return saved(ranged, name)


def running_total(df: DataFrame, order: Sequence[str], value: str, into: str, within: str | None = None) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over all rows up to this one in ``order``.

    With ``within`` (the first column of ``order``), totals restart for each of its values.
    One value may hold any share of the rows: ranges cut through it.
    """
    ranged = in_order(df, order, "running")
    group = [within] if within else []
    sums = ranged.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(c).alias("_group") for c in group], F.col("_range").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_range") == F.col("_at")
    if within:
        same = same & F.col(within).eqNullSafe(F.col("_group"))
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.withColumn("_inside", F.sum(value).over(inside)).join(offsets, same)
    return joined.withColumn(into, F.col("_before") + F.col("_inside")).select(*df.columns, into)
