"""Warehouse tables: Parquet folders by default, or any JDBC database the caller configures.

Appends are insert-if-absent: the batch is anti-joined with the table on its key and the
new rows are checkpointed before they are written, because they were computed against the
table they are appended to. Spark's file commit protocol publishes the files at job commit,
so a run stopped midway leaves the table as it was and a rerun appends the missing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, location: str, jdbc_options: dict | None = None) -> DataFrame:
    """A warehouse table: a Parquet folder, or with ``jdbc_options`` a JDBC table.

    For JDBC reads of large tables pass ``partitionColumn``, ``lowerBound``, ``upperBound``
    and ``numPartitions`` in the options so the read runs in parallel."""
    if jdbc_options is None:
        return spark.read.parquet(location)
    return spark.read.format("jdbc").options(**jdbc_options).option("dbtable", location).load()


def read_query(spark: SparkSession, query: str, tables: dict[str, DataFrame], values: dict | None = None) -> DataFrame:
    """The result of a SQL query over warehouse tables.

    The query names tables in braces and values with a colon:
    ``SELECT * FROM {reviews} WHERE rating <= :most``. Values are bound, never put into the text."""
    return spark.sql(query, args=values, **tables)


def append_new(df: DataFrame, location: str, key: str, jdbc_options: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Appends the rows of ``df`` whose key is not in the table yet; returns those rows.

    A missing key counts as a key of its own, so a second load does not add its row again."""
    spark = df.sparkSession
    exists = jdbc_options is not None or table_exists(spark, location)
    rows = df
    if exists:
        current = read_table(spark, location, jdbc_options).select(F.col(key).alias("_stored"))
        rows = df.join(current, F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    if jdbc_options is None:
        rows.write.mode("append").parquet(location)
    else:
        rows.write.format("jdbc").options(**jdbc_options).option("dbtable", location).option("batchsize", batch_size).mode("append").save()
    return rows

