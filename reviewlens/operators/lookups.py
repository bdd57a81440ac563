"""Joins against small dimension tables with a checked size.

A dimension is collected only when it has at most ``cap`` rows; it then becomes a local
relation that Spark broadcasts, so the large side is never shuffled. Beyond the cap the
ordinary join runs, and adaptive execution picks its strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

DEFAULT_CAP = 100_000


def collect_bounded(df: DataFrame, cap: int = DEFAULT_CAP) -> list[Row] | None:
    """The rows of ``df`` if there are at most ``cap`` of them, else None."""
    rows = df.limit(cap + 1).collect()
    return rows if len(rows) <= cap else None


def bounded_side(small: DataFrame, cap: int = DEFAULT_CAP) -> tuple[DataFrame, bool]:
    """``small`` as a broadcast local relation when it has at most ``cap`` rows."""
    rows = collect_bounded(small, cap)
    if rows is None:
        return small, False
    spark = small.sparkSession
    return F.broadcast(spark.createDataFrame(rows, small.schema)), True


def join_small(df: DataFrame, small: DataFrame, on, how: str = "left", cap: int = DEFAULT_CAP) -> DataFrame:
    """``df.join(small, on, how)``, broadcasting ``small`` behind a row-count check."""
    side, _ = bounded_side(small, cap)
    return df.join(side, on, how)


def word_list(df: DataFrame, column: str = "word", cap: int = DEFAULT_CAP) -> list[str] | None:
    """Distinct non-null values of a word column, or None when there are more than ``cap``."""
    rows = collect_bounded(df.select(column).where(F.col(column).isNotNull()).distinct(), cap)
    return None if rows is None else sorted(r[0] for r in rows)
