"""Document quality from the text and from its site, by hierarchical empirical Bayes.

A classifier judges each text by its style. The mean judgement of a host, and of a path within
the host, then moves the document's own odds. Hosts and paths with few documents are shrunk
towards the level above them, as far as the spread between the groups tells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import python_rows, saved, small_side
from reviewlens.llm.fitting import Logistic, fit_logistic
from reviewlens.session import load

LABELLED_ROWS = 20_000

_CLASSES = (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n")


def style(text: str | None) -> list[float]:
    """Shares of symbols, exclamations, punctuation, digits, capitals and line ends among the
    bytes, share of distinct words, mean word length and logarithm of the number of words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    size, count = max(len(data), 1), max(len(words), 1)
    shares = [(len(data) - len(data.translate(None, c))) / size for c in _CLASSES]
    distinct = len(set(words)) / count**0.9
    return [*shares, distinct, min(sum(map(len, words)) / count, 50.0), float(np.log1p(len(words)))]


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [style(text.as_py()) for text in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array([bool(r[-1]) for r in rows]), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "host", "path", "row", "has_words", "style"])


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(groups: DataFrame, parent: Column, n: str, total: str, into: str) -> DataFrame:
    """Adds ``into``: the group's mean shrunk towards ``parent``, as far as chance explains how
    much the means of groups differ."""
    mean = F.col(total) / F.col(n)
    within = (mean * (1 - mean)).alias("within")
    spread = groups.select(F.col(n).alias("n"), within, ((mean - parent) ** 2).alias("between")).agg(
        F.sum(F.col("n") * F.col("within")) / F.sum("n"), F.sum(F.col("n") * F.col("between")) / F.sum("n"), F.sum("n") / F.count(F.lit(1))
    )
    noise, between, size = (x or 0.0 for x in spread.first())
    signal = between - noise / max(size, 1.0)
    strength = min(max(noise / signal if signal > 0 else 1e6, 1.0), 1e6)
    return groups.withColumn(into, (F.col(total) + strength * parent) / (F.col(n) + strength))


def site_scores(documents: DataFrame, labels: DataFrame, host: Column, path: Column, labelled_rows: int = LABELLED_ROWS, row: Column | None = None) -> DataFrame:
    """Quality of each document between 0 and 1, and whether it is kept (0.5 or more).

    ``documents`` has ``doc_id`` and ``text``; ``host`` and ``path`` are expressions on it, and
    nulls in them form a group of their own. ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad, null ignored); at most ``labelled_rows`` of them, picked by a hash, fit the text
    classifier. Group statistics cover all documents. Returns one row per input row: ``doc_id``,
    ``evidence`` (from the text alone), ``host_quality``, ``path_quality``, ``score``, ``kept``.
    Texts without a word have score 0 and are not kept. Without labels every text has even odds.
    ``row``, a whole number that tells rows with equal ids apart, is returned as ``row`` where given.
    """
    rows = documents.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"), "text", (F.lit(None) if row is None else row).cast("long").alias("row"))
    key = documents.schema["doc_id"].dataType.simpleString()
    styled = saved(python_rows(rows, _styles, f"doc_id {key}, host string, path string, row long, has_words boolean, style array<double>"), "styles")
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), "quality")
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows)
    found = styled.where("has_words").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("style", "quality").limit(2 * labelled_rows).collect()
    model: Logistic = fit_logistic(np.array([r["style"] for r in found], float).reshape(len(found), len(style(""))), np.array([r["quality"] for r in found], float))
    total = F.lit(model.intercept)
    for i, weight in enumerate(model.weights):
        total = total + F.lit(weight) * F.col("style")[i]
    judged = styled.select("doc_id", "host", "path", "row", "has_words", (1 / (1 + F.exp(-F.greatest(F.lit(-7.0), F.least(F.lit(7.0), total))))).alias("evidence"))

    paths = saved(judged.where("has_words").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total"))
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = _posterior(hosts, F.lit(overall), "host_n", "host_total", "host_quality").select(F.col("host").alias("_host"), "host_quality")
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    paths = saved(_posterior(paths, F.col("host_quality"), "n", "total", "path_quality").select("_host", F.col("path").alias("_path"), "host_quality", "path_quality"), "posteriors")
    joined = judged.join(small_side(paths), F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")), "left")
    odds = _odds(F.col("evidence")) + _odds(F.col("path_quality")) - F.lit(float(np.log(overall / (1 - overall))))
    score = F.when(F.col("has_words"), 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return joined.select("doc_id", *([] if row is None else ["row"]), "evidence", "host_quality", "path_quality", score.alias("score"), (score >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; its source is the host and its language the path."""
    return site_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
