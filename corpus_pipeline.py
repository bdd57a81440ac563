"""Turns raw documents into training tokens: quality, near duplicates, secrets, mix, tokens.

Each stage takes the documents that the one before it left and returns documents with the same
columns; the last one returns token ids. Between stages the documents are written to the shared
work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import saved, small_side
from reviewlens.llm.mixing import mixed_documents, word_count
from reviewlens.llm.near_duplicates import duplicate_groups
from reviewlens.llm.piece_tokens import piece_round_trip
from reviewlens.llm.secret_ledger import mask_secrets
from reviewlens.llm.site_quality import site_scores
from reviewlens.session import load


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written with a number for each row, as ids may be missing or repeated."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the numbered ``rows``, and without the numbers."""
    return docs.join(small_side(saved(rows.select("_row"), "dropped")), "_row", "left_anti").drop("_row")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of low quality, judged by text and site."""
    columns, docs = docs.columns, _numbered(docs)
    scores = site_scores(docs, load(spark, sf_dir, "labels"), F.col("source"), F.col("lang"), row=F.col("_row"))
    return _without(docs, scores.where(~F.col("kept")).select(F.col("row").alias("_row"))).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    columns, docs = docs.columns, _numbered(docs)
    groups = duplicate_groups(docs.select(F.col("_row").alias("doc_id"), "text"))
    others = saved(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")), "others")
    members = others.unionByName(others.select(F.col("group").alias("_row"), "group").distinct())
    placed = saved(docs.select("_row", "doc_id").join(small_side(saved(members, "members")), "_row"), "placed")
    first = placed.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return _without(docs, placed.join(small_side(saved(first, "first")), "_row", "left_anti")).select(*columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixed_documents(docs, word_count(F.col("text")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = piece_round_trip(docs, model, texts=False)
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("restored"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token ids."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
