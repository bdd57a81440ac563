"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import WORD, running_total, saved, small_side
from reviewlens.session import load

MOST_COPIES = 3
CYCLE = (5.0, 2.0, 1.0)


def cycling_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Adds ``weight``: the cycle's weights dealt to the sources in code-point order, null last."""
    ordered = sources.withColumn("_absent", F.col("source").isNull()).withColumn("_one", F.lit(1))
    ranked = running_total(ordered, ["_absent", "source"], "_one", "_rank")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.withColumn("weight", F.get(weights, F.pmod(F.col("_rank") - 1, F.lit(len(cycle))).cast("int"))).drop("_absent", "_one", "_rank")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``: the source's share of all sizes by weight, at most ``most_copies`` times
    its own size; what it cannot take is shared again among the others by weight.

    ``sources`` has one row per source with ``source_size`` and ``weight``. In each pass the
    sources whose share exceeds their limit are set to it; the passes end when none does.
    """
    limit = most_copies * F.col("source_size")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        higher = (budget - (taken or 0)) / weight
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def mix(documents: DataFrame, size: Column, seed: int = 0, cycle: tuple[float, ...] = CYCLE, most_copies: int = MOST_COPIES, extra: Sequence[Column] = ()) -> DataFrame:
    """How often each document enters a mix whose sources follow their weights.

    A source's documents queue in an order shuffled by ``seed``, again for each further copy.
    Every copy has a virtual finish time: the source's sizes up to and with it, divided by the
    source's target. All copies are sorted by that time, and the mix takes them up to the
    total budget, the sum of all sizes.

    Reads ``doc_id`` and ``source`` of ``documents`` and what ``size`` needs. Returns one row
    per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Null sources form one source; documents of size 0 are taken 0 times; rows with equal ids are
    documents of their own. ``extra`` columns are returned too. An empty table gives an empty result.
    """
    sized = saved(documents.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), *extra).withColumn("_row", F.monotonically_increasing_id()), "sizes")
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = saved(source_targets(cycling_weights(sources, cycle), most_copies), "targets").withColumnRenamed("source", "_source")
    queued = running_total(sized.withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id")), ["source", "_turn", "doc_id", "_row"], "size", "_queued", within="source")
    joined = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = joined.where("size > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
    finish = (F.col("_copy") * F.col("source_size") + F.col("_queued")) / F.col("target")
    timed = copies.select("_row", "size", finish.alias("_finish"), F.xxhash64(F.lit(seed), "doc_id", "_copy").alias("_tie"))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    taken = running_total(timed, ["_finish", "_tie", "_row"], "size", "_total").where(F.col("_total") <= budget)
    counted = taken.groupBy("_row").agg(F.count(F.lit(1)).alias("copies"))
    return joined.join(counted, "_row", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"), *sized.columns[3:-1])


def mixed_documents(documents: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Documents are told apart by all their columns, so ids may be missing or repeated. Rows that are
    equal in all columns are taken as often as the mix takes them together.
    """
    values = [value for c in documents.columns for value in (F.col(c), F.col(c).isNull())]
    keys = [F.xxhash64(F.lit(i), *values).alias(f"_key{i}") for i in range(2)]
    names = ["_key0", "_key1"]
    plan = mix(documents, size, seed, extra=keys).groupBy(*names).agg(F.sum("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    plan = small_side(saved(plan.where("_copies > 0"), "mix"))
    taken = documents.select("*", *keys).join(plan, names)
    taken = taken.where("_rows = 1").unionByName(taken.where("_rows > 1").dropDuplicates(names))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def mix_by_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = mix(load(spark, tables_dir, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
