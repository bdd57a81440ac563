"""Merkle manifest of a dataset: one hash stands for all rows, and short proofs for each.

Rows are leaves. Within a group (a language, say) every ``FANOUT`` consecutive nodes are hashed into
a parent until one is left, the group's subroot; the subroots are hashed into the root in the same
way. At each level all nodes are joined with their siblings, whose places follow from their own by a
shift within the run; the nodes in the first slot of their run then emit the parents. Going down
again, each row gets the siblings that lead from it to the root. Whoever has a row, its siblings and
the root can tell whether the row was changed, without reading any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import running_total, saved, small_side
from reviewlens.session import load

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SIBLINGS = "array<struct<before:string,after:string>>"


def hashed(*parts: Column) -> Column:
    """SHA-256 of texts put together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value as ``length:value``, its length in UTF-8 bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _families(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``place`` and ``family`` of each node: the hashes of its whole run, itself included,
    from left to right."""
    sibling = F.col("place") - F.col("place") % fanout + (F.col("place") + F.col("shift")) % fanout
    shifted = nodes.select("tree", "place", "size", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("shift")).select("tree", "place", "size", sibling.alias("at")).where("at < size")
    others = nodes.select("tree", F.col("place").alias("at"), "hash")
    pairs = shifted.join(others, ["tree", "at"])
    return pairs.groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("run")).select("tree", "place", F.col("run.hash").alias("family"))


def _climb(leaves: DataFrame, fanout: int) -> list[tuple[DataFrame, DataFrame | None]]:
    """The nodes of each level (``tree``, ``place``, ``size`` of the level, ``hash``) with their
    families; no family at the level where the last tree has one node left."""
    levels, nodes = [], leaves
    while not nodes.where("size > 1").isEmpty():
        families = saved(_families(nodes.where("size > 1"), fanout), "families")
        levels.append((nodes, families))
        first = families.where(F.col("place") % fanout == 0).select("tree", "place", hashed(F.array_join("family", "")).alias("hash"))
        sizes = nodes.where("place = 0").select("tree", F.ceil(F.col("size") / fanout).cast("long").alias("size"))
        nodes = saved(first.join(small_side(sizes), "tree").select("tree", (F.col("place") / fanout).cast("long").alias("place"), "size", "hash"), "nodes")
    return [*levels, (nodes, None)]


def _tops(levels: list[tuple[DataFrame, DataFrame | None]]) -> DataFrame:
    """``tree`` and ``top``: the last node that each tree is left with."""
    tops = [nodes.where("size = 1").select("tree", F.col("hash").alias("top")) for nodes, _ in levels]
    union = tops[0]
    for more in tops[1:]:
        union = union.unionByName(more)
    return union


def _with_paths(levels: list[tuple[DataFrame, DataFrame | None]], fanout: int) -> DataFrame:
    """The leaves with ``path``: on each level up to the top of their tree, the hashes of the
    siblings before and after the node, put together."""
    paths = None
    for nodes, families in reversed(levels):
        alone = nodes.where("size = 1").withColumn("path", F.array().cast(SIBLINGS))
        if families is not None:
            slot = (F.col("place") % fanout).cast("int")
            beside = F.struct(F.array_join(F.slice("family", F.lit(1), slot), "").alias("before"), F.array_join(F.slice("family", slot + 2, F.lit(fanout)), "").alias("after"))
            above = paths.select("tree", F.col("place").alias("_parent"), F.col("path").alias("_above"))
            placed = nodes.where("size > 1").join(families, ["tree", "place"]).withColumn("_parent", (F.col("place") / fanout).cast("long"))
            alone = alone.unionByName(placed.join(above, ["tree", "_parent"]).withColumn("path", F.concat(F.array(beside), "_above")).select(*alone.columns))
        paths = alone
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: hashed(beside["before"], node, beside["after"]))


def manifest(rows: DataFrame, fields: Sequence[str], group: str, order: str, extra: dict[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """One row per input row: ``order``'s column, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``fields`` are hashed into the leaf. Leaves stand in ascending ``order`` within their ``group``,
    groups in ascending order by bytes; nulls come first in both. Rows equal in ``order`` stand by
    their leaf hash, so equal rows may change places without an effect. ``extra`` adds named columns
    computed from the input row. An empty table gives an empty result. Texts of any length are
    hashed whole.
    """
    extra = extra or {}
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf_hash([F.col(c) for c in fields]).alias("hash"), F.lit(1).alias("one"), *[c.alias(name) for name, c in extra.items()])
    numbered = saved(running_total(leaves, ["tree", "key", "hash"], "one", "place", within="tree"), "leaves")
    sizes = saved(numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "sizes")
    levels = _climb(numbered.join(small_side(sizes), "tree").withColumn("place", F.col("place") - 1).drop("one"), fanout)

    groups = running_total(_tops(levels).withColumn("one", F.lit(1)), ["tree"], "one", "place")
    count = sizes.count()
    groups = saved(groups.select(F.col("tree").alias("group"), F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(count).cast("long").alias("size"), F.col("top").alias("hash")), "groups")
    upper = _climb(groups, fanout)
    roots = _with_paths(upper, fanout).join(_tops(upper), "tree").select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("_upper"))

    placed = _with_paths(levels, fanout).join(small_side(saved(roots, "roots")), "tree")
    return placed.select(F.col("key").alias(order), F.col("hash").alias("leaf"), "subroot", "root", F.concat("path", "_upper").alias("path"), *extra)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the manifest, and whether a changed text is told from it.

    To try the proofs, every third document, by checksum of its id, counts as changed: its text is
    written in lower case. A text that has no capitals stays as it was and is still verified.
    """
    documents = load(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    values = [changed if c == "text" else F.col(c) for c in FIELDS]
    rows = manifest(documents, FIELDS, "lang", "doc_id", {"changed": leaf_hash(values)})
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), "")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded(F.col("changed"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
