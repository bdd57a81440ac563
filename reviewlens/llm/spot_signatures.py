"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word, the anchor. Common words
stand everywhere in running text and hardly in menus or lists, so the signatures follow the
prose. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import in_order, saved, small_side
from reviewlens.session import load

# Frequent function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on that the this to was were will with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu "
    "al con del el en es las lo los no para por su una y"
).split()
# One in so many other words also starts a chain, so that texts without common words have some.
OTHER_STARTS = 8


def with_signatures(rows: DataFrame, text: str, into: str) -> DataFrame:
    """Adds ``into``: the sorted distinct signatures of a text as 32-bit numbers.

    A chain has up to three content words; anchors between them are passed over. Texts with
    words have at least one signature; other texts have none.
    """
    columns = rows.columns
    rows = rows.withColumn("_words", F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    rows = rows.withColumn("_tagged", F.transform("_words", lambda w, i: F.struct(w.alias("word"), F.get("_words", i - 1).alias("before"))))
    rows = rows.withColumn("_content", F.filter("_tagged", lambda x: ~x["word"].isin(ANCHORS)))

    def chain(x: Column, i: Column) -> Column:
        starts = x["before"].isin(ANCHORS) | (F.pmod(F.xxhash64(x["word"]), F.lit(OTHER_STARTS)) == 0)
        return F.when(starts, F.hash(x["word"], F.get("_content", i + 1)["word"], F.get("_content", i + 2)["word"]))

    rows = rows.withColumn("_chains", F.array_distinct(F.array_compact(F.transform("_content", chain))))
    whole = F.when(F.size("_words") > 0, F.array(F.hash("_words"))).otherwise(F.array().cast("array<int>"))
    return rows.select(*columns, F.when(F.size("_chains") > 0, F.sort_array("_chains")).otherwise(whole).alias(into))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard likeness of two signature sets; 1 for two empty sets."""
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    return F.when((a == 0) & (b == 0), 1.0).otherwise(shared / (a + b - shared))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def takers(sizes: DataFrame) -> DataFrame:
    """For each ``doc_id``: the document that comes before it in descending order of ids, as
    ``taker``, and that document's ``third``. The order is a ring: the smallest id is followed
    by the largest."""
    ranged = in_order(sizes.where(F.col("doc_id").isNotNull()), ["doc_id"], "ids")
    own = F.struct(F.col("doc_id").alias("taker"), "third")
    firsts = ranged.groupBy("_range").agg(F.min(own).alias("first"))
    ranges = Window.orderBy("_range")
    borders = firsts.select(F.col("_range").alias("_at"), F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges)).alias("next_first"))
    inside = ranged.withColumn("next", F.lead(own).over(Window.partitionBy("_range").orderBy("doc_id")))
    return inside.join(F.broadcast(borders), F.col("_range") == F.col("_at")).select("doc_id", F.coalesce("next", "next_first").alias("next")).select("doc_id", "next.*")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of the text with its last third replaced by the beginning
    of the next document, in descending order of ids.

    Returns per input row ``doc_id``, ``text``, ``edited``, and the signature sets ``own``,
    ``changed`` and ``following`` (the next document's). Null texts count as empty. Ids are
    unique; a row without id has no next document and loses its last third.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    order = saved(takers(texts.select("doc_id", third.alias("third"))), "takers")
    given = texts.join(small_side(order), "doc_id").select("taker", "text", F.substring("text", F.lit(1), F.col("third")).alias("given"))
    given = with_signatures(given, "text", "following").select(F.col("taker").alias("doc_id"), "given", "following")
    joined = texts.join(given, "doc_id", "left").withColumn("following", F.coalesce("following", F.array().cast("array<int>")))
    joined = joined.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.coalesce("given", F.lit(""))))
    return with_signatures(with_signatures(joined.drop("given"), "text", "own"), "edited", "changed")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how like it is to its edited text and to the next document."""
    rows = edited_fingerprints(load(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
