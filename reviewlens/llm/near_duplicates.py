"""Near-duplicate documents by one-permutation MinHash.

One hash of each shingle gives a whole signature: the hash range is cut into bins, and a bin's
value is its lowest hash. Empty bins borrow the value of a filled one that a fixed random
sequence picks, the same for all documents. Documents that agree on a band of bins share a
bucket. At first only the pairs with a centre are compared in a bucket, a star, so that pairs grow
with documents and not with their square. The first centre is the document that meets most others
in its buckets; later turns draw new ones for documents that are not linked yet. Stars gather large
groups fast but may miss small ones among many unlike documents, so the buckets that still hold
several groups are then searched exactly, by their documents' rarest shingles. Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import BROADCAST_ROWS, forget_latest, latest_only, python_rows, saved, small_side
from reviewlens.session import load

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
PROBES = 4096
LATER_CENTRES = 3
# Turns go on while at least one in so many compared pairs is a link.
PAIRS_PER_LINK = 100
# The most frequent shingles are ordered by their counts, at most so many; all others come before them.
FREQUENT = 2**18
# Documents with one shingle that are compared in one place.
SHARE = 1000
CACHED_WORDS = 50_000

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_EDGES = (np.arange(BINS, dtype=np.float64) * (2.0**64 / BINS)).astype(np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words; the first ``CACHED_WORDS`` of a task are kept until it ends."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


@latest_only
def _word_hashes() -> _WordHashes:
    return _WordHashes()


@lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    return np.random.default_rng(7).integers(0, BINS, (BINS, PROBES))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> np.uint64(32))) * _MIX


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case. A text with
    fewer words has one shingle of all of them; a text without a word has none."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    if not size:
        return hashes
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs ^ hashes[i : len(parts) - size + 1 + i]) + np.uint64(i)
    return np.unique(runs)


def bucket_keys(shingle_hashes: np.ndarray) -> np.ndarray:
    """One key per band of the densified signature."""
    first = np.searchsorted(shingle_hashes, _EDGES)
    filled = np.diff(np.append(first, len(shingle_hashes))) > 0
    signature = shingle_hashes[np.minimum(first, len(shingle_hashes) - 1)]
    empty = np.flatnonzero(~filled)
    source = np.empty(0, np.int64)
    for start in range(0, PROBES, 128):
        if not len(empty):
            break
        probes = _probes()[empty, start : start + 128]
        hits = filled[probes]
        at = hits.argmax(1)
        done = hits[np.arange(len(empty)), at]
        source = probes[np.arange(len(empty)), at]
        signature[empty[done]] = signature[source[done]]
        empty = empty[~done]
    signature[empty] = shingle_hashes[0]
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = _mixed(keys ^ row)
    return keys


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(text.as_py(), words) for text in part.column(1)]
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                keys = [bucket_keys(s).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])
        forget_latest()

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(text.as_py(), words).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])
        forget_latest()

    return run


def _closer(links: DataFrame) -> DataFrame:
    """Links (u, v), u > v, of the same components with fewer steps to each smallest node.

    Every node hands its neighbours to the smallest one it knows, first its larger neighbours,
    then its smaller ones. A node may have any share of the links: what each node knows is
    broadcast while there are few nodes, so that no task gets all links of one.
    """
    few = 2 * links.count() <= BROADCAST_ROWS

    def known(least: DataFrame) -> DataFrame:
        return F.broadcast(least) if few else least

    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    links = both.join(known(least), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    links = links.join(known(least), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return saved(links.distinct(), "links")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for nodes of ``edges`` (a, b).

    Links are shortened until each node has one, to a node that has none itself.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    while not _only_stars(links):
        links = _closer(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every ``u`` has one edge and no ``v`` is a ``u`` itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 OR (out = 1 AND into = 1)").isEmpty()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_other"))
    shared = F.size(F.array_intersect("_one", "_other"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", shared.alias("shared"), (F.size("_one") + F.size("_other")).alias("total"))
    return joined.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _frequent(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many sets each is; last comes an end mark."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = saved(counts.withColumn("bits", F.floor(F.log2("n")).cast("int")), "counts")
    least, total = 64, 0
    for row in counts.groupBy("bits").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("bits")).collect():
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["bits"]
    rows = counts.where(F.col("bits") >= least).select("shingle", "n").orderBy("shingle").toArrow()
    return np.append(rows["shingle"].to_numpy(), np.iinfo(np.int64).max), np.append(rows["n"].to_numpy(), 0)


def _rarest(frequent: np.ndarray, counts: np.ndarray, percent: int):
    """Each set's size and its rarest shingles, rarest first: so many that a set no larger than
    it, which shares ``percent`` of their union, has one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rarest = [], []
            for row in batch.column(2):
                values = row.values.to_numpy()
                at = np.searchsorted(frequent, values)
                order = np.lexsort((values, np.where(frequent[at] == values, counts[at], 0)))
                sizes.append(len(values))
                rarest.append(values[order[: len(values) * (100 - percent) // 100 + 1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "root", "size", "rarest"])

    return run


def _close_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of documents with different ``root`` that may share ``percent`` of the
    union of their ``shingles``.

    In any fixed order of all shingles, two such sets meet early in both: the smaller set within
    a shorter beginning than the larger one. With the rarest first, a shingle that many documents
    share is hardly ever in a shorter beginning, and so joins nothing.
    """
    key = sets.schema["doc_id"].dataType.simpleString()
    rarest = python_rows(sets.select("doc_id", "root", "shingles"), _rarest(*_frequent(sets), percent), f"doc_id {key}, root {key}, size long, rarest array<long>")
    placed = rarest.select("doc_id", "root", "size", F.posexplode("rarest").alias("place", "shingle"))
    placed = saved(placed.withColumn("early", F.expr(f"{100 + percent} * (size - place) >= {2 * percent} * size")), "rarest")
    meeting = placed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"), F.min("root").alias("low"), F.max("root").alias("high")).where("early AND low < high")
    meeting = saved(meeting.select("shingle", F.ceil(F.col("n") / SHARE).cast("int").alias("parts")), "meeting")
    placed = placed.join(small_side(meeting), "shingle")
    larger = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).drop("early", "parts").alias("x")
    smaller = saved(placed.where("early").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("early", "parts"), "early")
    # The sets can share no more than what follows the place where they first meet.
    near = f"""x.shingle = y.shingle AND x.part = y.part AND x.root != y.root AND (x.size > y.size OR x.size = y.size AND x.doc_id > y.doc_id)
        AND {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"""
    return larger.join(small_side(smaller).alias("y"), F.expr(near)).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` per cent.

    ``documents`` has an integer ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (true for
    that id). Texts without a word are linked with nothing. Rows with equal ids count as one
    document with several texts; rows without id are kept, stay alone and have no component.
    All documents that share a bucket and are similar enough end in one group.
    """
    texts = documents.select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()
    signed = saved(python_rows(texts, _signatures(shingle_words), f"doc_id {key}, n_shingles long, digest binary, keys array<long>"), "signatures")
    linkable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    copies = saved(linkable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copies")
    copied = linkable.select("doc_id", "digest").join(small_side(copies), "digest")
    same = saved(copied.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "same")
    own = linkable.join(small_side(same.select(F.col("a").alias("doc_id")).distinct()), "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    shared = saved(own.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = saved(own.join(small_side(shared), "key"), "members")
    candidates = saved(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "candidates")
    sets = saved(python_rows(texts.join(small_side(candidates.select("doc_id")), "doc_id"), _full_sets(shingle_words), f"doc_id {key}, shingles array<long>"), "sets")

    def with_roots(labels: DataFrame) -> DataFrame:
        known = saved(candidates.join(labels, F.col("doc_id") == F.col("node"), "left").select("doc_id", "company", F.coalesce("root", "doc_id").alias("root")), "known")
        return members.select("key", "doc_id").join(small_side(known), "doc_id")

    links = same.select(F.col("a").alias("u"), F.col("b").alias("v"))
    tested = None
    turn, fruitful = 0, True
    while fruitful:
        labelled = with_roots(links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")))
        # The document that meets most others is the likeliest to be linked with each of them.
        orders = [F.xxhash64(F.lit(turn), F.lit(i), "doc_id", "key") for i in range(LATER_CENTRES)] if turn else [-F.col("company")]
        chosen = [F.min(F.struct(order.alias("order"), F.col("doc_id").alias("centre"), F.col("root").alias("centre_root"))) for order in orders]
        mixed = labelled.groupBy("key").agg(F.array(*chosen).alias("chosen"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        centres = mixed.select("key", F.explode("chosen").alias("c")).select("key", "c.centre", "c.centre_root")
        pairs = labelled.join(centres, "key").where("root != centre_root").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
        pairs = saved(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = saved(_linked(pairs, sets, percent), "found")
        tested = pairs if tested is None else tested.unionByName(pairs)
        n_found = found.count()
        if n_found:
            links = _closer(links.unionByName(found.select(F.col("b").alias("u"), F.col("a").alias("v"))))
        turn, fruitful = turn + 1, n_found > 0 and n_found * PAIRS_PER_LINK >= pairs.count()

    labels = components(links.select(F.col("u").alias("a"), F.col("v").alias("b")))
    labelled = with_roots(labels)
    mixed = saved(labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key"), "mixed")
    unsettled = saved(labelled.join(small_side(mixed), "key").select("doc_id", "root").distinct(), "unsettled")
    if not unsettled.isEmpty():
        pairs = saved(_close_pairs(sets.join(small_side(unsettled), "doc_id"), percent), "pairs")
        labels = components(labels.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(_linked(pairs, sets, percent)))
    joined = signed.drop("digest", "keys").join(small_side(labels), F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("root", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one of each stays."""
    return duplicate_groups(load(spark, tables_dir, "documents"), shingle_words=2)
