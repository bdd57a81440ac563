"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined by k-means. Most parts keep their entry from one round to the next, and bounds
tell which ones do without comparing them with the whole codebook: each part keeps its nearest
entries in order, a lower bound on the distance to each, and one outer bound for all other entries.
When entries move, the bounds shrink by the distances they moved. Only where a bound no longer
excludes an entry is the distance computed, in whole numbers. How many entries are kept adapts to how
many the round before needed. The bounds are written between rounds, so that a lost executor costs
one round of its rows at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import python_rows, saved, small_side
from reviewlens.session import load

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Share of the parts for which the kept entries should suffice.
COVERED = 0.99
SLICE = 1000
_DOWN, _UP = np.float32(1 - 1e-6), 1 + 1e-6

STATE = "vec_id {key}, label {label}, parts array<long>, near array<short>, low array<float>, outer array<float>, depth array<short>, error long"


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, in whole numbers, along the last axis."""
    difference = parts - entries
    return (difference * difference).sum(-1)


def _sorted_near(distance: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries and their distances, nearest first, ties by the lower entry."""
    order = np.lexsort((near, distance), axis=-1)
    return np.take_along_axis(distance, order, -1), np.take_along_axis(near, order, -1)


def nearest_of_all(parts: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For ``parts`` (rows, width) of one position and its codebook (entries, width): squared distance to the nearest
    entry, the ``keep`` nearest entries in order, lower bounds for them, and the outer bound."""
    distance = squared_distances(parts[:, None, :], book[None, :, :])
    distance, near = _sorted_near(distance, np.broadcast_to(np.arange(len(book)), distance.shape))
    bounds = np.sqrt(distance.astype(np.float64)).astype(np.float32) * _DOWN
    outer = bounds[:, keep] if keep < len(book) else np.full(len(parts), np.inf, np.float32)
    return distance[:, 0], near[:, :keep], bounds[:, :keep], outer


def nearest_by_bounds(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``nearest_of_all`` after the entries have ``moved``, from the bounds of the round before.
    The last array returned tells how many of the kept entries each part had to be compared with."""
    keep = near.shape[1]
    own = squared_distances(parts, book[near[:, 0]])
    reach = np.sqrt(own.astype(np.float64)) * _UP
    low = (low - moved[near] * _UP).astype(np.float32)
    outer = (outer - moved.max() * _UP).astype(np.float32)
    # No bound may be above the ones after it, so that the first that excludes an entry excludes the rest.
    ordered = np.minimum.accumulate(np.column_stack([low[:, 1:], outer])[:, ::-1], axis=1)[:, ::-1]
    depth = (ordered <= reach[:, None]).sum(1)
    some = np.flatnonzero((depth > 0) & (depth < keep))
    if len(some):
        distance, near[some] = _sorted_near(squared_distances(parts[some, None, :], book[near[some]]), near[some])
        own[some], low[some] = distance[:, 0], np.sqrt(distance.astype(np.float64)).astype(np.float32) * _DOWN
    every = np.flatnonzero(depth >= keep)
    if len(every):
        own[every], near[every], low[every], outer[every] = nearest_of_all(parts[every], book, keep)
    return own, near, low, outer, depth


def _assigned(books: np.ndarray, keep: int, moved: np.ndarray | None):
    """The round's assignment of all rows: from ``parts`` alone in the first round, later by bounds."""
    n_parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            n = batch.num_rows
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            flat = {name: column[name].flatten().to_numpy() for name in ("parts", "near", "low", "outer") if name in column}
            parts = flat["parts"].reshape(n, n_parts, width)
            near, low = np.empty((n, n_parts, keep), np.int16), np.empty((n, n_parts, keep), np.float32)
            outer, depth, error = np.empty((n, n_parts), np.float32), np.zeros((n, n_parts), np.int16), np.zeros(n, np.int64)
            for p in range(n_parts):
                if moved is None:
                    own, near[:, p], low[:, p], outer[:, p] = nearest_of_all(parts[:, p], books[p], keep)
                else:
                    old_near, old_low = flat["near"].reshape(n, n_parts, -1)[:, p], flat["low"].reshape(n, n_parts, -1)[:, p]
                    old_outer = flat["outer"].reshape(n, n_parts)[:, p]
                    if old_low.shape[1] > keep:
                        old_outer = np.minimum(old_outer, old_low[:, keep:].min(1))
                    own, near[:, p], low[:, p], outer[:, p], depth[:, p] = nearest_by_bounds(parts[:, p], books[p], moved[p], old_near[:, :keep].copy(), old_low[:, :keep], old_outer)
                error += own
            lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (values.size // n), values.ravel()) for values in (near, low, outer, depth)]
            yield pa.RecordBatch.from_arrays([column["vec_id"], column["label"], column["parts"], *lists, pa.array(error)], ["vec_id", "label", "parts", "near", "low", "outer", "depth", "error"])

    return run


def _partial_sums(n_parts: int, entries: int, width: int):
    """Per task: how many parts each entry has (``place`` -1) and their sums by component, and how
    many parts needed how many kept entries (``part`` -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, depths = np.zeros((n_parts, entries, width), np.int64), np.zeros((n_parts, entries), np.int64), np.zeros(entries + 1, np.int64)
        for batch in batches:
            n = batch.num_rows
            parts = batch.column(0).flatten().to_numpy().reshape(n, n_parts, width)
            nearest = batch.column(1).flatten().to_numpy().reshape(n, n_parts)
            depths += np.bincount(batch.column(2).flatten().to_numpy(), minlength=entries + 1)
            for p in range(n_parts):
                np.add.at(sums[p], nearest[:, p], parts[:, p])
                counts[p] += np.bincount(nearest[:, p], minlength=entries)
        table = np.concatenate([counts[:, :, None], sums], axis=2)
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, table.shape))
        deep = np.flatnonzero(depths)
        columns = [np.append(part, np.full(len(deep), -1)), np.append(entry, deep), np.append(place - 1, np.zeros(len(deep), int)), np.append(table[part, entry, place], depths[deep])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "place", "total"])

    return run


def _refined(state: DataFrame, books: np.ndarray, keep: int) -> tuple[np.ndarray, int]:
    """The codebooks after each entry has moved to the mean of its parts, rounded down, and how many
    nearest entries to keep from now on. Only sums per entry reach the driver."""
    n_parts, entries, width = books.shape
    nearest = F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), lambda p: F.get("near", p * (F.size("near") / n_parts).cast("int")))
    totals = python_rows(state.select("parts", nearest.alias("nearest"), "depth"), _partial_sums(n_parts, entries, width), "part long, entry long, place long, total long")
    totals = totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()
    found = {(r["part"], r["entry"], r["place"]): r["total"] for r in totals}
    books = books.copy()
    for part, entry, place in found:
        if part >= 0 and place >= 0:
            books[part, entry, place] = found[part, entry, place] // found[part, entry, -1]
    depths = np.cumsum([found.get((-1, depth, 0), 0) for depth in range(entries + 1)])
    needed = int(np.searchsorted(depths, COVERED * depths[-1])) + 1
    return books, min(keep, max(entries // 8, needed, 1)) if depths[0] < depths[-1] else keep


def compress(vectors: DataFrame, n_parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part, entry, component).

    ``vectors`` has ``vec_id``, ``embedding`` (list of numbers) and ``label``. Components become whole
    numbers, ``scale`` times as large and rounded down. Vectors that are null, or hold null or
    non-finite components, are dropped, and so are those of another length than the one with the
    smallest id. The length is a multiple of ``n_parts``, and components lie within two million.
    The codebooks begin with the first vectors by id, null ids last; with fewer vectors than ``entries``
    they are smaller. Returns per kept row ``vec_id``, ``label``, ``codes`` (an entry for each part)
    and ``error`` (squared distance of the whole numbers). Repeated rows count each. An empty table
    gives an empty result and empty codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", "label", whole.alias("parts"))
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("parts")]
    size = (kept.orderBy(*by_id).select(F.size("parts")).first() or [0])[0]
    kept = kept.where(F.size("parts") == size)
    schema = STATE.format(key=vectors.schema["vec_id"].dataType.simpleString(), label=vectors.schema["label"].dataType.simpleString())
    if not size:
        return vectors.sparkSession.createDataFrame([], schema).select("vec_id", "label", F.col("near").alias("codes"), "error"), np.zeros((n_parts, 0, 0), np.int64)
    first = np.array([r["parts"] for r in kept.orderBy(*by_id).limit(entries).collect()], np.int64)
    books = first.reshape(len(first), n_parts, -1).transpose(1, 0, 2)
    state, keep, moved = kept, max(1, len(first) // 4), None
    for round_number in range(rounds + 1):
        state = saved(python_rows(state, _assigned(books, keep, moved), schema), "assigned")
        if round_number < rounds:
            refined, keep = _refined(state, books, keep)
            moved = np.sqrt(squared_distances(refined, books).astype(np.float64))
            books = refined
    codes = F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), lambda p: F.get("near", p * keep))
    return state.select("vec_id", "label", codes.alias("codes"), "error"), books


def decoded(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors, in whole numbers, that codes (rows, parts) stand for."""
    return books[np.arange(books.shape[0]), codes].reshape(len(codes), -1)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code and error, and the summed error of the vectors with its label."""
    rows, books = compress(load(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = saved(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))
    joined = rows.join(small_side(totals), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
