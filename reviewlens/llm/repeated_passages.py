"""Removes passages that stand in an earlier document, whole and word for word.

A window is a run of ``WINDOW`` words. A word goes if a window around it also stands in a document with
a smaller id. Suffix automata of reference texts find such windows: an automaton holds all runs of
words of its texts, reads a document word by word, and tells at each word how long a run that ends
there is known, and from which document.

One automaton of all documents would not fit anywhere, and showing every document to the automata
of all shards takes work that grows with the square of the documents. So shards are cut by content:

1. Of each window the least hash of ``ANCHOR`` neighbouring words is its anchor. Equal windows have
   equal anchors, and neighbouring windows mostly share one.
2. Windows whose anchor stands in one text only can't repeat. The others are cut into pieces, one for
   each anchor, and sent to the shard of their anchor. An anchor of very many texts is spread over the shards by
   the whole windows.
3. Each shard builds its automaton from its different pieces and reads them with it. What it finds is
   joined back to all documents that hold the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import python_rows, saved, small_side
from reviewlens.session import load

WINDOW, ANCHOR = 13, 5
# An anchor in more places than this is spread over the shards.
FREQUENT = 1000
# Words in one automaton, and bytes of text that are hashed at once.
SHARD_WORDS, TEXT_BYTES = 50_000, 1 << 20
# Documents whose anchors or passages are broadcast; beyond, the texts are shuffled.
BROADCAST_DOCUMENTS = 200_000

_MIX, _BASE = np.uint64(0xFF51AFD7ED558CCD), 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> np.uint64(32))) * _MIX


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(13).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and where each text's words begin."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    blank = _SPACE[data]
    begins = ~blank & (edge[:-1] | np.append(True, blank[:-1]))
    ends = ~blank & (edge[1:] | np.append(blank[1:], True))
    starts = np.flatnonzero(begins)
    up, down = _powers(1 << (len(data) - 1).bit_length() if len(data) > TEXT_BYTES else TEXT_BYTES)
    sums = np.cumsum(_letters()[data] * up[: len(data)], dtype=np.uint64)
    before = np.append(np.uint64(0), sums)[starts]
    return _mixed((sums[np.flatnonzero(ends)] - before) * down[starts]), np.searchsorted(starts, offsets)


def _hashed_runs(words: np.ndarray, size: int) -> np.ndarray:
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        runs = _mixed(runs ^ words[i : len(runs) + i]) + np.uint64(i)
    return runs


def _anchors(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, text and anchor; windows don't reach over the end of a text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    hashes = _hashed_runs(words, ANCHOR)
    count = max(0, len(words) - WINDOW + 1)
    least = hashes[:count].copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, hashes[i : count + i], out=least)
    at = np.flatnonzero(text[:count] == text[WINDOW - 1 :])
    return at, text[at], least[at].view(np.int64)


def _portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``TEXT_BYTES`` of text; a longer text is a part of its own."""
    for batch in batches:
        sizes = np.cumsum(np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset :][: batch.num_rows + 1]))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + TEXT_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of the columns."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _with_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _portions(batches, 2):
        _, text, anchors = _anchors(*word_hashes(part.column(2)))
        order = np.lexsort((anchors, text))
        text, anchors = text[order], anchors[order]
        each = _changes(text, anchors)
        offsets = np.searchsorted(text[each], np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, anchors[each])], ["doc_id", "mark", "anchors"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of texts around their shared anchors, with the words' hashes as bytes."""
    for part in _portions(batches, 2):
        words, firsts = word_hashes(part.column(2))
        at, text, keys = _anchors(words, firsts)
        shared = np.isin(keys, part.column(3).flatten().to_numpy())
        frequent = np.isin(keys, part.column(4).flatten().to_numpy())
        if frequent.any():
            keys = np.where(frequent, _hashed_runs(words, WINDOW)[at].view(np.int64), keys)
        at, text, keys = at[shared], text[shared], keys[shared]
        each = _changes(text, keys, at - np.arange(len(at)))
        sizes = np.diff(np.append(each, len(at))) + WINDOW - 1
        data = words.tobytes()
        held = [data[8 * a : 8 * (a + n)] for a, n in zip(at[each].tolist(), sizes.tolist())]
        owner = pa.array(text[each])
        starts = pa.array(at[each] - firsts[text[each]])
        yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner), starts, pa.array(keys[each]), pa.array(held, pa.binary())], ["doc_id", "mark", "start", "key", "words"])


class SuffixAutomaton:
    """All runs of words of the texts added, each with the smallest number of a text that holds it."""

    def __init__(self):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.firsts = [-1], [0], [1 << 63]

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        self.firsts.append(1 << 63)
        return len(self.steps) - 1

    def _parent(self, state: int, word: int) -> int:
        """The state of exactly one word more than ``state``; where it is part of a longer run's state,
        it is split from it."""
        steps, lengths, links = self.steps, self.lengths, self.links
        target = steps[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        split = self._state(lengths[state] + 1, links[target], steps[target].copy())
        links[target] = split
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = split
            state = links[state]
        return split

    def add(self, text: list[int], number: int) -> None:
        steps, links, last = self.steps, self.links, 0
        for word in text:
            if word in steps[last]:
                last = self._parent(last, word)
            else:
                new, state = self._state(self.lengths[last] + 1, 0, {}), last
                while state >= 0 and word not in steps[state]:
                    steps[state][word] = new
                    state = links[state]
                if state >= 0:
                    links[new] = self._parent(state, word)
                last = new
            self.firsts[last] = min(self.firsts[last], number)

    def finish(self) -> None:
        """Hands each run's smallest text number on to the runs that it ends with."""
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__, reverse=True):
            link = self.links[state]
            self.firsts[link] = min(self.firsts[link], self.firsts[state])

    def read(self, text: list[int], size: int) -> list[int | None]:
        """For each run of ``size`` words of a text, the smallest number of a text added that holds it."""
        steps, links, lengths, firsts = self.steps, self.links, self.lengths, self.firsts
        found, state, known = [], 0, 0
        for word in text:
            while state and word not in steps[state]:
                state = links[state]
                known = lengths[state]
            if word in steps[state]:
                state, known = steps[state][word], known + 1
            while state and lengths[links[state]] >= size:
                state = links[state]
                known = lengths[state]
            found.append(firsts[state] if known >= size else None)
        return found[size - 1 :]


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pieces sorted by ``key``: which document is the first to hold each of their windows. Only
    pieces that take a word from some document are returned."""

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        keys = np.array([r[0] for r in rows])
        groups = np.diff(np.append(_changes(keys), len(keys))).repeat(np.diff(np.append(_changes(keys), len(keys))))
        automaton, numbers = SuffixAutomaton(), {}
        texts = [[numbers.setdefault(w, len(numbers)) for w in np.frombuffer(r[2], np.int64).tolist()] if n > 1 else None for r, n in zip(rows, groups)]
        for row, text in zip(rows, texts):
            if text:
                automaton.add(text, row[3])
        automaton.finish()
        found = [automaton.read(text, WINDOW) if text else [row[3]] * (len(row[2]) // 8 - WINDOW + 1) for row, text in zip(rows, texts)]
        taking = [(r[0], r[1], f) for r, f in zip(rows, found) if min(f) < r[4]]
        columns = zip(*taking) if taking else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["key", "piece", "holders"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if size >= SHARD_WORDS and row[0] != rows[-1][0]:
                yield shard(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2]) // 8
    if rows:
        yield shard(rows)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words without those removed, joined by one space."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, whole, windows in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
            words = text.as_py().encode("utf-8", "replace").split()
            counts.append(len(words))
            if whole and len(words) >= WINDOW:
                words = []
            elif windows.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(windows.values.to_numpy())
                covered[starts] += 1
                np.subtract.at(covered, starts + WINDOW, 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        digests = [sha256(t).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and its ``kept_sha256``.

    ``documents`` has an integer ``doc_id`` and ``text``. Null, empty and blank texts have no words.
    Texts shorter than a window stay whole. Rows with equal ids take nothing from each other; rows without id keep all
    words and take none from others. An empty table gives an empty result. A text is held in memory a
    few dozen times over, in numbers, so texts should be below some tens of megabytes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    digest = F.md5("text")
    copies = texts.where("doc_id IS NOT NULL").groupBy(digest.alias("_digest")).agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last").drop("_last")
    copies = small_side(saved(copies, "copies"))
    marked = texts.join(copies, digest == F.col("_digest"), "left").withColumn("whole", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))).drop("_digest", "_first")
    own = marked.where("doc_id IS NOT NULL AND NOT whole").select("doc_id", "mark", "text")

    anchored = saved(python_rows(own, _with_anchors, "doc_id long, mark long, anchors array<long>").where("size(anchors) > 0"), "anchors")
    each = anchored.select("doc_id", "mark", F.explode("anchors").alias("key"))
    shared = saved(each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", (F.col("n") > FREQUENT).alias("frequent")), "shared")
    frequent = F.collect_list(F.when(F.col("frequent"), F.col("key")))
    wanted = saved(each.join(small_side(shared, 4_000_000), "key").groupBy("doc_id", "mark").agg(F.collect_list("key").alias("shared"), frequent.alias("frequent")), "wanted")

    near = own.join(small_side(wanted, BROADCAST_DOCUMENTS), ["doc_id", "mark"]).select("doc_id", "mark", "text", "shared", "frequent")
    pieces = saved(python_rows(near, _pieces, "doc_id long, mark long, start long, key long, words binary").withColumn("piece", F.xxhash64("words")), "pieces")
    different = pieces.groupBy("key", "piece").agg(F.min("words").alias("words"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    sharded = different.repartition("key").sortWithinPartitions("key")
    holders = saved(python_rows(sharded, _first_holders, "key long, piece long, holders array<long>"), "holders")

    found = pieces.select("doc_id", "mark", "start", "key", "piece").join(holders, ["key", "piece"])
    windows = F.expr("filter(transform(holders, (h, i) -> if(h < doc_id, start + i, -1)), at -> at >= 0)")
    removed = found.select("doc_id", "mark", windows.alias("windows")).where("size(windows) > 0").groupBy("doc_id", "mark").agg(F.flatten(F.collect_list("windows")).alias("windows"))
    removed = small_side(saved(removed, "removed"), BROADCAST_DOCUMENTS)
    rows = marked.join(removed, ["doc_id", "mark"], "left").select("doc_id", "text", "whole", "windows")
    return python_rows(rows, _kept, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text binary").withColumn("kept_text", F.col("kept_text").cast("string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a checksum of what is left."""
    return without_repeats(load(spark, tables_dir, "documents")).drop("kept_text")
