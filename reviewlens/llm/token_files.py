"""Token ids of documents in bit-packed binary files with random access.

A file holds ids in blocks. Each id takes the fewest bits that hold the vocabulary, so a block
is unpacked with a few numpy operations, and the block offsets at the file's end lead to any id
without reading what lies before it. Layout, little-endian:

    blocks   BLOCK ids each (the last one may have fewer), every block begins at a full byte
    offsets  int64 per block: its first byte
    keys     int64 per document, in file order; the smallest int64 stands for a missing key
    starts   int64 per document and one more: its first id, then the number of ids
    tail     int64 x 4: bits per id, number of blocks, number of documents, format number
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import python_rows
from reviewlens.session import load, work_dir

BLOCK = 1 << 16
FORMAT = 1
# Widths that numpy has as number types; the bytes are the same.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}
NO_KEY = -(1 << 63)
CACHED_CHUNKS = 400_000
# Signs that the tokenizer splits from a word before them, and how its pieces mark the end of a word.
TRAILING, WORD_END = ".,;:!?%", "</w>"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide numbers, lowest bit first."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    planes = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in WHOLE:
        return np.frombuffer(packed, WHOLE[bits], count).astype("<u4")
    planes = np.zeros((count, 32), np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


def _file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class TokenFileWriter:
    """Writes one file; memory holds one block of ids and 16 bytes per document."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0
        self.offsets: list[int] = []
        self.keys: list[int] = []
        self.starts = [0]

    def add(self, key: int | None, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"an id takes more than {self.bits} bits")
        self.keys.append(NO_KEY if key is None else key)
        self.total += len(ids)
        self.starts.append(self.total)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._write(self.held - self.held % BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, count, BLOCK):
            self.offsets.append(self.file.tell())
            self.file.write(pack(ids[at : min(at + BLOCK, count)], self.bits))
        self.waiting, self.held = [ids[count:]], self.held - count

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        tail = [self.bits, len(self.offsets), len(self.keys), FORMAT]
        self.file.write(np.array([*self.offsets, *self.keys, *self.starts, *tail], "<i8").tobytes())


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, file, size: int):
        self.file = file
        self.bits, blocks, documents, version = self._numbers(size - 32, 4).tolist()
        if version != FORMAT:
            raise ValueError("not a token file")
        index = self._numbers(size - 32 - 8 * (blocks + 2 * documents + 1), blocks + 2 * documents + 1)
        self.offsets, self.keys, self.starts = np.split(index, [blocks, blocks + documents])

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(8 * count), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only the blocks that hold them."""
        parts = [np.empty(0, "<u4")]
        for block in range(start // BLOCK, -(-stop // BLOCK)):
            count = min(BLOCK, int(self.starts[-1]) - block * BLOCK)
            self.file.seek(int(self.offsets[block]))
            ids = unpack(self.file.read(-(-count * self.bits // 8)), self.bits, count)
            parts.append(ids[max(0, start - block * BLOCK) : stop - block * BLOCK])
        return np.concatenate(parts)

    def documents(self, about: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, start and ids of each document, read in groups of ``about`` ids."""
        first, count = 0, len(self.keys)
        while first < count:
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + about, "right")) - 1)
            last = min(last, count)
            base = int(self.starts[first])
            ids = self.ids(base, int(self.starts[last]))
            for i in range(first, last):
                start, stop = int(self.starts[i]), int(self.starts[i + 1])
                yield None if self.keys[i] == NO_KEY else int(self.keys[i]), start, ids[start - base : stop - base]
            first = last


class _Chunks(dict):
    """Ids of chunks of text between spaces; the first ``CACHED_CHUNKS`` ones are kept."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.passing: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True

    def __missing__(self, chunk: str) -> bytes:
        return self.passing[chunk]

    def encode(self, text: str) -> bytes:
        """The ids of a text. Only A-Z change case here, and not where a special token may stand,
        as those are told apart by case."""
        if "<|" not in text:
            text = text.encode("utf-8", "replace").lower().decode()
        chunks = text.replace("\n", " ").split(" ")
        if new := [chunk for chunk in set(chunks) if chunk not in self]:
            self.passing = self._encoded(new)
            if len(self) < CACHED_CHUNKS:
                self.update(self.passing)
        return b"".join(map(self.__getitem__, chunks))

    def _encoded(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks. Words of letters are encoded together, with the signs behind them apart."""
        stems = {chunk: stem for chunk in chunks if (stem := chunk.rstrip(TRAILING)).isalpha()}
        words = list({stem for stem in stems.values() if stem not in self})
        found = dict(zip(words, self._words(words)))
        signs = {chunk[len(stem) :] for chunk, stem in stems.items()}
        others = [*(chunk for chunk in chunks if chunk not in stems), *(s for s in signs if s not in self)]
        found |= zip(others, self._singly(others))
        known = {text: found[text] if text in found else self[text] for text in {*stems.values(), *signs}}
        return found | {chunk: known[stem] + known[chunk[len(stem) :]] for chunk, stem in stems.items()}

    def _singly(self, chunks: list[str]) -> list[bytes]:
        return [array("I", one.ids).tobytes() for one in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words encoded as one text, cut behind the ids that end a word."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        stops = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise([0, *stops.tolist()])] if len(stops) == len(words) else self._singly(words)


@lru_cache(maxsize=2)
def _chunks(model: str) -> _Chunks:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return _Chunks(Tokenizer.from_str(model))


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str, id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encodes documents and writes their ids in ascending key order; returns the file list.

    The tokenizer must drop white space, as then the chunks between spaces can be encoded on
    their own. Every document's ids end with ``end_id``, also those of null and empty texts.
    Rows without a key come first; rows with equal keys stand next to each other. Each task
    writes one range of keys into a new file and renames it when complete, so a repeated task
    leaves no half file in the list. The list has one entry per file: ``path``, ``ids``
    (number of ids) and ``start`` (ids in all files before it).
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    bits = bits_for(max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _chunks(model).encode, np.array([end_id], np.uint32).tobytes()
        part = TaskContext.get().partitionId()
        system, root = _file_system(folder)
        system.create_dir(root)
        name = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}"
        with system.open_output_stream(f"{name}.writing") as file:
            writer = TokenFileWriter(file, bits)
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    writer.add(key, np.frombuffer(encode(text.as_py() or "") + end, np.uint32))
            writer.close()
        system.move(f"{name}.writing", f"{name}.bin")
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [os.path.basename(name) + ".bin"], "ids": [writer.total]})

    rows = documents.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    written = sorted(python_rows(ordered, run, "part long, name string, ids long").collect())
    starts = accumulate((row.ids for row in written), initial=0)
    return [{"path": f"{folder}/{row.name}", "ids": row.ids, "start": start} for row, start in zip(written, starts)]


def read_token_files(spark: SparkSession, files: list[dict]) -> DataFrame:
    """Per document of the files: ``key``, ``start`` (ids before it in all files) and ``ids``,
    its ids as little-endian unsigned 32-bit numbers."""

    def rows(path: str, before: int) -> Iterator[tuple[int | None, int, bytes]]:
        system, name = _file_system(path)
        with system.open_input_file(name) as file:
            for key, start, ids in TokenFile(file, file.size()).documents():
                yield key, before + start, ids.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                found = rows(file["path"], file["start"])
                while part := list(islice(found, 1000)):
                    keys, starts, ids = zip(*part)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["key", "start", "ids"])

    listed = spark.createDataFrame([(f["path"], f["start"]) for f in files], "path string, start long")
    return python_rows(listed.repartition(max(1, len(files))), run, "key long, start long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' ids to token files and reads back where each document's ids lie."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(load(spark, tables_dir, "documents"), tokenizer, 2, work_dir(spark, "token-files"))
    tokens = read_token_files(spark, files)
    return tokens.select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
