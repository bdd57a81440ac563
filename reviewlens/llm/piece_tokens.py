"""SentencePiece encoding and decoding with a last-piece table.

In byte-pair encoding each prefix of a text has one encoding, so it has one last piece. A
piece that ends a prefix is that last piece exactly when it fits behind the last piece of the
shorter prefix before it, that is, when merging the two pieces' joint text gives the same two
pieces. An automaton over all pieces finds the candidates in one pass; the ids are then read
backwards from the end of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import latest_only, python_rows
from reviewlens.session import load

SPACE_PIECE = "▁"
CACHED_SEGMENTS = 150_000
CACHED_PAIRS = 250_000


class _Segments(dict):
    """Ids of text segments, computed on first use; the first ``limit`` ones are kept."""

    def __init__(self, encode, limit: int):
        self.encode, self.limit = encode, limit

    def __missing__(self, segment: str) -> bytes:
        ids = array("i", self.encode(segment)).tobytes()
        if len(self) < self.limit:
            self[segment] = ids
        return ids


class PieceTokenizer:
    """Encodes and decodes like the model file it was made from, without begin or end ids.

    Takes byte-pair models with byte fallback, unchanged text (identity normalisation, one
    space put in front) and pieces that hold the space sign only in front or alone.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        plain = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.id_of = {vocabulary.id_to_piece(i): i for i in plain}
        self.rank = {piece: -vocabulary.get_score(i) for piece, i in self.id_of.items()}
        if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) or "\n" in p or (p[:2] == SPACE_PIECE * 2 and p.strip(SPACE_PIECE)) for p in self.id_of):
            raise ValueError("pieces that cross words or lines are not supported")
        self.byte_id = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        if len(self.byte_id) != 256:
            raise ValueError("the model has no byte fallback")
        self.bytes_of = [b""] * len(ids)
        for piece, i in self.id_of.items():
            self.bytes_of[i] = piece.replace(SPACE_PIECE, " ").encode()
        for value, i in self.byte_id.items():
            self.bytes_of[i] = bytes([value])
        self.bytes_of[vocabulary.unk_id()] = " ⁇ ".encode()
        self.longest_run = max((len(p) for p in self.id_of if not p.strip(SPACE_PIECE)), default=1)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if len(piece) == 1 or self._merge(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.characters = {piece for piece in self.id_of if len(piece) == 1}
        self.piece_of = {i: piece for piece, i in self.id_of.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.segments = _Segments(self._segment, CACHED_SEGMENTS)

    def _merge(self, text: str) -> list[str]:
        """Byte-pair merging by its definition: join the best-ranked neighbours, leftmost first."""
        rank, never = self.rank.get, inf
        parts = list(text)
        ranks = [rank(a + b, never) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _fits(self, before: int, piece: int) -> bool:
        pair = [self.piece_of[before], self.piece_of[piece]]
        fits = self._merge(pair[0] + pair[1]) == pair
        if len(self.pairs) < CACHED_PAIRS:
            self.pairs[before, piece] = fits
        return fits

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last, lengths = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        pairs = self.pairs
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if length < end:
                fits = pairs.get((before, piece))
                if not (self._fits(before, piece) if fits is None else fits):
                    continue
            last[end], lengths[end] = piece, length
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]

    def _segment(self, segment: str) -> list[int]:
        """Ids of one word with the spaces before it, or of one line break.

        Runs of spaces have the lowest rank: they merge last, from the left, after the word has
        taken the space next to it if it can.
        """
        if segment[:2] != SPACE_PIECE * 2 and self.characters.issuperset(segment):
            return self._known(segment)
        word = segment.lstrip(SPACE_PIECE)
        spaces = len(segment) - len(word)
        ids: list[int] = []
        for known, characters in groupby(SPACE_PIECE[:spaces] + word, self.id_of.__contains__):
            part = "".join(characters)
            ids += self._known(part) if known else [self.byte_id[b] for b in part.encode()]
        if spaces > 1:
            alone = ids[0] == self.id_of[SPACE_PIECE]
            full, rest = divmod(spaces if alone else spaces - 1, self.longest_run)
            runs = [SPACE_PIECE * self.longest_run] * full + self._merge(SPACE_PIECE * rest)
            ids = [self.id_of[run] for run in runs] + ids[alone:]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for a null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        text = text.replace(SPACE_PIECE, " ")
        if "  " in text or text[0] == " ":
            parts = re.findall(f"{SPACE_PIECE}+[^{SPACE_PIECE}\n]*|\n|[^{SPACE_PIECE}\n]+", SPACE_PIECE + text.replace(" ", SPACE_PIECE))
        else:
            parts = (SPACE_PIECE + text.replace(" ", " " + SPACE_PIECE).replace("\n", " \n ")).split(" ")
        return np.frombuffer(b"".join(map(self.segments.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding puts in front is taken off again."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@latest_only
def tokenizer(model: bytes) -> PieceTokenizer:
    """One tokenizer per Python process and model."""
    return PieceTokenizer(model)


def list_array(parts: list[np.ndarray], dtype=np.int32) -> pa.ListArray:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, dtype), *parts])))


def piece_round_trip(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", texts: bool = True) -> DataFrame:
    """Each document's ``ids`` and the text ``decoded`` from them.

    Returns the id column, ``ids`` (array of int) and ``decoded`` for every row; without ``texts``,
    ``decoded`` only tells whether it equals the document's text. Other columns of the input are not read. Null and empty texts have no ids and decode to an empty text;
    repeated rows come back as often as they came. ``model_path`` is a file that the driver
    reads; its bytes (a bounded size: one vocabulary) go to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    key = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                originals = part.column(1).to_pylist()
                ids = [own.encode(text) for text in originals]
                decoded = pa.array(map(own.decode, ids), pa.string()) if texts else pa.array([own.decode(i) == (text or "") for i, text in zip(ids, originals)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), list_array(ids), decoded], ["key", "ids", "decoded"])

    rows = documents.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    return python_rows(rows, run, f"key {key}, ids array<int>, decoded {'string' if texts else 'boolean'}").withColumnRenamed("key", id_column)


def piece_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = piece_round_trip(load(spark, tables_dir, "documents"), model)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
