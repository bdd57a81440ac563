"""The manifest's hashes and the vectors' codes, against plain Python versions."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.merkle_manifest import folded, manifest
from reviewlens.llm.vector_codes import compress, decoded

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, place string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes):
    """The top node, and for each leaf the siblings on its way up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            run = place - place % 8
            path.append(("".join(level[run:place]), "".join(level[place + 1 : run + 8])))
            place //= 8
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"en": 9, None: 8, "de": 1}, {"en": 200, "fr": 65, "aé": 3, "": 17, None: 2}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(i, "web" if i % 3 else None, lang, i if i % 5 else None, None if i % 7 == 0 else f"Téxt {i}" * (i % 4)) for lang, n in sizes.items() for i in random.Random(n).sample(range(10_000), n)]
    found = {(r.lang, r.doc_id): r for r in manifest(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), FIELDS, "lang", "doc_id", {"lang": F.col("lang")}).collect()}
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    tops = {lang: _tree([_leaf(r) for r in own]) for lang, own in trees.items()}
    root, upper = _tree([tops[lang][0] for lang in langs])
    assert len(found) == len(rows)
    for lang, above in zip(langs, upper):
        for row, path in zip(trees[lang], tops[lang][1]):
            r = found[lang, row[0]]
            assert (r.leaf, r.subroot, r.root) == (_leaf(row), tops[lang][0], root)
            assert [tuple(p) for p in r.path] == path + above


def test_manifest_of_missing_and_repeated_ids(spark):
    rows = [(None, None, None, None, None, "", "")] * 2 + [(5, "a", "en", 1, "x" * 200_000, "", "")] * 3 + [(5, "b", "en", 1, "", "", "")]
    proofs = manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id")
    checked = proofs.select(folded(proofs.leaf, proofs.path) == proofs.root, folded(proofs.subroot, proofs.path) == proofs.root).collect()
    assert [tuple(r) for r in checked] == [(True, False)] * 6
    assert manifest(spark.createDataFrame([], SCHEMA), FIELDS, "lang", "doc_id").count() == 0


def _plain_codes(vectors, n_parts, entries, rounds):
    parts = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), n_parts, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(2)
        if turn < rounds:
            for p in range(n_parts):
                for entry in set(codes[:, p]):
                    own = parts[codes[:, p] == entry, p]
                    books[p, entry] = own.sum(0) // len(own)
    return codes, distance.min(2).sum(1), books


@pytest.mark.parametrize(("n", "rounds", "spread"), [(900, 2, 0.1), (900, 6, 0.004), (30, 3, 1.0), (1, 1, 50.0)])
def test_codes_equal_whole_comparison(spark, n, rounds, spread):
    rng = np.random.default_rng(n + rounds)
    vectors = (rng.normal(0, spread, (n, 32)) + rng.choice([-0.2, 0.2], (n, 1))).astype(np.float32).astype(float)
    vectors[n // 2 :: 3] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, 1, ""), (5001, [None] * 32, 1, ""), (5002, [float("nan")] * 32, 1, ""), (5003, [float("-inf")] * 32, 1, ""), (5004, [], 1, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, near string").repartition(3)
    found, books = compress(table, 8, 32, rounds)
    codes, errors, expected = _plain_codes(vectors, 8, 32, rounds)
    assert books.tolist() == expected.tolist()
    result = sorted((r.vec_id, r.codes, r.error) for r in found.collect())
    assert result == [(i, codes[i].tolist(), errors[i]) for i in range(n)]
    assert ((decoded(codes, books) - np.floor(vectors * 256)) ** 2).sum(1).tolist() == errors.tolist()


def test_codes_of_no_vectors(spark):
    found, books = compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0 and books.size == 0
