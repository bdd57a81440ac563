"""Keyed tables: one row per key, repeated and interrupted updates."""

import pytest
from pyspark.sql import functions as F

from reviewlens.session import work_dir
from reviewlens.sources import keyed_table
from reviewlens.sources.keyed_table import read_keyed, upsert


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id string, value long, note string")


def _read(spark, path):
    return sorted((r.id or "", r.value, r.note) for r in read_keyed(spark, path).collect())


def test_new_rows_replace_those_of_their_keys(spark):
    path = work_dir(spark, "keyed")
    upsert(_rows(spark, *[(f"k{i}", i, None) for i in range(50)], (None, 0, "none")), path, "id", buckets=8)
    touched = upsert(_rows(spark, ("k3", 300, "new"), ("k99", 99, "new"), (None, 1, "none")), path, "id")
    expected = sorted([("", 1, "none"), ("k99", 99, "new"), *[(f"k{i}", 300 if i == 3 else i, "new" if i == 3 else None) for i in range(50)]])
    assert _read(spark, path) == expected and len(touched) <= 3
    files = sorted(read_keyed(spark, path).inputFiles())
    upsert(_rows(spark, ("k3", 300, "new")), path, "id")
    assert _read(spark, path) == expected
    # Only the bucket of the one key was written again, and no file was added.
    again = sorted(read_keyed(spark, path).inputFiles())
    assert len(again) == len(files) and len(set(files) - set(again)) == 1
    assert upsert(_rows(spark).limit(0), path, "id") == []


def test_the_greatest_value_stays_in_any_order(spark):
    def greatest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"), F.max_by("note", "value").alias("note"))

    path = work_dir(spark, "keyed")
    for batch in ([("a", 2, "x"), ("b", 1, "x")], [("a", 1, "y"), ("b", 3, "y"), ("b", 2, "z")], [("a", 1, "y")]):
        upsert(_rows(spark, *batch), path, "id", greatest, buckets=4)
    assert _read(spark, path) == [("a", 2, "x"), ("b", 3, "y")]


def test_a_stopped_update_leaves_a_whole_table(spark, monkeypatch):
    path = work_dir(spark, "keyed")
    upsert(_rows(spark, ("a", 1, "old"), ("b", 1, "old")), path, "id", buckets=2)

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(keyed_table, "_replace_buckets", stopped)
        with pytest.raises(InterruptedError):
            upsert(_rows(spark, ("a", 2, "new")), path, "id")
    # The new buckets were complete, so readers see them, and the next update puts them in place.
    assert _read(spark, path) == [("a", 2, "new"), ("b", 1, "old")]
    upsert(_rows(spark, ("c", 3, "new")), path, "id")
    assert _read(spark, path) == [("a", 2, "new"), ("b", 1, "old"), ("c", 3, "new")]
    with pytest.raises(FileNotFoundError):
        read_keyed(spark, work_dir(spark, "nothing"))
