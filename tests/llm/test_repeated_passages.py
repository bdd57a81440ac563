"""Removal of repeated passages, against a plain comparison of all windows."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import repeated_passages
from reviewlens.llm.repeated_passages import SuffixAutomaton, without_repeats, word_hashes


def _plain(rows, size=13):
    """Per row: how many words it has, and those that stay."""
    first = {}
    split = [((text or "").encode().split(), i) for i, text in rows]
    for words, i in split:
        for at in range(len(words) - size + 1):
            key = tuple(words[at : at + size])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    result = []
    for words, i in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if i is not None and first[tuple(words[at : at + size])] < i:
                gone.update(range(at, at + size))
        result.append((i, len(words), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return result


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    common = " ".join(rng.choices(words, k=40))
    rows = [(None, common), (None, common), (0, None), (1, ""), (2, " \n\t"), (3, "few words"), (4, "few words"), (5, "é 日本 " * 9)]
    for i in range(10, 160):
        text = rng.choices(words, k=rng.randrange(5, 200))
        if i % 3 == 0:
            other = (rng.choice(rows)[1] or "").split()
            at = rng.randrange(len(other) + 1)
            text[len(text) // 2 : len(text) // 2] = other[at : at + rng.choice([11, 12, 13, 14, 30, 300])]
        if i % 4 == 0:
            text += common.split()
        if i % 10 == 0:
            text = [w if rng.random() > 0.05 else "edited" for w in rows[rng.randrange(8, len(rows))][1].split()] if len(rows) > 9 else text
        rows.append((1000 - i, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [rows[20], (rows[21][0], rows[30][1]), (5000, rows[40][1]), (5001, "again and " * 3000), (5002, "again and " * 20)]
    return rows


def test_same_words_stay_as_by_plain_comparison(spark, monkeypatch):
    rows = _texts()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, mark string, key int")
    expected = sorted(_plain(rows), key=str)
    for name, value in {"FREQUENT": 1000, "BROADCAST_DOCUMENTS": 0}.items():
        monkeypatch.setattr(repeated_passages, name, value)
        found = sorted(((r.doc_id, r.n_words, r.kept_text) for r in without_repeats(table.repartition(3)).collect()), key=str)
        assert found == expected
    monkeypatch.setattr(repeated_passages, "FREQUENT", 5)
    assert sorted(((r.doc_id, r.n_words, r.kept_text) for r in without_repeats(table).collect()), key=str) == expected
    assert without_repeats(table.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=6), st.lists(st.integers(0, 3), max_size=12), st.integers(1, 4))
def test_automaton_knows_the_first_text_of_each_run(texts, other, size):
    automaton = SuffixAutomaton()
    for number, text in reversed(list(enumerate(texts))):
        automaton.add(text, number)
    automaton.finish()
    for text in [*texts, other]:
        runs = [text[i : i + size] for i in range(len(text) - size + 1)]
        holders = [next((n for n, t in enumerate(texts) if any(t[j : j + size] == run for j in range(len(t)))), None) for run in runs]
        assert automaton.read(text, size) == holders


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "ab", "é", " ", "\n", "\x85", " "])).map("".join), min_size=1, max_size=8), st.integers(0, 3))
def test_words_have_equal_hashes_only_if_equal(texts, skip):
    skip = min(skip, len(texts))
    hashes, firsts = word_hashes(pa.array(texts, pa.string()).slice(skip))
    words = [text.encode().split() for text in texts[skip:]]
    assert [int(n) for n in firsts] == [sum(map(len, words[:i])) for i in range(len(words) + 1)]
    assert len(dict(zip(sum(words, []), hashes.tolist()))) == len(set(hashes.tolist()))
