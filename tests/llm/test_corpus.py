"""Operators over whole tables: groups of copies, mixes, quality, toxicity, fingerprints, pages."""

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import good_documents, one_of_each_group
from reviewlens.llm.common import _in_use, forget_latest
from reviewlens.llm.mixing import mix, mixed_documents, word_count
from reviewlens.llm.near_duplicates import _full_sets, _signatures, components, duplicate_groups, shingles
from reviewlens.llm.page_text import main_text, page_blocks, unshared
from reviewlens.llm.site_quality import site_scores
from reviewlens.llm.spot_signatures import edited_fingerprints, likeness
from reviewlens.llm.toxicity import telling_words, toxic_scores

SCHEMA = "doc_id long, text string, source string"


def _prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", *(f"w{rng.randrange(4000)}" for _ in range(3))]) for _ in range(words)) + "."


def _brute_groups(texts, size):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return root, {i: len(s) for i, s in sets.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two"}
    for base in range(12):
        words = _prose(base).split()
        for _ in range(6):
            edited = [f"new{rng.randrange(10**6)}" if rng.random() < 0.03 * (base % 4) else w for w in words]
            texts[len(texts)] = " ".join(edited)
    rows = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in duplicate_groups(rows, shingle_words=2).collect()}
    roots, sizes = _brute_groups(texts, 2)
    assert {i: r.component_id for i, r in found.items()} == roots
    assert {i: r.n_shingles for i, r in found.items()} == sizes
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_pairs_among_many_texts_of_one_template(spark):
    template = " ".join(f"form{i}" for i in range(101))
    # Texts share 100 of 128 word pairs, just too few for a link; each two neighbours share two more.
    texts = {i: f"{template} " + " ".join(f"own{i // 2 if j < 2 else -i}x{j}" for j in range(14)) for i in range(600)}
    rows = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.component_id for r in duplicate_groups(rows, shingle_words=2).collect()}
    assert found == {i: i - i % 2 for i in texts}


def test_rows_without_id_stay_alone(spark):
    rows = spark.createDataFrame([(None, "a b c", None), (None, "a b c", None), (7, "a b c", None)], SCHEMA)
    assert sorted((r.component_id or 0, r.kept) for r in duplicate_groups(rows).collect()) == [(0, True), (0, True), (7, True)]
    assert duplicate_groups(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(edges).collect()} == {0}


def test_mix_follows_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "abcd"[i % 4] if i % 5 else None) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", "tiny"), (9002, "x", "tiny")]
    documents = spark.createDataFrame(rows, SCHEMA)
    result = mix(documents, word_count(F.col("text")))
    total = sum(len((t or "").split()) for _, t, _ in rows)
    found = result.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in found) == pytest.approx(total)
    for r in found:
        assert r.most <= 3 and r.target <= 3 * r["size"]
        assert abs(r.taken - r.target) <= 20
    assert sorted(result.collect(), key=str) == sorted(mix(documents, word_count(F.col("text"))).collect(), key=str)
    assert mixed_documents(documents, word_count(F.col("text"))).count() == result.agg(F.sum("copies")).first()[0]
    assert mix(documents.limit(0), word_count(F.col("text"))).count() == 0


def test_quality_learns_from_labels_and_sites(spark):
    junk = " ".join(f"w{i} ###" for i in range(60))
    rows = [(i, _prose(i) if i % 4 else f"{i} {junk}", "big" if i % 3 else f"site{i}") for i in range(400)] + [(900, None, None), (901, " ", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = documents.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    found = {r.doc_id: r.kept for r in site_scores(documents, labels, F.col("source"), F.lit(None)).collect()}
    assert found == {i: bool(i % 4) and i < 900 for i in found} and len(found) == len(rows)


def test_stages_judge_rows_with_missing_or_repeated_ids_one_by_one(spark, tmp_path):
    texts = [(None, _prose(1)), (None, " "), (None, _prose(2)), (5, _prose(3)), (5, ""), (5, _prose(3)), (None, _prose(2)), (4, _prose(3))]
    documents = spark.createDataFrame([(i, t, "a", "en") for i, t in texts], "doc_id long, text string, source string, lang string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = good_documents(spark, documents, str(tmp_path))
    assert good.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in good.collect()) == sorted((i or 0, t) for i, t in texts if t.strip())
    single = one_of_each_group(spark, good, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted([(0, _prose(1)), (0, _prose(2)), (4, _prose(3))])


def test_a_mix_of_rows_with_missing_ids_meets_its_targets(spark):
    rows = [(i if i % 2 else None, f"w{i} " * (1 + i % 9), "ab"[i % 3 == 0]) for i in range(600)] + [(None, "same text", "b")] * 7
    documents = spark.createDataFrame(rows, SCHEMA)
    targets = {r.source: r.target for r in mix(documents, word_count(F.col("text"))).select("source", "target").distinct().collect()}
    taken = mixed_documents(documents, word_count(F.col("text"))).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words")).collect()
    assert {r.source: r.words for r in taken} == pytest.approx(targets, abs=20)


def test_the_whole_pipeline(spark, tmp_path):
    # Made-up password in a clean text.
    texts = [_prose(i) for i in range(40)] + [_prose(3), None, "", f'{_prose(50)} password = "made-up-for-tests"']
    documents = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= {*range(40), 43} and len(tokens) > 30
    assert all(r.restored and r.n_tokens == len(r.ids) > 100 for r in tokens)
    documents.limit(0).write.mode("overwrite").parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "none" / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = _prose(i).split()
        if i % 5 == 0:
            for _ in range(5):
                # Made-up insults with changing endings.
                words.insert(rng.randrange(len(words)), rng.choice(["grumbolt", "snarkwit"]) + rng.choice(["", "er", "ish", "a"]))
        rows.append((i, " ".join(words), None))
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], SCHEMA)
    labels = documents.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r for r in toxic_scores(documents, labels).collect()}
    assert len(found) == 302
    assert all((r.score >= 0.5) == (i < 300 and i % 5 == 0) for i, r in found.items())
    assert found[250].passages and not found[251].passages


def test_a_word_in_one_set_phrase_is_learned_but_not_from_copies(spark):
    # Made-up insult in one phrase; "copied" stands only in near copies of one toxic text.
    rows = [(f"{_prose(i)} a grumbolt {_prose(i + 500, 9)}" if i % 5 == 0 else _prose(i), int(i % 5 == 0)) for i in range(200)]
    rows += [(f"{_prose(900)} copied {i}", 1) for i in range(20)]
    odds, _ = telling_words(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grumbolt" in odds and "copied" not in odds


def test_edited_texts_and_likeness(spark):
    texts = {i: _prose(i, 60 + i) for i in range(40)} | {40: None, 41: "", 42: "ab"}
    rows = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    found = edited_fingerprints(rows).select("doc_id", "edited", likeness(F.col("own"), F.col("changed")).alias("near"), likeness(F.col("own"), F.col("following")).alias("far")).collect()
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    assert len(found) == len(texts)
    for r in found:
        text, other = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        third = len(text) // 3
        assert r.edited == text[: len(text) - third] + other[:third]
        if r.doc_id < 40:
            assert r.near > 0.25 > r.far


def test_a_short_text_under_a_long_menu(spark):
    menu = f"<div>{_prose(0)}</div>"
    pages = [(i, f"https://site.example/{i}", f"{menu}<p>Story {i}</p>") for i in range(4)]
    # Two versions of one page keep what only they share.
    pages += [(i, f"https://site.example/z{i}", f"{menu}<p>{_prose(9)}</p><p>Version {i}</p>") for i in (8, 9)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert [found[i] for i in range(4)] == [f"Story {i}" for i in range(4)]
    assert found[9] == f"{_prose(9)}\n\nVersion 9"


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><p>One  <b>bold</b>
line<br>more<p>Two<script>var t="</p>";</script><form><input value=">"><p>Mail</form><ul><li>x<li>y</ul>
<div id="comments"><p>First!</div><p>End</article><footer>&copy; me</footer></body></html>"""


def test_article_blocks():
    assert page_blocks(PAGE) == ["Fish & chips", "One bold line more", "Two", "x", "y", "End"]
    assert page_blocks(None) == page_blocks("") == []
    assert page_blocks("a < b <p title='x") == ["a < b"]


def test_an_article_counts_whatever_lies_around_it():
    for wrapper in ('div class="has-sidebar"', 'div style="overflow:hidden"', "form", "div hidden", 'div class="widget"'):
        page = f"<{wrapper}><nav>Menu</nav><article>Text<p hidden>no</p></article></{wrapper.split()[0]}>"
        assert page_blocks(page) == page_blocks(f"<main>{page}</main>") == ["Text"]
    others = '<div class="comments"><article>First!</article></div><aside><article>Teaser</article></aside>'
    assert page_blocks(f"<article>Text{others}</article>{others}") == ["Text"]
    assert page_blocks(f'<div class="with-sidebar">Text</div><div class="cookie-notice">no</div><div id=site-footer>no</div><i style="display: none">no</i>{others}') == ["Text"]


def test_neighbours_are_found_in_any_partitioning(spark):
    pages = [(i, f"https://site.example/{i}", f"<div>Menu Home</div><p class=navy>Story {i} {_prose(i)}</p>") for i in range(5)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        for adaptive, partitions in (("true", 8), ("false", 1), ("false", 5)):
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {r.page_id: r.text for r in main_text(table).collect()} == {i: f"Story {i} {_prose(i)}" for i in range(5)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_shared_lines_of_neighbours_are_deleted(spark):
    assert unshared(list("abcde"), list("xbyd")) == list("ace")
    assert unshared(["same", "text"], ["same", "text"]) == ["same", "text"]
    pages = [(i, f"https://site.example/news/{i}", f"<div>Menu Home</div><p>Story {i} {_prose(i)}</p><div>All pages end so</div>") for i in range(4)]
    pages += [(8, None, None), (9, "https://other.example/", PAGE)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found.pop(8) == "" and found.pop(9).startswith("Fish & chips\n\nOne")
    assert all(text == f"Story {i} {_prose(i)}" for i, text in found.items()) and len(found) == 4


def test_signatures_are_computed_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1200)), "text": [f"text number {i}" for i in range(1200)]})
    parts = list(_signatures(2)(iter([batch])))
    assert max(part.num_rows for part in parts) <= 500
    assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(1200))


def test_word_hashes_are_freed_after_a_task():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a few words"]})
    for task in (_signatures(2), _full_sets(2)):
        assert [part.num_rows for part in task(iter([batch]))] == [1]
        assert not _in_use


def test_articles_are_compared_with_those_of_neighbours(spark):
    notice = "<article>Read our paper every day</article>"
    pages = [(i, f"https://site.example/{i}", f"<article><p>Story {i} {_prose(i)}</p><p>To be continued</p></article>{notice}") for i in range(4)]
    pages += [(9, "https://other.example/1", notice)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found.pop(9) == "Read our paper every day"
    assert found == {i: f"Story {i} {_prose(i)}\n\nTo be continued" for i in range(4)}


def test_word_hashes_of_many_words_stay_small():
    forget_latest()
    tracemalloc.start()
    for start in range(0, 300_000, 10_000):
        shingles(" ".join(f"w{i}" for i in range(start, start + 10_000)), 2)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    forget_latest()
    assert held < 16e6
