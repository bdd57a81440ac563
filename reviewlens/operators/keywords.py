"""Tokens, lemmas, n-gram TF-IDF keywords, linguistic keywords and word counts.

TF-IDF is computed with DataFrame expressions. The vocabulary grows by term length, and only terms
that can still enter it are counted. It has at most ``max_terms`` rows, so it is broadcast to the
documents, whose other terms are dropped before anything is counted per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators.lookups import bounded_side, word_list
from reviewlens.operators.ordering import with_position
from reviewlens.session import checkpoint_root


# Stop lists up to this many words are folded into the plan as a hashed set; larger ones are
# applied with an anti join.
STOP_FOLD_CAP = 10_000


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _ordered_regroup(exploded: DataFrame, id_column: str, value: str, out: str) -> DataFrame:
    """Re-collects exploded (id, pos, value) rows into an array in position order; rows with
    a null position stand for empty inputs."""
    g = exploded.groupBy(id_column).agg(F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", value)))).alias("_a"))
    return g.select(id_column, F.transform("_a", lambda s: s[value]).alias(out))


def tokenize(df: DataFrame, stopwords: DataFrame, text_column: str = "review_text", out_column: str = "tokens", id_column: str = "review_id", min_length: int = 1) -> DataFrame:
    """Adds the a-z word tokens of the lower-cased text, stop words removed, in order.

    A stop list of bounded size is folded into the plan; a larger one is applied with an
    anti join on exploded tokens and an ordered regroup by ``id_column`` (which must be
    unique)."""
    stops = word_list(stopwords, cap=STOP_FOLD_CAP)
    if stops is not None:
        return df.withColumn(out_column, T.ascii_word_tokens(F.col(text_column), stops, min_length))
    exploded = df.select(id_column, F.posexplode_outer(T.ascii_word_tokens(F.col(text_column), None, min_length)).alias("pos", "tok"))
    kept = exploded.join(stopwords.select(F.col("word").alias("tok")), "tok", "left_anti")
    empty = exploded.where(F.col("pos").isNull())
    tokens = _ordered_regroup(kept.unionByName(empty), id_column, "tok", out_column)
    return df.join(tokens, id_column, "left").withColumn(out_column, F.coalesce(F.col(out_column), _empty_strings()))


def _stop_test(df: DataFrame, stopwords: DataFrame, id_column: str, candidates: Column, cap: int) -> tuple[DataFrame, Callable[[Column], Column]]:
    """``df`` and a test whether one of the ``candidates`` of a row is a stop word. With more than
    ``cap`` stop words, each row gets a column ``_stops`` of those among its candidates."""
    stops = word_list(stopwords, cap=cap)
    if stops is not None:
        return df, lambda word: word.isin(stops)
    words = df.select(id_column, F.explode(F.array_distinct(candidates)).alias("word"))
    own = words.join(stopwords.select("word"), "word", "left_semi").groupBy(id_column).agg(F.collect_set("word").alias("_stops"))
    marked = df.join(own, id_column, "left").withColumn("_stops", F.coalesce("_stops", _empty_strings()))
    return marked, lambda word: F.array_contains("_stops", word)


def lemmatize(df: DataFrame, lemma_forms: DataFrame, tokens_column: str = "tokens", id_column: str = "review_id", out_column: str = "lemmas") -> DataFrame:
    """(id, lemmas): each token replaced by its lemma when ``lemma_forms`` has its form, in
    order. The form table is broadcast behind a size check; tokens are exploded, looked up
    and regrouped by id."""
    forms, _ = bounded_side(lemma_forms.select(F.col("form").alias("tok"), "lemma"))
    exploded = df.select(id_column, F.posexplode_outer(tokens_column).alias("pos", "tok"))
    looked = exploded.join(forms, "tok", "left").withColumn("lem", F.coalesce("lemma", "tok"))
    return _ordered_regroup(looked, id_column, "lem", out_column)


def document_words(docs: DataFrame, stopwords: DataFrame, id_column: str = "review_id", text_column: str = "review_text") -> DataFrame:
    """(id, words): each document's tokens of 2+ characters without stop words, written once to
    the checkpoint folder, as the vocabulary and the weights read them several times."""
    checkpoint_root(docs.sparkSession)
    return tokenize(docs.select(id_column, text_column), stopwords, text_column, "words", id_column, min_length=2).select(id_column, "words").checkpoint()


VOCABULARY = "term string, df bigint, total_count bigint"


def ngram_vocabulary(words: DataFrame, min_df: int = 2, max_terms: int = 5000, max_n: int = 3) -> DataFrame:
    """Of the 1- to ``max_n``-word terms in at least ``min_df`` documents, the ``max_terms`` with
    the highest total count (ties by term). Terms span removed stop words.

    Terms are counted by length, shortest first. A term without its last word is at least as
    frequent and sorts before it, so it ranks higher. Hence only terms that begin with a term
    of the vocabulary so far can enter it, and no others are counted."""
    spark = words.sparkSession
    best: list[Row] = []
    for n in range(1, max_n + 1):
        runs = words.select(F.sort_array(T.word_sequences(F.col("words"), n)).alias("runs"))
        repeated = F.transform("runs", lambda t, i: F.struct(t.alias("term"), F.coalesce(F.get("runs", i - 1) == t, F.lit(False)).alias("again")))
        terms = runs.select(F.explode(repeated).alias("t")).select("t.*")
        if n > 1:
            known = [(r["term"],) for r in best if r["term"].count(" ") == n - 2]
            if not known:
                break
            start = F.substring_index("term", " ", n - 1)
            terms = terms.withColumn("start", start).join(F.broadcast(spark.createDataFrame(known, "start string")), "start", "left_semi")
        counts = terms.groupBy("term").agg(F.count_if(~F.col("again")).alias("df"), F.count(F.lit(1)).alias("total_count"))
        best += counts.where(F.col("df") >= min_df).orderBy(F.col("total_count").desc(), "term").limit(max_terms).collect()
        best = sorted(best, key=lambda r: (-r["total_count"], r["term"]))[:max_terms]
    return spark.createDataFrame(best, VOCABULARY)


def _weighted_terms(words: DataFrame, id_column: str, min_df: int, max_terms: int, max_n: int) -> DataFrame:
    """(id, terms): the vocabulary terms of each document that has any, as (weight, term). The
    words are shuffled by document once, and no term is. A document has at most ``max_terms`` terms."""
    n_docs = words.count()
    idf = F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0
    vocabulary = F.broadcast(ngram_vocabulary(words, min_df, max_terms, max_n).select("term", idf.alias("idf")))
    terms = words.where(F.col(id_column).isNotNull()).repartition(id_column).select(id_column, F.explode(T.ngrams(F.col("words"), max_n)).alias("term"))
    raw = terms.join(vocabulary, "term").groupBy(id_column, "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("raw"))
    listed = raw.groupBy(id_column).agg(F.collect_list(F.struct("raw", "term")).alias("raw_terms"), F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return listed.select(id_column, F.transform("raw_terms", lambda t: F.struct((t["raw"] / F.col("norm")).alias("weight"), t["term"].alias("term"))).alias("terms"))


def tfidf_weights(docs: DataFrame, stopwords: DataFrame, id_column: str = "review_id", text_column: str = "review_text", min_df: int = 2, max_terms: int = 5000, max_n: int = 3) -> DataFrame:
    """(id, term, weight): smoothed idf ``ln((1+N)/(1+df)) + 1`` times the raw count,
    L2-normalised per document over vocabulary terms."""
    words = document_words(docs, stopwords, id_column, text_column)
    return _weighted_terms(words, id_column, min_df, max_terms, max_n).select(id_column, F.explode("terms").alias("t")).select(id_column, "t.term", "t.weight")


def review_keywords(docs: DataFrame, stopwords: DataFrame, id_column: str = "review_id", text_column: str = "review_text", top_n: int = 10, out_column: str = "keywords") -> DataFrame:
    """(id, keywords): up to ``top_n`` terms by TF-IDF weight, best first, ties by term;
    documents without vocabulary terms get []."""
    weighted = _weighted_terms(document_words(docs, stopwords, id_column, text_column), id_column, 2, 5000, 3)
    ranked = F.sort_array(F.transform("terms", lambda t: F.struct((-t["weight"]).alias("order"), t["term"].alias("term"))))
    lists = weighted.select(id_column, F.transform(F.slice(ranked, 1, top_n), lambda t: t["term"]).alias(out_column))
    return docs.select(id_column).join(lists, id_column, "left").select(id_column, F.coalesce(F.col(out_column), _empty_strings()).alias(out_column))


def corpus_keywords(weights: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` terms by summed weight, ties by term, rank 1..n."""
    totals = weights.groupBy("term").agg(F.sum("weight").alias("total_weight"))
    head = totals.orderBy(F.col("total_weight").desc(), F.col("term")).limit(top_n)
    return head.select(F.row_number().over(Window.orderBy(F.col("total_weight").desc(), F.col("term"))).cast("int").alias("rank"), "term", "total_weight")


# Clause delimiters for phrase candidates in linguistic keywords.
CLAUSE_BREAK = r"[.,!?;:()\[\]\"]+"
# Proper-name candidates in the original text: runs of capitalised words, and single ones that
# don't begin a sentence, where every word is capitalised.
PROPER_NAME = r"\b[A-Z][a-z]+(?:\s+[A-Z][a-z]+)+\b|(?<!^|[.!?]\s{1,5})\b[A-Z][a-z]+\b"


def linguistic_keywords(df: DataFrame, stopwords: DataFrame, lemma_forms: DataFrame, id_column: str = "review_id", text_column: str = "review_text", top_n: int = 10, max_phrase: int = 3, cap: int = STOP_FOLD_CAP) -> DataFrame:
    """(id, keywords): up to ``top_n`` distinct keywords taken in order from phrase
    candidates (runs of 2..``max_phrase`` content words inside a clause), proper-name
    candidates (runs of capitalised words) and the lemmas of content words (3+ letters)."""
    found = F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(PROPER_NAME), 0)
    name_words = F.flatten(F.transform(found, lambda n: F.split(F.lower(n), r"\s+")))
    df, is_stop = _stop_test(df, stopwords, id_column, F.concat(T.ascii_word_tokens(F.col(text_column)), name_words), cap)
    clauses = F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), CLAUSE_BREAK)

    def runs(clause: Column) -> Column:
        words = T.ascii_word_tokens(clause)
        marked = F.transform(words, lambda w: F.when(is_stop(w), F.lit("|")).otherwise(w))
        pieces = F.split(F.array_join(marked, " "), r"\s*\|\s*")
        return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: (F.size(F.split(p, " ")) >= 2) & (F.size(F.split(p, " ")) <= max_phrase))

    phrases = F.flatten(F.transform(clauses, runs))
    without_stops = F.transform(found, lambda n: F.array_join(F.filter(F.split(F.lower(n), r"\s+"), lambda w: ~is_stop(w)), " "))
    names = F.filter(without_stops, lambda n: n != "")
    base = df.select(id_column, text_column, phrases.alias("_p"), names.alias("_n"), F.filter(T.ascii_word_tokens(F.col(text_column), None, 3), lambda w: ~is_stop(w)).alias("_t"))
    lemmas = lemmatize(base, lemma_forms, "_t", id_column, "_l")
    out = base.join(lemmas, id_column, "left")
    kw = F.slice(F.array_distinct(F.concat("_p", "_n", F.coalesce("_l", _empty_strings()))), 1, top_n)
    return out.select(id_column, kw.alias("keywords"))


# Parts of speech whose lemmas are keywords, and kinds of named entities that are.
CONTENT_POS = ["NOUN", "PROPN", "VERB", "ADJ"]
NAME_LABELS = ["ORG", "PRODUCT", "EVENT", "WORK_OF_ART"]


def parsed_keywords(df: DataFrame, parsed: DataFrame, stopwords: DataFrame, lemma_forms: DataFrame, id_column: str = "review_id", text_column: str = "review_text", top_n: int = 10, max_phrase: int = 3, cap: int = STOP_FOLD_CAP) -> DataFrame:
    """(id, keywords) from what a language parser found in each review: noun phrases of up to
    ``max_phrase`` words, names, then lemmas of content words, in lower case, the first ``top_n``
    distinct ones. Stop words are no keywords. Reviews that were never parsed get
    ``linguistic_keywords``. The rows of both kinds are written once to the checkpoint folder: Spark
    may plan a join with a union as if that were partitioned by id, and fail when it runs."""
    checkpoint_root(df.sparkSession)
    parts = F.concat(F.transform("tokens", lambda t: t["text"]), F.transform("tokens", lambda t: t["lemma"]), "noun_chunks", F.transform("entities", lambda e: e["text"]))
    candidates = F.flatten(F.transform(parts, lambda p: F.array(F.lower(p), F.lower(F.trim(p)))))
    parsed, is_stop = _stop_test(parsed, stopwords, "review_id", candidates, cap)
    words = F.filter("tokens", lambda t: t["pos"].isin(CONTENT_POS) & ~is_stop(F.lower(t["text"])))
    names = F.filter("entities", lambda e: e["label"].isin(NAME_LABELS))
    phrases = F.filter("noun_chunks", lambda c: F.size(F.split(F.trim(c), r"\s+")) <= max_phrase)
    found = F.concat(phrases, F.transform(names, lambda e: e["text"]), F.transform(words, lambda t: t["lemma"]))
    plain = F.filter(F.transform(found, lambda k: F.lower(F.trim(k))), lambda k: (k != "") & ~is_stop(k))
    keywords = parsed.select(F.col("review_id").alias(id_column), F.slice(F.array_distinct(plain), 1, top_n).alias("keywords"))
    keywords = keywords.groupBy(id_column).agg(F.min("keywords").alias("keywords")).where("keywords IS NOT NULL")
    rest = df.join(keywords, id_column, "left_anti")
    unparsed = linguistic_keywords(rest, stopwords, lemma_forms, id_column, text_column, top_n, max_phrase, cap)
    return df.select(id_column).join(keywords, id_column).unionByName(unparsed).checkpoint()


def extract_keywords(df: DataFrame, stopwords: DataFrame, lemma_forms: DataFrame | None = None, method: str = "tfidf", id_column: str = "review_id", text_column: str = "review_text", top_n: int = 10, parsed: DataFrame | None = None) -> DataFrame:
    """(id, keywords) by 'tfidf', 'linguistic' or 'both' (the two lists concatenated, no dedup).
    With ``parsed``, the linguistic keywords come from what a language parser found."""
    if method not in ("tfidf", "linguistic", "both"):
        raise ValueError(f"unknown keyword method {method!r}")
    if method == "tfidf":
        return review_keywords(df, stopwords, id_column, text_column, top_n)
    if lemma_forms is None:
        raise ValueError("linguistic keywords need a lemma table")
    if parsed is None:
        ling = linguistic_keywords(df, stopwords, lemma_forms, id_column, text_column, top_n)
    else:
        ling = parsed_keywords(df, parsed, stopwords, lemma_forms, id_column, text_column, top_n)
    if method == "linguistic":
        return ling
    tf = review_keywords(df, stopwords, id_column, text_column, top_n).withColumnRenamed("keywords", "_tf")
    return tf.join(ling, id_column).select(id_column, F.concat("_tf", "keywords").alias("keywords"))


def count_words(df: DataFrame, group: Sequence[str], words: Column) -> DataFrame:
    """Occurrences per (group, word)."""
    return df.select(*group, F.explode(words).alias("word")).groupBy(*group, "word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def word_frequencies(df: DataFrame, stopwords: DataFrame, bank_column: str = "bank_name", text_column: str = "review_text", per_bank: int = 200) -> DataFrame:
    """Word counts after the word-count cleaner, stop words removed: the ``per_bank`` most
    frequent per bank (scope 'bank') and every word over all reviews (scope 'all'). Both come from
    the counts per bank, which are written once."""
    words = T.whitespace_words(T.strip_punctuation(F.col(text_column)))
    counted = count_words(df.select(F.col(bank_column).alias("bank_name"), words.alias("_w")), ["bank_name"], F.col("_w"))
    checkpoint_root(df.sparkSession)
    counted = counted.join(bounded_side(stopwords.select("word").distinct())[0], "word", "left_anti").checkpoint()
    by_count = Window.partitionBy("bank_name").orderBy(F.col("count").desc(), F.col("word"))
    ranked = counted.where(F.col("bank_name").isNotNull()).withColumn("rank", F.row_number().over(by_count).cast("int"))
    banks = ranked.where(F.col("rank") <= per_bank).select(F.lit("bank").alias("scope"), "bank_name", "word", "count", "rank")
    overall = counted.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    overall = with_position(overall, [F.col("count").desc(), F.col("word")], "rank").select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("bank_name"), "word", "count", F.col("rank").cast("int")
    )
    return banks.unionByName(overall)


def drivers_and_pain_points(df: DataFrame, bank_column: str = "bank_name", text_column: str = "review_text", top_n: int = 5, min_chars: int = 4) -> DataFrame:
    """Per bank, the ``top_n`` most frequent words of ``min_chars``+ characters in reviews
    rated 4 or more (drivers) and 2 or less (pain points); no stop list."""
    kind = F.when(F.col("rating") >= 4, F.lit("driver")).when(F.col("rating") <= 2, F.lit("pain_point"))
    words = F.filter(T.whitespace_words(T.strip_punctuation(F.col(text_column))), lambda w: F.length(w) >= min_chars)
    d = df.where(F.col(bank_column).isNotNull()).select(F.col(bank_column).alias("bank_name"), kind.alias("kind"), words.alias("_w")).where(F.col("kind").isNotNull())
    counts = count_words(d, ["bank_name", "kind"], F.col("_w"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("bank_name", "kind").orderBy(F.col("count").desc(), F.col("word"))).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("bank_name", "kind", "rank", "word", "count")
