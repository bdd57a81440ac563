"""Text normalisation and tokenisation expressions.

Java regular expressions treat ``\\s`` and ``\\w`` as ASCII unless ``(?U)`` is set, so
classes are spelled out with Unicode properties where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emoji blocks removed by the analysis cleaner, without leaving a space.
EMOJI_CLASS = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]"
# Characters the analysis cleaner keeps; everything else becomes a space.
CLEAN_KEEP_CLASS = r"[^a-z0-9.,!? ]"
# A maximal word run: Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"


def clean_text(col: Column) -> Column:
    """Analysis cleaner: trim and lower-case, drop links and emoji, keep a-z, digits and
    ``.,!?``, collapse spaces. Null becomes ``''``."""
    c = F.coalesce(col.cast("string"), F.lit(""))
    c = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    c = F.regexp_replace(c, r"(?U)(?:http|www\.)\S+", "")
    c = F.regexp_replace(c, EMOJI_CLASS, "")
    c = F.regexp_replace(c, CLEAN_KEEP_CLASS, " ")
    return F.trim(F.regexp_replace(c, " {2,}", " "))


def strip_punctuation(col: Column) -> Column:
    """Word-count cleaner: lower-case and delete all but Unicode letters, digits, ``_`` and
    white space. Null stays null."""
    return F.regexp_replace(F.lower(col), r"(?U)[^\p{L}\p{N}_\s]", "")


def word_runs(col: Column) -> Column:
    """Maximal runs of letters, digits and ``_`` of the lower-cased text; null gives []."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(WORD_RUN), 0), F.array().cast("array<string>"))


def ascii_word_tokens(col: Column, stop_words: list[str] | None = None, min_length: int = 1) -> Column:
    """Word runs made only of a-z, optionally without stop words and short words, in order."""
    stops = list(stop_words or [])

    def keep(t: Column) -> Column:
        cond = t.rlike("^[a-z]+$")
        if min_length > 1:
            cond = cond & (F.length(t) >= min_length)
        if stops:
            cond = cond & ~t.isin(stops)
        return cond

    return F.filter(word_runs(col), keep)


def whitespace_words(col: Column) -> Column:
    """Pieces of the text split on white space, empty pieces dropped; null gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), r"(?U)\s+")
    return F.filter(parts, lambda t: F.length(t) > 0)


def lexicon_tokens(col: Column) -> Column:
    """Lexicon tokens: lower-cased text split on white space, each stripped of leading and
    trailing characters other than letters, digits and apostrophes; empty tokens dropped."""
    pieces = whitespace_words(F.lower(col))
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$", ""))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def word_sequences(words: Column, n: int) -> Column:
    """Every run of ``n`` consecutive words joined by one space. Runs are built by zipping shifted
    slices of the word array, so each row reads the array a fixed number of times whatever its
    length."""
    length = F.greatest(F.size(words) - (n - 1), F.lit(0))
    joined = F.slice(words, 1, length) if n > 1 else words
    for k in range(1, n):
        joined = F.zip_with(joined, F.slice(words, k + 1, length), lambda a, b: F.concat(a, F.lit(" "), b))
    return joined


def ngrams(words: Column, max_n: int = 3) -> Column:
    """Every run of 1..``max_n`` consecutive words joined by one space."""
    return F.concat(*[word_sequences(words, n) for n in range(1, max_n + 1)])


def truncate_example(col: Column, limit: int = 100) -> Column:
    """Text of at most ``limit`` characters unchanged, otherwise its first ``limit`` plus '...'."""
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, limit), F.lit("..."))).otherwise(col)
