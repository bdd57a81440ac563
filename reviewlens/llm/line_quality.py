"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Only Spark's own functions are used, in one pass over the documents without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import SPACES, word_array
from reviewlens.session import load

SYMBOLS = "#*$%&|<>"

# Phrases of menus, notices and licences; a short line with one of them is boilerplate.
BOILERPLATE = (
    r"(?i)(all rights reserved|copyright|©|cookies?\b|privacy policy|terms of (use|service)|subscribe|"
    r"newsletter|click here|sign (in|up)|log ?in|licensed under|released under|share this|read more)"
)
BOILERPLATE_LENGTH = 200

LEAST_WORDS = 50
LEAST_KEPT = 0.5
LEAST_LINE = 40


def _count(text: Column, characters: str) -> Column:
    """How many characters of a text are among ``characters``."""
    return F.length(text) - F.length(F.regexp_replace(text, "[" + characters + "]+", ""))


def bad_line(line: Column) -> Column:
    """Whether a line fails a rule; rules on shares apply to lines of ``LEAST_LINE`` characters.

    Symbols and menu bars: over 4 % of the characters. Exclamation: over 4 % of them.
    Shouting: no lower-case letter, though the script has them. Lists and menus: long lines
    without any sentence punctuation. Boilerplate: a short line with one of its phrases.
    """
    length = F.length(line)
    long = length >= LEAST_LINE
    symbols = 25 * _count(line, SYMBOLS) > length
    exclaims = 25 * _count(line, "!") > length
    shouts = (F.upper(line) == line) & (F.lower(line) != line)
    unpunctuated = (length >= 4 * LEAST_LINE) & ~line.rlike(r"[.!?,;:…。，،।]")
    boilerplate = (length <= BOILERPLATE_LENGTH) & line.rlike(BOILERPLATE)
    return (long & (symbols | exclaims | shouts)) | unpunctuated | boilerplate


def line_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of each document, its text without bad lines, and the verdict.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words in runs of three words that occur again in the text), ``n_lines``,
    ``n_bad_lines``, ``base_failed`` (too few words or mostly repeated ones), ``kept`` and
    ``clean_text``. Null, empty and blank texts have counts of 0 and are not kept. Runs of three
    words are compared by 64-bit hashes that give up as many bits as the word's place needs.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("_id"), text.alias("_text"))
    rows = rows.withColumn("_hashes", F.transform(word_array(F.col("_text")), lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    rows = rows.withColumn("n_words", F.size("_hashes").cast("long")).withColumn("_bits", F.length(F.bin("n_words")))
    # A run's hash in the high bits and its place in the low bits: after sorting, equal runs are neighbours.
    runs = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")),
    )
    rows = rows.withColumn("_runs", F.sort_array(runs))
    rows = rows.withColumn("_keys", F.transform("_runs", lambda v: F.call_function("shiftrightunsigned", v, F.col("_bits"))))
    repeated = F.filter("_runs", lambda v, i: (F.get("_keys", i) == F.get("_keys", i + 1)) | (F.get("_keys", i) == F.get("_keys", i - 1)))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    rows = rows.withColumn("_places", F.sort_array(F.transform(repeated, lambda v: v.bitwiseAND(place))))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_places", i + 1) - p, F.lit(3).cast("long"))))
    rows = rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))
    rows = rows.withColumn("_good", F.filter("_lines", lambda line: ~bad_line(line)))
    rows = rows.withColumn("clean_text", F.array_join("_good", "\n"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    whole = F.length(F.array_join("_lines", "\n"))
    return rows.select(
        F.col("_id").alias(id_column),
        "n_words",
        F.length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size("_good")).alias("n_bad_lines"),
        failed.alias("base_failed"),
        (~failed & (F.length("clean_text") >= LEAST_KEPT * whole)).alias("kept"),
        "clean_text",
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text statistics and whether it is kept after its bad lines are removed."""
    return line_statistics(load(spark, tables_dir, "documents")).drop("clean_text")
