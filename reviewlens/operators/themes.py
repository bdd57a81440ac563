"""Theme tagging from a keyword taxonomy, and the theme reports built on the tags.

The taxonomy is a small input table ``(theme, theme_order, keyword, description)``. It is
folded into one projection of substring tests, so tagging needs no join and no shuffle.
Reports take a *themed* table with ``identified_themes`` and, as needed, ``bank_name``,
``rating``, ``sentiment_label``, ``sentiment_score``, ``review_id``, ``review_date`` and
``review_text``. Per-group rankings run over aggregated rows (one per group and theme).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import LABELS, NEGATIVE, POSITIVE, pct
from reviewlens.functions.text import truncate_example
from reviewlens.operators.lookups import collect_bounded

# Theme given to a review that matches no keyword, and used to pad short lists.
GENERAL_FEEDBACK = "General Feedback"
# Wording of the all-banks row of the wide theme summary.
ALL_BANKS = "ALL BANKS"
OVERALL_SUMMARY = "Overall Summary"
ALL_BANKS_EXAMPLE = "Aggregated across all banks"
NO_EXAMPLES = "No examples available"

# Characters of a review that an example quotes.
EXAMPLE_LENGTH = 100

# Taxonomies up to this many rows are folded into one projection of substring tests; larger
# ones become an automaton that finds all keywords in one pass over a text.
TAXONOMY_CAP = 2_000


@dataclass(frozen=True)
class Rule:
    theme: str
    theme_order: int
    keyword: str
    weight: int


def taxonomy_rules(theme_keywords: DataFrame, cap: int = TAXONOMY_CAP) -> list[Rule] | None:
    """One rule per taxonomy row: the keyword lower-cased (not trimmed), weight 2 for two or
    more white-space-separated words, else 1. None when the taxonomy exceeds ``cap`` rows."""
    rows = collect_bounded(theme_keywords.select("theme", "theme_order", "keyword"), cap)
    if rows is None:
        return None
    order = {}
    for r in rows:
        order[r["theme"]] = min(order.get(r["theme"], r["theme_order"]), r["theme_order"])
    return [Rule(r["theme"], order[r["theme"]], r["keyword"].lower(), 2 if len(r["keyword"].split()) >= 2 else 1) for r in rows if r["keyword"]]


def _ordered_themes(rules: list[Rule]) -> list[tuple[str, int, list[Rule]]]:
    by_theme: dict[str, list[Rule]] = {}
    for r in rules:
        by_theme.setdefault(r.theme, []).append(r)
    order = sorted(by_theme, key=lambda t: (by_theme[t][0].theme_order, t))
    return [(t, by_theme[t][0].theme_order, by_theme[t]) for t in order]


def _score(lowered: Column, theme_rules: list[Rule]) -> Column:
    score = None
    for r in theme_rules:
        term = F.when(F.instr(lowered, r.keyword) > 0, F.lit(r.weight)).otherwise(F.lit(0))
        score = term if score is None else score + term
    return F.coalesce(score, F.lit(0)).cast("bigint")


def theme_score_entries(lowered: Column, rules: list[Rule]) -> Column:
    """array<struct<theme, score, theme_order>> with one slot per theme, null where the theme
    scores 0; each rule adds its weight once when its keyword is a substring of the text.
    Built only from code-generated expressions (no lambda functions), so the substring tests
    run in generated code. ``lowered`` references the lower-cased text column."""
    slots = []
    for theme, order, theme_rules in _ordered_themes(rules):
        score = _score(lowered, theme_rules)
        slots.append(F.when(score > 0, F.struct(F.lit(theme).alias("theme"), score.alias("score"), F.lit(order).alias("theme_order"))))
    if not slots:
        return F.array().cast("array<struct<theme:string,score:bigint,theme_order:int>>")
    return F.array(*slots)


def with_theme_scores(df: DataFrame, lowered: Column, rules: list[Rule], prefix: str = "_ts") -> tuple[DataFrame, list[tuple[str, str]]]:
    """Adds one score column per theme (in taxonomy order) and returns (theme, column name)
    pairs. Each score is computed once, in generated code; later expressions only read it."""
    names = []
    for i, (theme, _, theme_rules) in enumerate(_ordered_themes(rules)):
        df = df.withColumn(f"{prefix}{i}", _score(lowered, theme_rules))
        names.append((theme, f"{prefix}{i}"))
    return df, names


def with_folded_theme_list(df: DataFrame, scores: list[tuple[str, str]], out_column: str, min_themes: int = 1, max_themes: int = 3) -> DataFrame:
    """Adds the theme list from per-theme score columns given in taxonomy order: slots keyed
    (score, -rank) are sorted descending, so ties go to the earlier theme and empty slots
    (score 0) come last; the first ``max_themes`` filled slots are kept. The sorted slots are
    their own column so the picks below read it instead of repeating the sort."""
    slots = [F.when(F.col(name) > 0, F.struct(F.col(name).alias("s"), F.lit(-rank).alias("r"), F.lit(theme).alias("t"))) for rank, (theme, name) in enumerate(scores, start=1)]
    if not slots:
        return df.withColumn(out_column, _fallback_and_pad(F.array().cast("array<string>"), min_themes))
    ranked = df.withColumn("_rk", F.sort_array(F.array(*slots), asc=False))
    picks = [F.when(F.col("_rk").getItem(i).isNotNull(), F.array(F.col("_rk").getItem(i)["t"])).otherwise(F.array().cast("array<string>")) for i in range(min(max_themes, len(slots)))]
    top = F.concat(*picks) if len(picks) > 1 else picks[0]
    return ranked.withColumn(out_column, _fallback_and_pad(top, min_themes)).drop("_rk")


def _fallback_and_pad(top: Column, min_themes: int) -> Column:
    top = F.when(F.size(top) == 0, F.array(F.lit(GENERAL_FEEDBACK))).otherwise(top)
    if min_themes > 1:
        pad = F.array_repeat(F.lit(GENERAL_FEEDBACK), F.greatest(F.lit(0), F.lit(min_themes) - F.size(top)))
        top = F.concat(top, pad)
    return top


def theme_list(scores: Column, min_themes: int = 1, max_themes: int = 3) -> Column:
    """Theme list from an array of (theme, score, theme_order) with positive scores: best
    score first, ties by taxonomy order then name; none gives the general theme, and lists
    shorter than ``min_themes`` are padded with it."""
    ranked = F.sort_array(F.transform(scores, lambda s: F.struct((-s["score"]).alias("k"), s["theme_order"].alias("o"), s["theme"].alias("t"))))
    top = F.transform(F.slice(ranked, 1, max_themes), lambda s: s["t"])
    return _fallback_and_pad(top, min_themes)


def rule_table(theme_keywords: DataFrame) -> DataFrame:
    """Rules as a table: (theme, theme_order, keyword lower-cased, weight, keyword length)."""
    order = theme_keywords.groupBy("theme").agg(F.min("theme_order").alias("theme_order"))
    words = F.size(F.filter(F.split(F.col("keyword"), r"(?U)\s+"), lambda w: F.length(w) > 0))
    rules = theme_keywords.where(F.length("keyword") > 0).select(
        "theme", F.lower("keyword").alias("kw"), F.when(words >= 2, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("weight")
    )
    return rules.join(order, "theme").withColumn("kw_len", F.length("kw"))


def _automaton_scores(theme_keywords: DataFrame):
    """A function of a text column giving array<struct<theme, score, theme_order>> of the themes
    found, for taxonomies too large to fold into the plan. All keywords form one automaton that
    reads each text once, so the cost of a text doesn't grow with the taxonomy. Rows need no id and
    are never grouped."""
    rules: dict[str, list[tuple[str, int, int]]] = {}
    for r in rule_table(theme_keywords).select("kw", "theme", "theme_order", "weight").collect():
        rules.setdefault(r["kw"], []).append((r["theme"], r["theme_order"], r["weight"]))

    @F.pandas_udf("array<struct<theme:string,score:bigint,theme_order:int>>")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for keyword in rules:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()

        def found(text: str | None) -> list[dict]:
            totals: dict[tuple[str, int], int] = {}
            for keyword in {hit for _, hit in automaton.iter(text or "")} if rules else ():
                for theme, order, weight in rules[keyword]:
                    totals[theme, order] = totals.get((theme, order), 0) + weight
            return [{"theme": theme, "score": score, "theme_order": order} for (theme, order), score in totals.items()]

        for batch in texts:
            yield pd.Series([found(text) for text in batch], dtype=object)

    return scores


def theme_scores(df: DataFrame, taxonomy: DataFrame, text_column: str = "review_text", id_column: str = "review_id", cap: int = TAXONOMY_CAP) -> DataFrame:
    """One row per (review, theme) with a positive score."""
    rules = taxonomy_rules(taxonomy, cap)
    lowered = df.select(F.col(id_column), F.lower(F.col(text_column)).alias("_lt"))
    if rules is None:
        entries = _automaton_scores(taxonomy)("_lt")
    else:
        entries = theme_score_entries(F.col("_lt"), rules)
    return lowered.select(F.col(id_column), F.explode(entries).alias("s")).where(F.col("s").isNotNull()).select(
        id_column, F.col("s.theme").alias("theme"), F.col("s.score").alias("score")
    )


def assign_themes(df: DataFrame, taxonomy: DataFrame, text_column: str = "review_text", out_column: str = "identified_themes", min_themes: int = 1, max_themes: int = 3, cap: int = TAXONOMY_CAP) -> DataFrame:
    """Adds the review's theme list (see ``theme_list``), from the row's own text at any
    taxonomy size."""
    rules = taxonomy_rules(taxonomy, cap)
    lowered = df.withColumn("_lt", F.lower(F.col(text_column)))
    if rules is None:
        scored = lowered.withColumn("_s", _automaton_scores(taxonomy)("_lt"))
        return scored.withColumn(out_column, theme_list(F.col("_s"), min_themes, max_themes)).drop("_lt", "_s")
    scored, cols = with_theme_scores(lowered, F.col("_lt"), rules)
    return with_folded_theme_list(scored, cols, out_column, min_themes, max_themes).drop("_lt", *[name for _, name in cols])


def explode_theme_text(df: DataFrame, column: str = "identified_themes", id_column: str = "review_id") -> DataFrame:
    """One row per theme of a comma-joined theme string: split on ',', trimmed, blanks
    dropped, position counted from 1 over the kept pieces."""
    pieces = F.filter(F.transform(F.split(F.coalesce(F.col(column), F.lit("")), ","), lambda p: F.trim(p)), lambda p: F.length(p) > 0)
    return df.select(id_column, F.posexplode(pieces).alias("pos", "theme")).select(id_column, (F.col("pos") + 1).cast("int").alias("position"), "theme")


def mentions(themed: DataFrame, *keep: str) -> DataFrame:
    """One row per (review, distinct theme it lists), with the ``keep`` columns."""
    return themed.select(*keep, F.explode(F.array_distinct("identified_themes")).alias("theme"))


def _rank(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def theme_counts(themed: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = group or []
    m = mentions(themed, *group)
    for g in group:
        m = m.where(F.col(g).isNotNull())
    return m.groupBy(*group, "theme").agg(F.count(F.lit(1)).cast("bigint").alias("mentions"))


def top_themes(themed: DataFrame, k: int, group: list[str] | None = None) -> DataFrame:
    """The ``k`` most mentioned themes (per group), ties by theme, with rank 1..k."""
    group = group or []
    ranked = _rank(theme_counts(themed, group), group, [F.col("mentions").desc(), F.col("theme")])
    return ranked.where(F.col("rank") <= k)


def theme_distribution(themed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` themes with percent of reviews and percent of all mentions."""
    reviews = themed.select(F.count(F.lit(1))).scalar()
    counts = theme_counts(themed)
    all_mentions = counts.select(F.sum("mentions")).scalar()
    top = top_themes(themed, k)
    return top.select(
        "rank", "theme", "mentions",
        pct(F.col("mentions"), reviews).alias("percent_of_reviews"),
        pct(F.col("mentions"), all_mentions).alias("percent_of_mentions"),
    )


def top_themes_by_bank(themed: DataFrame, k: int = 5, pad_to: int = 2) -> DataFrame:
    """Per bank: top ``k`` themes with totals; banks with fewer than ``pad_to`` top themes get
    the general theme with 0 mentions, unless it is already listed."""
    per_bank = themed.where(F.col("bank_name").isNotNull()).groupBy("bank_name").agg(F.count(F.lit(1)).cast("bigint").alias("total_reviews"))
    counts = theme_counts(themed, ["bank_name"])
    ranked = _rank(counts, ["bank_name"], [F.col("mentions").desc(), F.col("theme")])
    ranked = ranked.withColumn("unique_themes", F.count(F.lit(1)).over(Window.partitionBy("bank_name")).cast("bigint"))
    top = ranked.where(F.col("rank") <= k)
    stats = top.groupBy("bank_name").agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("theme") == GENERAL_FEEDBACK).alias("_has_gf"), F.first("unique_themes").alias("unique_themes"))
    pads = (
        per_bank.join(stats, "bank_name", "left")
        .where((F.coalesce("_n", F.lit(0)) < pad_to) & ~F.coalesce("_has_gf", F.lit(False)))
        .select("bank_name", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("rank"), F.lit(GENERAL_FEEDBACK).alias("theme"), F.lit(0).cast("bigint").alias("mentions"), F.coalesce("unique_themes", F.lit(0)).cast("bigint").alias("unique_themes"))
    )
    rows = top.select("bank_name", "rank", "theme", "mentions", "unique_themes").unionByName(pads)
    return rows.join(per_bank, "bank_name").select("bank_name", "rank", "theme", "mentions", "total_reviews", "unique_themes")


def theme_examples(themed: DataFrame, top: DataFrame, per_theme: int = 3, limit: int = EXAMPLE_LENGTH) -> DataFrame:
    """First ``per_theme`` reviews by (review_date, review_id) of each (bank, top theme) with
    mentions, cut to ``limit`` characters plus '...'."""
    wanted = top.where(F.col("mentions") > 0).select("bank_name", "theme")
    m = mentions(themed.where(F.col("bank_name").isNotNull()), "bank_name", "review_id", "review_date", "review_text")
    m = m.join(wanted, ["bank_name", "theme"], "left_semi")
    w = Window.partitionBy("bank_name", "theme").orderBy(F.col("review_date").asc_nulls_last(), F.col("review_id"))
    first = m.withColumn("example_rank", F.row_number().over(w).cast("int")).where(F.col("example_rank") <= per_theme)
    return first.select("bank_name", "theme", "example_rank", "review_id", truncate_example(F.col("review_text"), limit).alias("example"))


def theme_summary(top: DataFrame, examples: DataFrame, slots: int = 5) -> DataFrame:
    """Wide per-bank row with ``slots`` (theme, count, first example) slots and the top-k
    mention share, plus an all-banks row."""
    first_ex = examples.where(F.col("example_rank") == 1).select("bank_name", "theme", F.col("example").alias("_ex"))
    t = top.join(first_ex, ["bank_name", "theme"], "left")
    aggs = [F.first("total_reviews").alias("total_reviews"), F.first("unique_themes").alias("unique_themes_count"), F.sum("mentions").alias("_top_sum")]
    for i in range(1, slots + 1):
        hit = F.col("rank") == i
        aggs += [
            F.coalesce(F.max(F.when(hit, F.col("theme"))), F.lit("")).alias(f"theme_{i}"),
            F.coalesce(F.max(F.when(hit, F.col("mentions"))), F.lit(0)).cast("bigint").alias(f"theme_{i}_count"),
            F.coalesce(F.max(F.when(hit, F.coalesce(F.col("_ex"), F.lit(NO_EXAMPLES)))), F.lit("")).alias(f"theme_{i}_example"),
        ]
    per_bank = t.groupBy("bank_name").agg(*aggs)
    per_bank = per_bank.withColumn("review_with_themes_percentage", pct(F.col("_top_sum"), F.col("total_reviews"))).drop("_top_sum")
    banks_total = per_bank.agg(F.sum("total_reviews").cast("bigint").alias("total_reviews"))
    distinct_top = top.select(F.count_distinct("theme")).scalar()
    all_row = banks_total.select(
        F.lit(ALL_BANKS).alias("bank_name"),
        "total_reviews",
        distinct_top.cast("bigint").alias("unique_themes_count"),
        F.lit(OVERALL_SUMMARY).alias("theme_1"),
        F.col("total_reviews").alias("theme_1_count"),
        F.lit(ALL_BANKS_EXAMPLE).alias("theme_1_example"),
        F.lit(100.0).alias("review_with_themes_percentage"),
    )
    return per_bank.unionByName(all_row, allowMissingColumns=True).select(per_bank.columns)


def theme_metrics(top: DataFrame) -> DataFrame:
    """Per bank: first and second theme with count and percent, distinct themes, coverage."""
    def slot(i: int, value: str, default):
        return F.coalesce(F.max(F.when(F.col("rank") == i, F.col(value))), F.lit(default))

    g = top.groupBy("bank_name").agg(
        F.first("total_reviews").alias("total_reviews"),
        slot(1, "theme", "").alias("top_theme"),
        slot(1, "mentions", 0).cast("bigint").alias("top_theme_count"),
        slot(2, "theme", "").alias("second_theme"),
        slot(2, "mentions", 0).cast("bigint").alias("second_theme_count"),
        F.first("unique_themes").alias("unique_themes"),
        F.sum("mentions").alias("_top_sum"),
    )
    return g.select(
        "bank_name", "total_reviews",
        "top_theme", "top_theme_count", F.coalesce(pct(F.col("top_theme_count"), F.col("total_reviews")), F.lit(0.0)).alias("top_theme_percentage"),
        "second_theme", "second_theme_count", F.coalesce(pct(F.col("second_theme_count"), F.col("total_reviews")), F.lit(0.0)).alias("second_theme_percentage"),
        "unique_themes",
        pct(F.col("_top_sum"), F.col("total_reviews")).alias("theme_coverage_percentage"),
    )


def theme_overview(themed: DataFrame) -> DataFrame:
    """Reviews, tagged reviews and share, distinct themes, themes per review and per tagged review."""
    n = F.size(F.array_distinct("identified_themes"))
    base = themed.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_reviews"),
        F.count_if(n > 0).cast("bigint").alias("reviews_with_themes"),
        F.sum(n).cast("bigint").alias("_mentions"),
    )
    distinct = mentions(themed).select(F.count_distinct("theme")).scalar()
    return base.select(
        "total_reviews", "reviews_with_themes",
        pct(F.col("reviews_with_themes"), F.col("total_reviews")).alias("with_themes_percent"),
        distinct.cast("bigint").alias("unique_themes"),
        F.try_divide(F.col("_mentions").cast("double"), F.col("total_reviews").cast("double")).alias("themes_per_review"),
        F.try_divide(F.col("_mentions").cast("double"), F.col("reviews_with_themes").cast("double")).alias("themes_per_tagged_review"),
    )


def compliance_check(total_reviews: Column, top: DataFrame, examples: DataFrame, min_reviews: int = 400, min_themes: int = 2) -> DataFrame:
    """Three flags: enough reviews, two top themes per bank, examples for two themes per bank."""
    per_bank = top.groupBy("bank_name").agg(F.count(F.lit(1)).alias("_top"))
    ex = examples.groupBy("bank_name").agg(F.count_distinct("theme").alias("_ex"))
    joined = per_bank.join(ex, "bank_name", "left").agg(
        F.coalesce(F.bool_and(F.col("_top") >= min_themes), F.lit(False)).alias("top_themes_met"),
        F.coalesce(F.bool_and(F.coalesce(F.col("_ex"), F.lit(0)) >= min_themes), F.lit(False)).alias("examples_met"),
    )
    return joined.select((total_reviews >= min_reviews).alias("min_reviews_met"), "top_themes_met", "examples_met")


def bank_theme_matrix(themed: DataFrame, k: int = 5) -> DataFrame:
    """Banks × union of every bank's top ``k`` themes; 0 outside a bank's own top ``k``."""
    top = top_themes(themed, k, ["bank_name"])
    axis = top.select(F.array_sort(F.collect_set("theme"))).scalar()
    banks = themed.where(F.col("bank_name").isNotNull()).select("bank_name").distinct()
    grid = banks.select("bank_name", F.explode(axis).alias("theme"))
    return grid.join(top.select("bank_name", "theme", "mentions"), ["bank_name", "theme"], "left").select(
        "bank_name", "theme", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")
    )


def theme_cooccurrence(themed: DataFrame, k: int = 10) -> DataFrame:
    """Reviews per ordered pair of the ``k`` top themes among multi-theme reviews; the
    diagonal is 0. Pairs come from each review's own list, at most max_themes² per review."""
    # The two-theme test is a generator over a one-element array, not a filter, so it is not
    # pushed into (and duplicated inside) the projection that computes the theme lists.
    multi = themed.select(F.explode(F.filter(F.array(F.array_distinct("identified_themes")), lambda a: F.size(a) >= 2)).alias("identified_themes"))
    top = top_themes(multi, k).select("theme")
    pairs = multi.select(F.explode("identified_themes").alias("theme_a"), "identified_themes").select("theme_a", F.explode("identified_themes").alias("theme_b"))
    pairs = pairs.where(F.col("theme_a") != F.col("theme_b"))
    pairs = pairs.join(F.broadcast(top.withColumnRenamed("theme", "theme_a")), "theme_a", "left_semi").join(F.broadcast(top.withColumnRenamed("theme", "theme_b")), "theme_b", "left_semi")
    counts = pairs.groupBy("theme_a", "theme_b").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    axis = top.select(F.array_sort(F.collect_list("theme"))).scalar()
    grid = top.select(F.col("theme").alias("theme_a")).select("theme_a", F.explode(axis).alias("theme_b"))
    return grid.join(counts, ["theme_a", "theme_b"], "left").select("theme_a", "theme_b", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def _top_mentions(themed: DataFrame, k: int, *keep: str) -> DataFrame:
    top = top_themes(themed, k).select("theme")
    return mentions(themed, *keep).join(F.broadcast(top), "theme", "left_semi")


def theme_rating_stats(themed: DataFrame, k: int = 5) -> DataFrame:
    """Box-plot figures of non-null ratings for the ``k`` top themes (linear quantiles)."""
    m = _top_mentions(themed, k, "rating").where(F.col("rating").isNotNull()).withColumn("rating", F.col("rating").cast("double"))
    g = m.groupBy("theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("rating").alias("min_rating"),
        F.percentile("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"), F.max("rating").alias("max_rating"),
    )
    return g.select("theme", "n", "min_rating", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_rating")


def theme_sentiment(themed: DataFrame, min_mentions: int = 5) -> DataFrame:
    """Themes with at least ``min_mentions``: mentions, mean score, rank by mean."""
    g = mentions(themed, "sentiment_score").groupBy("theme").agg(F.count(F.lit(1)).cast("bigint").alias("mentions"), F.avg("sentiment_score").alias("avg_score"))
    g = g.where(F.col("mentions") >= min_mentions)
    return _rank(g, [], [F.col("avg_score").desc_nulls_last(), F.col("theme")])


def theme_label_counts(themed: DataFrame, k: int = 5) -> DataFrame:
    """Reviews per (top theme, label), zero-filled over the three labels."""
    m = _top_mentions(themed, k, "sentiment_label")
    top = top_themes(themed, k).select("theme")
    counts = m.groupBy("theme").agg(*[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS])
    filled = top.join(counts, "theme", "left")
    return filled.select("theme", F.explode(F.array(*[F.struct(F.lit(lab).alias("sentiment_label"), F.coalesce(F.col(lab), F.lit(0)).cast("bigint").alias("reviews")) for lab in LABELS])).alias("s")).select(
        "theme", "s.sentiment_label", "s.reviews"
    )


def positive_vs_negative_themes(themed: DataFrame, k: int = 5) -> DataFrame:
    """Union of the top ``k`` themes of positive and of negative reviews, side by side."""
    pos = top_themes(themed.where(F.col("sentiment_label") == POSITIVE), k).select("theme", F.col("mentions").alias("positive_mentions"))
    neg = top_themes(themed.where(F.col("sentiment_label") == NEGATIVE), k).select("theme", F.col("mentions").alias("negative_mentions"))
    both = pos.join(neg, "theme", "full_outer").select(
        "theme", F.coalesce("positive_mentions", F.lit(0)).cast("bigint").alias("positive_mentions"), F.coalesce("negative_mentions", F.lit(0)).cast("bigint").alias("negative_mentions")
    )
    has_pos = pos.select(F.count(F.lit(1))).scalar()
    has_neg = neg.select(F.count(F.lit(1))).scalar()
    return both.where((has_pos > 0) & (has_neg > 0))


def top_themes_by_polarity(themed: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` themes of positive and of negative reviews with their share of that label's
    mentions."""
    t = themed.where(F.col("sentiment_label").isin(POSITIVE, NEGATIVE))
    counts = theme_counts(t, ["sentiment_label"])
    counts = counts.withColumn("_all", F.sum("mentions").over(Window.partitionBy("sentiment_label")))
    ranked = _rank(counts, ["sentiment_label"], [F.col("mentions").desc(), F.col("theme")]).where(F.col("rank") <= k)
    return ranked.select("sentiment_label", "rank", "theme", "mentions", pct(F.col("mentions"), F.col("_all")).alias("percent"))


def bank_theme_sentiment(themed: DataFrame, k: int = 5) -> DataFrame:
    """Per bank, its ``k`` most mentioned themes with mean score and positive share."""
    m = mentions(themed.where(F.col("bank_name").isNotNull()), "bank_name", "sentiment_score", "sentiment_label")
    g = m.groupBy("bank_name", "theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.avg("sentiment_score").alias("avg_score"),
        F.avg((F.col("sentiment_label") == POSITIVE).cast("double")).alias("positive_share"),
    )
    ranked = _rank(g, ["bank_name"], [F.col("mentions").desc(), F.col("theme")]).where(F.col("rank") <= k)
    return ranked.select("bank_name", "rank", "theme", "mentions", "avg_score", "positive_share")
