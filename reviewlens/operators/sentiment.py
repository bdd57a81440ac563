"""Sentiment scoring: a lexicon scorer, a classifier scorer, their combination and comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import LABELS, NEUTRAL, signed_score, threshold_label
from reviewlens.functions.text import lexicon_tokens
from reviewlens.operators.lookups import collect_bounded
from reviewlens.session import checkpoint_root

# Lexicons up to this many words are folded into literal maps; larger ones are joined.
LEXICON_FOLD_CAP = 10_000


def _clamp(v: Column) -> Column:
    """Clamps to [-1, 1]; null stays null (``least`` and ``greatest`` would skip it)."""
    return F.when(v.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v)))


def _lexicon_maps(rows):
    pol = {r["word"]: float(r["polarity"]) for r in rows if r["polarity"] is not None}
    inten = {r["word"]: float(r["intensity"]) for r in rows if r["intensity"] is not None}
    neg = sorted(r["word"] for r in rows if r["negates"])
    return pol, inten, neg


def _map_literal(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,double>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(d[k]) for k in keys]))


def _hit_value(pol: Column, prev_int: Column, neg_prev: Column, neg_prev2: Column) -> Column:
    """Polarity times the previous token's intensity, negated by half when a negator stands
    before the hit, or before its intensifier when there is one; clamped to [-1, 1]."""
    negated = F.when(prev_int.isNotNull(), F.coalesce(neg_prev2, F.lit(False))).otherwise(F.coalesce(neg_prev, F.lit(False)))
    v = pol * F.coalesce(prev_int, F.lit(1.0))
    return _clamp(F.when(negated, v * -0.5).otherwise(v))


def _lexicon_literals(lexicon: DataFrame, cap: int):
    rows = collect_bounded(lexicon.select("word", "polarity", "intensity", "negates"), cap)
    if rows is None:
        return None
    pol, inten, neg = _lexicon_maps(rows)
    return sorted(pol), _map_literal(pol), _map_literal(inten), neg


def _score_tokens(toks: Column, scored: list[str], pol_m: Column, int_m: Column, neg: list[str]) -> tuple[Column, Column]:
    """(score, hits) over a token array column; ``toks`` must be a column reference so that
    each element access is constant time. The maps are searched from start to end, so only words
    in ``scored``, a hashed set, are looked up in them."""

    def value(t, i):
        prev = F.get(toks, i - 1)
        prev2 = F.get(toks, i - 2)
        hit = _hit_value(
            F.try_element_at(pol_m, t),
            F.try_element_at(int_m, prev),
            prev.isin(neg) if neg else F.lit(False),
            prev2.isin(neg) if neg else F.lit(False),
        )
        return F.when(t.isin(scored), hit)

    hits = F.filter(F.transform(toks, value), lambda v: v.isNotNull())
    n = F.size(hits)
    score = F.when(n > 0, F.aggregate(hits, F.lit(0.0), lambda acc, v: acc + v) / n).otherwise(F.lit(0.0))
    return score, n.cast("bigint")


def lexicon_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text_column: str = "review_text",
    score_column: str = "lexicon_score",
    hits_column: str = "hits",
    cap: int = LEXICON_FOLD_CAP,
) -> DataFrame:
    """Adds a lexicon score in [-1, 1] (mean of hit values, 0.0 without hits) and the hit count.

    A lexicon of at most ``cap`` words is folded into literal maps, so scoring is one
    projection; a larger one is joined."""
    lits = _lexicon_literals(lexicon, cap)
    if lits is None:
        return _lexicon_sentiment_join(df, lexicon, text_column, score_column, hits_column)
    tokens = df.withColumn("_toks", lexicon_tokens(F.col(text_column)))
    score, hits = _score_tokens(F.col("_toks"), *lits)
    return tokens.withColumn(score_column, score).withColumn(hits_column, hits).drop("_toks")


def _lexicon_sentiment_join(df, lexicon, text_column, score_column, hits_column):
    """Join form for lexicons too large to fold into the plan: tokens are exploded with their
    two predecessors and looked up with equi-joins; only hits are shuffled. The numbered rows
    are checkpointed, as both sides of the last join must see the same numbers."""
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint().withColumn("_toks", lexicon_tokens(F.col(text_column)))
    toks = F.col("_toks")
    exploded = keyed.select(
        "_row",
        F.posexplode(F.transform(toks, lambda t, i: F.struct(t.alias("tok"), F.get(toks, i - 1).alias("prev"), F.get(toks, i - 2).alias("prev2")))).alias("pos", "t"),
    ).select("_row", "t.tok", "t.prev", "t.prev2")
    words = lexicon.select("word", "polarity", "intensity", "negates")
    hits = exploded.join(words.where(F.col("polarity").isNotNull()).select(F.col("word").alias("tok"), "polarity"), "tok")
    hits = hits.join(words.select(F.col("word").alias("prev"), F.col("intensity").alias("prev_int"), F.col("negates").alias("neg_prev")), "prev", "left")
    hits = hits.join(words.select(F.col("word").alias("prev2"), F.col("negates").alias("neg_prev2")), "prev2", "left")
    per_row = hits.groupBy("_row").agg(
        F.avg(_hit_value(F.col("polarity"), F.col("prev_int"), F.col("neg_prev"), F.col("neg_prev2"))).alias("_score"),
        F.count(F.lit(1)).alias("_hits"),
    )
    return (
        keyed.drop("_toks").join(per_row, "_row", "left")
        .withColumn(score_column, F.coalesce(F.col("_score"), F.lit(0.0)))
        .withColumn(hits_column, F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint"))
        .drop("_row", "_score", "_hits")
    )


def add_threshold_label(df: DataFrame, score_column: str, label_column: str, threshold: float = 0.5) -> DataFrame:
    return df.withColumn(label_column, threshold_label(F.col(score_column), threshold))


def add_signed_score(df: DataFrame, label_column: str = "label", confidence_column: str = "confidence", out_column: str = "signed_score") -> DataFrame:
    return df.withColumn(out_column, signed_score(F.col(label_column), F.col(confidence_column)))


Predictor = Callable[[Sequence[str]], Sequence[tuple[str, float]]]


def model_sentiment(
    df: DataFrame,
    loader: Callable[[], Predictor],
    text_column: str = "clean_text",
    label_column: str = "model_label",
    confidence_column: str = "model_confidence",
) -> DataFrame:
    """Classifier inference in Arrow batches. ``loader`` is called once per task and returns
    a function from a list of whole texts to (label, confidence) pairs. Blank text, a failed row or an unknown label give
    ('neutral', 0.0). A loader failure raises."""

    @F.pandas_udf("struct<label:string,confidence:double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = loader()
        for texts in batches:
            texts = texts.fillna("").astype(str)
            labels = [NEUTRAL] * len(texts)
            confs = [0.0] * len(texts)
            live = [i for i, t in enumerate(texts) if t.strip()]
            if live:
                try:
                    out = list(predict([texts.iloc[i] for i in live]))
                except Exception:
                    out = []
                    for i in live:
                        try:
                            out.append(predict([texts.iloc[i]])[0])
                        except Exception:
                            out.append((NEUTRAL, 0.0))
                for i, (lab, conf) in zip(live, out):
                    lab = str(lab).lower()
                    if lab in LABELS:
                        labels[i], confs[i] = lab, float(conf)
            yield pd.DataFrame({"label": labels, "confidence": confs})

    return (
        df.withColumn("_m", infer(F.coalesce(F.col(text_column), F.lit(""))))
        .withColumn(label_column, F.col("_m.label"))
        .withColumn(confidence_column, F.col("_m.confidence"))
        .drop("_m")
    )


def score_sentiment(
    df: DataFrame,
    method: str,
    lexicon: DataFrame | None = None,
    loader: Callable[[], Predictor] | None = None,
    text_column: str = "clean_text",
    threshold: float = 0.5,
    classifier=None,
) -> DataFrame:
    """Scores by 'model', 'lexicon' or 'both'. The model is a fitted Spark ML ``classifier``
    or a Python ``loader``. Adds ``sentiment_label`` and ``sentiment_score`` (the model's
    signed score when it ran); with both, keeps each method's label and score and adds a 0/1
    ``sentiment_agreement``."""
    if method not in ("model", "lexicon", "both"):
        raise ValueError(f"unknown method {method!r}")
    out = df
    if method in ("lexicon", "both"):
        if lexicon is None:
            raise ValueError("the lexicon method needs a lexicon table")
        out = lexicon_sentiment(out, lexicon, text_column, "lexicon_score", "lexicon_hits")
        out = add_threshold_label(out, "lexicon_score", "lexicon_label", threshold)
    if method in ("model", "both"):
        if classifier is not None:
            from reviewlens.operators.classifier import classify

            out = classify(out, classifier, text_column)
        elif loader is not None:
            out = model_sentiment(out, loader, text_column)
        else:
            raise ValueError("the model method needs a classifier or a model loader")
        out = out.withColumn("model_score", signed_score(F.col("model_label"), F.col("model_confidence")))
    if method == "lexicon":
        return out.withColumn("sentiment_label", F.col("lexicon_label")).withColumn("sentiment_score", F.col("lexicon_score"))
    out = out.withColumn("sentiment_label", F.col("model_label")).withColumn("sentiment_score", F.col("model_score"))
    if method == "both":
        out = out.withColumn("sentiment_agreement", (F.col("model_label") == F.col("lexicon_label")).cast("int"))
    return out


def compare_methods(df: DataFrame, lexicon: DataFrame, n: int = 1000, seed: int = 42, threshold: float = 0.5, id_column: str = "review_id", text_column: str = "review_text") -> DataFrame:
    """Stored model result beside the lexicon result on a seeded sample of ``min(n, rows)``."""
    from reviewlens.operators.ordering import sample_rows

    s = sample_rows(df, n, seed, id_column)
    s = lexicon_sentiment(s, lexicon, text_column, "lexicon_score", "_hits")
    return s.select(
        F.col(id_column).alias("review_id"),
        F.col(text_column).alias("text"),
        F.col("sentiment_label").alias("model_label"),
        F.col("sentiment_score").alias("model_score"),
        threshold_label(F.col("lexicon_score"), threshold).alias("lexicon_label"),
        "lexicon_score",
        F.coalesce(F.col("sentiment_label") == threshold_label(F.col("lexicon_score"), threshold), F.lit(False)).alias("agreement"),
    )


def agreement_rate(df: DataFrame, lexicon: DataFrame, threshold: float = 0.5, text_column: str = "review_text") -> DataFrame:
    """Rows, agreeing rows, their share and percent; a null stored label never agrees."""
    s = lexicon_sentiment(df, lexicon, text_column, "_lex", "_hits")
    agree = F.coalesce(F.col("sentiment_label") == threshold_label(F.col("_lex"), threshold), F.lit(False))
    return s.agg(F.count(F.lit(1)).alias("total"), F.count_if(agree).alias("agreements")).select(
        F.col("total").cast("bigint"),
        F.col("agreements").cast("bigint"),
        F.try_divide(F.col("agreements").cast("double"), F.col("total").cast("double")).alias("agreement_rate"),
        F.try_divide(F.col("agreements") * 100.0, F.col("total").cast("double")).alias("agreement_percent"),
    )
