"""Sentiment label and score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
LABELS = [POSITIVE, NEGATIVE, NEUTRAL]


def threshold_label(score: Column, threshold: float = 0.5) -> Column:
    """'positive' above ``threshold``, 'negative' below ``-threshold``, else 'neutral' (strict;
    a null score is neutral)."""
    return F.when(score > threshold, F.lit(POSITIVE)).when(score < -threshold, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))


def signed_score(label: Column, confidence: Column) -> Column:
    """+confidence for 'positive', -confidence for 'negative', 0.0 otherwise."""
    return (
        F.when(label == POSITIVE, confidence.cast("double"))
        .when(label == NEGATIVE, -confidence.cast("double"))
        .otherwise(F.lit(0.0))
    )


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def round_half_up(col: Column, places: int) -> Column:
    """Half-up rounding as SQL ``round`` does it."""
    return F.round(col, places)


def round_half_even(col: Column, places: int) -> Column:
    """Banker's rounding as SQL ``bround`` does it."""
    return F.bround(col, places)
