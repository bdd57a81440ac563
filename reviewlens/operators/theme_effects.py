"""How much each theme moves a bank's ratings, other themes accounted for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = "bank_id bigint, theme string, mentions bigint, effect double, base double"


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """The effects of one bank from its sums per pair of themes (see ``theme_rating_effect``)."""
    whole = sums[sums["theme"].isna()].iloc[0]
    single = sums[sums["theme"].notna() & (sums["theme"] == sums["other"])].sort_values("theme")
    place = {theme: i for i, theme in enumerate(single["theme"])}
    pairs = sums[sums["theme"].notna()]
    together = np.zeros((len(place), len(place)))
    together[pairs["theme"].map(place), pairs["other"].map(place)] = pairs["reviews"]
    mentions = single["reviews"].to_numpy(float)
    mean = whole["stars"] / whole["reviews"]
    # With the base at its best value for given effects, only the effects remain to be solved.
    matrix = together - np.outer(mentions, mentions) / whole["reviews"] + np.eye(len(place))
    effects = np.linalg.solve(matrix, single["stars"].to_numpy(float) - mentions * mean)
    return pd.DataFrame({
        "bank_id": whole["bank_id"],
        "theme": single["theme"].to_numpy(),
        "mentions": single["reviews"].to_numpy(),
        "effect": effects,
        "base": mean - mentions @ effects / whole["reviews"],
    })


def theme_rating_effect(themed: DataFrame) -> DataFrame:
    """(bank_id, theme, mentions, effect, base): a review's expected rating is its bank's ``base``
    plus the effects of its themes. They minimise the squared errors of the bank's ratings plus the
    squared effects, so themes with few reviews get small effects.

    ``themed`` has ``bank_id``, ``rating`` and ``identified_themes``; rows without bank or rating do
    not count. Spark sums reviews and stars per bank and pair of themes. One bank's sums, at most
    the square of the number of themes, are then solved together."""
    rated = themed.where("bank_id IS NOT NULL AND rating IS NOT NULL").select("bank_id", "rating", F.array_distinct("identified_themes").alias("themes"))
    pairs = F.flatten(F.transform("themes", lambda a: F.transform("themes", lambda b: F.struct(a.alias("theme"), b.alias("other")))))
    # The pair without themes stands for the whole review.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("theme"), F.lit(None).cast("string").alias("other")))
    counted = rated.select("bank_id", "rating", F.explode(F.concat(whole, pairs)).alias("p"))
    sums = counted.groupBy("bank_id", "p.theme", "p.other").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("stars"))
    return sums.groupBy("bank_id").applyInPandas(_solve, EFFECTS)
