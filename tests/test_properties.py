"""Properties over generated rows: results do not depend on partitioning, dedup is
idempotent, TF-IDF rows have unit norm, label counts add up."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as C
from reviewlens.operators import keywords as K
from reviewlens.operators import metrics as M

WORDS = ["app", "slow", "login", "fee", "great", "bad", "transfer", "the", "crash", "ok"]
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

reviews = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.lists(st.sampled_from(WORDS), min_size=0, max_size=8).map(" ".join),
        st.sampled_from(["positive", "negative", "neutral", None]),
        st.one_of(st.none(), st.floats(min_value=-1, max_value=1)),
        st.sampled_from([1.0, 2.0, 3.5, 4.0, 5.0, None]),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = [(i, f"r{i % 7}" if i % 3 else None, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, review_id string, bank_name string, review_text string, sentiment_label string, sentiment_score double, rating double")


@SETTINGS
@given(rows=reviews)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    df = _frame(spark, rows)
    once = C.dedup_keep_first(df.repartition(1), ["review_id"])
    again = C.dedup_keep_first(once.repartition(3), ["review_id"])
    spread = C.dedup_keep_first(df.repartition(5), ["review_id"])
    key = lambda d: sorted(tuple(r) for r in d.collect())
    assert key(once) == key(again) == key(spread)


@SETTINGS
@given(rows=reviews)
def test_tfidf_rows_have_unit_norm(spark, rows):
    df = _frame(spark, rows).withColumn("review_id", F.col("seq").cast("string"))
    stops = spark.createDataFrame([("the",)], "word string")
    norms = K.tfidf_weights(df, stops).groupBy("review_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    assert all(math.isclose(r["n"], 1.0, rel_tol=1e-9) for r in norms)


@SETTINGS
@given(rows=reviews)
def test_label_counts_add_up(spark, rows):
    df = _frame(spark, rows)
    overall = M.sentiment_overall(df).first()
    assert overall["total"] == len(rows)
    dist = M.label_distribution(df).collect()
    assert sum(r["review_count"] for r in dist) == len(rows)
    assert math.isclose(sum(r["percent"] for r in dist), 100.0, rel_tol=1e-9)
    per_bank = M.sentiment_summary(df).where("scope = 'by_bank'").collect()
    assert sum(r["total_reviews"] for r in per_bank) == sum(1 for r in rows if r[0] is not None)
