"""Each job with reference SQL returns the same rows as the SQL, on regular and odd tables."""

import pytest

from reviewlens.plans import jobs
from reviewlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

ORDERED = {"sort_reviews", "latest_reviews", "bank_rating_report", "bank_sentiment_report", "preprocess_reviews"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, f"{name}_job")(spark, sf01)
    assert_same_rows(df, sf01, REFERENCE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, f"{name}_job")(spark, odd)
    assert_same_rows(df, odd, REFERENCE_SQL[name], ordered=name in ORDERED)
