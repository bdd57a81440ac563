"""Digests: key insights, recommendations and the bank scorecard agree with their parts."""

import re

from reviewlens.plans import jobs


def test_key_insights_format_and_values(spark, sf01):
    rows = {(r["section"], r["metric"]): r["value"] for r in jobs.key_insights_job(spark, sf01).collect()}
    for lab in ("positive", "negative", "neutral"):
        assert re.fullmatch(r"-?\d+\.\d{2}", rows[("sentiment", f"{lab}_percent")])
    assert re.fullmatch(r"-?\d+\.\d{4}", rows[("sentiment", "avg_score")])
    dist = [r["theme"] for r in jobs.theme_distribution_job(spark, sf01).orderBy("rank").collect()]
    assert [rows[("themes", f"top_theme_{i}")] for i in range(1, min(5, len(dist)) + 1)] == dist[:5]
    ranking = {r["bank_name"]: r for r in jobs.bank_sentiment_ranking_job(spark, sf01).collect()}
    assert ranking[rows[("banks", "best_bank")]]["is_best"] and ranking[rows[("banks", "worst_bank")]]["is_worst"]


def test_recommendations_and_scorecard_follow_word_ranks(spark, sf01):
    words = jobs.drivers_and_pain_points_job(spark, sf01).collect()
    recs = {r["bank_name"]: r for r in jobs.bank_recommendations_job(spark, sf01).collect()}
    for bank, r in recs.items():
        for kind, col in (("driver", "drivers"), ("pain_point", "pain_points")):
            want = [w["word"] for w in sorted((w for w in words if w["bank_name"] == bank and w["kind"] == kind), key=lambda w: w["rank"])][:3]
            assert r[col] == want
        assert len(r["recommendations"]) > 0
    card = {r["bank_name"]: r for r in jobs.bank_scorecard_job(spark, sf01).collect()}
    tops = {r["bank_name"]: r["theme"] for r in jobs.top_themes_by_bank_job(spark, sf01).collect() if r["rank"] == 1}
    assert {b: c["top_theme"] for b, c in card.items()} == {b: tops.get(b) for b in card}
