"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from earshot.operators.estimates import QUANTILES, frequent_phrases
from earshot.plans import analyses
from tests.support import run_sql


def test_approx_distinct_callers_are_within_five_percent(spark, medium_data):
    exact = {
        row[:2]: row[2:] for row in run_sql(medium_data, "exact_distinct_callers")[1]
    }
    rows = analyses.approx_distinct_callers(spark, medium_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        for estimate, count in zip(row[2:], exact[row[:2]], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, medium_data):
    exact = {
        row[:2]: row[2]
        for row in run_sql(medium_data, "sorted_amounts_by_tier_and_trend")[1]
    }
    rows = analyses.approx_spend_quantiles(spark, medium_data).collect()
    assert {row[:2]: row.purchase_count for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        amounts = exact[row[:2]]
        tolerance = 0.005 * row.purchase_count + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_sketch_includes_all_frequent_phrases_and_excludes_rare_ones(
    spark, medium_data
):
    exact = dict(run_sql(medium_data, "exact_complaint_phrases")[1])
    total = sum(exact.values())
    estimates = dict(
        analyses.approx_frequent_complaint_phrases(spark, medium_data).collect()
    )
    assert {phrase for phrase, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for phrase, estimate in estimates.items():
        assert exact[phrase] >= 0.0005 * total
        assert abs(estimate - exact[phrase]) <= 0.0005 * total


def test_phrase_at_threshold_is_retained_when_sketch_overflows(spark):
    word_expr = "if(id % 1000 = 0, 'often', if(id % 2500 = 1, 'seldom', string(id)))"
    df = spark.range(400_000, numPartitions=4).selectExpr(
        f"array({word_expr}) AS caller_words"
    )
    ((phrase, estimate),) = frequent_phrases(df, length=1).collect()
    assert phrase == "often" and 400 <= estimate <= 500
