"""Tests for rollups and metrics, using hand-labelled rows with known expected results."""

from decimal import Decimal as D

import pytest
from pyspark.sql.functions import expr

from earshot.operators.enrichment import attach_profile
from earshot.operators.insights import call_rollup, customer_insights
from earshot.semantic import model
from earshot.semantic.model import CALL_METRICS, CUSTOMER_METRICS, VocabularyError
from earshot.semantic.reports import get_most_positive_customers
from earshot.semantic.requests import Request, between, mentions
from earshot.semantic.view import SemanticView
from tests.support import to_multiset, day, frame

ALL_METRICS = CALL_METRICS + CUSTOMER_METRICS

PROFILE_SCHEMA = (
    "customer_id bigint, customer_name string, region string, loyalty_tier string"
)
CUSTOMERS = [
    (1, "Ada Park", "West", "gold"),
    (2, "Ben Ortiz", "Midwest", "bronze"),
    (3, "Ada Park", "Northeast", "silver"),
    (4, "Cy Novak", "Southeast", "platinum"),
    (5, "Di Amari", "Southwest", "bronze"),
]
LABELLED_SCHEMA = """
    call_id bigint, customer_id bigint, call_date date,
    overall_sentiment string, call_category string
"""
CALLS = [
    (101, 1, day("2024-01-05"), "negative", "Billing or Refund"),
    (102, 1, day("2024-02-10"), "positive", "Order Status"),
    (103, 1, day("2024-02-10"), "neutral", "Product Inquiry"),
    (104, 2, day("2024-03-01"), "negative", "Product Issue"),
    (105, 2, day("2024-01-20"), "positive", "Loyalty or Rewards"),
    (106, 2, day("2024-02-01"), "negative", "Shipping or Tracking"),
    (107, 3, day("2024-01-15"), "mixed", "Return or Exchange"),
    (108, 3, day("2024-03-02"), "positive", "Feedback or Complaint"),
    (109, 5, day("2024-02-02"), "positive", "Order Status"),
    (110, 5, day("2024-03-03"), None, None),
    (111, 99, day("2024-03-04"), "negative", "Product Issue"),
    (112, None, day("2024-03-05"), "negative", "Website Issue"),
]
PURCHASES = [
    (1, day("2024-01-02"), D("1.00")),
    (1, day("2024-02-03"), D("1.01")),
    (2, day("2023-12-30"), D("59.99")),
    (4, day("2024-01-09"), D("300.00")),
    (5, day("2024-01-11"), None),
    (5, day("2024-01-12"), D("20.00")),
]


def make_enriched_calls(spark, calls, customers):
    labelled_df = frame(spark, calls, LABELLED_SCHEMA).withColumn(
        "transcript", expr("'t' || call_id")
    )
    return attach_profile(labelled_df, frame(spark, customers, PROFILE_SCHEMA))


@pytest.fixture(scope="module")
def enriched(spark):
    return make_enriched_calls(spark, CALLS, CUSTOMERS)


@pytest.fixture(scope="module")
def insights(spark, enriched):
    schema = "customer_id bigint, purchase_date date, amount decimal(10,2)"
    return customer_insights(enriched, frame(spark, PURCHASES, schema))


@pytest.fixture(scope="module")
def view(enriched, insights):
    return SemanticView.over(enriched, insights)


def test_sentiment_trend_covers_exactly_the_customers_with_calls(insights):
    columns = [
        "customer_id",
        "total_calls",
        "avg_sentiment_score",
        "latest_call_sentiment",
    ]
    assert to_multiset(
        insights.select(*columns, "sentiment_trend", "last_negative_transcript")
    ) == to_multiset(
        [
            (1, 3, D("0.00"), "neutral", "STABLE", "t101"),
            (2, 3, D("-0.33"), "negative", "TRENDING DOWN", "t104"),
            (3, 2, D("0.50"), "positive", "TRENDING UP", None),
            (5, 2, D("1.00"), None, "STABLE", None),
            (99, 1, D("-1.00"), "negative", "STABLE", "t111"),
        ]
    )


def test_spending_is_null_without_purchases_and_skips_null_amounts(insights):
    columns = ("total_transactions", "total_spend", "avg_spend_per_txn")
    spending_df = insights.select("customer_id", *columns)
    assert to_multiset(spending_df) == to_multiset(
        [
            (1, 2, D("2.01"), D("1.01")),
            (2, 1, D("59.99"), D("59.99")),
            (3, None, None, None),
            (5, 2, D("20.00"), D("20.00")),
            (99, None, None, None),
        ]
    )


def test_avg_sentiment_is_rounded_once_before_computing_trend(spark):
    calls = [
        (i, 1, None, "positive" if i < 5 else "neutral", None) for i in range(1001)
    ]
    row = call_rollup(make_enriched_calls(spark, calls, CUSTOMERS)).first()
    assert (row.avg_sentiment_score, row.sentiment_trend) == (0, "STABLE")


def test_duplicate_customer_row_doubles_call_count(spark):
    enriched_df = make_enriched_calls(spark, CALLS, [*CUSTOMERS, CUSTOMERS[1]])
    assert call_rollup(enriched_df).where("customer_id = 2").first().total_calls == 6


def test_each_metric_is_aggregated_at_its_own_grain(view):
    expected = (12, D("-0.09"), 5, 4, 5, D("27.33"), D("1.67"), 4)
    assert to_multiset(view.query(ALL_METRICS)) == to_multiset([expected])


def test_same_name_customers_merge_when_grouped_by_name_but_not_by_id(view, enriched):
    assert ("Ada Park", 5) in to_multiset(view.query(["total_calls"], ["caller"]))
    top_customers = get_most_positive_customers(enriched).where(
        "customer_name = 'Ada Park'"
    )
    assert to_multiset(top_customers.select("customer_id")) == to_multiset([(1,), (3,)])


def test_filters_propagate_across_relationship_in_both_directions(view):
    result_df = view.query(
        ["total_customers", "avg_total_spend"], where={"mood": "negative"}
    )
    assert to_multiset(result_df) == to_multiset([(3, D("31.00"))])
    assert to_multiset(
        view.query(["call count"], where={"trend": ["TRENDING UP", None]})
    ) == to_multiset([(3,)])


def test_filters_support_ranges_and_phrases(view):
    filters = {
        "call_date": between(last=day("2024-02-10")),
        "transcript": mentions("T10"),
    }
    assert to_multiset(view.query(["total_calls"], where=filters)) == to_multiset(
        [(7,)]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_transcript_can_be_used_as_dimension(view):
    actual = to_multiset(view.query(["total_calls", "total_customers"], ["transcript"]))
    assert len(actual) == 12 and ("t101", 1, 1) in actual and ("t112", 1, 0) in actual


def test_subtotals_can_group_by_customer_id(view):
    grouping_sets = {"each": ["customer_id"], "all": []}
    actual = to_multiset(
        view.breakdowns(["total_calls", "total_customers"], grouping_sets)
    )
    assert {("each", 1, 3, 1), ("each", None, 1, 0), ("all", None, 12, 5)} <= set(
        actual
    )


def test_empty_input_returns_grand_total_row(enriched, insights):
    empty_view = SemanticView.over(enriched.limit(0), insights.limit(0))
    result_df = empty_view.breakdowns(ALL_METRICS, {"region": ["region"], "none": []})
    assert to_multiset(result_df) == to_multiset(
        [("none", None, 0, None, 0, 0, 0, None, None, None)]
    )


@pytest.mark.parametrize("terms", [model.TABLES, model.DIMENSIONS, model.METRICS])
def test_synonyms_resolve_case_insensitively(terms):
    for term in terms:
        for alias in (term.name, *term.synonyms):
            assert model.resolve_term(alias.upper(), terms, term.table) is term


def test_ambiguous_synonym_resolves_by_table_or_raises():
    def resolve_dimension(metrics, table=None):
        return (
            Request.by_name(metrics, {"all": ["customer"]}, table=table)
            .dimensions[0]
            .name
        )

    assert resolve_dimension(["complaints"]) == "customer_name"
    assert resolve_dimension(["mean spend"]) == "customer_name_insight"
    assert (
        resolve_dimension(["complaints", "mean spend"], "interactions")
        == "customer_name"
    )
    with pytest.raises(VocabularyError, match="could be"):
        resolve_dimension(["complaints", "mean spend"])
    with pytest.raises(VocabularyError, match="Unknown"):
        resolve_dimension(["profit"])
