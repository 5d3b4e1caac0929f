"""Tests for parsing natural-language questions and comparing answers with equivalent reports."""

from decimal import Decimal

import pytest

from earshot.plans import answers, reports
from earshot.plans.tables import Tables
from earshot.semantic.model import CALL_METRICS, VocabularyError
from earshot.semantic.questions import ParsedQuestion, interpret
from earshot.semantic.spoken_periods import CalendarPeriod, DateRange, TrailingDays
from earshot.sources.starter_vocabulary import CATEGORY_CUES
from tests.shop import CALLS, CUSTOMERS, PURCHASES, shop
from tests.support import to_multiset, day

CATEGORIES = list(CATEGORY_CUES)

EXPECTED_PARSES = {
    "Which topic has the worst sentiment?": ParsedQuestion(
        ["avg_sentiment"], ["call_category"], order="ascending"
    ),
    "Show the top 3 customers by positive calls": ParsedQuestion(
        ["positive_call_count"],
        ["customer_id", "customer_name"],
        order="descending",
        limit=3,
    ),
    "Top five regions by sentiment": ParsedQuestion(
        ["avg_sentiment"], ["region"], order="descending", limit=5
    ),
    "How many calls by sentiment in 2024?": ParsedQuestion(
        ["total_calls"],
        ["overall_sentiment"],
        period=DateRange(day("2024-01-01"), day("2024-12-31")),
    ),
    "Average spend of gold customers in the West per trend": ParsedQuestion(
        ["avg_total_spend"],
        ["sentiment_trend"],
        {"loyalty_tier": ["gold"], "region": ["West"]},
    ),
    "How many customers are trending down?": ParsedQuestion(
        ["total_customers"], [], {"sentiment_trend": ["TRENDING DOWN"]}
    ),
    "Shipping complaints by loyalty tier last month": ParsedQuestion(
        ["negative_call_count"],
        ["loyalty_tier"],
        {"call_category": ["Shipping or Tracking"]},
        period=CalendarPeriod("month", ago=1),
    ),
    "How many customers complained?": ParsedQuestion(
        ["total_customers"], [], {"overall_sentiment": ["negative"]}
    ),
    "Who complained most in March 2025?": ParsedQuestion(
        ["negative_call_count"],
        ["customer_id", "customer_name"],
        period=DateRange(day("2025-03-01"), day("2025-03-31")),
        order="descending",
    ),
    'How many calls mention "sales tax" in the last 7 days, by reigon?': ParsedQuestion(
        ["total_calls"], ["region"], period=TrailingDays(7), mention="sales tax"
    ),
    "Calls and complaints by tier": ParsedQuestion(
        ["total_calls", "negative_call_count"], ["loyalty_tier"]
    ),
    "How many calls and customers over the last 9 days?": ParsedQuestion(
        ["total_calls", "total_customers"], [], period=TrailingDays(9)
    ),
    "Calls by sentiment and region": ParsedQuestion(
        CALL_METRICS, ["overall_sentiment", "region"]
    ),
    "Sentiment of calls by region": ParsedQuestion(["avg_sentiment"], ["region"]),
    "Negative sentiment by region": ParsedQuestion(["negative_call_count"], ["region"]),
    "Customers by region": ParsedQuestion(["total_customers"], ["region"]),
    "Give me a summary of recent refund calls": ParsedQuestion(
        CALL_METRICS,
        [],
        {"call_category": ["Billing or Refund"]},
        TrailingDays(),
        summarize=True,
    ),
}


@pytest.fixture(scope="module")
def tables(spark, small_data):
    return Tables(spark, small_data)


@pytest.mark.parametrize("question", EXPECTED_PARSES)
def test_parses_supported_question(question):
    assert interpret(question, CATEGORIES) == EXPECTED_PARSES[question]


@pytest.mark.parametrize(
    "question",
    [
        "Will it rain?",
        "What is there?",
        "Complaints that aren't about billing",
        "Customers with no complaints",
        "Complaints in 2023 and 2024",
        "Customers with 3 complaints",
        "Average sentiment by age group",
        "Average spend in 2024",
        "What share of complaints are about billing?",
        "What share of calls are positive?",
        "Complaints from gold customers or the West",
        "How many regions are there?",
        "Complaints per call",
        "Which region has the most?",
        "Calls on 2025-02-30",
        "Top customers who spent over 2000",
        "The most recent complaints",
        "Total spend by product",
        "How many complaints and mixed calls?",
        "How many calls in the West and how many in the Midwest?",
        "What share of calls are billing complaints?",
    ],
)
def test_rejects_unsupported_question(question):
    with pytest.raises(VocabularyError):
        interpret(question, CATEGORIES)


@pytest.mark.parametrize(
    ("question", "report"),
    [
        (
            "Where is the mean sentiment lowest, by category?",
            reports.lowest_sentiment_category,
        ),
        ("Name the top 10 most positive customers", reports.top_positive_customers),
        (
            "What did people complain about most this month?",
            reports.top_complaints_this_month,
        ),
        (
            "For which product is customer sentiment worst?",
            reports.worst_product_sentiment,
        ),
    ],
)
def test_ranking_answer_matches_report(spark, tables, question, report):
    answer_df = answers.answer_free_text_question(spark, tables, question)
    dimension = answer_df.columns[0]
    metric = answer_df.columns[-1]
    ranked_df = report(spark, tables).withColumnRenamed(
        "complaints", "negative_call_count"
    )
    expected = ranked_df.dropna(subset=dimension).orderBy("rank").collect()
    assert [row[metric] for row in answer_df.collect()] == [
        row[metric] for row in expected
    ]


def test_summary_answer_matches_report(spark, tables):
    answer_df = answers.answer_free_text_question(
        spark, tables, "Summarise billing calls lately"
    )
    expected_df = reports.recent_billing_summary(spark, tables).select(
        *answer_df.columns
    )
    assert to_multiset(answer_df) == to_multiset(expected_df)


EXPECTED_ANSWERS = {
    "Which gold customers have the most complaints?": [(2, "Bob", 2), (1, "Ann", 1)],
    "Which region is worst for complaints?": [("West", 3), ("Midwest", 1)],
    "Which tier makes the fewest calls?": [("silver", 2), ("gold", 4)],
    "Which customers spent the most in 2024?": [(2, "Bob", 50), (1, "Ann", 10)],
    "How many calls and complaints by region?": {
        ("West", 4, 3),
        ("Midwest", 2, 1),
        (None, 0, 0),
    },
    "Complaints by month": {(day("2024-12-01"), 1), (day("2025-03-01"), 3), (None, 0)},
    "Total spend by region": {("West", 960), ("Midwest", -5)},
    "How many calls last week?": [(2,)],
    "How many calls this year?": [(5,)],
    "Number of calls from 2025-03-02 to 2025-03-10": [(4,)],
    "What share of calls are negative?": [(Decimal("57.14"),)],
    "How much do gold customers spend?": [(960,)],
    "How many gold or silver customers complained about shipping?": [(1,)],
}


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    questions = enumerate(
        ["Which region is worst for complaints?", "By shoe size", None, "Spend"]
    )
    data_dir = shop(
        tmp_path_factory.mktemp("shop"),
        CALLS,
        CUSTOMERS,
        PURCHASES,
        questions=questions,
    )
    return Tables(spark, data_dir)


@pytest.mark.parametrize(("question", "expected"), EXPECTED_ANSWERS.items())
def test_answer_matches_hand_computed_result(spark, small_shop, question, expected):
    rows = answers.answer_free_text_question(spark, small_shop, question).collect()
    assert type(expected)(map(tuple, rows)) == expected


def test_summary_groups_by_requested_dimension(spark, small_shop):
    answer_df = answers.answer_free_text_question(
        spark, small_shop, "Summarize complaints by topic"
    )
    assert dict(row[:2] for row in answer_df.collect()) == {
        "Billing": 2,
        "Shipping": 1,
        None: 1,
    }


def test_every_staff_question_is_answered_or_refused(spark, small_shop):
    responses_df = answers.answer_staff_questions(spark, small_shop).drop("question")
    assert to_multiset(
        responses_df.where("refusal IS NULL").drop("refusal")
    ) == to_multiset(
        [
            (0, 1, "West", "negative_call_count", 3),
            (0, 2, "Midwest", "negative_call_count", 1),
            (3, None, None, "total_spend", 955),
        ]
    )
    assert to_multiset(
        responses_df.dropna(subset="refusal").select("question_id")
    ) == to_multiset([(1,), (2,)])


def test_supports_custom_interpreter(spark, tables):
    parsed = ParsedQuestion(
        ["total_calls"], ["call_date"], period=CalendarPeriod("month", ago=1)
    )
    answer_df = answers.answer_free_text_question(
        spark, tables, "?", day("2025-03-31"), lambda question, categories: parsed
    )
    assert {row.call_date.strftime("%Y-%m") for row in answer_df.collect()} == {
        "2025-02"
    }
