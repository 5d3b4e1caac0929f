"""Test jobs against manually calculated results, with cases on both sides of each boundary."""

from decimal import Decimal

import pytest

from earshot.plans import analyses, metrics, reports, text
from earshot.plans.tables import Tables
from tests.shop import CALLS, CUSTOMERS, PURCHASES, call, customer, make_purchase, shop
from tests.support import to_multiset, day


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark, shop(tmp_path_factory.mktemp("shop"), CALLS, CUSTOMERS, PURCHASES)
    )


def assert_result(result_df, expected_types: str, expected_rows: list[tuple]) -> None:
    assert " ".join(dtype for _, dtype in result_df.dtypes) == expected_types
    assert to_multiset(result_df) == to_multiset(expected_rows)


def test_ranks_categories_and_products_by_sentiment(spark, tables):
    assert_result(
        reports.lowest_sentiment_category(spark, tables),
        "string int bigint decimal(4,2)",
        [("Billing", 1, 3, Decimal("-0.33")), ("Shipping", 2, 2, 0)],
    )
    assert_result(
        reports.worst_product_sentiment(spark, tables),
        "string int bigint bigint decimal(4,2)",
        [("Kettle", 1, 2, 2, -1), ("Lamp", 2, 2, 1, 0)],
    )


def test_top_positive_customers_breaks_ties_by_id(spark, tables):
    assert_result(
        reports.top_positive_customers(spark, tables),
        "bigint int string bigint decimal(4,2)",
        [(1, 1, "Ann", 1, 0), (3, 2, "Cy", 1, 0)],
    )


def test_top_complaints_ranks_null_category_last_on_ties(spark, tables):
    march = day("2025-03-01")
    assert_result(
        reports.top_complaints_this_month(spark, tables),
        "string int date bigint",
        [("Billing", 1, march, 1), ("Shipping", 2, march, 1), (None, 3, march, 1)],
    )


def test_recent_billing_summary_covers_30_days_including_end_date(spark, tmp_path):
    calls = [
        call(1, 1, "2025-03-01", "awful refund"),
        call(2, 1, "2025-03-02", "Great. Refund reached wallet."),
        call(3, 1, "2025-03-31", "courier"),
    ]
    period = day("2025-03-02"), day("2025-03-31")
    assert_result(
        reports.recent_billing_summary(
            spark, shop(tmp_path, calls), category="Billing"
        ),
        "date date bigint decimal(4,2) bigint bigint bigint bigint string",
        [(*period, 1, 1, 0, 1, 0, 0, "Refund reached wallet.")],
    )


def test_at_risk_requires_complaint_and_downward_trend(spark, tables):
    (at_risk_row,) = reports.at_risk_customers(spark, tables).collect()
    assert at_risk_row == (
        3,
        "Cy",
        "Midwest",
        "silver",
        0,
        1,
        day("2025-03-12"),
        None,
        -5,
        1,
    )


def test_aggregates_calls_and_purchases_by_their_own_dates(spark, tables):
    result_df = metrics.metrics_by_period(spark, tables)
    assert_result(
        result_df.where(
            "grain = 'year' OR period_start IN ('2024-12-30', '2025-03-03')"
        ),
        "string date bigint decimal(4,2) bigint bigint decimal(5,2) bigint decimal(20,2)",
        [
            ("year", day("2023-01-01"), 0, None, 0, 0, None, 0, 900),
            ("year", day("2024-01-01"), 1, -1, 1, 0, 100, 1, 60),
            ("year", day("2025-01-01"), 5, Decimal("-0.2"), 3, 2, 60, 3, -7),
            ("year", None, 0, None, 0, 0, 0, 0, 2),
            ("week", day("2024-12-30"), 1, -1, 1, 0, 100, 1, 10),
            ("week", day("2025-03-03"), 2, -1, 2, 0, 100, 1, -7),
        ],
    )


def test_spend_counts_each_customer_once_per_group_and_subtotal(tables):
    groupings = {"topic": ["category"], "trend": ["trend"], "none": []}
    df = tables.view().breakdowns(
        ["total spend", "complaints"], groupings, {"tier": "gold"}
    )
    assert to_multiset(df) == to_multiset(
        [
            ("topic", "Billing", None, 960, 2),
            ("topic", "Shipping", None, 50, 1),
            ("trend", None, "TRENDING UP", 910, 1),
            ("trend", None, "STABLE", 50, 2),
            ("none", None, None, 960, 3),
        ]
    )


def test_mix_and_rate_effects_sum_to_sentiment_change(spark, tmp_path):
    calls = [
        call(1, 1, "2025-01-30", "awful refund"),
        call(2, 1, "2025-01-31", "great refund"),
        call(3, 1, "2025-03-01", "great courier"),
        *[call(4, 1, "2025-03-02", "awful refund")] * 3,
        call(5, 1, "2025-03-30", "so so"),
        call(6, 1, "2025-03-31", None),
    ]
    result_df = analyses.explain_sentiment_change(spark, shop(tmp_path / "both", calls))
    assert_result(
        result_df,
        "string string bigint bigint double double",
        [
            ("call_category", "Billing", 1, 3, 0.0, -1.25),
            ("call_category", "Shipping", 1, 0, -0.5, 0.0),
            ("call_category", None, 0, 1, 0.0, 0.0),
            ("region", None, 2, 4, 0.0, -1.75),
            ("loyalty_tier", None, 2, 4, 0.0, -1.75),
            ("product_name", None, 2, 4, 0.0, -1.75),
        ],
    )
    assert analyses.explain_sentiment_change(
        spark, shop(tmp_path / "one", calls[3:])
    ).isEmpty()


def test_signup_cohort_has_one_row_per_month(spark, tmp_path):
    members = [customer(1, since="2025-01-31"), customer(2, since="2025-01-01")]
    others = [
        customer(1, since="2025-02-01"),
        customer(3),
        customer(4, since="2025-04-01"),
    ]
    purchases = [(1, "2024-12-31", 99), (1, "2025-01-02", 5), (1, "2025-01-03", 6)]
    purchases += [(2, "2025-03-01", None)]
    calls = [call(1, 1, "2025-03-05", "awful"), call(2, 1, "2025-03-06", "awful")]
    calls += [call(3, 2, "2025-03-07", None), call(4, 3, "2025-03-08", "awful")]
    data = shop(
        tmp_path, calls, members + others, [make_purchase(*row) for row in purchases]
    )
    january = day("2025-01-01")
    assert_result(
        analyses.signup_cohort_health(spark, data),
        "date int bigint bigint double decimal(20,2) bigint bigint",
        [
            (january, 0, 2, 1, 0.5, 11, 0, 0),
            (january, 1, 2, 0, 0.0, 0, 0, 0),
            (january, 2, 2, 1, 0.5, 0, 2, 1),
        ],
    )


def test_repeat_contact_window_is_1_to_7_days(spark, tmp_path):
    follow_up_dates = {1: "2025-01-01", 2: "2025-01-08", 3: "2025-01-09"}
    calls = [
        call(1, cust_id, "2025-01-01", "awful refund")
        for cust_id in (*follow_up_dates, 4)
    ]
    calls += [
        call(2, cust_id, date, "great refund")
        for cust_id, date in follow_up_dates.items()
    ]
    calls += [
        call(3, 4, "2025-01-02", "great courier"),
        call(4, 4, "2025-01-02", "no topic"),
    ]
    assert_result(
        analyses.repeat_contact_rate(spark, shop(tmp_path, calls)),
        "string string bigint bigint double",
        [
            ("Billing", "negative", 4, 1, 0.25),
            ("Billing", "positive", 3, 0, 0.0),
            ("Shipping", "positive", 1, 0, 0.0),
        ],
    )


def test_complaint_spikes_use_previous_28_days_as_baseline(spark, tmp_path):
    def make_complaints(topic: str, call_date: str, count: int) -> list[tuple]:
        return [call(1, i % 2, call_date, f"awful {topic}") for i in range(count)]

    calls = [
        *make_complaints("refund", "2025-01-01", 47),
        *make_complaints("refund", "2025-01-29", 5),
        *make_complaints("courier", "2025-01-01", 47),
        *make_complaints("courier", "2025-01-29", 4),
        *make_complaints("courier", "2025-01-30", 5),
        *make_complaints("", "2025-01-30", 9),
    ]
    assert_result(
        analyses.complaint_spikes(spark, shop(tmp_path, calls)),
        "string date bigint double bigint",
        [
            ("Billing", day("2025-01-01"), 47, 0.0, 2),
            ("Shipping", day("2025-01-01"), 47, 0.0, 2),
            ("Shipping", day("2025-01-30"), 5, 4 / 28, 2),
        ],
    )


def test_compares_spend_90_days_before_and_after_last_complaint(spark, tmp_path):
    # Boundary dates, in days relative to the complaint: -91, -90, 0, +90 and +91.
    dates = ["2024-12-31", "2025-01-01", "2025-04-01", "2025-06-30", "2025-07-01"]
    purchases = [make_purchase(1, date, 10**i) for i, date in enumerate(dates)]
    purchases += [make_purchase(2, "2025-03-31", 3), make_purchase(3, "2025-03-31", 4)]
    calls = [call(1, 1, "2025-04-01", "awful"), call(2, 2, "2025-04-02", "awful")]
    data = shop(
        tmp_path, [*calls, call(3, 3, "2025-04-03", "awful")], purchases=purchases
    )
    assert_result(
        analyses.spend_around_last_complaint(spark, data),
        "string bigint bigint bigint decimal(20,2) decimal(20,2) bigint",
        [(None, 2, 2, 1, 13, 1_000, 1)],
    )


def test_missing_month_yields_null_change_and_preserves_history(spark, tmp_path):
    transcripts = {"2024-12-31": "awful", "2025-01-01": "great", "2025-03-01": "awful"}
    data = shop(
        tmp_path, [call(1, 1, date, content) for date, content in transcripts.items()]
    )
    months = [day("2024-12-01"), day("2025-01-01"), day("2025-03-01")]
    monthly_df = analyses.monthly_category_sentiment(spark, data)
    assert to_multiset(
        monthly_df.select("month_start", "sentiment_change")
    ) == to_multiset(zip(months, [None, 2, None], strict=True))
    assert_result(
        analyses.customer_trend_history(spark, data),
        "bigint date bigint bigint bigint decimal(4,2) string string",
        [
            (1, months[0], 1, 1, 1, -1, "negative", "STABLE"),
            (1, months[1], 1, 2, 1, 0, "positive", "TRENDING UP"),
            (1, months[2], 1, 3, 2, Decimal("-0.33"), "negative", "TRENDING DOWN"),
        ],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_transitions_deduplicate_calls_and_break_ties_by_transcript(spark, tmp_path):
    calls = [
        call(None, 1, "2025-01-01", "great"),
        *[call(1, 1, "2025-01-01", "awful")] * 2,
        call(1, 1, "2025-01-01", "great"),
        call(0, 1, "2025-01-02", "great"),
        call(9, 2, "2025-01-03", "awful"),
    ]
    assert_result(
        analyses.sentiment_transitions(spark, shop(tmp_path, calls)),
        "string string string bigint double",
        [
            (None, "positive", "negative", 1, 0.5),
            (None, "positive", "positive", 1, 0.5),
            (None, "negative", "positive", 1, 1.0),
        ],
    )


def test_same_day_purchase_is_ordered_before_call(spark, tmp_path):
    purchases = [
        make_purchase(1, "2025-01-02", 5, "Lamp", purchase_id) for purchase_id in (7, 8)
    ]
    calls = [call(n, 1, f"2025-01-0{n}", "awful lamp refund") for n in (1, 2)]
    data = shop(
        tmp_path, calls, purchases=[*purchases, make_purchase(1, "2025-01-03", 100)]
    )
    result_df = analyses.last_purchase_before_call(spark, data).drop(
        "customer_id", "call_date"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, None, None, None), (2, 2, 10, day("2025-01-02"), 8)]
    )
    assert to_multiset(analyses.owner_complaints(spark, data)) == to_multiset(
        [("Lamp", 2, 1)]
    )
    assert to_multiset(analyses.product_scorecard(spark, data)) == to_multiset(
        [
            ("Lamp", "Home", 2, 10, 2, 2, 1000, "Billing"),
            ("Kettle", "Kitchen", 0, None, 0, 0, None, None),
        ]
    )


def test_sentence_sentiment_and_sentiment_shifts_within_calls(spark, tmp_path):
    dialogue = (
        "Customer: Awful refund. Great courier!\nAgent: awful refund\nCustomer: great"
    )
    data = shop(
        tmp_path,
        [call(1, 1, None, dialogue), call(2, 1, None, "Customer: awful refund")],
    )
    assert to_multiset(analyses.topic_sentence_sentiment(spark, data)) == to_multiset(
        [("Billing", 2, 2, 0, -1), ("Shipping", 1, 0, 1, 1)]
    )
    shifts_df = analyses.mood_shift_within_calls(spark, data)
    assert to_multiset(shifts_df) == to_multiset(
        [("Billing", "mixed", "positive", 1, 1.0)]
    )


def test_category_discovery_excludes_terms_in_over_half_of_calls(spark, tmp_path):
    transcripts = [
        "hello item late",
        "hello item\nitem",
        "hello the kettle",
        "awful 2nd go",
    ]
    data = shop(
        tmp_path, [call(i, 1, None, content) for i, content in enumerate(transcripts)]
    )
    assert_result(
        text.text_discover_categories(spark, data),
        "string int bigint bigint",
        [
            ("hello item", 1, 2, 0),
            ("item", 2, 2, 0),
            ("item late", 3, 1, 0),
            ("late", 4, 1, 0),
        ],
    )


def test_complaint_terms_require_at_least_5_complaints(spark, tmp_path):
    transcripts = ["awful refund twice late"] * 4 + [
        "awful refund twice",
        "great refund",
    ]
    assert_result(
        text.complaint_terms(
            spark, shop(tmp_path, [call(1, 1, None, t) for t in transcripts])
        ),
        "string string int bigint bigint double",
        [("Billing", "twice", 1, 5, 5, 1.0), ("Billing", "refund", 2, 6, 5, 5 / 6)],
    )


def test_sentence_score_is_mean_document_frequency_of_its_terms(spark, tmp_path):
    transcripts = [
        "Refund card bank. Too short.",
        "Refund card wallet.",
        "The bank, refund, card.",
    ]
    data = shop(tmp_path, [call(1, 1, None, content) for content in transcripts])
    assert_result(
        text.text_summarize_group(spark, data),
        "string int string double",
        [
            ("Billing", 1, "Refund card bank.", 8 / 3),
            ("Billing", 2, "Refund card wallet.", 7 / 3),
        ],
    )


def test_label_agreement_joins_each_duplicate_call_to_every_matching_review(
    spark, tmp_path
):
    calls = [*[call(1, 1, None, "awful refund")] * 2, call(2, 1, None, "great")]
    reviews = [
        (1, 1, None, "test", "negative", None),
        (2, 2, None, "test", "negative", "Billing"),
    ]
    assert_result(
        text.label_agreement(spark, shop(tmp_path, calls, call_reviews=reviews)),
        "string string string bigint double",
        [
            ("sentiment", "negative", "negative", 2, 2 / 3),
            ("sentiment", "negative", "positive", 1, 1 / 3),
            ("category", "Billing", None, 1, 1.0),
        ],
    )
