"""Example-based and property-based tests for the text rules. All transcripts are fictional."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earshot.functions import text
from earshot.operators import phrases
from earshot.operators.fuzzy import FuzzyProductRule
from earshot.operators.labels import (
    CategoryRule,
    ProductRule,
    SentimentRule,
    category_cues,
    label_calls,
)
from earshot.operators.terms import ContentWordLabeller
from earshot.plans.text import grow_category_cues
from tests import by_hand
from tests.support import to_multiset, make_calls, frame, get_physical_plan, read_tables

WORD_KINDS = {
    "good": "positive",
    "bad": "negative",
    "not": "negator",
    "isn't": "negator",
    "the": "stop",
}
CUES = {
    "Orders": ["order", "order number"],
    "Money": ["refund", "pay pay"],
    "Empty": [],
}
PRODUCT_NAMES = [
    "Zed",
    "Zed Pro",
    "zed-pro",
    "Crème Pot 2",
    "Big Zed Pro Max",
    "Q",
    "&",
]

TEXT_FRAGMENTS = [
    *WORD_KINDS,
    *"order number refund pay zed pro zad pr big max crème creme pot 2 q GOOD isn’t İ".split(),
    *[
        "\n",
        "\r\n",
        "\nAgent:",
        "\n\tcustomer:",
        "agent:",
        ", ",
        "_",
        "😊",
        "\N{NO-BREAK SPACE}",
    ],
]
transcripts = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    " ".join
)


def vocabulary(spark):
    lexicon_df = frame(
        spark, [(word, kind, 0) for word, kind in WORD_KINDS.items()], "lexicon"
    )
    category_rows = [(position, *entry) for position, entry in enumerate(CUES.items())]
    products_df = frame(spark, [(name, "books") for name in PRODUCT_NAMES], "products")
    return lexicon_df, frame(spark, category_rows, "call_categories"), products_df


def build_all_rules(spark):
    lexicon_df, categories_df, products_df = vocabulary(spark)
    return [
        SentimentRule(lexicon_df),
        CategoryRule(category_cues(categories_df)),
        ProductRule(products_df),
        ContentWordLabeller(lexicon_df, products_df),
    ]


@pytest.fixture(scope="module")
def rules(spark):
    return build_all_rules(spark)


def collect_labels(spark, texts, rules, *columns):
    rows = label_calls(make_calls(spark, texts), *rules).collect()
    return {row.transcript: tuple(row[column] for column in columns) for row in rows}


def test_sentiment_uses_caller_text_and_handles_negation(spark, rules):
    expected = {
        "Agent: good good\nCustomer: the parcel": ("neutral", 0),
        "Customer: that isn’t BAD": ("positive", 1),
        "not a b good": ("negative", -1),
        "not a b c good": ("positive", 1),
        "not not good": ("negative", -1),
        "Customer: not\nCustomer: good": ("positive", 1),
        "good good bad": ("mixed", Decimal("0.33")),
        "good good good bad": ("positive", Decimal("0.5")),
        "Customer: Agent: bad": ("negative", -1),
        " \tAGENT: bad\nCustomer: ...": (None, None),
        "": (None, None),
        None: (None, None),
    }
    assert (
        collect_labels(
            spark, expected, rules, "overall_sentiment", "sentiment_polarity"
        )
        == expected
    )


def test_category_counts_overlapping_cues_and_breaks_ties_by_list_order(spark, rules):
    expected = {
        "refund, order": ("Orders", 1, "Money"),
        "Order - number": ("Orders", 2, None),
        "pay pay pay order": ("Money", 2, "Orders"),
        "pay\npay": (None, 0, None),
        None: (None, 0, None),
    }
    columns = ("call_category", "cue_matches", "second_category")
    assert collect_labels(spark, expected, rules, *columns) == expected


def test_candidate_labels_set_priority_and_allow_new_categories(spark):
    cues = category_cues(vocabulary(spark)[1], ["Gift Wrap", "Money", "Orders"])
    expected = {"refund, order": ("Money",), "a gift-wrap order": ("Gift Wrap",)}
    assert (
        collect_labels(spark, expected, [CategoryRule(cues)], "call_category")
        == expected
    )


def test_product_match_prefers_earliest_then_longest_then_lexicographic(spark, rules):
    expected = {
        "my ZED, pro and Q": ("Zed Pro",),
        "big zed pro max": ("Big Zed Pro Max",),
        "zed\npro": ("Zed",),
        "creme pot 2\nAgent: Zed": (None,),
    }
    assert collect_labels(spark, expected, rules, "product_name") == expected


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(transcripts, min_size=80, max_size=80))
def test_rules_match_reference_implementations(spark, rules, texts):
    excluded_words = set(WORD_KINDS).union(*map(by_hand.words, PRODUCT_NAMES))
    for row in label_calls(make_calls(spark, texts), *rules).collect():
        transcript = row.transcript
        assert (row.positive_cues, row.negative_cues) == by_hand.count_cues(
            transcript, WORD_KINDS
        )
        assert row.call_category == by_hand.category(transcript, CUES)
        assert row.product_name == by_hand.product(transcript, PRODUCT_NAMES, 0)[0]
        assert set(row.content_words or ()) == by_hand.content_words(
            transcript, excluded_words
        )


@pytest.mark.parametrize("names", [PRODUCT_NAMES[1:5], PRODUCT_NAMES])
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(transcripts, min_size=80, max_size=80))
def test_fuzzy_product_rule_matches_reference_implementation(spark, names, texts):
    rule = FuzzyProductRule(
        frame(spark, [(name, "books") for name in names], "products")
    )
    actual = collect_labels(spark, texts, [rule], "product_name", "edits")
    assert actual == {
        transcript: by_hand.product(transcript, names, 1) for transcript in texts
    }


def test_large_vocabulary_falls_back_to_join_with_same_labels(
    spark, rules, monkeypatch
):
    texts = [
        "not\ngood order number, not bad parcel",
        "big zed pro",
        "pay pay pay",
        "",
        None,
    ] * 2
    columns = (
        "positive_cues",
        "negative_cues",
        "cue_matches",
        "product_name",
        "content_words",
    )
    monkeypatch.setattr(phrases, "INLINE_ENTRIES", 2)
    join_rules = build_all_rules(spark)
    assert "Join" in get_physical_plan(
        label_calls(make_calls(spark, texts), join_rules[0])
    )
    assert collect_labels(spark, texts, join_rules, *columns) == collect_labels(
        spark, texts, rules, *columns
    )


def test_empty_vocabularies_match_nothing(spark):
    lexicon_df, categories_df, products_df = (df.limit(0) for df in vocabulary(spark))
    empty_rules = [
        SentimentRule(lexicon_df),
        CategoryRule(category_cues(categories_df)),
    ]
    columns = ("overall_sentiment", "call_category", "product_name")
    for product_rule in (ProductRule(products_df), FuzzyProductRule(products_df)):
        actual = collect_labels(
            spark, ["good zed order"], [*empty_rules, product_rule], *columns
        )
        assert actual == {"good zed order": ("neutral", None, None)}


def test_special_characters_in_vocabulary_are_treated_as_literals(spark):
    words = ("o'k", "a') OR (true", "\\", "${x}")
    lexicon_df = frame(spark, [(word, "positive", 1) for word in words], "lexicon")
    actual = collect_labels(
        spark, ["o'k a true x"], [SentimentRule(lexicon_df)], "positive_cues"
    )
    assert actual == {"o'k a true x": (1,)}


def test_long_transcript_is_not_truncated(spark, rules):
    transcript = (
        "Customer: "
        + "the order " * 100_000
        + "\nAgent: ok\n" * 20_000
        + "Customer: bad Zed"
    )
    actual = collect_labels(
        spark, [transcript], rules, "negative_cues", "cue_matches", "product_name"
    )
    assert actual == {transcript: (1, 100_000, "Zed")}


def test_splits_sentences_on_terminator_followed_by_whitespace(spark):
    transcript = "Agent: Hello. Yes?\nCustomer: It cost 3.50! Why?  Really...\r\n"
    sentences_col = text.sentences(text.caller_text(col("transcript")))
    actual = make_calls(spark, [transcript]).select(sentences_col).first()[0]
    assert actual == ["It cost 3.50!", "Why?", "Really..."]


def test_cue_expansion_matches_reference_implementation(spark, small_data):
    tables = read_tables(
        small_data, "call_transcripts", "call_categories", "lexicon", "products"
    )
    cues = {
        row["category"]: row["cues"] for row in tables["call_categories"].to_pylist()
    }
    product_words = map(by_hand.words, tables["products"]["product_name"].to_pylist())
    excluded_words = set(tables["lexicon"]["word"].to_pylist()).union(*product_words)
    texts = tables["call_transcripts"]["transcript"].to_pylist()
    expected = by_hand.reference_expand_cues(texts, cues, excluded_words)
    assert {added_cue[2] for added_cue in expected} >= {1, 2}
    assert to_multiset(grow_category_cues(spark, small_data)) == to_multiset(expected)
