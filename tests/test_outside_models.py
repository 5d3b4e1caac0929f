"""Tests for model reply parsing and user-supplied models. The malformed replies are synthetic."""

import json
from collections import Counter

from earshot.operators.replies import parse_replies
from earshot.operators.user_models import score_with_model
from earshot.plans.text import write_call_summaries
from tests.support import (
    to_multiset,
    make_calls,
    frame,
    timestamp_at_minute,
    run_sql,
    setting,
)

INVALID = ("invalid", None)
EMPTY = ("empty", None)
REPLY_CASES = {
    ' {"usage": 1,\n "labels": ["A", "B"]} ': ("ok", "A"),
    '{"labels": ["null"]}': ("ok", "null"),
    '{"labels": [""]}': ("ok", ""),
    '{"n": 1, "n": 2, "labels": ["A"]}': ("ok", "A"),
    '{"n": 1, "n": 2, "labels": [null]}': EMPTY,
    '{"labels": [null, "B"]}': EMPTY,
    '{"labels": []}': EMPTY,
    '{"labels": "A"}': EMPTY,
    '{"inner": {"labels": ["A"]}}': EMPTY,
    "7": EMPTY,
    '{"labels": ["A"]': INVALID,
    '{"labels": ["A"]}}': INVALID,
    '{"labels": ["A"]}]': INVALID,
    '{"labels": ["A"]}, 1': INVALID,
    "{'labels': ['A']}": INVALID,
    '{"labels": ["A"], "score": NaN}': INVALID,
    " ": INVALID,
    None: INVALID,
}


def test_parse_replies_requires_entire_body_to_be_valid_json(spark):
    replies = [
        (i, 1, "classify", timestamp_at_minute(1), body)
        for i, body in enumerate(REPLY_CASES)
    ]
    parsed = (
        parse_replies(frame(spark, replies, "model_replies"))
        .orderBy("reply_id")
        .collect()
    )
    assert (
        dict(zip(REPLY_CASES, [(row.status, row.label) for row in parsed], strict=True))
        == REPLY_CASES
    )


def test_user_model_receives_no_nulls_regardless_of_batching(spark):
    def load_model():
        return lambda texts: [(text.upper(), len(text) / 2 or None) for text in texts]

    calls = make_calls(spark, [None, None, "abc", None, "", "abc"]).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        actual = to_multiset(
            score_with_model(calls, load_model).select("model_label", "model_score")
        )
    assert actual == to_multiset([(None, None)] * 3 + [("ABC", 1.5)] * 2 + [("", None)])


def test_summary_prompt_has_correct_counts_and_verbatim_sentences(spark, small_data):
    columns, rows = run_sql(small_data, "labelled_calls")
    groups = {}
    for call in (dict(zip(columns, row, strict=True)) for row in rows):
        if call["call_category"] and call["call_date"]:
            key = (call["call_category"], call["call_date"].replace(day=1))
            groups.setdefault(key, []).append(call)

    echoed_prompts = write_call_summaries(
        spark, small_data, load_writer=lambda: list
    ).collect()
    assert sorted(
        (row.call_category, row.month_start) for row in echoed_prompts
    ) == sorted(groups)
    for row in echoed_prompts:
        payload, calls = json.loads(row.summary.split("\n")[-1]), groups[row[:2]]
        sentiment_counts = Counter(call["overall_sentiment"] for call in calls)
        assert (payload["calls"], payload["negative"]) == (
            len(calls),
            sentiment_counts["negative"],
        )
        for sentence in payload["typical_sentences"]:
            assert any(sentence in call["transcript"] for call in calls)


def test_template_summary_starts_with_month_category_and_count(spark, small_data):
    for row in write_call_summaries(spark, small_data).collect():
        expected_prefix = (
            f"In {row.month_start:%B %Y}, {row.call_category} drew {row.calls} call"
        )
        assert row.summary.startswith(expected_prefix)
