"""Tests for locating turn spans in the output of any chat template, using synthetic data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from earshot.llm.chat import format_conversations, render
from earshot.llm.tagged_turns import (
    audit_conversations,
    parse_turns,
    tagged_template,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, frame, setting

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "&",
    "amp;",
    "lt;",
    "#10;",
    "<",
    "\n",
    "\\",
    "\ue000\uf8ff",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3)
).map("".join)


def make_messages(*turns: tuple[str, str]) -> list[dict]:
    return [{"role": role, "content": content} for role, content in turns]


def extract_spans(text: str, spans) -> list[str]:
    return [text[start:end] for start, end in spans]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_tagged_template_round_trips_arbitrary_text(turns):
    messages = make_messages(*turns)
    text, turn_spans, loss_spans, rewritten_at = render(tagged_template, messages)
    assert parse_turns(text) == messages and rewritten_at is None
    assert text.count("<turn>") == text.count("</turn>") == len(turns)
    assert extract_spans(text, turn_spans) == [
        tagged_template([message]) for message in messages
    ]
    responses = [content for role, content in turns if role == "assistant"]
    assert list(map(unescape, extract_spans(text, loss_spans))) == responses


def test_locates_spans_when_template_adds_preamble_and_numbers_and_trims_turns():
    def numbered_template(messages):
        lines = (
            f"{n}. {m['role']}: {m['content'].strip()}\n"
            for n, m in enumerate(messages)
        )
        return "Dialogue\n" + "".join(lines)

    messages = make_messages(("user", "assistant"), ("assistant", " assistant "))
    text, turn_spans, loss_spans, _ = render(numbered_template, messages)
    assert extract_spans(text, turn_spans) == [
        "Dialogue\n0. user: assistant\n",
        "1. assistant: assistant\n",
    ]
    assert loss_spans == [(len(text) - 10, len(text) - 1)]


def test_detects_template_that_strips_earlier_reasoning():
    def strip_reasoning_template(messages):
        history = [
            re.sub(r"\(.*\) ", "", message["content"]) for message in messages[:-1]
        ]
        return "|".join([*history, messages[-1]["content"]])

    messages = make_messages(("user", "1?"), ("assistant", "(hm) 1"))
    messages += make_messages(("user", "2?"), ("assistant", "(oh) 2"))
    text, turn_spans, loss_spans, rewritten_at = render(
        strip_reasoning_template, messages
    )
    assert (text, turn_spans, rewritten_at) == ("1?|1|2?|(oh) 2", None, 2)
    assert extract_spans(text, loss_spans) == ["1", "(oh) 2"]


def test_response_omitted_by_template_has_no_loss_span():
    messages = make_messages(("assistant", "gone"), ("assistant", "here"))
    assert render(lambda msgs: msgs[-1]["content"], messages) == (
        "here",
        None,
        [(0, 4)],
        1,
    )


def test_edge_case_rows_round_trip_in_turn_order(spark):
    conversations = {
        1: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "c"),
        ],
        2: [
            (-5, None, None),
            (2**62, "assistant", "long " * 500_000),
            (None, "assistant", "last"),
        ],
        3: [(index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)],
        4: [(7, "user", f"{index:02}") for index in range(11)] + [(None, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = with_conflicting_columns(
        frame(spark, [*rows, (None, 0, "user", "stray")], TURN_SCHEMA)
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, tagged_template, max_turns=4)
    )

    expected = []
    for conv_id, conv_turns in conversations.items():
        normalized_turns = [(role or "", text or "") for _, role, text in conv_turns]
        loss_text = "".join(
            text for role, text in normalized_turns if role == "assistant"
        )
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in normalized_turns))
        length = len(tagged_template(make_messages(*normalized_turns)))
        expected.append(
            (
                conv_id,
                len(normalized_turns),
                digest,
                len(loss_text),
                sha256(loss_text),
                length,
                False,
            )
        )
    assert to_multiset(audit_df) == to_multiset(expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "turn", ["10 * id", "if(id = 0, 1000000000000, id)", "7", "int(NULL)"]
)
def test_long_conversation_is_split_across_partitions(spark, turn):
    turns_df = spark.range(3_000).selectExpr(
        "1 conv_id", f"{turn} turn", "'user' role", "'hi' text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        formatted_df = format_conversations(turns_df, tagged_template, max_turns=50)
        parts = formatted_df.withColumn("task", spark_partition_id()).collect()
    assert [(part.n_turns, part.whole) for part in parts] == [(50, False)] * 60
    assert sorted(part.part for part in parts) == list(range(60))
    assert len({part.task for part in parts}) > 4


def test_output_reports_template_rewrite(spark):
    turns_df = frame(
        spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURN_SCHEMA
    )
    row = format_conversations(
        turns_df, lambda msgs: f"{len(msgs)}:{msgs[-1]['content']}"
    ).first()
    assert (row.text, row.turn_spans, row.loss_spans) == ("2:b", None, [(2, 3)])
    assert row.rewritten_at == 1


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(frame(spark, [], TURN_SCHEMA), tagged_template)
    assert audit_conversations(formatted_df).isEmpty()
