"""Test common words against a pure-Python word count. The language labels are synthetic."""

from collections import Counter, defaultdict

import pytest

from earshot.llm.common_words import most_common_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
    words,
)
from tests.support import frame, setting

DOCUMENT_SCHEMA = "lang string, text string"


def reference_common_words(rows: list[tuple], top_n: int) -> dict:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        counts_by_lang[lang].update(words(text))
    result = {}
    for lang, counts in counts_by_lang.items():
        top_words = sorted(
            filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
        )[:top_n]
        if lang is not None and top_words:
            result[lang] = (
                top_words,
                [counts[word] / counts.total() for word in top_words],
            )
    return result


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_ranks_long_and_short_words_together(spark, broadcast_threshold):
    rare_words = " ".join(generate_words(30_000, seed=3))
    rows = [
        ("short words lead", "a b c d " * 100 + rare_words),
        ("a long word leads", "a b c lengthy lengthy " * 100 + rare_words),
        ("a long word wins a tie", "x y z alphabetical " * 7),
        ("rare words fill the slots", "a b c " * 3 + rare_words),
        ("too few short words", "a a a solitary"),
        ("no short words", "достопримечательность " * 2 + "unabridged"),
        ("no letters", "1 2 3 1234567 ..."),
        ("no words", None),
        *[("repeated rows", "12 12 12 again and again")] * 3,
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    documents = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold):
        actual = most_common_words(documents, 3).collect()
    assert {
        row.lang: (row.words, row.word_shares) for row in actual
    } == reference_common_words(rows, 3)


def test_empty_input_returns_no_rows(spark):
    assert most_common_words(frame(spark, [], DOCUMENT_SCHEMA), 3).isEmpty()
