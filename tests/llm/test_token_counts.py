"""Test that per-section token counts follow the allocation rule and sum to the document total."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from earshot.llm import queries
from earshot.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    split_into_sections,
)
from earshot.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import to_multiset, frame

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function that computes token offsets using another library's copy of the vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "").offsets


def reference_token_counts(offsets, sections, rule: str) -> Counter:
    section_by_position = {}
    for section_index, (_, start, end) in sorted(
        enumerate(sections), key=lambda item: item[1][1]
    ):
        for position in range(start, end):
            section_by_position.setdefault(position, section_index)
    token_counts = Counter()
    for start, end in offsets:
        char_sections = [
            section_by_position[i]
            for i in range(start, end)
            if i in section_by_position
        ] or [None]
        if rule == "proportional":
            token_counts.update(
                {
                    section: char_sections.count(section) / len(char_sections)
                    for section in char_sections
                }
            )
        else:
            majority_section = max(char_sections, key=char_sections.count)
            token_counts[
                {
                    "first": char_sections[0],
                    "last": char_sections[-1],
                    "majority": majority_section,
                }[rule]
            ] += 1
    return token_counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, "byte_bpe_50k.json"])
def test_random_section_counts_match_reference(spark, corpus, offsets_of, name, rule):
    rng, rows = random.Random(3), []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(row["text"] for row in corpus[:30])]
    ):
        boundaries = range(-2, len(text or "") + 3)
        rows.append(
            (
                doc_id,
                text,
                [("s", *rng.choices(boundaries, k=2)) for _ in range(doc_id % 9)],
            )
        )
    documents = with_conflicting_columns(frame(spark, rows, SECTIONED_DOCUMENT_SCHEMA))
    token_counts = count_tokens(
        documents, col("parts"), vocabulary_path(name), rule
    ).collect()

    for doc_id, text, sections in rows:
        doc_rows = [row for row in token_counts if row.doc_id == doc_id]
        expected = reference_token_counts(offsets_of(text), sections, rule)
        assert {
            row.section: row.tokens for row in doc_rows if row.tokens
        } == pytest.approx(expected)
        assert {row.document_tokens for row in doc_rows} == {len(offsets_of(text))}


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", (2, 1)),
        ("last", (1, 2)),
        ("majority", (2, 1)),
        ("proportional", (1.5, 1.5)),
    ],
)
def test_allocates_token_split_evenly_between_two_fields(spark, ranks, rule, expected):
    # The tokens are "hello", " world" and "!".
    schema = "doc_id int, a string, b string, c string"
    documents = frame(spark, [(1, "hello wo", None, "rld!")], schema)
    concatenated = concat_fields(documents, ["a", "b", "c"], separator="")
    token_counts = count_tokens(concatenated, col("sections"), ranks, rule)
    assert to_multiset(
        token_counts.select("name", "tokens", "crossing_tokens")
    ) == to_multiset([("a", expected[0], 1), ("b", 0, 0), ("c", expected[1], 1)])


def test_separators_are_counted_outside_fields(spark, ranks):
    documents = frame(
        spark, [(1, "Title", "Body text")], "doc_id int, title string, text string"
    )
    token_counts = count_tokens(
        concat_fields(documents, ["title", "text"]), col("sections"), ranks
    )
    assert to_multiset(token_counts.select("name", "tokens")) == to_multiset(
        [("title", 1), ("text", 2), (None, 1)]
    )


def test_handles_null_sections_and_boundaries(spark, ranks):
    rows = [(1, "a b", None), (2, "a b", [(None, None, None)]), (3, "a b", [None])]
    token_counts = count_tokens(
        frame(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("parts"), ranks
    )
    expected = [(1, None, 2), (2, 0, 2), (3, 0, 2)]
    assert to_multiset(
        token_counts.select("doc_id", "section", "tokens")
    ) == to_multiset(expected)


def test_handles_null_duplicate_and_very_long_documents(spark, ranks):
    short_text = "Hi. So. Go\n"
    long_text = " " * 1_500_000 + "a" + " a" * 200_000
    documents = make_documents_with_ids(
        spark, [(None, None), (1, short_text), (1, short_text), (2, long_text)]
    )
    token_counts = count_tokens(documents, split_into_sections(col("text")), ranks)
    actual = token_counts.where("tokens > 0").select(
        "name", "tokens", "crossing_tokens"
    )
    short_text_counts = [("lead", 2, 1), ("body", 2, 2), ("closing", 2, 1)]
    assert to_multiset(actual) == to_multiset(
        [*short_text_counts, *short_text_counts, ("lead", 1_700_000, 0)]
    )
    assert to_multiset(
        token_counts.where("doc_id IS NULL").select("tokens")
    ) == to_multiset([(0,)] * 3)


def test_corpus_section_counts_sum_to_document_totals(
    spark, medium_data, corpus, offsets_of
):
    totals = (
        queries.section_token_counts(spark, medium_data).groupBy("doc_id").sum("tokens")
    )
    assert dict(totals.collect()) == {
        row["doc_id"]: len(offsets_of(row["text"])) for row in corpus
    }


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, ranks):
    args = make_documents(spark, []), split_into_sections(col("text")), ranks
    assert count_tokens(*args).isEmpty()
    with pytest.raises(ValueError, match="must be one of"):
        count_tokens(*args, rule="random")
