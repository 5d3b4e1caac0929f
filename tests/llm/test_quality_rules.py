"""Test counts and distances against reference implementations. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from earshot.llm import queries
from earshot.llm.columns import WORD
from earshot.llm.quality_rules import (
    assess_quality,
    fit_references,
    jensen_shannon,
    filter_by_quality_rules,
)
from earshot.llm.text_statistics import CHARACTER_CLASSES, count_characters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, frame, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts_by_hand(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        len("".join(doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_jensen_shannon_distance(left: list[float], right: list[float]) -> float:
    def entropy(probabilities) -> float:
        return -sum(prob * math.log2(prob) for prob in probabilities if prob > 0)

    mixture = [(p + q) / 2 for p, q in zip(left, right, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(left) + entropy(right)) / 2)


@pytest.fixture(scope="module")
def references(spark, medium_data):
    return fit_references(queries.read_table(spark, medium_data, "documents"))


@pytest.fixture(scope="module")
def verdicts(spark, medium_data) -> dict:
    return {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }


@pytest.fixture(scope="module")
def prose(corpus, verdicts) -> dict:
    """Return one text per language that passes the quality rules and exceeds 3,000 characters."""
    clean_rows = (
        row
        for row in corpus
        if verdicts[row["doc_id"]].kept and len(row["text"]) > 3_000
    )
    return {row["lang"]: row["text"] for row in clean_rows}


def test_corpus_counts_match_reference(corpus, verdicts):
    for row in corpus:
        verdict = verdicts[row["doc_id"]]
        assert tuple(verdict[name] for name in COUNT_COLUMNS) == counts_by_hand(
            row["text"]
        )


def test_edge_case_counts_match_reference(spark):
    rng, phrase = random.Random(7), "a b c d e "
    repetitive_texts = [
        " ".join(rng.choices("aab", k=num_words)) for num_words in range(40)
    ]
    boundary_texts = [
        2 * phrase + " ".join(generate_words(n, seed=n)) for n in (40, 39)
    ]
    long_text = " ".join(generate_words(100_000, seed=8))
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        f"{phrase}{long_text} {phrase}",
        "one",
    ]
    documents = with_conflicting_columns(
        frame(spark, [(None, t, None) for t in texts], DOCUMENT_SCHEMA)
    )
    assessed = assess_quality(documents, fit_references(documents))
    assert to_multiset(assessed.select(COUNT_COLUMNS)) == to_multiset(
        map(counts_by_hand, texts)
    )


def test_each_character_belongs_to_exactly_one_class(spark):
    counts_col = count_characters(col("text"))
    actual = (
        make_documents(spark, ["Été 漢 12, ok!\n#🙂"]).select(counts_col).first()[0]
    )
    assert [actual[name] for name in CHARACTER_CLASSES] == [5, 4, 1, 2, 2, 2]


@pytest.mark.parametrize("right", [[0.5, 0.5, 0.0], [0.0, 0.0, 1.0], [0.1, 0.2, 0.7]])
def test_jensen_shannon_distance_matches_reference(spark, right):
    left = [0.5, 0.5, 0.0]
    (actual,) = spark.range(1).select(jensen_shannon(lit(left), lit(right))).first()
    assert actual == pytest.approx(reference_jensen_shannon_distance(left, right))


def test_word_distance_uses_language_wide_distribution(corpus, references, verdicts):
    german_rows = [row for row in corpus if row["lang"] == "de"]
    word_counts = Counter(word for row in german_rows for word in words(row["text"]))
    top_words = sorted(
        filter(str.isalpha, word_counts), key=lambda word: (-word_counts[word], word)
    )[:16]
    assert references.where("lang = 'de'").first().words == top_words

    def build_histogram(counts: Counter) -> list[float]:
        frequencies = [counts[word] / counts.total() for word in top_words]
        return [*frequencies, 1 - sum(frequencies)]

    for row in german_rows:
        verdict = verdicts[row["doc_id"]]
        if verdict.kept and verdict.n_words > 200:
            expected = reference_jensen_shannon_distance(
                build_histogram(Counter(words(row["text"]))),
                build_histogram(word_counts),
            )
            assert verdict.word_distance == pytest.approx(expected)


def test_rules_drop_low_quality_and_keep_clean_documents(spark, medium_data, verdicts):
    confusion_matrix = Counter(
        (label.quality, verdicts[label.doc_id].kept)
        for label in queries.read_table(spark, medium_data, "labels").collect()
        if not verdicts[label.doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


@pytest.mark.usefixtures("no_broadcast")
def test_histogram_checks_reject_independently_and_guards_prevent_false_rejections(
    spark, references, prose
):
    cases = {
        "clean": (prose["en"], "en"),
        "wrong language tag": (prose["de"], "en"),
        "no language tag": (prose["fr"], None),
        "language without reference": (prose["es"].upper(), "xx"),
        "too short to tell": ("1 2 3 4 5 6 7 8 9 10 11", "en"),
        "odd characters": (prose["en"] + " " + "1234567890" * 300, "en"),
        "no common words": (" ".join(generate_words(900, seed=9)), "en"),
    }
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases.values())]
    documents = with_conflicting_columns(frame(spark, rows * 2, DOCUMENT_SCHEMA))
    filtered = filter_by_quality_rules(documents, references)
    assert to_multiset(filtered) == to_multiset(documents.where("doc_id < 5"))


def test_filtering_splits_each_text_once_without_python_or_shuffle(
    spark, medium_data, references
):
    documents = queries.read_table(spark, medium_data, "documents")
    plan = get_physical_plan(filter_by_quality_rules(documents, references))
    assert plan.count(f", {WORD}, 0)") == 1
    assert not re.search(r"\+- Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    documents = frame(spark, [], DOCUMENT_SCHEMA)
    assert assess_quality(documents, fit_references(documents)).isEmpty()
