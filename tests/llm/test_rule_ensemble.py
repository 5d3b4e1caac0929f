"""Test the classifier's held-out accuracy, sparsity, and consistency between scores and rules."""

import math
import re

import pytest
from pyspark.sql.functions import avg, col

from earshot.llm import queries
from earshot.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality_score,
    score_quality,
    text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import to_multiset, frame, get_physical_plan

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return queries.quality_model(spark, medium_data)


@pytest.fixture(scope="module")
def documents(spark, medium_data):
    return queries.read_table(spark, medium_data, "documents")


def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, documents, tmp_path
):
    scores = queries.quality_scores(spark, medium_data)
    labeled_scores = scores.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    fraction_correct = avg((col("predicted") == col("quality")).cast("int"))
    recall = dict(
        labeled_scores.where("held_out")
        .groupBy("quality")
        .agg(fraction_correct)
        .collect()
    )
    assert recall[1] >= 0.95 and recall[0] >= 0.8

    flipped_labels = labeled_scores.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores
    )


def test_lasso_selects_few_short_rules_that_round_trip_through_json(model):
    assert 1 <= len(model.rules) <= 40
    assert all(1 <= len(rule.conditions) <= 3 for rule in model.rules)
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert str(model).count(" if ") == len(model.rules)


def test_compiled_expression_matches_rule_evaluation(model, documents):
    scored = score_quality(documents, model)
    assert not re.search("Exchange|Python|UDF", get_physical_plan(scored))
    for score, statistics in scored.select(
        "score", text_statistics(col("text"))
    ).collect():
        log_odds = model.intercept + sum(
            rule.weight
            for rule in model.rules
            if all(
                (statistics[c.statistic] > c.threshold) == c.above
                for c in rule.conditions
            )
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_computes_statistics_for_short_text(spark):
    document = make_documents(spark, ["go go Home\n12\n12"])
    (actual,) = document.select(text_statistics(col("text"))).first()
    assert actual[:7] == pytest.approx((5, 12 / 5, 5 / 3, 1 / 3, 3 / 5, 4 / 5, 2 / 5))
    assert actual[7:] == pytest.approx((7 / 16, 4 / 16, 1 / 16, 4 / 16, 0, 0))


def test_edge_case_texts_have_valid_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, "the same long line\n" * 50_000]
    documents = with_conflicting_columns(make_documents(spark, texts))
    scores = [
        row.score for row in score_quality(documents, model).orderBy("doc_id").collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_filter_keeps_rows_at_threshold_and_preserves_columns(spark):
    model = RuleEnsemble(0.0, (Rule((Condition("n_words", False, 1.0),), -3.0),))
    rows = [(1, "one"), (None, "two words"), (None, "two words")]
    documents = with_conflicting_columns(make_documents_with_ids(spark, rows))
    assert to_multiset(filter_by_quality_score(documents, model, 0.5)) == to_multiset(
        documents.where("doc_id IS NULL")
    )


@pytest.mark.parametrize(
    ("labels", "most", "share"),
    [
        ([], 10, 1 / 2),
        ([(0, 1), (0, 1), (1, 1), (2, None), (None, 0), (2, 7), (99, 0)], 10, 3 / 4),
        ([(0, 1), (0, 0), (1, 0), (2, 0)], 10, 1 / 5),
        ([(0, 1), (1, 1), (2, 1)], 1, 2 / 3),
    ],
)
def test_model_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, most, share
):
    documents = with_conflicting_columns(
        make_documents_with_ids(spark, [(0, "a"), (0, "b"), (1, None), (2, "")])
    )
    model = fit_rule_ensemble(
        documents, frame(spark, labels, LABEL_SCHEMA), max_training_rows=most
    )
    assert not model.rules and 1 / (1 + math.exp(-model.intercept)) == pytest.approx(
        share
    )


def test_identical_texts_with_conflicting_labels_produce_no_rules(spark):
    labels = frame(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    assert fit_rule_ensemble(make_documents(spark, ["a", "a"]), labels) == RuleEnsemble(
        0.0
    )


def test_empty_input_returns_no_rows(spark):
    documents = make_documents(spark, [])
    model = fit_rule_ensemble(documents, frame(spark, [(1, 1)], LABEL_SCHEMA))
    assert score_quality(documents, model).isEmpty()
