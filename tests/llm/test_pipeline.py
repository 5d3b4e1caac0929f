"""Test that each stage's results propagate to the final output. The injected documents are synthetic."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from earshot.cluster.storage import materialize
from earshot.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_duplicate_groups,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_data_folder(spark, medium_data: str, folder, rows: list[tuple]) -> str:
    documents = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    documents.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, medium_data, "labels").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, medium_data, corpus, tmp_path_factory):
    rows = [tuple(row.values()) for row in corpus]
    edge_cases = [
        (5_000 + index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    near_duplicates = [
        (6_000 + row[0], f"{row[1]} Fin.", *row[2:]) for row in rows[:20]
    ]
    null_id_row = (None, " ".join(reversed(rows[0][1].split())), None, None, None)
    input_rows = [*rows, *edge_cases, *near_duplicates, *rows[:5], null_id_row]
    return make_data_folder(
        spark, medium_data, tmp_path_factory.mktemp("corpus"), input_rows
    )


@pytest.fixture(scope="module")
def outputs(spark, folder) -> dict:
    documents = read_table(spark, folder, "documents")
    stage_outputs = {}
    input_dtypes = documents.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, folder))
        stage_outputs[name] = documents.collect()
    return stage_outputs


def test_filters_drop_low_quality_and_keep_clean_documents(spark, folder, outputs):
    retained_ids = {row.doc_id for row in outputs["quality_classifier"]}
    assert retained_ids <= {row.doc_id for row in outputs["quality_rules"]}
    labels = read_table(spark, folder, "labels").collect()
    confusion_matrix = Counter(
        (label.quality, label.doc_id in retained_ids) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_deduplication_keeps_one_document_per_group(outputs):
    texts_by_id = {row.doc_id: row.text for row in outputs["quality_classifier"]}
    del texts_by_id[None]
    expected = [
        doc_id
        for doc_id, _, _, is_retained in reference_duplicate_groups(texts_by_id, 5, 80)
        if is_retained
    ]
    assert Counter(row.doc_id for row in outputs["near_duplicates"]) == Counter(
        [*expected, None]
    )


def test_mixing_upsamples_some_documents_and_drops_others(outputs):
    draw_counts = to_multiset(outputs["source_mixing"])
    assert set(draw_counts) < set(to_multiset(outputs["near_duplicates"]))
    assert 2 <= max(draw_counts.values()) <= 3


def test_packs_every_token_of_mixed_documents(outputs, ids_of):
    actual, expected = Counter(), Counter()
    for chunk in outputs["best_fit_packing"]:
        actual[chunk.doc_id] += chunk.length
    for row in outputs["source_mixing"]:
        expected[row.doc_id] += len(ids_of(row.text)) + 1
    assert actual == expected


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, outputs, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/sequences"])
    expected = defaultdict(bytes)
    for chunk in sorted(outputs["best_fit_packing"], key=lambda chunk: chunk.offset):
        expected[chunk.sequence_id] += chunk.ids
    actual = spark.read.parquet(f"{tmp_path}/sequences").select("sequence_id", "ids")
    assert dict(actual.collect()) == expected


def test_empty_input_returns_no_rows(spark, medium_data, tmp_path):
    assert corpus_pipeline.run(
        spark, make_data_folder(spark, medium_data, tmp_path, [])
    ).isEmpty()
