"""Tests for physical plan properties that keep jobs fast at scale."""

import re

import pytest

from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.sizes import repartition_small_input
from earshot.functions.scores import is_complaint
from earshot.operators.insights import prune_unused_transcripts
from earshot.operators.labels import label_calls
from earshot.plans import analyses, metrics, reports, text
from earshot.plans.tables import Tables
from earshot.sources.deliveries import staged_records
from tests.support import get_physical_plan, setting

# Appears in a plan once for each time the transcript is tokenized into caller words.
TOKENIZATION_MARKER = "agent:"


@pytest.fixture(scope="module")
def tables(spark, small_data):
    return Tables(spark, small_data)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield


def test_labelling_is_single_pass_without_shuffle_or_python_udf(tables):
    labelled_df = label_calls(tables.calls, *tables.labellers, tables.product)
    plan = get_physical_plan(
        labelled_df.where(is_complaint()).dropna(subset="call_category")
    )
    assert plan.count(TOKENIZATION_MARKER) == 1
    assert not re.search(r"\+- Exchange|Python", plan)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job",
    [
        metrics.metrics_by_call_dimension,
        reports.worst_product_sentiment,
        text.complaint_terms,
        text.text_discover_categories,
        text.label_agreement,
        analyses.repeat_contact_rate,
        analyses.product_scorecard,
        analyses.approx_frequent_complaint_phrases,
    ],
)
def test_reports_tokenize_once_without_forcing_broadcast(spark, tables, job):
    plan = get_physical_plan(job(spark, tables))
    assert plan.count(TOKENIZATION_MARKER) == 1
    assert not re.search("Broadcast|Cartesian", plan)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job",
    [
        reports.recent_complaints,
        reports.top_complaints_this_month,
        metrics.metrics_filtered,
    ],
)
def test_date_filter_is_pushed_down_to_scan(spark, tables, job):
    plan = get_physical_plan(job(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(call_date", plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(10_000).selectExpr("int(nullif(id, 0)) AS id")
    filtered_df = df.where(bloom_filter_predicate(df, keys_df))
    assert filtered_df.where("id < 10000 OR id IS NULL").count() == 10_000
    assert filtered_df.count() <= 10_000 + 0.02 * 190_000


def test_staged_files_are_scanned_once(tables):
    assert (
        get_physical_plan(staged_records(tables["staged_files"])).count("FileScan") == 1
    )


def test_only_small_inputs_are_repartitioned(spark):
    df = spark.range(10)
    assert repartition_small_input(df, size=10**12) is df
    assert repartition_small_input(df, size=100) is df
    assert (repartition_small_input(df, size=10**6) is df) == (
        spark.sparkContext.defaultParallelism < 2
    )
