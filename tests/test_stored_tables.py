"""Tests for rerunning jobs against an already populated warehouse. The calls are fictional."""

from pathlib import Path

import pytest

from earshot.cli import main
from earshot.operators.user_models import ScorerLabeller
from earshot.plans import metrics, reports, streams, text
from earshot.plans.tables import Tables
from earshot.sources.warehouse import (
    CUSTOMER_INSIGHTS,
    ENRICHED_CALLS,
    RAW_CALLS,
    RAW_CUSTOMERS,
    Warehouse,
)
from tests.shop import CALLS, CUSTOMERS, PURCHASES, VOCABULARY, call, customer, shop
from tests.support import (
    append_parquet_files,
    to_multiset,
    timestamp_at_minute,
    read_tables,
    setting,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def data(tmp_path) -> Path:
    shop(
        tmp_path / "data",
        CALLS,
        CUSTOMERS,
        PURCHASES,
        call_changes=[],
        customer_changes=[],
    )
    return tmp_path / "data"


def make_change(change_id: int, row: tuple, operation: str = "upsert") -> tuple:
    return change_id, timestamp_at_minute(change_id), operation, *row


def make_constant_labellers(label: str, signature: str):
    def load_scorer():
        return lambda texts: [(label, None)] * len(texts)

    output_columns = ("overall_sentiment", "call_category")
    return tuple(
        ScorerLabeller(load_scorer, column, signature) for column in output_columns
    )


def test_views_and_reports_are_current_after_each_batch(spark, data, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse", catalog_prefix="live_")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for call_id, call_date in ((7, "2025-05-01"), (8, "2025-07-01")):
        append_parquet_files(
            data,
            call_changes=[
                make_change(call_id, call(call_id, 1, call_date, "awful refund"))
            ],
            customer_changes=[make_change(call_id, customer(1, f"Ann {call_id}"))],
        )
        paths_before = set(checkpoint_dir.iterdir())
        report_df = streams.stream_publish_tables(spark, data, warehouse)
        assert set(checkpoint_dir.iterdir()) == paths_before
        assert to_multiset(
            report_df.select("call_id", "customer_name", *report_df.columns[-4:])
        ) == to_multiset(
            [(call_id, f"Ann {call_id}", 0, "TRENDING DOWN", call_id - 5, 910)]
        )
        for table in (RAW_CALLS, RAW_CUSTOMERS, ENRICHED_CALLS, CUSTOMER_INSIGHTS):
            assert to_multiset(spark.table(f"live_{table}")) == to_multiset(
                warehouse.read(table)
            )
        complaints_df = reports.recent_complaints(spark, Tables(spark, data, warehouse))
        assert to_multiset(complaints_df.select("call_id", "days_ago")) == to_multiset(
            [(call_id, 0)]
        )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (streams.stream_enrich, "overall_sentiment"),
        (streams.stream_keep_tables_fresh, "latest_call_sentiment"),
        (streams.stream_customer_trend, "latest_call_sentiment"),
        (streams.stream_daily_call_metrics, "call_category"),
    ],
)
def test_stream_restart_with_new_model_relabels_all_rows(
    spark, data, warehouse, job, column
):
    job(spark, data, warehouse)
    result_df = job(
        spark, data, warehouse, labellers=make_constant_labellers("model", "v1")
    )
    assert to_multiset(result_df.select(column).dropna().distinct()) == to_multiset(
        [("model",)]
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_call_metrics,
        streams.stream_customer_trend,
        text.text_model_scoring,
    ],
)
def test_result_is_independent_of_lexicon_size(spark, data, tmp_path, job):
    extra_entries = [(f"word{i}", "positive", 1) for i in range(25_000)]
    large_data_dir = shop(
        tmp_path / "large",
        CALLS,
        CUSTOMERS,
        lexicon=VOCABULARY["lexicon"] + extra_entries,
    )
    assert to_multiset(job(spark, large_data_dir)) == to_multiset(job(spark, data))


def test_stream_parallelizes_large_batch_after_small_first_batch(
    spark, data, medium_data, warehouse
):
    streams.stream_enrich(spark, data, warehouse)
    append_parquet_files(data, **read_tables(medium_data, "call_transcripts"))
    files = streams.stream_enrich(spark, data, warehouse).inputFiles()
    first_file_count, second_file_count = (
        sum(f"enrich_{batch_id}" in file for file in files) for batch_id in (0, 1)
    )
    assert first_file_count == 1 and second_file_count >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_loads_multiline_csv_across_input_splits(spark, tmp_path, warehouse):
    (tmp_path / "in [1]").mkdir()
    records = "".join(f'{call_id},,,"two\nlines"\n' for call_id in range(300))
    (tmp_path / "in [1]" / "call_transcripts {a}.csv").write_text(f"h\n{records}")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        streams.stream_load_files(spark, str(tmp_path / "in [1]"), warehouse)
    assert to_multiset(warehouse.read(RAW_CALLS)) == to_multiset(
        (n, None, None, "two\nlines") for n in range(300)
    )
