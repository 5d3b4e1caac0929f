"""Incremental results match a batch build regardless of arrival order, restarts or failures.

The transcripts in the hand-written rows are fictional test data.
"""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from earshot.plans import metrics, streams
from earshot.plans.tables import Tables
from earshot.sources.warehouse import ENRICHED_CALLS, Warehouse
from earshot.streaming.batches import Refresh
from earshot.streaming.derived_tables import start_enrichment
from tests.support import (
    append_parquet_files,
    assert_matches_sql,
    to_multiset,
    day,
    timestamp_at_minute,
    read_tables,
)

GOOD = "Customer: a great refund"
BAD = "Customer: a terrible courier"


@pytest.fixture
def folder(small_data, tmp_path):
    append_parquet_files(
        tmp_path / "data", **read_tables(small_data, "lexicon", "call_categories")
    )
    return tmp_path / "data"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def deliver(small_data, folder):
    """Return a function that appends every other row of the named sample tables, from offset 0 or 1."""

    def append_half(offset: int, *table_names: str) -> str:
        tables = read_tables(small_data, *table_names)
        subsets = {
            name: t.take(list(range(offset, len(t), 2))) for name, t in tables.items()
        }
        return append_parquet_files(folder, **subsets)

    return append_half


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a function that injects a simulated crash right after the nth completed write."""

    def inject_failure(fail_after: int) -> None:
        original_write = Warehouse._write
        write_counter = itertools.count(1)

        def write_then_fail(*args):
            result = original_write(*args)
            if next(write_counter) == fail_after:
                raise RuntimeError("stopped")
            return result

        monkeypatch.setattr(Warehouse, "_write", write_then_fail)

    return inject_failure


def make_profile(customer_id, tier):
    return (customer_id, "Name", None, None, "West", tier, None)


def test_loads_each_file_exactly_once_across_restart(
    spark, deliver, target, stop_after_write
):
    data_dir = deliver(0, "staged_files")
    stop_after_write(2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        streams.stream_load_files(spark, data_dir, target)
    deliver(1, "staged_files")
    assert_matches_sql(
        streams.stream_load_files(spark, data_dir, target), data_dir, "load_history"
    )
    for table in ("customers", "purchases"):
        assert_matches_sql(
            Warehouse(spark, target).read(f"raw.{table}"), data_dir, f"loaded_{table}"
        )


def test_loads_files_from_landing_directory(spark, folder, target):
    for name, content in {
        "customers_1.csv": "h\n1,,,,,,\n",
        "customers_2.csv": "h\n2\n",
    }.items():
        (folder / name).write_text(content)
        history_df = streams.stream_load_files(spark, str(folder), target)
    assert to_multiset(
        history_df.select("file_name", "status", "loaded_rows")
    ) == to_multiset(
        [("customers_1.csv", "loaded", 1), ("customers_2.csv", "rejected", 0)]
    )


def test_ignores_late_arriving_stale_changes(spark, folder, target, stop_after_write):
    data_dir = append_parquet_files(
        folder,
        call_transcripts=[(1, 1, None, GOOD), (2, 1, None, BAD), (None, 2, None, BAD)],
        customers=[make_profile(1, "gold"), make_profile(1, "silver")],
        call_changes=[(5, timestamp_at_minute(5), "delete", 1, None, None, None)],
        customer_changes=[
            (5, timestamp_at_minute(5), "upsert", *make_profile(2, "gold"))
        ],
    )
    streams.stream_apply_changes(spark, data_dir, target)
    append_parquet_files(
        folder,
        call_changes=[
            (6, timestamp_at_minute(4), "upsert", 1, 1, None, GOOD),
            (7, timestamp_at_minute(1), "upsert", 2, 2, day("2024-01-01"), GOOD),
        ],
        customer_changes=[
            (4, timestamp_at_minute(5), "delete", *make_profile(2, None)),
            (5, timestamp_at_minute(5), "upsert", *make_profile(2, "gold")),
        ],
    )
    stop_after_write(5)
    with pytest.raises(StreamingQueryException, match="stopped"):
        streams.stream_apply_changes(spark, data_dir, target)
    result_df = streams.stream_apply_changes(spark, data_dir, target)
    assert to_multiset(
        result_df.select("call_id", "loyalty_tier", "overall_sentiment")
    ) == to_multiset([(2, "gold", "positive"), (None, "gold", "negative")])


def test_running_stream_picks_up_new_files(spark, folder, target):
    tables = Tables(
        spark,
        append_parquet_files(
            folder, call_transcripts=[(1, 1, None, GOOD)], customers=[]
        ),
    )
    warehouse = Warehouse(spark, target)
    calls_df = tables.dataset.stream("call_transcripts")
    refresh_policy = Refresh("1 second")
    query = start_enrichment(
        calls_df, tables.customers, tables.labellers, warehouse, refresh_policy
    )
    try:
        query.processAllAvailable()
        append_parquet_files(folder, call_transcripts=[(2, 1, None, BAD)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read(ENRICHED_CALLS).select("call_id")) == to_multiset(
        [(1,), (2,)]
    )
