"""Tests that transcript text is not shuffled unnecessarily. The calls are synthetic."""

import pytest
from earshot.cluster.sizes import estimated_bytes
from earshot.sources.warehouse import RAW_CALLS, Warehouse
from tests.support import to_multiset, make_calls, collect_operator_metric, setting


def test_read_after_upsert_avoids_full_table_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(RAW_CALLS, make_calls(spark, ["old"] * 2_000))
    updates_df = warehouse.upsert(
        RAW_CALLS, "edits", make_calls(spark, ["new"] * 100), "call_id"
    )
    key_bytes = estimated_bytes(updates_df.select("call_id"))
    expected = to_multiset(
        (call_id, "new" if call_id < 100 else "old") for call_id in range(2_000)
    )
    for factor in (0.5, 0.7, 1, 1.4, 2):
        with setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", str(int(key_bytes * factor))
        ):
            df = warehouse.read(RAW_CALLS).select("call_id", "transcript")
            assert (
                sum(collect_operator_metric(df, "Exchange", "shuffleRecordsWritten"))
                < 500
            )
            assert to_multiset(df) == expected
