"""Tests for micro-batches that combine multiple input streams. The calls are synthetic."""

import pytest

from earshot.plans import streams
from earshot.streaming.batches import union_streams, separated
from tests.shop import CALLS, CUSTOMERS, PURCHASES, call
from tests.support import to_multiset, frame, get_physical_plan


def test_reading_one_stream_from_batch_does_not_scan_others(spark):
    calls = frame(spark, CALLS, "call_transcripts")
    customers = frame(spark, CUSTOMERS, "customers")
    batch_df = union_streams(
        {"calls": calls, "customers": customers, "idle": customers.limit(0)}
    )
    with separated(batch_df) as (dfs, non_empty_streams):
        assert non_empty_streams == {"calls", "customers"}
        assert (to_multiset(dfs["calls"]), to_multiset(dfs["customers"])) == (
            to_multiset(CALLS),
            to_multiset(CUSTOMERS),
        )
        plan = get_physical_plan(dfs["customers"])
        assert "InMemoryTableScan" not in plan and "calls#" not in plan
