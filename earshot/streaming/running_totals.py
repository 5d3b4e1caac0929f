"""Incremental aggregates that are updated without rereading earlier calls.

Each batch is labelled and aggregated like a static table, and its partial sums are merged into
the stored totals once per batch name. There is no watermark, so late calls always update the
totals for their date and customer.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from earshot.cluster.joins import filter_by_keys, skew_aware_join
from earshot.cluster.sizes import materialize_for_size_stats
from earshot.cluster.storage import materialize
from earshot.operators.insights import (
    add_trend_totals,
    prune_unused_transcripts,
    trend_from_totals,
    trend_totals,
)
from earshot.operators.labels import Labeller, label_calls, labeller_signature
from earshot.semantic.model import CALL_METRICS, METRICS, resolve_term
from earshot.sources.warehouse import Warehouse
from earshot.streaming.batches import EVERY_MINUTE, Refresh, start

DAILY_CALL_METRICS = "analytics.daily_call_metrics"
CUSTOMER_TREND = "analytics.customer_trend"


def start_daily_metrics(
    calls: DataFrame,
    customers: DataFrame,
    labellers: Sequence[Labeller],
    warehouse: Warehouse,
    refresh: Refresh = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain call metrics by date and category, matching those of the enriched table.

    Profiles affect the metrics only through join fan-out from duplicate customers, so only the
    duplicated customer IDs are joined.
    """
    stream_name = _build_stream_name("daily_metrics", labellers)
    group_cols = ["call_date", "call_category"]
    metrics = [resolve_term(metric, METRICS) for metric in CALL_METRICS]
    partial_aggs = {
        column: expr for metric in metrics for column, expr in metric.partials().items()
    }
    profile_counts = customers.groupBy("customer_id").agg(count("*").alias("_listings"))
    duplicate_ids = materialize_for_size_stats(
        profile_counts.where("customer_id IS NOT NULL AND _listings > 1")
    )

    def merge_totals(partial_sums: DataFrame) -> DataFrame:
        return partial_sums.groupBy(*group_cols).agg(
            *(F.sum(column).alias(column) for column in partial_aggs)
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        partial_sums = (
            skew_aware_join(
                label_calls(batch_df, *labellers),
                duplicate_ids,
                "customer_id",
                keys_like=batch_df,
            )
            .withColumn(
                "_listing", F.expr("explode(sequence(1, coalesce(_listings, 1)))")
            )
            .groupBy(*group_cols)
            .agg(*(expr.alias(column) for column, expr in partial_aggs.items()))
        )
        _update_running_totals(
            warehouse, stream_name, batch_name, partial_sums, "call_date", merge_totals
        )
        grouped_totals = warehouse.read(f"state.{stream_name}").groupBy(*group_cols)
        warehouse.replace(
            DAILY_CALL_METRICS,
            grouped_totals.agg(*(m.from_partials() for m in metrics)),
        )

    return start(
        calls, stream_name, process_batch, warehouse, refresh, [f"state.{stream_name}"]
    )


def start_customer_trend(
    calls: DataFrame,
    sentiment: Labeller,
    warehouse: Warehouse,
    refresh: Refresh = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain per-customer totals and trends, upserting only the customers in each batch."""
    stream_name = _build_stream_name("customer_trend", [sentiment])

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Keep the latest call's transcript, since a call in a later batch may tie with it.
        partial_sums = trend_totals(
            prune_unused_transcripts(
                label_calls(batch_df, sentiment), lit(True), batch_df
            )
        )
        totals = _update_running_totals(
            warehouse,
            stream_name,
            batch_name,
            partial_sums,
            "customer_id",
            add_trend_totals,
        )
        warehouse.upsert(
            CUSTOMER_TREND, batch_name, trend_from_totals(totals), "customer_id"
        )

    return start(
        calls, stream_name, process_batch, warehouse, refresh, [f"state.{stream_name}"]
    )


def _update_running_totals(
    warehouse: Warehouse,
    stream_name: str,
    batch_name: str,
    totals: DataFrame,
    key: str,
    merge_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch's totals into the state table and return the updated totals for its keys."""
    totals = materialize(totals)
    state_table = f"state.{stream_name}"
    if warehouse.has(state_table):
        totals = merge_totals(
            totals.union(
                filter_by_keys(warehouse.read(state_table), totals.select(key))
            )
        )
    return warehouse.upsert(state_table, batch_name, totals, key)


def _build_stream_name(prefix: str, labellers: Sequence[Labeller]) -> str:
    """Build a stream name from `prefix` and a hash of the labeller signature.

    Aggregates cannot be relabelled, so each set of models needs its own stream and state.
    """
    signature = labeller_signature(labellers)
    return f"{prefix}_{hashlib.sha256(signature.encode()).hexdigest()[:8]}"
