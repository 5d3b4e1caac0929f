"""Incremental updates to the enriched calls and customer insights tables.

Labelling is expensive, so each call is labelled once and stored in `LABELLED_CALLS`. When a
profile is added or changed, that customer's stored calls are joined again. Each batch writes
only the affected enriched rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earshot.cluster.joins import filter_by_keys
from earshot.cluster.sizes import repartition_small_input
from earshot.operators.changes import not_superseded, upserted_rows
from earshot.operators.enrichment import (
    attach_profile,
    enrich,
    label_calls_incrementally,
)
from earshot.operators.labels import Labeller, label_calls
from earshot.schemas import CALL_COLUMNS, ENRICHED_COLUMNS, LABEL_COLUMNS
from earshot.sources.derived import relabel_if_changed, signed, store_insights
from earshot.sources.warehouse import (
    CUSTOMER_INSIGHTS,
    ENRICHED_CALLS,
    LABELLED_CALLS,
    RAW_CALLS,
    RAW_CUSTOMERS,
    RAW_PURCHASES,
    Warehouse,
)
from earshot.streaming.batches import (
    EVERY_MINUTE,
    Refresh,
    union_streams,
    separated,
    start,
)

CALL_LOG = "raw.applied_call_changes"
CUSTOMER_LOG = "raw.applied_customer_changes"

# Maps each CDC stream to its raw table, change log table and key column.
_CDC_TARGETS = {
    "calls": (RAW_CALLS, CALL_LOG, "call_id"),
    "customers": (RAW_CUSTOMERS, CUSTOMER_LOG, "customer_id"),
}
_LABELLED_COLUMNS = CALL_COLUMNS + LABEL_COLUMNS


def start_enrichment(
    calls: DataFrame,
    customers: DataFrame,
    labellers: Sequence[Labeller],
    warehouse: Warehouse,
    refresh: Refresh = EVERY_MINUTE,
) -> StreamingQuery:
    """Enrich streaming calls with labels and static profiles and append to the enriched table."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        enriched = enrich(batch_df, customers, labellers).select(*ENRICHED_COLUMNS)
        warehouse.append(ENRICHED_CALLS, batch_name, signed(enriched, labellers))

    relabel = partial(relabel_if_changed, warehouse, labellers)
    return start(
        calls, "enrich", process_batch, warehouse, refresh, [ENRICHED_CALLS], relabel
    )


def start_incremental_refresh(
    calls: DataFrame,
    customers: DataFrame,
    purchases: DataFrame,
    labellers: Sequence[Labeller],
    warehouse: Warehouse,
    refresh: Refresh = EVERY_MINUTE,
) -> StreamingQuery:
    """Update the enriched table, then the insights, for each batch of three append-only streams.

    There is no watermark, so late rows are never dropped. The tables eventually match a full
    batch build regardless of arrival order.
    """

    def ingest(
        stream_dfs: dict[str, DataFrame], updated_streams: set[str], batch_name: str
    ) -> None:
        is_first_batch = not warehouse.has(ENRICHED_CALLS)
        if is_first_batch:
            # The first batch creates every table, even those with no rows yet.
            updated_streams = set(stream_dfs)
        if "purchases" in updated_streams:
            warehouse.append(RAW_PURCHASES, batch_name, stream_dfs["purchases"])
        if "customers" in updated_streams:
            profiles = warehouse.append(
                RAW_CUSTOMERS, batch_name, stream_dfs["customers"]
            )
            # Refresh existing calls before storing new ones, so new calls are joined only once.
            if not is_first_batch:
                _refresh_enriched_profiles(
                    warehouse, batch_name, profiles.select("customer_id").dropna()
                )
        if "calls" in updated_streams:
            labelled = label_calls(stream_dfs["calls"], *labellers).select(
                *_LABELLED_COLUMNS
            )
            labelled = warehouse.append(
                LABELLED_CALLS, batch_name, signed(labelled, labellers)
            )
            enriched = _build_enriched_calls(labelled, warehouse.read(RAW_CUSTOMERS))
            warehouse.append(ENRICHED_CALLS, batch_name, signed(enriched, labellers))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with separated(batch_df) as (stream_dfs, updated_streams):
            ingest(stream_dfs, updated_streams, batch_name)
        store_insights(warehouse, warehouse.read(RAW_PURCHASES))

    def relabel() -> None:
        if relabel_if_changed(warehouse, labellers) and warehouse.has(ENRICHED_CALLS):
            store_insights(warehouse, warehouse.read(RAW_PURCHASES))

    inputs = union_streams(
        {"calls": calls, "customers": customers, "purchases": purchases}
    )
    output_tables = [RAW_CUSTOMERS, RAW_PURCHASES, LABELLED_CALLS, ENRICHED_CALLS]
    return start(
        inputs, "keep_fresh", process_batch, warehouse, refresh, output_tables, relabel
    )


def prepare_for_changes(labellers: Sequence[Labeller], warehouse: Warehouse) -> None:
    """Backfill missing tables for `start_applying_changes` from raw data, reusing stored labels."""
    if not warehouse.has(LABELLED_CALLS):
        calls = repartition_small_input(warehouse.read(RAW_CALLS))
        if warehouse.has(ENRICHED_CALLS):
            labelled = label_calls_incrementally(
                calls, warehouse.read(ENRICHED_CALLS), labellers
            )
        else:
            labelled = label_calls(calls, *labellers)
        warehouse.replace(
            LABELLED_CALLS, signed(labelled.select(*_LABELLED_COLUMNS), labellers)
        )
    if not warehouse.has(ENRICHED_CALLS):
        enriched = _build_enriched_calls(
            warehouse.read(LABELLED_CALLS), warehouse.read(RAW_CUSTOMERS)
        )
        warehouse.replace(ENRICHED_CALLS, signed(enriched, labellers))


def start_applying_changes(
    call_changes: DataFrame,
    customer_changes: DataFrame,
    labellers: Sequence[Labeller],
    warehouse: Warehouse,
    refresh: Refresh = EVERY_MINUTE,
) -> StreamingQuery:
    """Apply CDC upserts and deletes, which may be late or duplicated, to the stored tables.

    Each batch updates the raw tables, then the enriched table, then the insights if they exist.
    Every applied change is logged, including deletes, so that stale changes arriving in later
    batches are detected and ignored.
    """

    def merge_changes(
        changes: DataFrame, batch_name: str, table: str, log_table: str, key: str
    ) -> DataFrame:
        change_log = warehouse.read(log_table, default=changes.limit(0))
        applied_changes = warehouse.append(
            log_table, batch_name, not_superseded(changes, change_log, key)
        )
        warehouse.upsert(
            table,
            batch_name,
            upserted_rows(applied_changes),
            key,
            removed=applied_changes,
        )
        return applied_changes

    def propagate_call_changes(applied_changes: DataFrame, batch_name: str) -> None:
        call_ids = applied_changes.select("call_id")
        stored_calls = filter_by_keys(warehouse.read(LABELLED_CALLS), call_ids)
        labelled = label_calls_incrementally(
            upserted_rows(applied_changes), stored_calls, labellers
        ).drop("text_is_new")
        labelled = warehouse.upsert(
            LABELLED_CALLS, batch_name, labelled, "call_id", call_ids
        )
        enriched = _build_enriched_calls(labelled, warehouse.read(RAW_CUSTOMERS))
        warehouse.upsert(ENRICHED_CALLS, batch_name, enriched, "call_id", call_ids)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with separated(batch_df) as (stream_dfs, updated_streams):
            applied_changes = {
                name: merge_changes(stream_dfs[name], batch_name, *_CDC_TARGETS[name])
                for name in sorted(updated_streams)
            }
        if "customers" in applied_changes:
            _refresh_enriched_profiles(
                warehouse,
                batch_name,
                applied_changes["customers"].select("customer_id"),
            )
        if "calls" in applied_changes:
            propagate_call_changes(applied_changes["calls"], batch_name)
        if warehouse.has(CUSTOMER_INSIGHTS):
            store_insights(warehouse, warehouse.read(RAW_PURCHASES))

    inputs = union_streams({"calls": call_changes, "customers": customer_changes})
    return start(
        inputs,
        "apply_changes",
        process_batch,
        warehouse,
        refresh,
        [CALL_LOG, CUSTOMER_LOG],
    )


def _refresh_enriched_profiles(
    warehouse: Warehouse, batch_name: str, customer_ids: DataFrame
) -> None:
    """Rebuild the given customers' enriched rows from their stored labels and profiles."""
    calls, profiles = (
        filter_by_keys(warehouse.read(table), customer_ids)
        for table in (LABELLED_CALLS, RAW_CUSTOMERS)
    )
    warehouse.upsert(
        ENRICHED_CALLS,
        f"{batch_name}_profiles",
        _build_enriched_calls(calls, profiles),
        "customer_id",
    )


def _build_enriched_calls(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    return attach_profile(labelled, customers).select(*ENRICHED_COLUMNS)
