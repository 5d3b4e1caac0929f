"""Jobs that read the input tables as streams.

By default a job processes all available data and returns the stored result. Rerunning it with the
same `target` processes only new files. With `refresh=Refresh()` it triggers once a minute
until stopped. Restarting with different `labellers` relabels all calls.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.tables import Data, Labellers, Tables
from earshot.semantic.reports import get_recent_complaints, get_max_date
from earshot.semantic.view import with_insights
from earshot.sources.derived import relabel_if_changed, store_insights
from earshot.sources.warehouse import (
    CUSTOMER_INSIGHTS,
    ENRICHED_CALLS,
    LOAD_HISTORY,
    RAW_CALLS,
    RAW_CUSTOMERS,
    RAW_PURCHASES,
    Target,
    Warehouse,
)
from earshot.streaming import derived_tables, loading, running_totals
from earshot.streaming.batches import DRAIN, Refresh


def stream_load_files(
    spark: SparkSession, data: Data, target: Target = None, refresh: Refresh = DRAIN
) -> DataFrame:
    """Load each CSV file once as it is staged or lands in the folder; return the load history."""
    dataset = Tables.of(spark, data).dataset
    warehouse = Warehouse.at(spark, target)
    if dataset.has("staged_files"):
        files = dataset.stream("staged_files", refresh.files_per_batch)
        loading.start_loading_staged(files, warehouse, refresh).awaitTermination()
    else:
        loading.start_loading_folder(
            dataset.folder.path, warehouse, refresh
        ).awaitTermination()
    return warehouse.read(LOAD_HISTORY).drop("staged_records")


def stream_enrich(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Label calls as they arrive and append each to the enriched table exactly once."""
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target)
    derived_tables.start_enrichment(
        _calls(tables, refresh), tables.customers, tables.labellers, warehouse, refresh
    ).awaitTermination()
    return warehouse.read(ENRICHED_CALLS)


def stream_keep_tables_fresh(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Incrementally refresh both derived tables from all three inputs, and return the insights."""
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target)
    derived_tables.start_incremental_refresh(
        _calls(tables, refresh),
        tables.dataset.stream("customers", refresh.files_per_batch),
        tables.dataset.stream("purchases", refresh.files_per_batch),
        tables.labellers,
        warehouse,
        refresh,
    ).awaitTermination()
    return warehouse.read(CUSTOMER_INSIGHTS)


def stream_apply_changes(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Apply out-of-order call and customer change (CDC) streams to the enriched table.

    Also updates the raw tables, and the insights table if it exists in the warehouse.
    """
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target)
    _prepare_for_changes(tables, warehouse, insights=warehouse.has(CUSTOMER_INSIGHTS))
    _start_change_stream(tables, warehouse, refresh)
    return warehouse.read(ENRICHED_CALLS)


def stream_publish_tables(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Register all tables in the catalog, apply the change streams, and return recent complaints.

    Tables are queryable in SQL by their warehouse names, such as `analytics.enriched_calls`, with
    the warehouse's catalog prefix if it has one. A scratch warehouse gets a unique prefix.
    """
    prefix = f"scratch_{uuid.uuid4().hex[:8]}_" if target is None else ""
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target).in_catalog(prefix)
    _prepare_for_changes(tables, warehouse, insights=True)
    for table in (
        RAW_CALLS,
        RAW_CUSTOMERS,
        RAW_PURCHASES,
        ENRICHED_CALLS,
        CUSTOMER_INSIGHTS,
    ):
        warehouse.publish(table)
    _start_change_stream(tables, warehouse, refresh)

    enriched = spark.table(warehouse.sql_name(ENRICHED_CALLS))
    return with_insights(
        get_recent_complaints(enriched, get_max_date(enriched)),
        spark.table(warehouse.sql_name(CUSTOMER_INSIGHTS)),
        ["sentiment_trend", "negative_call_count", "total_spend"],
    )


def stream_daily_call_metrics(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Incrementally update the call metrics per day and category as calls arrive."""
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target)
    running_totals.start_daily_metrics(
        _calls(tables, refresh), tables.customers, tables.labellers, warehouse, refresh
    ).awaitTermination()
    return warehouse.read(running_totals.DAILY_CALL_METRICS)


def stream_customer_trend(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    refresh: Refresh = DRAIN,
    labellers: Labellers = None,
) -> DataFrame:
    """Update each customer's average sentiment and trend without rescanning their call history."""
    tables = Tables.of(spark, data, labellers)
    warehouse = Warehouse.at(spark, target)
    running_totals.start_customer_trend(
        _calls(tables, refresh), tables.sentiment_labeller, warehouse, refresh
    ).awaitTermination()
    return warehouse.read(running_totals.CUSTOMER_TREND)


def _calls(tables: Tables, refresh: Refresh) -> DataFrame:
    return tables.dataset.stream("call_transcripts", refresh.files_per_batch)


def _prepare_for_changes(tables: Tables, warehouse: Warehouse, insights: bool) -> None:
    """Initialize any required tables that are missing from the warehouse."""
    for feed in ("call_transcripts", "customers", *(["purchases"] if insights else [])):
        if not warehouse.has(f"raw.{feed}"):
            warehouse.replace(f"raw.{feed}", tables[feed])
    relabelled = relabel_if_changed(warehouse, tables.labellers)
    derived_tables.prepare_for_changes(tables.labellers, warehouse)
    if insights and (relabelled or not warehouse.has(CUSTOMER_INSIGHTS)):
        store_insights(warehouse, warehouse.read(RAW_PURCHASES))


def _start_change_stream(
    tables: Tables, warehouse: Warehouse, refresh: Refresh
) -> None:
    derived_tables.start_applying_changes(
        tables.dataset.stream("call_changes", refresh.files_per_batch),
        tables.dataset.stream("customer_changes", refresh.files_per_batch),
        tables.labellers,
        warehouse,
        refresh,
    ).awaitTermination()
