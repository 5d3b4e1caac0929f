"""CSV ingestion and export jobs for the raw tables.

`data` is a folder with a `staged_files` table, one whole file per row, or a folder of CSV files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull

from earshot import schemas
from earshot.cluster.sizes import repartition_small_input
from earshot.cluster.storage import ScratchScope
from earshot.operators.loading import (
    accepted_rows,
    bad_records,
    validate_files,
    infer_columns,
    parse_records,
)
from earshot.operators.quality import row_counts
from earshot.plans.tables import Data, Tables
from earshot.sources.csv_files import read_csv
from earshot.sources.dataset import SourceError
from earshot.sources.deliveries import read_folder_records, staged_records
from earshot.sources.warehouse import LOAD_HISTORY, Target, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "raw.quarantine"
_ALL_FEEDS = tuple(schemas.FEEDS)
_MAX_NAMES_IN_WARNING = 5


def load_feeds(
    tables: Tables, warehouse: Warehouse, feeds: Sequence[str] = _ALL_FEEDS
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite each feed's raw table, and return the stored tables and each file's load status.

    The statuses are written to the load history. Files that are rejected or match no feed are
    logged. If a CSV folder has no files for these feeds, `SourceError` is raised before any table
    is overwritten.
    """
    with ScratchScope():
        parsed = parse_records(_read_feed_records(tables, feeds))
        if (
            not tables.dataset.has("staged_files")
            and parsed.dropna(subset="feed").isEmpty()
        ):
            folder = tables.dataset.folder.path
            feed_names = " or ".join(feeds)
            raise SourceError(
                f"No file or subfolder of {folder} is named after {feed_names}."
            )

        file_statuses, in_current_load = validate_files(parsed), col("feed").isin(
            *feeds
        ) | isnull("feed")
        other_feed_history = warehouse.read(
            LOAD_HISTORY, default=file_statuses.limit(0)
        ).where(~in_current_load)
        file_statuses = warehouse.replace(
            LOAD_HISTORY, file_statuses.unionByName(other_feed_history)
        ).where(in_current_load)

        skipped_files = file_statuses.where("status <> 'loaded'").orderBy(
            desc("status"), "file_name"
        )
        names = [
            f"{row.file_name} ({row.status})"
            for row in skipped_files.take(_MAX_NAMES_IN_WARNING)
        ]
        if names:
            log.warning(
                "Not loaded: %s; %s lists all such.", ", ".join(names), LOAD_HISTORY
            )

        accepted = {feed: accepted_rows(parsed, file_statuses, feed) for feed in feeds}
        return {
            feed: warehouse.replace(f"raw.{feed}", accepted[feed]) for feed in feeds
        }, file_statuses


def load_customers(spark: SparkSession, data: Data, target: Target = None) -> DataFrame:
    """Overwrite the raw customers table from all customer files that have no bad records."""
    return _load_feed(spark, data, target, "customers")


def load_purchases(spark: SparkSession, data: Data, target: Target = None) -> DataFrame:
    """Overwrite the raw purchases table from all valid purchase files, preserving exact amounts."""
    return _load_feed(spark, data, target, "purchases")


def load_call_transcripts(
    spark: SparkSession, data: Data, target: Target = None
) -> DataFrame:
    """Overwrite the raw calls table from all valid call files, preserving multi-line text."""
    return _load_feed(spark, data, target, "call_transcripts")


def load_sanity_report(
    spark: SparkSession, data: Data, target: Target = None
) -> DataFrame:
    """Load all three feeds, show a sample of each, and count their files and rows."""
    raw_tables, file_statuses = load_feeds(
        Tables.of(spark, data), Warehouse.at(spark, target)
    )
    for df in raw_tables.values():
        df.show(3)
    feed_stats = file_statuses.groupBy(col("feed").alias("table_name")).agg(
        count("*").alias("files"),
        count_if(col("status") == "rejected").alias("rejected_files"),
        F.sum("staged_records").alias("staged_records"),
    )
    report = row_counts(raw_tables).join(feed_stats, "table_name", "left").fillna(0)
    return report.select(*feed_stats.columns, col("row_count").alias("loaded_rows"))


def csv_bad_records(
    spark: SparkSession, data: Data, target: Target = None
) -> DataFrame:
    """Quarantine each record that gets its file rejected, with the reason, so it can be fixed."""
    with ScratchScope():
        invalid_records = bad_records(
            parse_records(_read_feed_records(Tables.of(spark, data), _ALL_FEEDS))
        )
        return Warehouse.at(spark, target).replace(QUARANTINE, invalid_records)


def csv_infer_schema(spark: SparkSession, data: Data) -> DataFrame:
    """Infer each feed's column names and types from its files, without a declared schema."""
    return infer_columns(_read_feed_records(Tables.of(spark, data), _ALL_FEEDS))


def csv_export(spark: SparkSession, data: Data, target: Target = None) -> DataFrame:
    """Overwrite the `call_transcripts` CSV export with the calls, then read it back."""
    calls = Tables.of(spark, data).transcripts
    folder = Warehouse.at(spark, target).export_csv(
        "call_transcripts", calls, schemas.CALL_COLUMNS
    )
    return read_csv(spark, folder, schemas.CALLS)


def _load_feed(spark: SparkSession, data: Data, target: Target, feed: str) -> DataFrame:
    raw_tables, _ = load_feeds(
        Tables.of(spark, data), Warehouse.at(spark, target), [feed]
    )
    return raw_tables[feed]


def _read_feed_records(tables: Tables, feeds: Sequence[str]) -> DataFrame:
    dataset = tables.dataset
    if dataset.has("staged_files"):
        files = dataset.table("staged_files").where(col("feed").isin(*feeds))
        return staged_records(repartition_small_input(files))
    return read_folder_records(dataset.spark, dataset.folder.path, feeds)
