"""Streaming ingestion of CSV files into the raw tables.

Each file is validated once, recorded in the load history, and appended if it is valid.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.loading import accepted_rows, validate_files, parse_records
from earshot.schemas import FEEDS
from earshot.sources.deliveries import (
    read_folder_records,
    stream_file_paths,
    staged_records,
)
from earshot.sources.warehouse import LOAD_HISTORY, Warehouse
from earshot.streaming.batches import EVERY_MINUTE, Refresh, start


def start_loading_staged(
    staged_files: DataFrame, warehouse: Warehouse, refresh: Refresh = EVERY_MINUTE
) -> StreamingQuery:
    """Ingest a stream in which each row contains an entire file."""
    return _start_load_stream(staged_files, staged_records, warehouse, refresh)


def start_loading_folder(
    folder: str, warehouse: Warehouse, refresh: Refresh = EVERY_MINUTE
) -> StreamingQuery:
    """Ingest new files from a landing folder. Files of any size are split across tasks."""
    spark = warehouse.spark

    def read_records(paths_df: DataFrame) -> DataFrame:
        return read_folder_records(
            spark, folder, list(FEEDS), [row.path for row in paths_df.collect()]
        )

    paths = stream_file_paths(spark, folder, refresh.files_per_batch)
    return _start_load_stream(paths, read_records, warehouse, refresh)


def _start_load_stream(
    files: DataFrame,
    read_records: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    refresh: Refresh,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed = parse_records(read_records(batch_df))
        validation_results = warehouse.append(
            LOAD_HISTORY, batch_name, validate_files(parsed)
        )
        for feed in FEEDS:
            warehouse.append(
                f"raw.{feed}",
                batch_name,
                accepted_rows(parsed, validation_results, feed),
            )

    output_tables = [LOAD_HISTORY, *(f"raw.{feed}" for feed in FEEDS)]
    return start(files, "load_files", process_batch, warehouse, refresh, output_tables)
