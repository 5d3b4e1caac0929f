"""Helpers for streams that write each micro-batch to a warehouse exactly once."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from earshot.cluster.joins import union_all
from earshot.cluster.sizes import repartition_small_input
from earshot.cluster.storage import ScratchScope, materialize
from earshot.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes a micro-batch and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Refresh:
    """Trigger settings: run at every `interval` until stopped, or until the input is drained.

    The interval is best effort: a batch that overruns it delays the next. Durations are logged.
    """

    interval: str = "1 minute"
    drain: bool = False
    files_per_batch: int | None = None


EVERY_MINUTE = Refresh()
DRAIN = Refresh(drain=True)


def start(
    stream_df: DataFrame,
    name: str,
    handler: BatchHandler,
    warehouse: Warehouse,
    refresh: Refresh,
    output_tables: Sequence[str] = (),
    on_resume: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start or resume the named stream, storing its checkpoint in the warehouse.

    After a failure Spark replays the last batch with the same rows. Warehouse writes are
    idempotent per batch name, so a handler can safely fail between writes to different tables.
    Each batch is repartitioned across cores based on its size, and its scratch space is freed
    once it has been processed.

    `output_tables` lists the tables that the stream populates from scratch. The first start fails
    if any of them exists, since the stream would duplicate its rows. `on_resume` is called before
    resuming from a checkpoint.
    """
    checkpoint = warehouse.checkpoint(name)
    if not checkpoint.exists() and (
        existing := [table for table in output_tables if warehouse.has(table)]
    ):
        raise FileExistsError(
            f"The stream {name} has no checkpoint, yet {existing[0]} exists."
        )
    if checkpoint.exists() and on_resume:
        on_resume()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with ScratchScope():
            handler(repartition_small_input(batch_df), f"{name}_{batch_id}")
        log.info(
            "Batch %d of %s took %.1f seconds.",
            batch_id,
            name,
            time.monotonic() - start_time,
        )

    trigger = (
        {"availableNow": True}
        if refresh.drain
        else {"processingTime": refresh.interval}
    )
    return (
        stream_df.writeStream.option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams so that new rows in any of them trigger a micro-batch.

    Each stream's rows are wrapped in a struct column named after the stream.
    """
    return union_all(df.select(struct("*").alias(name)) for name, df in streams.items())


@contextmanager
def separated(batch: DataFrame) -> Iterator[tuple[dict[str, DataFrame], set[str]]]:
    """Split a `union_streams` batch into per-stream DataFrames and the non-empty streams' names.

    The batch is materialized to temporary Parquet so that its sources are read only once. Caching
    would store the structs uncompressed and make each task read all of them to get one stream.
    """
    with ScratchScope():
        batch = materialize(batch)
        counts = batch.agg(*(count(name).alias(name) for name in batch.columns)).first()
        stream_dfs = {
            name: batch.dropna(subset=name).select(f"{name}.*")
            for name in batch.columns
        }
        yield stream_dfs, {name for name in stream_dfs if counts[name]}
