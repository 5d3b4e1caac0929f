"""Helpers for operators that process Arrow record batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 20x the memory of the text slice they are built from.
SLICE_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` with `mapInArrow`, ensuring that workers can import this library."""
    make_importable(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def make_importable(spark: SparkSession) -> None:
    """Append this library's driver-side location to the workers' `PYTHONPATH`.

    This is a fallback for when the library is neither installed nor shipped with the job.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def slice_text_batches(batches: Iterable[pa.RecordBatch], *columns: str) -> Batches:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of text in `columns`."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        yield from split_batch_by_label(batch, np.cumsum(sizes) // SLICE_BYTES)
    pa.default_memory_pool().release_unused()


def split_batch_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with the same label."""
    if len(labels):
        offsets = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
        yield from (batch.slice(start, end - start) for start, end in pairwise(offsets))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into `(words, offsets)`; text i maps to `words[offsets[i]:offsets[i + 1]]`."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    mask = pc.not_equal(pc.binary_length(tokens.values), 0)
    empty = np.flatnonzero(~mask.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    return tokens.values.filter(mask).dictionary_encode(), offsets - np.searchsorted(
        empty, offsets
    )


def batch_from_rows(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values are in schema order."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([list(column) for column in columns], schema=schema)
