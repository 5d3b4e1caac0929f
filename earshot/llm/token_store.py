"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own. The dictionary captures common patterns, so any
document can still be fetched with a single small read. Directory layout:

    dictionary      the zstandard dictionary, trained on serialized id arrays
    data/*.bin      a header (magic, SHA-256 of the dictionary), then one frame per document
    index/          Parquet: each document's shard, file, byte offset, size and in-shard token offset
    shards/         Parquet: the global token offset of each shard
    manifest.json   the dictionary's hash, the id dtype and the end id; written last

Shards, and the frames within them, are in ascending `doc_id` order.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.cluster.storage import Folder
from earshot.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    split_batch_by_label,
    slice_text_batches,
)
from earshot.llm.tokenizing import ID_TYPE, load_encoder

MAGIC = b"TOKZSTD1"

_SAMPLE_SCHEMA = pa.schema({"sample": pa.binary()})
_FRAME_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "n_tokens": pa.int64(),
        "frame": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "n_tokens": pa.int64(),
        "shard_start": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)

# Maximum bytes per sampled document used for dictionary training.
_SAMPLE_BYTES = 8192
# Minimum sample count for training, and minimum ratio of total sample size to dictionary size.
_MIN_SAMPLES = 10
_MIN_DICTIONARY_BYTES = 256
# Document ids sampled per shard when choosing shard boundaries.
_IDS_PER_BOUNDARY = 16


class StoreError(ValueError):
    """Raised when a store's files are inconsistent with each other."""


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a store."""

    dictionary_sha256: str
    id_type: str
    end_id: int

    @property
    def header(self) -> bytes:
        """The first bytes of every data file."""
        return MAGIC + bytes.fromhex(self.dictionary_sha256)


@dataclass(frozen=True)
class _StoreFiles:
    """File access for a store, usable from Spark tasks."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_output_stream(f"{root}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as file:
            file.write(content)

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_documents: int = 20_000,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 64 * 1024,
    max_shards: int = 100_000,
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids to a new shared directory.

    The dictionary is trained on at most `sample_documents` documents, and is empty if the sample
    is too small. Texts are encoded map-side, so only compressed frames are shuffled into shards
    of about `shard_documents` documents. The shard count is capped at `max_shards`, beyond which
    shards grow larger; this bounds the sample used to choose boundaries. Each task attempt writes
    uniquely named files, and only the attempt that Spark commits is indexed.

    Null or empty text is stored as just the end id. Null document ids sort first. Rows with
    duplicate ids are all stored, ordered by frame bytes. Other columns are ignored, and empty
    input produces an empty store. Raises `FileExistsError` if the directory exists.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    (folder / "data").create()
    files = _StoreFiles(folder.arrow_uri())

    texts = documents.select(col("doc_id").cast("long"), "text")
    num_documents = texts.count()
    id_type = (
        "<u2" if max(load_encoder(tokenizer_path).largest_id, end_id) < 2**16 else "<u4"
    )
    serializer = _Serializer(tokenizer_path, end_id, id_type)
    dictionary = _train_dictionary(
        _sample_by_hash(texts, num_documents, sample_documents),
        serializer,
        dictionary_bytes,
    )
    manifest = Manifest(hashlib.sha256(dictionary).hexdigest(), id_type, end_id)
    files.write("dictionary", dictionary)

    num_shards = min(math.ceil(num_documents / shard_documents), max_shards)
    boundaries = _shard_boundaries(texts, num_documents, num_shards)
    frames = _compress(texts, serializer, dictionary, boundaries)
    sharded_frames = frames.repartitionById(len(boundaries) + 1, "shard")
    _write_shards(sharded_frames, files, manifest).write.parquet(
        (folder / "index").path
    )

    shard_totals = (
        _read_index(folder).groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_totals.select("shard", tokens_before.alias("tokens_before")).write.parquet(
        (folder / "shards").path
    )
    files.write("manifest.json", json.dumps(asdict(manifest), indent=2).encode())


def read_token_store(
    spark: SparkSession, path: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read the stored documents. If `doc_ids` is given, only their frames are read.

    Returns `doc_id`, `start` (the document's global token offset) and `ids` as little-endian
    32-bit integers. The read fails if the dictionary or a data file does not match the manifest,
    or if a frame fails its checksum.
    """
    folder = Folder(spark, path)
    files = _StoreFiles(folder.arrow_uri())
    manifest = Manifest(**json.loads(files.read("manifest.json")))
    dictionary = files.read("dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise StoreError(
            f"The dictionary in {path} is not the one that the store was made with."
        )

    def read_documents(batches: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in _batch_index_entries(batches):
            decompressed = map(
                decompressor.decompress, _read_frames(entries, files, manifest)
            )
            ids = [
                np.frombuffer(raw, manifest.id_type).astype(ID_TYPE).tobytes()
                for raw in decompressed
            ]
            yield pa.record_batch(
                [entries["doc_id"], entries["start"], ids], schema=_DOCUMENT_SCHEMA
            )

    index = _read_index(folder)
    if doc_ids is not None:
        index = index.where(col("doc_id").isin(doc_ids))
    shards = spark.read.schema("shard int, tokens_before long").parquet(
        (folder / "shards").path
    )
    num_partitions = (
        shards.count() if doc_ids is None else min(shards.count(), len(doc_ids))
    )
    entries = (
        index.join(shards, "shard")
        .withColumn("start", col("tokens_before") + col("shard_start"))
        .repartitionById(max(num_partitions, 1), "shard")
        .sortWithinPartitions("shard", "offset")
    )
    return map_batches(entries, read_documents, _DOCUMENT_SCHEMA)


@dataclass(frozen=True)
class _Serializer:
    """Encodes texts as token id arrays in the storage dtype, ready for compression."""

    vocabulary: str
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = load_encoder(self.vocabulary).encode(texts, self.end_id)
        return [ids.astype(self.id_type) for ids in encoded]


def _sample_by_hash(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hash, undersampling so that the limit rarely applies."""
    num_buckets = max(math.ceil(1.25 * row_count / max_rows), 1)
    return df.where(pmod(xxhash64("doc_id"), lit(num_buckets)) == 0).limit(max_rows)


def _train_dictionary(
    sample: DataFrame, serializer: _Serializer, max_bytes: int
) -> bytes:
    def serialize_samples(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "text"):
            prefixes = [
                ids.tobytes()[:_SAMPLE_BYTES] for ids in serializer(batch["text"])
            ]
            yield pa.record_batch([prefixes], schema=_SAMPLE_SCHEMA)

    samples = sorted(
        bytes(row.sample)
        for row in map_batches(sample, serialize_samples, _SAMPLE_SCHEMA).collect()
    )
    size = min(max_bytes, sum(map(len, samples)) // _MIN_SAMPLES)
    if len(samples) < _MIN_SAMPLES or size < _MIN_DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        size, samples, k=128, d=8, split_point=1.0
    ).as_bytes()


def _shard_boundaries(
    texts: DataFrame, num_documents: int, num_shards: int
) -> np.ndarray:
    """Return the starting id of each shard after the first. A range shuffle would encode twice."""
    if num_shards < 2:
        return np.empty(0, np.int64)
    sample = _sample_by_hash(
        texts.select("doc_id").dropna(), num_documents, num_shards * _IDS_PER_BOUNDARY
    )
    ids = np.sort(sample.toArrow()["doc_id"].to_numpy())
    return (
        np.unique(ids[np.arange(1, num_shards) * len(ids) // num_shards])
        if len(ids)
        else ids
    )


def _compress(
    texts: DataFrame, serializer: _Serializer, dictionary: bytes, boundaries: np.ndarray
) -> DataFrame:
    def compress_batches(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in slice_text_batches(batches, "text"):
            doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard_ids = np.searchsorted(boundaries, doc_ids, side="right").astype(
                np.int32
            )
            encoded = serializer(batch["text"])
            frames = [compressor.compress(ids.tobytes()) for ids in encoded]
            columns = [
                batch["doc_id"],
                shard_ids,
                [len(ids) for ids in encoded],
                frames,
            ]
            yield pa.record_batch(columns, schema=_FRAME_SCHEMA)

    return map_batches(texts, compress_batches, _FRAME_SCHEMA)


def _write_shards(
    frames: DataFrame, files: _StoreFiles, manifest: Manifest
) -> DataFrame:
    """Write each shard's frames to a file and return the index entries."""

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch_by_label(batch, batch["shard"].to_numpy())
        )
        for shard, shard_chunks in groupby(
            chunks, key=lambda chunk: chunk["shard"][0].as_py()
        ):
            file_name = f"data/{shard:08d}-{TaskContext.get().taskAttemptId()}.bin"
            with files.create(file_name) as file:
                file.write(manifest.header)
                yield from _append_frames(shard_chunks, file, file_name)

    return map_batches(
        frames.sortWithinPartitions("doc_id", "frame"), write_partition, _INDEX_SCHEMA
    )


def _append_frames(batches: Batches, file: pa.NativeFile, file_name: str) -> Batches:
    tokens_before = 0
    for batch in batches:
        frames, token_counts = batch["frame"].to_pylist(), batch["n_tokens"].to_numpy()
        sizes = np.array([len(frame) for frame in frames])
        byte_offsets = file.tell() + np.cumsum(sizes) - sizes
        token_offsets = tokens_before + np.cumsum(token_counts) - token_counts
        file.write(b"".join(frames))
        tokens_before += token_counts.sum()
        location_columns = [
            token_offsets,
            [file_name] * len(frames),
            byte_offsets,
            sizes,
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["shard"], token_counts, *location_columns],
            schema=_INDEX_SCHEMA,
        )


def _read_index(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (folder / "index").path
    )


def _batch_index_entries(batches: Batches) -> Batches:
    """Split index entries into single-file batches that decompress to about `SLICE_BYTES`."""
    for batch in batches:
        for entries in split_batch_by_label(batch, batch["shard"].to_numpy()):
            cumulative_bytes = (
                np.cumsum(entries["n_tokens"].to_numpy()) * ID_TYPE.itemsize
            )
            yield from split_batch_by_label(entries, cumulative_bytes // SLICE_BYTES)


def _read_frames(
    entries: pa.RecordBatch, files: _StoreFiles, manifest: Manifest
) -> Iterator[bytes]:
    """Yield the frames for one file's index entries, coalescing reads of contiguous frames."""
    name = entries["file"][0].as_py()
    sizes = entries["size"].to_numpy()
    skipped_bytes = entries["offset"].to_numpy() - (np.cumsum(sizes) - sizes)
    with files.open(name) as file:
        if file.read(len(manifest.header)) != manifest.header:
            raise StoreError(f"{name} was not written with this store's dictionary.")
        for contiguous_entries in split_batch_by_label(entries, skipped_bytes):
            lengths = contiguous_entries["size"].to_pylist()
            reader = pa.BufferReader(
                file.read_at(sum(lengths), contiguous_entries["offset"][0].as_py())
            )
            yield from map(reader.read, lengths)
