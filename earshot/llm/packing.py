"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its documents in a single streaming pass. Token ids are never
shuffled, and a task's memory use is independent of its document count.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from earshot.cluster.sizes import estimated_bytes
from earshot.llm.batches import (
    Batches,
    batch_from_rows,
    map_batches,
    slice_text_batches,
)
from earshot.llm.tokenizing import Encoder, load_encoder

PACKED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

# Every task leaves one or two partially filled sequences, so a minimum input size limits padding.
_MIN_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_TASKS = 2**31 - 1


class Piece(NamedTuple):
    """A contiguous chunk of one document's token ids that is never split across sequences."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `open_bins` bins open.

    Each item goes to the open bin with the least free space that fits it. If none has room, a new
    bin is opened, and the fullest other bin is permanently closed if that would exceed the limit.
    A bitset tracks free space: bit f is set if an open bin has exactly f units free.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._limit = open_bins
        self._spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)
        self.open = 0
        self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Pack an item and return its zero-based bin index and its offset within that bin."""
        free_space = self._least_space(length)
        if free_space is None:
            bin_index, free_space = self.used, self._capacity
            self.used += 1
        else:
            bin_index = self._take(free_space)
        if free_space > length:
            if self.open == self._limit:
                self._take(self._least_space(1))
            self._put(bin_index, free_space - length)
        return bin_index, self._capacity - free_space

    def _least_space(self, min_space: int) -> int | None:
        fit_mask = self._spaces >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bins.pop()

    def _put(self, bin_index: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_index)
        self._spaces |= 1 << free_space
        self.open += 1


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 1024,
    lookahead: int = 2048,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. Only documents that exceed the
    capacity are split, into full-length pieces and a remainder. Pieces are buffered `lookahead` at
    a time and packed longest first to reduce padding; a lookahead of 1 preserves input order.

    Returns one row per piece: `doc_id`, zero-based `piece` index, `start` within the document,
    `length`, `ids` as little-endian 32-bit integers, `sequence_id`, and `offset` in that sequence.

    Null or empty text is encoded as just `end_id`. Duplicate rows are packed separately, null ids
    are preserved, pieces of equal length keep their order, and other columns are ignored. Empty
    input returns no rows. Use a stored or sorted table as input, so that a retried task reads its
    documents in the same order and produces the same packing.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError(
            "The capacity, the open bins and the lookahead must each be at least 1."
        )

    def pack_partition(batches: Batches) -> Batches:
        pieces = _tokenize_into_pieces(
            batches, load_encoder(vocabulary), end_id, capacity
        )
        packer = BestFitPacker(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 32
        while buffer := list(islice(pieces, lookahead)):
            packed_rows = []
            for piece in sorted(buffer, key=lambda piece: -piece.length):
                bin_index, offset = packer.place(piece.length)
                packed_rows.append((*piece, base_sequence_id + bin_index, offset))
            yield batch_from_rows(packed_rows, PACKED_PIECES_SCHEMA)

    num_partitions = min(
        estimated_bytes(documents) // _MIN_BYTES_PER_TASK + 1, _MAX_TASKS
    )
    texts = documents.select(col("doc_id").cast("long"), "text").coalesce(
        num_partitions
    )
    return map_batches(texts, pack_partition, PACKED_PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence: `ids`, `length`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        token_ids.alias("ids"),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_into_pieces(
    batches: Batches, encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in slice_text_batches(batches, "text"):
        encoded = encoder.encode(batch["text"], end_id)
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                chunk = token_ids[start : start + capacity]
                yield Piece(doc_id, piece_index, start, len(chunk), chunk.tobytes())
