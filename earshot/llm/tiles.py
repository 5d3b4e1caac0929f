"""Find the missing links between connected components within an LSH bucket.

Members already known to be connected are never compared again. The rest are compared in tiles of
bounded size, and each tile returns only the links needed to merge its components. The cost of a
duplicate group is therefore proportional to its size times its number of false-positive candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.storage import materialize
from earshot.llm.batches import batch_from_rows, make_importable, slice_text_batches
from earshot.llm.hyperminhash import SimilarityConfig, Sketches, band_keys, shingle_sets

LINK_SCHEMA = pa.schema({"doc_id": pa.int64(), "peer": pa.int64()})

# Minimum document weight in shingles. Bounds the number of pairs in a tile of short documents.
_MIN_WEIGHT = 400
# For small workloads, blocks shrink so that each task gets several tiles, but not below this weight.
_SMALL_BLOCK_THRESHOLD = 20_000
_TILES_PER_TASK = 4


def find_cross_component_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return verified links between the components of documents that share a bucket.

    `members` has `bucket`, `peer` (the bucket's lowest id), `doc_id`, `size` and `component`.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        return pa.Table.from_batches(
            [batch_from_rows(_find_links_in_tile(sorted_tile, similarity), LINK_SCHEMA)]
        )

    make_importable(members.sparkSession)
    tiles = _assign_tiles(materialize(_merge_buckets(members)), block_shingles)
    grouped = tiles.join(texts, "doc_id").groupBy("group", "low", "high")
    return grouped.applyInArrow(process_tile, from_arrow_schema(LINK_SCHEMA))


def _aggregate_component_weights(members: DataFrame, key: str) -> DataFrame:
    """Return the `total` weight and heaviest (`main`) component of each multi-component key."""
    weights = members.groupBy(key, "component").agg(F.sum("weight").alias("weight"))
    heaviest = F.max(struct("weight", "component")).alias("main")
    totals = weights.groupBy(key).agg(F.sum("weight").alias("total"), heaviest)
    return materialize(totals.where("total > main.weight"))


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge the buckets that contain multiple components into groups.

    The same documents collide in many bands and should not be shuffled once per band, so small
    buckets are merged by their lowest id, and large ones by their main component.
    """
    members = members.withColumn("weight", greatest("size", lit(_MIN_WEIGHT)))
    group_key = when(
        col("total") > _SMALL_BLOCK_THRESHOLD, col("main.component")
    ).otherwise(col("peer"))
    unresolved_members = skew_aware_join(
        members, _aggregate_component_weights(members, "bucket"), "bucket", "inner"
    )
    return unresolved_members.select(
        group_key.alias("group"), "doc_id", "component", "weight"
    ).distinct()


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, and pair the blocks into (`low`, `high`) tiles.

    A group that fits in one block is a single tile. In a larger group, the main component gets
    dedicated blocks, numbered after the mixed blocks, which need not be compared with each other.
    """
    groups = _aggregate_component_weights(members, "group")
    total_weight = col("total")
    (estimated_cost,) = groups.agg(
        F.sum(total_weight.cast("double") * (total_weight - col("main.weight")))
    ).first()
    target_tiles = _TILES_PER_TASK * int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_weight = min(
        max(math.sqrt((estimated_cost or 0) / target_tiles), _SMALL_BLOCK_THRESHOLD),
        block_shingles,
    )

    main = when(total_weight > block_weight, col("main"))
    main_weight = coalesce(main["weight"], lit(0))
    n_main_blocks = ceil(main_weight / block_weight)
    n_mixed_blocks = ceil((total_weight - main_weight) / block_weight)
    in_main = col("component") == main["component"]
    doc_hash = xxhash64("doc_id")
    block = when(in_main, n_mixed_blocks + pmod(doc_hash, n_main_blocks))
    n_partner_blocks = when(in_main, n_mixed_blocks).otherwise(
        n_mixed_blocks + n_main_blocks
    )
    return (
        skew_aware_join(members, groups, "group", "inner")
        .withColumn("block", block.otherwise(pmod(doc_hash, n_mixed_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "doc_id", "component")
    )


class _IntersectionCounter:
    """Computes exact set intersection sizes within a tile, ignoring shingles unique to one set."""

    def __init__(self, sets: list[np.ndarray]):
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        ids_per_set = np.split(
            shingle_ids.astype(np.int32),
            np.cumsum([len(shingles) for shingles in sets])[:-1],
        )
        self._shared = [ids[counts[ids] > 1] for ids in ids_per_set]
        self._marks = np.zeros(len(counts), np.int32)
        # Upper bound on each set's intersection size with any other set.
        self.most = np.array([len(ids) for ids in self._shared])

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return one set's intersection size with each candidate, whose `most` must be above 0."""
        self._marks[self._shared[row]] = 1
        matches = self._marks[
            np.concatenate([self._shared[candidate] for candidate in candidates])
        ]
        self._marks[self._shared[row]] = 0
        return np.add.reduceat(
            matches, np.cumsum(self.most[candidates]) - self.most[candidates]
        )


def _find_links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    batches = slice_text_batches(tile.to_batches(), "text")
    sets = [
        shingles
        for batch in batches
        for shingles in shingle_sets(batch["text"], similarity.shingle_words)
    ]
    sketches = Sketches.of(sets)
    intersections = _IntersectionCounter(sets)
    keys = band_keys(sketches, similarity.band_width)
    sizes = sketches.sizes
    max_overlap = intersections.most
    components = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    can_match = (max_overlap > 0) & similarity.reached(max_overlap, sizes, max_overlap)
    high_rows = np.flatnonzero(can_match & (blocks == high))

    def find_similar_rows(row: int) -> np.ndarray:
        """Find matches in other components, running the cheapest filters before the exact check."""
        candidates = high_rows[
            (high_rows > row) & (components[high_rows] != components[row])
        ]
        upper_bounds = np.minimum(max_overlap[row], max_overlap[candidates])
        candidates = candidates[
            similarity.reached(upper_bounds, sizes[row], sizes[candidates])
        ]
        candidates = candidates[(keys[candidates] == keys[row]).any(axis=1)]
        if len(candidates):
            candidates = candidates[
                similarity.plausible(sketches[[row]], sketches[candidates])
            ]
        if len(candidates):
            intersection_sizes = intersections.between(row, candidates)
            candidates = candidates[
                similarity.reached(intersection_sizes, sizes[row], sizes[candidates])
            ]
        return candidates

    links = []
    for row in np.flatnonzero(can_match & (blocks == low)):
        for matched_component in np.unique(components[find_similar_rows(row)]):
            links.append((components[row], matched_component))
            components[components == matched_component] = components[row]
    return links
