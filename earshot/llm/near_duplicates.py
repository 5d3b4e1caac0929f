"""Group near-duplicate documents using HyperMinHash LSH banding, verifying every link.

1. Sketch each text once. Documents with identical shingle sets are linked immediately, and only
   one representative is processed further.
2. Bucket documents that share a band of registers. Each is paired only with the bucket's minimum
   id, so the number of pairs is linear in the bucket size.
3. Estimate each pair's similarity from the sketches, and fetch texts only for plausible pairs to
   verify them exactly.
4. If a bucket's other members still span several components, compare them across components in
   tiles of bounded size. A tile returns only links that connect two components.

Bucket sizes are not capped, and no step enumerates all pairs in a bucket or sends a large bucket
to a single task.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by, struct

from earshot.cluster.joins import filter_by_keys, skew_aware_join, quoted
from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.storage import ScratchScope, materialize
from earshot.llm.batches import Batches, map_batches, slice_text_batches
from earshot.llm.components import connected_components
from earshot.llm.hyperminhash import (
    SKETCH_TYPE,
    SimilarityConfig,
    Sketches,
    band_keys,
    shingle_sets,
)
from earshot.llm.tiles import LINK_SCHEMA, find_cross_component_links

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "sketch": SKETCH_TYPE,
        "buckets": pa.list_(pa.int64()),
    }
)


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum reachable id) and `kept`, which
    marks the minimum id of each component. A task compares two blocks of about `block_shingles`
    shingles at a time; this setting does not affect the result.

    Null and empty texts have no shingles and are never linked. Texts are compared in full
    regardless of length, and the threshold is inclusive. Rows that share an id form one node with
    the links of all their texts. Rows with a null id are never linked and always kept. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    with ScratchScope() as scope:
        sketched = materialize(_compute_sketches(texts, config))
        components = _find_components(texts, sketched, config, block_shingles)
        labelled = sketched.select("doc_id", "sketch.size").join(
            components, "doc_id", "left"
        )
        return scope.keep(
            labelled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(peer, doc_id) AS component_id",
                "peer IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with columns unchanged.

    If several rows share that id, keep the one whose text sorts first. All null-id rows are kept.
    """
    groups = near_duplicate_groups(documents, config)
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    unaffected = filter_by_keys(documents, affected_ids.select("doc_id"), "left_anti")
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    first_row = min_by(struct(*map(quoted, documents.columns)), struct("text")).alias(
        "row"
    )
    deduplicated = (
        filter_by_keys(documents, duplicate_ids).groupBy("doc_id").agg(first_row)
    )
    return unaffected.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            sketches = Sketches.of(sets)
            digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
            buckets = list(band_keys(sketches, config.band_width))
            columns = [batch["doc_id"], digests, sketches.to_arrow(), buckets]
            yield pa.record_batch(columns, schema=_SKETCH_SCHEMA)

    return map_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _find_components(
    texts: DataFrame, sketched: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    linkable = sketched.where("doc_id IS NOT NULL AND sketch.size > 0")
    distinct_sets = materialize(
        linkable.groupBy("digest", "sketch.size", "buckets").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    representatives = distinct_sets.where("copies > 1").selectExpr(
        "digest", "doc_id AS peer"
    )
    exact_matches = skew_aware_join(
        linkable.select("doc_id", "digest"), representatives, "digest", "inner"
    )

    members = materialize(_bucket_members(distinct_sets, config))
    is_candidate = bloom_filter_predicate(texts, members.select("doc_id"))
    texts = materialize(texts.where(is_candidate))
    sketches = linkable.where(is_candidate).select("doc_id", "sketch")
    candidate_pairs = (
        members.where("doc_id <> peer").select("doc_id", "peer").distinct()
    )
    links = _verify_pairs(
        materialize(
            _filter_candidate_pairs(candidate_pairs, sketches, config, members)
        ),
        texts,
        config,
    )
    components = connected_components(
        links.union(exact_matches.select("doc_id", "peer"))
    )

    # Exclude each bucket's minimum id, which has already been compared with all other members.
    roots = components.withColumnRenamed("peer", "root")
    remaining = members.where("doc_id <> peer").join(roots, "doc_id", "left")
    remaining = remaining.selectExpr(
        *members.columns, "coalesce(root, doc_id) AS component"
    )
    new_links = materialize(
        find_cross_component_links(
            materialize(remaining), texts, config, block_shingles
        )
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _bucket_members(distinct_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return members of non-singleton buckets: `bucket`, `doc_id`, `size` and `peer` (min id)."""
    # Skip sets so small that one extra shingle drops similarity below the threshold: they can
    # only match exact duplicates.
    eligible = distinct_sets.where(
        100 * col("size") >= config.percent * (col("size") + 1)
    )
    entries = eligible.select(explode("buckets").alias("bucket"), "doc_id", "size")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("peer"), count("*").alias("n")
    )
    shared_buckets = materialize(buckets.where("n > 1").drop("n"))
    entries = entries.where(
        bloom_filter_predicate(entries, shared_buckets.select("bucket"))
    )
    return skew_aware_join(entries, shared_buckets, "bucket", "inner")


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Join `values` to both sides of each pair, as `own` for `doc_id` and `other` for `peer`."""
    with_other = skew_aware_join(
        pairs, values.toDF("peer", "other"), "peer", "inner", keys_like
    )
    return with_other.join(values.toDF("doc_id", "own"), "doc_id")


def _filter_candidate_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    keys_like: DataFrame,
) -> DataFrame:
    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            left = Sketches.from_arrow(batch["own"])
            right = Sketches.from_arrow(batch["other"])
            yield batch.select(LINK_SCHEMA.names).filter(config.plausible(left, right))

    return map_batches(
        _join_pair_values(pairs, sketches, keys_like), filter_batches, LINK_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "own", "other"):
            encoded_texts = pa.concat_arrays(
                [batch["own"], batch["other"]]
            ).dictionary_encode()
            sets = shingle_sets(encoded_texts.dictionary, config.shingle_words)
            index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
            is_match = [
                config.confirms(sets[left], sets[right]) for left, right in index_pairs
            ]
            yield batch.select(LINK_SCHEMA.names).filter(is_match)

    return map_batches(
        _join_pair_values(pairs, texts, pairs), verify_batches, LINK_SCHEMA
    )
