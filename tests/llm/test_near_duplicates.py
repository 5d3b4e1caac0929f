"""Test near-duplicate groups against an all-pairs comparison. The edited copies are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.components import connected_components
from earshot.llm.hyperminhash import (
    BUCKETS,
    SimilarityConfig,
    Sketches,
    band_keys,
    estimate_jaccard,
    expected_collisions,
)
from earshot.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_duplicate_groups,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import to_multiset, frame

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def make_overlapping_sketches(
    num_shared: int, num_exclusive: int, pairs: int
) -> tuple[Sketches, Sketches]:
    """Sketch pairs of random sets, each with `num_shared` common and `num_exclusive` exclusive hashes."""
    rng = np.random.default_rng(num_shared)
    hashes = rng.integers(
        2**64, size=(pairs, num_shared + 2 * num_exclusive), dtype="u8"
    )
    left = np.sort(hashes[:, : num_shared + num_exclusive])
    right = np.sort(hashes[:, num_exclusive:])
    return Sketches.of(list(left)), Sketches.of(list(right))


def apply_random_edits(original: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice("xyz")
    return " ".join(edited)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b0001_1000000001 << 42
    (registers,) = Sketches.of(
        [np.array([min_hash, min_hash + 2**50], np.uint64)]
    ).registers
    assert registers[3] == 4 << 10 | 0b1000000001 and np.count_nonzero(registers) == 1


@pytest.mark.parametrize(("shared", "own"), [(0, 3_000), (30, 10), (1_700, 150)])
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    estimates, _ = estimate_jaccard(
        *make_overlapping_sketches(shared, own, pairs=1_000)
    )
    standard_error = estimates.std() / np.sqrt(len(estimates))
    assert estimates.mean() == pytest.approx(
        shared / (shared + 2 * own), abs=4 * standard_error
    )


def test_unrelated_registers_collide_at_expected_rate():
    left, right = make_overlapping_sketches(0, 2_000, pairs=3_000)
    collisions = np.count_nonzero(
        (left.registers == right.registers) & (left.registers > 0)
    )
    assert collisions == pytest.approx(
        expected_collisions(left.sizes, right.sizes).sum(), rel=0.15
    )


@pytest.mark.parametrize(("shared", "own"), [(12, 1), (34, 3), (170, 15), (1_700, 150)])
def test_pairs_at_threshold_pass_lsh_and_jaccard_filters_at_every_size(shared, own):
    left, right = make_overlapping_sketches(shared, own, pairs=3_000)
    shares_band = (
        band_keys(left, STRICT_SIMILARITY.band_width)
        == band_keys(right, STRICT_SIMILARITY.band_width)
    ).any(axis=1)
    assert (
        np.count_nonzero(~(shares_band & STRICT_SIMILARITY.plausible(left, right))) <= 2
    )


def test_short_unrelated_texts_share_no_band():
    keys = band_keys(
        make_overlapping_sketches(0, 7, pairs=2_000)[0], STRICT_SIMILARITY.band_width
    )
    assert len(np.unique(keys)) == 2_000 * (BUCKETS // STRICT_SIMILARITY.band_width)


def test_corpus_groups_match_reference(spark, medium_data, corpus):
    expected = reference_duplicate_groups(
        {row["doc_id"]: row["text"] for row in corpus}, 3, 85
    )
    assert to_multiset(queries.near_duplicates(spark, medium_data)) == to_multiset(
        expected
    )


def test_groups_match_reference_for_edge_cases_chains_and_threshold_pairs(spark):
    chain_words = generate_words(300, seed=10)
    long_doc = generate_words(60_000, seed=11)
    at_threshold = generate_words(22, seed=12)
    below_threshold = generate_words(102, seed=13)
    word_lists = [
        *(chain_words[start : start + 100] for start in range(0, 200, 6)),
        *(at_threshold, at_threshold[:19], below_threshold, below_threshold[:86]),
        *(long_doc, long_doc[:55_000], long_doc[:30_000]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "É",
        "é",
        *map(" ".join, word_lists),
    ]
    texts_by_id = dict(
        zip(random.Random(14).sample(range(-99, 99), len(texts)), texts, strict=True)
    )
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents_with_ids(spark, texts_by_id.items())),
        STRICT_SIMILARITY,
    )
    assert to_multiset(groups) == to_multiset(
        reference_duplicate_groups(texts_by_id, 3, 85)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_shingles", [8_000, 500_000])
def test_large_cluster_of_edited_copies_preserves_connectivity(spark, block_shingles):
    rng = random.Random(15)
    original = generate_words(120, seed=15)
    cluster = [apply_random_edits(original, rng.randrange(8), rng) for _ in range(250)]
    # Each variant is similar to only one cluster member, which rarely has the lowest ID in a bucket.
    variants = [apply_random_edits(text.split(), 3, rng) for text in cluster[100:]]
    texts_by_id = dict(enumerate(cluster + variants))
    groups = near_duplicate_groups(
        make_documents_with_ids(spark, texts_by_id.items()),
        STRICT_SIMILARITY,
        block_shingles,
    )
    assert to_multiset(groups) == to_multiset(
        reference_duplicate_groups(texts_by_id, 3, 85)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = (" ".join(generate_words(60, seed)) for seed in (16, 17))
    expected_rows = [
        (2, text),
        (4, "a"),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    duplicate_rows = [
        (2, text),
        (3, f"{text} more"),
        (4, other_text),
        (7, other_text.upper()),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_with_ids(spark, expected_rows + duplicate_rows)
        )
    )
    assert to_multiset(deduplicated) == to_multiset(
        with_conflicting_columns(make_documents_with_ids(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_connected_components_of_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(18)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(200, 500), 300)),
        *((699, spoke) for spoke in range(500, 699)),
        *(tuple(rng.choices(range(700, 1_200), k=2)) for _ in range(300)),
    ]
    edges_df = frame(
        spark, [*edges, edges[0], (5, None), (7, 7)], "doc_id long, peer long"
    )
    root_by_node = find_connected_components(range(1_200), edges)
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
