"""Tests for vector search against brute force, cover tree invariants and pruning."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from earshot.llm import queries
from earshot.llm.cover_tree import BASE, CoverTree, DualTreeSearch, distances
from earshot.llm.vector_search import quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, frame

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    query_rows: list[tuple], data_rows: list[tuple], k: int, skip_own_id=True
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(q * d for q, d in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id or not skip_own_id
        )
        matches += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return matches


def clustered(count: int, dimensions: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (40, dimensions))
    return centres[rng.integers(40, size=count)] + rng.integers(
        -9, 10, (count, dimensions)
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3_000), clustered(3_000, 3, seed=1), leaf_rows=8)
    tree = CoverTree.from_bytes(tree.to_bytes())
    assert sorted(tree.ids) == list(range(3_000)) and len(tree.radii) > 300
    for centre, radius, row_range, child_range in zip(
        tree.centres, tree.radii, tree.rows, tree.children, strict=True
    ):
        assert distances(tree.points[slice(*row_range)], centre).max() == pytest.approx(
            radius
        )
        children = slice(*child_range)
        if len(tree.centres[children]):
            assert (tree.centres[children][0] == centre).all()
            assert (tree.radii[children] <= radius / BASE).all()
            assert [row_range[0], *tree.rows[children, 1]] == [
                *tree.rows[children, 0],
                row_range[1],
            ]
            for child in tree.centres[children]:
                assert (
                    np.sum(distances(tree.centres[children], child) <= radius / BASE)
                    == 1
                )


def test_search_prunes_most_pairs_of_clustered_vectors():
    points = clustered(6_000, 16, seed=2)
    ids = np.arange(6_000)
    search = DualTreeSearch(
        CoverTree.build(ids[::10], points[::10], 16), k=5, skip_own_id=False
    )
    search.visit(CoverTree.build(ids, points, 32))
    assert search.pairs_scored < 0.1 * 600 * 6_000
    query_ids, _, scores = search.matches()
    expected = -np.sort(-points[query_ids[::5]] @ points.T, axis=1)[:, :5]
    assert (scores.reshape(-1, 5) == expected).all()


@pytest.mark.parametrize(
    "points",
    [
        clustered(900, 4, seed=3),
        np.random.default_rng(4).integers(-20, 20, (900, 48)),
        np.random.default_rng(5).integers(-1, 2, (900, 2)),
        np.vstack([np.full((300, 4), 500), clustered(600, 4, seed=6)]),
        clustered(900, 4, seed=7) + 1_000_000_000,
    ],
    ids=["clustered", "even", "ties", "copies", "beyond doubles"],
)
def test_multi_block_search_matches_brute_force(spark, points):
    rows = [(7 * i - 100, point) for i, point in enumerate(points.tolist())]
    query_df = frame(spark, rows[::9], VECTOR_SCHEMA)
    data_df = frame(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(query_df, data_df, k=6, block_rows=64, leaf_rows=8)
    assert to_multiset(result_df) == to_multiset(brute_force_knn(rows[::9], rows, 6))


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, skip_own_id):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [0, 5, 1])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**62, 2**62])]
    query_df = with_conflicting_columns(
        frame(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    data_df = frame(spark, [*valid_rows, valid_rows[0], *invalid_rows], VECTOR_SCHEMA)
    expected = brute_force_knn(
        valid_rows, [*valid_rows, valid_rows[0]], 20, skip_own_id
    )
    assert to_multiset(
        top_inner_products(query_df, data_df, 20, skip_own_id)
    ) == to_multiset(expected)


def test_returns_no_rows_without_queries_or_candidates(spark):
    one_row_df = frame(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    for query_df, data_df in (
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert top_inner_products(query_df, data_df, k=3).isEmpty()


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vector = [0.51, -0.001, 0.0, None, math.nan, -math.inf, 3e38]
    df = frame(spark, [(vector,)], "vector array<float>")
    assert df.select(quantize(col("vector"), 64)).first()[0] == [32, -1, 0, *[None] * 4]


def test_best_inner_products_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_data}/embeddings.parquet'"
        )
        expected = conn.execute(queries.BEST_INNER_PRODUCTS_SQL).fetchall()
    assert to_multiset(queries.best_inner_products(spark, medium_data)) == to_multiset(
        expected
    )
