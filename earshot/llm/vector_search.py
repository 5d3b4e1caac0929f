"""Exact maximum inner product search using dual-tree traversal of cover trees.

Queries and data are indexed the same way. The top level of each tree is a Spark table of blocks:
balls of nearby vectors, each with a centre, a covering radius and its own cover tree.

1. Each query block searches its most promising data block to get an initial kth score per query.
2. Block pairs whose upper bound is below the query block's minimum kth score are pruned using only
   centres and radii, before any vectors are shuffled.
3. Tasks apply the same pruning down both trees for the remaining pairs.

Pruning requires clustered vectors. On uniformly distributed high-dimensional data, little can be
pruned and the search degrades to block-wise matrix multiplication; it is exact either way.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.cluster.ordering import top_k
from earshot.cluster.storage import ScratchScope, materialize
from earshot.llm.batches import Batches, batch_from_rows, make_importable, map_batches
from earshot.llm.columns import array_sum
from earshot.llm.cover_tree import CoverTree, DualTreeSearch, greedy_net, score_bound

_CELL_ASSIGNMENT_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "vector": pa.list_(pa.int64()), "cell": pa.int32()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "centre": pa.list_(pa.float64()),
        "norm": pa.float64(),
        "radius": pa.float64(),
        "tree": pa.binary(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_block": pa.int64(),
        "floors": pa.list_(pa.int64()),
        "query_id": pa.list_(pa.int64()),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.int64()),
    }
)

# Rows sampled per cell when choosing the top-level centres.
_SAMPLE_PER_CELL = 8
# Data blocks that one task searches for a query block, tightening the kth-score thresholds as it goes.
_BLOCKS_PER_TASK = 8
# Vectors with a squared norm below this limit have inner products that fit in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if that is not a valid long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
    leaf_rows: int = 256,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top matches per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the
    smaller id. With `exclude_self`, a query does not match rows with its own id. Top-level centres
    are fitted on at most `sample_rows` rows of each input, and every row is indexed.

    A row is dropped if its id, its vector or a component is null, or if the norm is too large for
    64-bit scores. Shorter vectors are zero-padded. Duplicate data rows are separate matches, and
    queries that share an id share one ranking. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    make_importable(data.sparkSession)
    with ScratchScope() as scope:
        inputs = [materialize(_filter_valid_vectors(df)) for df in (queries, data)]
        shapes = [df.agg(count("*"), F.max(size("vector"))).first() for df in inputs]
        dimensions = max(max_size or 1 for _, max_size in shapes)
        query_blocks, data_blocks = (
            _build_index(
                _assign_blocks(df, row_count, dimensions, block_rows, sample_rows),
                leaf_rows,
            )
            for df, (row_count, _) in zip(inputs, shapes, strict=True)
        )
        results = _search(query_blocks, data_blocks, k, exclude_self)
        matches = results.select(inline(arrays_zip("query_id", "vec_id", "score")))
        ranked = top_k(matches, [desc("score"), "vec_id"], k, ["query_id"])
        return scope.keep(ranked.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = array_sum(
        transform("vector", lambda x: x.cast("double") * x), "double"
    )
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))


def _assign_blocks(
    df: DataFrame, row_count: int, dimensions: int, block_rows: int, sample_rows: int
) -> DataFrame:
    """Assign each row a `block` by nearest centre, splitting oversized cells by hash."""
    padding = array_repeat(lit(0).cast("long"), dimensions - size("vector"))
    df = df.withColumn("vector", concat("vector", padding))
    if row_count <= block_rows:
        return df.withColumn("block", lit(0).cast("long"))

    num_cells = max(
        min(math.ceil(row_count / block_rows), sample_rows // _SAMPLE_PER_CELL), 1
    )
    sample = df.orderBy(xxhash64("vec_id"), "vec_id").limit(
        num_cells * _SAMPLE_PER_CELL
    )
    points = _to_matrix(sample.toArrow()["vector"].combine_chunks()).astype(np.float64)
    centres = points[greedy_net(points, 0, 0.0, num_cells)[0]]

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            similarity = (
                _to_matrix(batch["vector"]) @ centres.T - (centres**2).sum(axis=1) / 2
            )
            cell = np.argmax(similarity, axis=1).astype(np.int32)
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], cell], schema=_CELL_ASSIGNMENT_SCHEMA
            )

    assignments = materialize(map_batches(df, assign_cells, _CELL_ASSIGNMENT_SCHEMA))
    cell_sizes = dict(assignments.groupBy("cell").count().collect())
    blocks_per_cell = [
        math.ceil(cell_sizes.get(cell, 1) / block_rows) for cell in range(len(centres))
    ]
    block_offsets = lit([0, *accumulate(blocks_per_cell)])
    cell = col("cell")
    salt = pmod(xxhash64("vec_id"), block_offsets[cell + 1] - block_offsets[cell])
    return assignments.select(
        "vec_id", "vector", (block_offsets[cell] + salt).alias("block")
    )


def _build_index(df: DataFrame, leaf_rows: int) -> DataFrame:
    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        points = _to_matrix(block["vector"].combine_chunks())
        tree = CoverTree.build(block["vec_id"].to_numpy(), points, leaf_rows)
        root = block["block"][0].as_py(), tree.centres[0], tree.norms[0], tree.radii[0]
        return pa.Table.from_batches(
            [batch_from_rows([(*root, tree.to_bytes())], _BLOCK_SCHEMA)]
        )

    grouped = _repartition_groups(df, "block").groupBy("block")
    return materialize(
        grouped.applyInArrow(build_tree, from_arrow_schema(_BLOCK_SCHEMA))
    )


def _search(
    queries: DataFrame, data: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    def traverse(query: pa.Table, blocks: pa.Table) -> pa.Table:
        tree = CoverTree.from_bytes(query["query_tree"][0].as_py())
        search = DualTreeSearch(tree, k, exclude_self, query["floors"][0].as_py())
        for serialized_tree in blocks.sort_by([("product", "descending")])["tree"]:
            search.visit(CoverTree.from_bytes(serialized_tree.as_py()))
        result_row = query["query_block"][0].as_py(), search.floors, *search.matches()
        return pa.Table.from_batches(
            [batch_from_rows([result_row], _SEARCH_RESULT_SCHEMA)]
        )

    def search_pairs(pairs: DataFrame, query_trees: DataFrame) -> DataFrame:
        keys = ["query_block", "lot"]
        pairs = pairs.withColumn("lot", floor(col("block") / _BLOCKS_PER_TASK))
        query_side = _repartition_groups(
            pairs.select(*keys).distinct().join(query_trees, "query_block"), *keys
        )
        data_side = pairs.join(data.select("block", "tree"), "block").selectExpr(
            "query_block AS asker", "lot AS asked_lot", "product", "tree"
        )
        data_side = _repartition_groups(data_side, "asker", "asked_lot").groupBy(
            "asker", "asked_lot"
        )
        cogrouped = query_side.groupBy(*keys).cogroup(data_side)
        return cogrouped.applyInArrow(
            traverse, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )

    queries = queries.toDF(*(f"query_{name}" for name in queries.columns))
    query_trees = queries.select("query_block", "query_tree")
    pairs = materialize(_block_pairs(queries, data))
    trees_without_thresholds = query_trees.withColumn(
        "floors", lit(None).cast("array<long>")
    )
    initial_results = materialize(
        search_pairs(pairs.where("likeliest"), trees_without_thresholds)
    )

    thresholds = initial_results.select("query_block", "floors")
    min_thresholds = thresholds.select(
        "query_block", array_min("floors").alias("worst")
    )
    remaining_pairs = pairs.join(min_thresholds, "query_block").where(
        "NOT likeliest AND bound >= worst"
    )
    return initial_results.union(
        search_pairs(remaining_pairs, query_trees.join(thresholds, "query_block"))
    )


def _block_pairs(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Compute the centres' inner `product` and the score `bound` for each query/data block pair."""
    max_block_id = data.agg(F.max("block")).first()[0] or 0
    block_ids = explode(sequence(lit(0), lit(max_block_id)).cast("array<long>"))
    pairs = queries.drop("query_tree").withColumn("block", block_ids)
    pairs = pairs.join(data.drop("tree"), "block")
    product = array_sum(
        zip_with("query_centre", "centre", lambda q, d: q * d), "double"
    )
    bound = score_bound(
        *map(col, ("product", "query_norm", "query_radius", "norm", "radius"))
    )
    is_top_block = expr(
        "row_number() OVER (PARTITION BY query_block ORDER BY product DESC, block) = 1"
    )
    return pairs.withColumn("product", product).select(
        "query_block",
        "block",
        "product",
        bound.alias("bound"),
        is_top_block.alias("likeliest"),
    )


def _repartition_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count, as AQE coalesces by size, not compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
