"""Mix sources by target weight into shards that are each a representative sample of the mix.

1. Convert the weights to a target word count per source.
2. Concatenate each source's documents in random order, once per required epoch, and split the
   result into equal-length blocks up to the target. The block count is the source's quota.
3. Split the quotas with a binary tree over the shards: each node samples its left child's share of
   every source from the multivariate hypergeometric distribution. This gives the same distribution
   as a global shuffle of all blocks and meets the quotas exactly.
4. Assign each shard a range of each source's permuted blocks, then shuffle within the shard.

All steps use built-in Spark expressions, and only the last handles more than ids and sizes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from earshot.cluster.joins import skew_aware_join, quoted, unique_column_name
from earshot.cluster.storage import materialize
from earshot.llm.columns import array_sum, let, record, words_of
from earshot.llm.hypergeometric import multivariate_hypergeometric

# Maps a source's name and its zero-based index among all source names to its weight.
Weights = Callable[[Column, Column], Column]

# Sources are shuffled in stripes of about this many documents, each sorted by one task.
_STRIPE_DOCUMENTS = 4096
# Multiplying by a prime larger than any quota, modulo the quota, permutes the block indices.
_PRIME = 2**61 - 1
# Repartition the nodes of the quota tree each time it grows by this many levels.
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. Documents are identified by `key`, a struct of `doc_id` and `source`."""

    # One row per document: key, size, source_size, and its source's target.
    sizes: DataFrame
    # One row per draw of a document: key, size, epoch, block, shard, and its order in the shard.
    draws: DataFrame
    shards: int


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a function that looks up weights by source name."""

    def get_weight(source: Column, index: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Return a function that cycles `weights` over the sources in code point order, nulls last."""
    return lambda source, index: lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    min_shards: int = 8,
    seed: int = 1,
) -> MixPlan:
    """Plan how many times each document is sampled, into which shards and in what order.

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each is
    capped at `max_epochs` times its size, and the excess is redistributed to the others by weight.
    Documents are never split; each is assigned to the block containing its midpoint. A source's
    last document is chosen to fit its remaining target, so the error is typically a few words and
    at most half a document. There are at least `min_shards` shards of at most `shard_blocks` blocks
    each. The plan depends on the seed and the rows, but not on row order or partitioning. Sources
    can be any size. The tree's root stores three numbers per source, which scales to about a
    million sources.

    Null is a valid source or id. Rows with the same id and source count as one document, with their
    sizes summed. Null and empty texts have size 0 and are never sampled, nor are sources with a
    null or non-positive weight. Other columns are ignored. Empty input produces no draws.
    """
    size = F.size(words_of(col("text")))
    sizes = materialize(
        documents.groupBy("doc_id", "source").agg(F.sum(size).alias("size"))
    )
    sources = materialize(
        _source_targets(sizes, weights, budget, max_epochs).withColumn(
            "quota", ceil(col("target") / block_words)
        )
    )
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    shards = max(math.ceil(num_blocks / shard_blocks), min_shards)

    # Wrap the join key in a struct for a null-safe join: null struct fields compare equal.
    source_key = struct("source").alias("name")
    doc_stats = skew_aware_join(
        sizes.select(source_key, _key().alias("key"), "size"),
        sources.select(source_key, *sources.drop("source").columns),
        "name",
        "inner",
    )
    samples = _assign_blocks(
        _with_epochs(_shuffle_with_offsets(doc_stats.where("size > 0"), seed)),
        block_words,
        seed,
    )
    slots = split_quotas(sources.select("place", "quota"), shards, seed).selectExpr(
        "shard", "place", "explode(sequence(first, first + count - 1)) AS slot"
    )
    order = xxhash64("key", "epoch", "shard", lit(seed)).alias("order")
    draws = samples.join(slots, ["place", "slot"])
    return MixPlan(
        doc_stats.select("key", "size", "source_size", "target"),
        draws.select("key", "size", "epoch", "block", "shard", order),
        shards,
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each document's row, unchanged, once per draw, with one partition per shard."""
    key_col = unique_column_name("key", documents)
    draw_col = unique_column_name("draw", documents)
    draws = plan.draws.select(
        col("key").alias(key_col), struct("shard", "order").alias(draw_col)
    )
    # Use a shuffle hash join, built on the narrow side, to avoid sorting the texts.
    sampled = (
        documents.withColumn(key_col, _key())
        .join(draws.hint("shuffle_hash"), key_col)
        .drop(key_col)
    )
    return (
        sampled.repartitionById(plan.shards, col(draw_col)["shard"])
        .sortWithinPartitions(col(draw_col)["order"], "text")
        .select(*map(quoted, documents.columns))
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Count the words sampled from each document.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (sampled word count) and `source`.
    """
    sampled_words = plan.draws.groupBy("key").agg(F.sum("size").alias("taken"))
    return plan.sizes.join(sampled_words, "key", "left").selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "key.source",
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the block `quota` of each source, indexed by `place`, across equal-sized shards.

    Returns (`shard`, `place`, `first`, `count`): the shard gets `count` of the source's blocks,
    starting at `first`. A source's ranges are disjoint and cover its quota.
    """
    full_range = struct(
        "place", lit(0).cast("long").alias("first"), col("quota").alias("count")
    )
    nodes = quotas.where("quota > 0").agg(
        sort_array(collect_list(full_range)).alias("ranges")
    )
    nodes = nodes.select(lit(0).alias("shard"), lit(shards).alias("width"), "ranges")
    children = inline(_halves(seed))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(children).where("size(ranges) > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("ranges"))


def _halves(seed: int) -> Column:
    """Split a node, holding block `ranges` for `width` shards from `shard`, into two children."""
    shard = col("shard")
    width = col("width")
    ranges = col("ranges")
    left_width = shiftright(width, 1)
    left_blocks = call_function("div", array_sum(ranges["count"]) * left_width, width)

    def slice_left(parent: Column, count: Column) -> Column:
        return record(place=parent["place"], first=parent["first"], count=count)

    def slice_right(parent: Column, offset: Column) -> Column:
        return record(
            place=parent["place"],
            first=parent["first"] + offset,
            count=parent["count"] - offset,
        )

    def build_child(
        first_shard: Column, shards: Column, child_ranges: Column
    ) -> Column:
        return record(
            shard=first_shard,
            width=shards,
            ranges=F.filter(child_ranges, lambda r: r["count"] > 0),
        )

    return let(
        multivariate_hypergeometric(
            ranges["count"], left_blocks, xxhash64(shard, width, lit(seed))
        ),
        lambda left_counts: array(
            build_child(shard, left_width, zip_with(ranges, left_counts, slice_left)),
            build_child(
                shard + left_width,
                width - left_width,
                zip_with(ranges, left_counts, slice_right),
            ),
        ),
    )


def _source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: a shared level times its weight, capped.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level by
    assuming that only the preceding sources are capped. No candidate exceeds the true level, so
    the true level is their maximum.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = greatest(weights(col("source"), col("place")).cast("double"), lit(0.0))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", source_index)
        .withColumn("weight", weight)
        .withColumn("cap", when(col("weight") > 0, max_epochs * col("source_size")))
    )
    cap_order = Window.orderBy(try_divide("cap", "weight"), "place")
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = cap_order.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_preceding(total: Column, col_name: str) -> Column:
        return total - coalesce(F.sum(col_name).over(preceding_window), lit(0))

    level = try_divide(
        subtract_preceding(budget * F.sum("source_size").over(full_window), "cap"),
        subtract_preceding(F.sum("weight").over(full_window), "weight"),
    )
    target = least(
        F.max("level").over(full_window) * col("weight"), col("cap").cast("double")
    )
    targets = sources.withColumn("level", level).withColumn(
        "target", nvl(target, lit(0.0))
    )
    return targets.select("source", "place", "documents", "source_size", "target")


def _shuffle_with_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents randomly and add `start`, the word offset within the source."""
    random_key = xxhash64("key", lit(seed))
    stripe = pmod(random_key, ceil(col("documents") / _STRIPE_DOCUMENTS))
    striped = documents.withColumn("stripe", stripe)
    stripe_sizes = striped.groupBy("place", "stripe").agg(F.sum("size").alias("size"))

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    stripe_start = count_preceding_words(Window.partitionBy("place").orderBy("stripe"))
    offset_in_stripe = count_preceding_words(
        Window.partitionBy("place", "stripe").orderBy(random_key, "key")
    )
    return striped.join(
        stripe_sizes.select("place", "stripe", stripe_start.alias("stripe_start")),
        ["place", "stripe"],
    ).withColumn("start", col("stripe_start") + offset_in_stripe)


def _with_epochs(shuffled: DataFrame) -> DataFrame:
    """Add `epochs`, the number of epochs that include each document.

    The final partial epoch includes the documents that end within the target. The remaining gap is
    filled by the document closest to it in size among the others in that stripe.
    """
    start = col("start")
    size = col("size")
    gap = col("gap")
    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    fits = start + size <= remainder
    gap_error = F.abs(size - gap)
    stripe_window = Window.partitionBy("place", "stripe")
    best_fit = F.min(when(~fits & (gap_error < gap), struct(gap_error, start))).over(
        stripe_window
    )
    return shuffled.withColumn(
        "gap",
        F.max(when(~fits & (start <= remainder), remainder - start)).over(
            stripe_window
        ),
    ).withColumn(
        "epochs", full_epochs + (fits | start.eqNullSafe(best_fit["start"])).cast("int")
    )


def _assign_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and epoch, with its `block` and that block's permuted `slot`."""
    midpoint = col("epoch") * col("source_size") + col("start") + col("size") / 2
    stride = pmod(lit(_PRIME), "quota").cast("decimal(18, 0)")
    shift = pmod(xxhash64("place", lit(seed)), "quota")
    slot = (col("block").cast("decimal(18, 0)") * stride + shift) % col("quota")
    return (
        documents.where("epochs > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("block", least(floor(midpoint / block_words), col("quota") - 1))
        .withColumn("slot", when(col("quota") > 0, slot).cast("long"))
        .select("key", "size", "epoch", "block", "place", "slot")
    )


def _key() -> Column:
    return struct("doc_id", "source")
