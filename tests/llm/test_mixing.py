"""Test source mixing: weighted targets, exact quota splits and hypergeometric sampling."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from earshot.llm import queries
from earshot.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from earshot.llm.mixing import (
    cycled_weights,
    apply_mix,
    named_weights,
    plan_mix,
    split_quotas,
    count_sampled_words,
)
from tests.llm.support import with_conflicting_columns, words
from tests.support import to_multiset, frame, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a hot source, small sources capped successively, and one with no words."""
    rng = random.Random(6)
    counts = {
        "hot": 9_000,
        "B": 700,
        "a": 5,
        "é": 1_100,
        "🙂": 300,
        "\uffff": 2_000,
        None: 40,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [("w " * rng.randrange(20), source) for source in sources]
    edge_cases = [(None, "void"), (" ", "void"), ("long " * 40_000, "hot")]
    return [(doc_id, *row) for doc_id, row in enumerate(texts + edge_cases)]


@pytest.mark.usefixtures("no_broadcast")
def test_each_source_is_within_half_a_document_of_target(spark, rows):
    documents = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    sampled = count_sampled_words(
        plan_mix(documents, cycled_weights([1, 2, 3]))
    ).collect()
    assert to_multiset((r.doc_id, r.size) for r in sampled) == to_multiset(
        (n, len(words(t))) for n, t, _ in rows
    )

    rows_by_source = defaultdict(list)
    for row in sampled:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = reference_mix_targets(
        sizes, {s: index % 3 + 1 for index, s in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        ((source_size, target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        draw_counts = {row.taken / row.size for row in source_rows if row.size}
        assert (
            draw_counts <= {0, 1, 2, 3}
            and max(draw_counts, default=0) - min(draw_counts, default=0) <= 1
        )


def test_shards_have_disjoint_blocks_and_are_independent_of_input_order(spark, rows):
    def build_mix(documents, seed=1):
        weights = named_weights({"hot": 1, "B": 1})
        return plan_mix(
            documents, weights, budget=0.2, block_words=64, min_shards=5, seed=seed
        )

    documents = with_conflicting_columns(frame(spark, rows[:-1], DOCUMENT_SCHEMA))
    mix = build_mix(documents)
    draws = mix.draws.collect()
    blocks = {(row.key.source, row.block, row.shard) for row in draws}
    assert len(blocks) == len({block[:2] for block in blocks})
    shard_sizes = Counter(shard for *_, shard in blocks)
    assert (
        len(shard_sizes) == 5
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    )

    output = apply_mix(documents, mix)
    assert output.columns == documents.columns and "Python" not in get_physical_plan(
        output
    )
    sorted_draws = sorted(draws, key=lambda row: (row.shard, row.order))
    actual = output.select("doc_id", spark_partition_id()).collect()
    assert actual == [(row.key.doc_id, row.shard) for row in sorted_draws]

    assert to_multiset(build_mix(documents.repartition(7)).draws) == to_multiset(draws)
    assert to_multiset(build_mix(documents, seed=2).draws) != to_multiset(draws)


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_splits_quotas_exactly_across_shards(spark, shards):
    quotas = {0: 1_000_000, 1: 3, 2: 0, 3: 250_000}
    quotas_df = frame(spark, quotas.items(), "place int, quota long")
    ranges = split_quotas(quotas_df, shards, seed=1).orderBy("shard").collect()
    allocated, shard_sizes = Counter(), Counter()
    for shard, source_index, start, count in ranges:
        assert start == allocated[source_index]
        allocated[source_index] += count
        shard_sizes[shard] += count
    assert allocated == Counter(quotas)
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if shards == 300:
        variance = statistics.variance(
            count for _, source_index, _, count in ranges if source_index == 3
        )
        assert variance == pytest.approx(1_250_000 / 300 * 0.2 * 0.8, rel=0.25)


def test_splits_many_small_sources_evenly(spark):
    quotas = spark.range(30_000).selectExpr("int(id) AS place", "1 + id % 3 AS quota")
    ranges = split_quotas(quotas, shards=4, seed=1)
    assert to_multiset(ranges.groupBy("place").sum("count")) == to_multiset(quotas)
    for _, num_blocks, mean_source_index in (
        ranges.groupBy("shard").agg(F.sum("count"), avg("place")).collect()
    ):
        assert (num_blocks, mean_source_index) == (
            15_000,
            pytest.approx(15_000, rel=0.02),
        )


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, num_samples = (5, 3, 2), 30_000
    sample_col = multivariate_hypergeometric(lit(list(counts)), lit(4), col("id"))
    observed = (
        spark.range(num_samples).groupBy(sample_col.alias("drawn")).count().collect()
    )
    probabilities = [
        math.prod(map(math.comb, counts, row.drawn)) / math.comb(10, 4)
        for row in observed
    ]
    assert sum(probabilities) == pytest.approx(1)
    assert [row["count"] / num_samples for row in observed] == pytest.approx(
        probabilities, abs=0.01
    )


def test_large_population_draws_have_expected_mean_and_variance(spark):
    population, successes, draws = (
        lit(n).cast("long") for n in (10**10, 4_000, 5 * 10**9)
    )
    sample_col = hypergeometric(population, successes, draws, col("id"))
    mean, variance = (
        spark.range(2_000).agg(avg(sample_col), F.variance(sample_col)).first()
    )
    assert (mean, variance) == (
        pytest.approx(2_000, abs=3),
        pytest.approx(1_000, rel=0.12),
    )


def test_duplicate_rows_and_null_ids_are_sampled_together(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c d e f", None),
        (2, "never", "unweighted"),
    ]
    documents = frame(spark, rows, DOCUMENT_SCHEMA)
    mix = plan_mix(documents, named_weights({"s": 1, None: 1}), budget=100)
    assert to_multiset(apply_mix(documents, mix)) == to_multiset(rows[:3] * 3)


@pytest.mark.parametrize("rows", [[], [(1, None, "s"), (2, "", None)]])
def test_sample_is_empty_when_input_has_no_words(spark, rows):
    documents = frame(spark, rows, DOCUMENT_SCHEMA)
    mix = plan_mix(documents, cycled_weights([1]))
    assert apply_mix(documents, mix).isEmpty()
    assert to_multiset(count_sampled_words(mix)) == to_multiset(
        (row[0], 0, 0, 0.0, 0, row[2]) for row in rows
    )


def test_small_corpus_sources_are_close_to_targets(spark, medium_data):
    source_totals = (
        queries.source_mix(spark, medium_data).groupBy("source", "target").sum("taken")
    )
    relative_errors = [
        abs(sampled_words / target - 1)
        for _, target, sampled_words in source_totals.collect()
    ]
    assert len(relative_errors) == 20 and statistics.median(relative_errors) < 0.002
